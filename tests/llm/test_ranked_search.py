"""Ranked search against a loop over all documents and items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from sparkfolio.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_loop(docs, items, k):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, own in asked.items():
        scored = []
        for doc, c in counted:
            m = 100 - 50 + 50 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in own if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored, key=lambda x: x[:3])[:k], 1)]
    return out


def test_ranks_match_a_loop(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "_SHARD_CELLS", 4000)
    r = random.Random(4)
    words = [f"w{k}" for k in range(80)] + ["É", "é", "naïve", "X", "日本"]
    frequency = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(r.choices(words, frequency, k=r.randint(1, 60)))) for k in range(900)]
    docs += [(5, docs[5][1]), (None, docs[5][1]), (2000, None), (2001, ""), (2002, "-- !"), (2003, "w1,w2;W3\x7fw4 " * 3000)]
    items = [(k, " ".join(r.choices(words, k=8))) for k in range(30)] + [(3, "extra w70"), (50, None), (51, "unheard"), (None, "w7 É")]
    items += [items[4]]
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                                       spark.createDataFrame(items, "item_id bigint, text string"), 20).collect()
    def order(row):
        return (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, got), key=order) == sorted(by_loop(docs, items, 20), key=order)


def test_rounds_of_items_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_ROUND", 2)
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "zz")], "doc_id bigint, text string")
    items = spark.createDataFrame([(k, "a b c") for k in range(7)], "item_id bigint, text string")
    assert ranked_search.rank_documents(docs, items).count() == 14
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
