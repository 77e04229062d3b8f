"""Every text operator on small rows built here, with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkfolio.llm import (decontaminate, languages, length_buckets, line_templates, quality, shingle_join,
                            suffix_tree, token_files, vector_links, warc)

SCHEMA = "doc_id bigint, text string"


def sentence(seed: int, n: int = 60) -> str:
    """Made-up words for the test."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(3, 9))) for _ in range(n))


def test_archive_round_trip_with_revisits_nulls_and_binary_looking_payloads(spark, tmp_path):
    big = "x" * 120
    odd = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né" + "y" * 100
    rows = [(1, "u", big), (2, "u", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (6, "a b", odd), (None, "u", big)]
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_path}/a")
    captures = warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/a"))
    found = {r["page"]: r for r in captures.select(warc.page_of(F.col("metadata")).alias("page"), "response.*", "requests").collect()}
    assert len(found) == 7 and all(len(r["requests"]) == 1 for r in found.values())
    assert {k: r["type"] for k, r in found.items()} == {1: "response", 2: "revisit", 3: "response", 4: "response", 5: "response",
                                                        6: "response", None: "revisit"}
    for page, _url, html in rows:
        assert found[page]["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest()
        assert found[page]["payload_bytes"] == len((html or "").encode())
    assert bytes(found[6]["payload"]).decode() == odd


def test_metadata_may_reach_its_capture_through_the_request(spark):
    rows = [("r", "response", ["q"]), ("q", "request", []), ("m", "metadata", ["q"]), ("x", "metadata", ["nowhere"])]
    records = spark.createDataFrame(rows, "record_id string, type string, concurrent_to array<string>").selectExpr(
        "*", "'' refers_to", "'' target_uri", "binary('p') payload", "1L payload_bytes", "'' payload_digest")
    row = warc.assemble_captures(records).collect()
    assert [(r["capture_id"], len(r["requests"]), len(r["metadata"])) for r in row] == [("r", 1, 1)]


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1], list(range(0, 70000, 7))])
def test_variable_length_coding_round_trip(values):
    ranks = np.array(values, dtype=np.uint32)
    assert token_files.unpack(*token_files.pack(ranks), len(ranks)).tolist() == values


def test_rows_coded_together_equal_rows_coded_alone():
    rows = [np.array(r, dtype=np.uint32) for r in ([], [7], [256, 1, 70000, 2**24, 5], [], [3, 4, 5, 6], [2**32 - 1])]
    counts, joined = np.array([len(r) for r in rows]), np.concatenate(rows)
    control, controls, data, lengths = token_files.pack_rows(joined, counts)
    alone = [token_files.pack(r) for r in rows]
    assert [(len(c), len(d)) for c, d in alone] == list(zip(controls, lengths, strict=True))
    assert (control.tobytes(), data.tobytes()) == (b"".join(c for c, _ in alone), b"".join(d for _, d in alone))
    assert token_files.unpack_rows(control, data, counts).tolist() == joined.tolist()


def test_token_file_digests_take_one_python_step_to_read(spark, tmp_path):
    spark.createDataFrame([(2, "two words"), (1, None)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = token_files.token_file_digests_job(spark, str(tmp_path))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan
    assert [(r["doc_id"], r["start"]) for r in out.orderBy("doc_id").collect()] == [(1, 0), (2, 1)]


def test_token_files_hold_the_tokenizer_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {7: "Don't stop<|endoftext|>. Élan vital, ÇA!? x1y2", 1: None, 3: "", 2: "a  b\tc d " * 50, 9: "ΑΣ ß Ǆ ı"}
    token_files.write_token_files(spark.createDataFrame(list(texts.items()), SCHEMA), f"{tmp_path}/t", file, docs_per_shard=2)
    rows = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("shard", "doc_id").collect()
    assert [r["doc_id"] for r in rows] == [1, 2, 3, 7, 9]
    tokenizer = Tokenizer.from_file(file)
    for r in rows:
        want = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(r["ids"], "<u4").tolist() == want


def test_every_latin_letter_gets_the_tokenizer_ids():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    tokenizer = Tokenizer.from_file(file)
    words = [w for c in map(chr, range(0x130)) if c.isalpha() for w in (c, f"N{c}", f"{c}m", f"a{c}b.")]
    wrong = [w for w in words if np.frombuffer(encoder.encode(w.encode()), "<u4").tolist()
             != tokenizer.encode(w, add_special_tokens=False).ids]
    assert not wrong


def test_quality_learns_shouting_and_scores_empty_texts(spark):
    rows = [(sentence(k), 1) for k in range(40)] + [(sentence(k).upper().replace(" ", "!! "), 0) for k in range(40)]
    score = quality.train_quality(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, quality int"))
    import pyarrow as pa
    good, bad, *rest = score(pa.array([sentence(99), sentence(98).upper().replace(" ", "!! "), "", None]))
    assert good > 0.8 and bad < 0.2 and all(0 <= x <= 1 for x in rest)


def test_chain_marginals_match_enumeration():
    good, change = np.array([0.3, -1.0, 2.0]), np.array([[0.5, -0.2], [0.1, 0.7]])
    total, ones = 0.0, np.zeros(3)
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(sum(g * s for g, s in zip(good, path, strict=True)) + change[path[0], path[1]] + change[path[1], path[2]])
        total, ones = total + weight, ones + weight * np.array(path)
    np.testing.assert_allclose(quality.chain_marginals(good, np.array([0, 3]), change)[0], ones / total)


def test_recurring_lines_go_but_one_holder_keeps_them(spark):
    rows = [(k, f"{sentence(k)}\nOrder {k} shipped to the customer on day {k * 3}") for k in range(5)]
    rows += [(8, None), (9, ""), (4, rows[4][1])]
    out = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[0]["text"] == rows[0][1] and out[0]["dropped_lines"] == 0
    assert all(out[k]["text"] == sentence(k) for k in range(1, 5))
    assert out[8]["text"] is None and out[9]["text"] == ""


def test_a_filter_on_the_remaining_text_does_not_cut_lines_twice(spark):
    docs = spark.createDataFrame([(1, "one line of words", "en", "web", 17)], SCHEMA + ", lang string, source string, n_chars int")
    plan = corpus_pipeline.drop_repeated_lines(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_one_changed_word_still_matches_the_template(spark):
    words = sentence(1, 12).split()
    rows = [(k, " ".join([*words[:6], w, *words[7:]])) for k, w in enumerate(["alpha", "beta", "gamma"])]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r["dropped_lines"] for r in out] == [0, 1, 1]


def test_tree_probabilities_sum_to_one_and_prefer_known_text(spark):
    docs = spark.createDataFrame([(k, sentence(k % 3)) for k in range(30)] + [(90, None), (91, "")], SCHEMA)
    tree = suffix_tree.grow_tree(suffix_tree.count_corpus(docs))
    np.testing.assert_allclose((10.0 ** tree.chance[1:]).sum(axis=1), 1, rtol=1e-3)
    new = spark.createDataFrame([(1, sentence(1)), (2, sentence(1)[::-1]), (3, None)], SCHEMA)
    rows = {r["doc_id"]: r for r in suffix_tree.score_texts(new, docs, frequent_words=5).collect()}
    assert rows[1]["score"] > rows[2]["score"] and rows[1]["score"] > rows[1]["base_score"]
    assert rows[1]["n_known"] == rows[1]["n_tokens"] == 61 and rows[3]["n_tokens"] == 1


def test_contexts_are_learned_by_their_count_however_large_the_corpus(spark):
    phrase = sentence(900, 20)
    rows = [(k, " ".join([sentence(k % 20)] * 20)) for k in range(400)] + [(1000 + k, phrase) for k in range(9)]
    new = spark.createDataFrame([(1, phrase)], SCHEMA)
    assert suffix_tree.score_texts(new, spark.createDataFrame(rows, SCHEMA)).first()["score"] > -0.5 * len(phrase)


def test_contexts_outside_memory_score_the_same(spark):
    docs = spark.createDataFrame([(k, sentence(k % 9)) for k in range(90)] + [(99, None)], SCHEMA)
    new = spark.createDataFrame([(k, f"{sentence(k)} ÀB9 {sentence(k + 5)}") for k in range(9)] + [(50, "")], SCHEMA)
    held, joined = ({r["doc_id"]: r["score"] for r in suffix_tree.score_texts(new, docs, frequent_contexts=n).collect()}
                    for n in (131072, 40))
    assert len(held) == 10 and joined == pytest.approx(held, rel=1e-5)


def test_bucket_bounds_are_optimal():
    from itertools import combinations
    lengths, counts = np.array([1, 2, 5, 9, 10, 14]), np.array([5, 1, 7, 2, 8, 1])
    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts, strict=True))
    best = min(padded((*some, 14)) for some in combinations(lengths[:-1], 2))
    assert padded(length_buckets.best_bounds(lengths, counts, 3)) == best


def test_packing_keeps_every_token_within_the_budget(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    rows = [(k, sentence(k, k * 7 % 90)) for k in range(60)] + [(70, None), (71, sentence(1, 500)), (72, "無空白" * 200)]
    out = length_buckets.pack_documents(spark.createDataFrame(rows, SCHEMA), context=100, buckets=4, batch_tokens=400).toPandas()
    assert out.groupby("doc_id")["length"].sum().to_dict() == {
        k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in rows}
    assert out["length"].max() <= 100
    batches = out.groupby("batch_id").agg({"bucket_length": ["size", "max"]})["bucket_length"]
    assert ((batches["size"] * batches["max"] <= 400) | (batches["size"] == 1)).all()


def test_languages_without_letters_or_labels(spark):
    import pyarrow as pa
    rows = [("der und nicht über " + sentence(k), "de") for k in range(20)] + [("the with thing of " * 9 + sentence(k), "en") for k in range(20)] \
        + [("où être ça leçon " * 9 + sentence(k), "fr") for k in range(20)] + [(None, "en"), ("x", None)]
    identify = languages.train_identifier(spark.createDataFrame(rows, "text string, lang string"))
    names, scores = identify(pa.array(["der und nicht über " * 5, "the with thing of " * 5, "ÊTRE ÇA LEÇON " * 5, "123 !!", "", None]))
    assert names.tolist() == ["de", "en", "fr", "und", "und", "und"] and ((scores >= 0) & (scores <= 1)).all()
    assert languages.train_identifier(spark.createDataFrame([], "text string, lang string"))(pa.array(["a"]))[0].tolist() == ["und"]


def test_texts_in_no_learned_language_are_dropped(spark):
    # made-up texts: shuffled common words of each language, random letters, and a language without labels
    words = {"en": "the of and that with this which from have were their would there about people through between",
             "de": "der die und nicht über mit sich auch werden einer haben zwischen durch menschen diese wurde noch",
             "fr": "les des une dans pour qui avec être cette sont leurs nous entre vous comme même après toujours"}
    r = random.Random(3)
    rows = [(k, " ".join(r.choices(words[lang].split(), k=80)), lang) for k, lang in enumerate([*words] * 100)]
    noise = [" ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)) for _ in range(10)]
    other = "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki " * 4
    unlabelled = [*noise, other, rows[0][1] + " people"]
    docs = spark.createDataFrame(rows + [(1000 + k, t, None) for k, t in enumerate(unlabelled)], "doc_id bigint, text string, lang string")
    kept = {x["doc_id"]: x["lang"] for x in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert {k: v for k, v in kept.items() if k >= 1000} == {1011: "en"}
    assert sum(k < 1000 for k in kept) >= 0.98 * len(rows)


def test_benchmark_items_are_found_with_replaced_words(spark):
    item = sentence(500, 30)
    changed = item.split()
    changed[4::9] = ["other"] * len(changed[4::9])
    rows = [(1, f"{sentence(1)} {item.upper()} {sentence(2)}"), (2, f"{sentence(3)}\n{' '.join(changed)}"), (3, sentence(4)), (4, None)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "one two")], "item_id bigint, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_overlaps(docs, bench).collect()) == [(1, 7), (2, 7)]
    assert decontaminate.benchmark_overlaps(docs, bench, broadcast_rows=0).count() == 2


def test_leaked_documents_go_row_by_row(spark, tmp_path):
    item = sentence(500, 30)
    spark.createDataFrame([(7, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{sentence(1)} {item}"), (1, f"{item} {sentence(2)}"), (1, sentence(3)), (2, None), (None, sentence(4))]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[2:], key=str)


def test_vector_links_match_brute_force(spark):
    r = np.random.default_rng(0)
    centre = r.normal(size=(6, 12))
    rows = [(k, (centre[k % 6] + r.normal(size=12) * 0.12).tolist(), k % 2) for k in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 12, 0), (203, [float("nan")] * 12, 0), (204, rows[0][1], None)]
    out = {x["vec_id"]: x for x in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    good = [x for x in rows if x[0] <= 200]
    unit = np.array([x[1] for x in good]) / np.linalg.norm([x[1] for x in good], axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array([x[2] for x in good])[:, None] == np.array([x[2] for x in good]))
    assert [out[x[0]]["n_links"] for x in good] == (linked.sum(axis=1) - 1).tolist() and linked.sum() > len(good)
    assert all(out[k]["n_links"] == 0 and out[k]["kept"] for k in (201, 202, 203, 204))


def test_similar_documents_match_brute_force(spark):
    base = [sentence(k, 80).split() for k in range(4)]
    r, rows = random.Random(5), []
    for k in range(80):
        words = list(base[k % 4])
        for _ in range(r.randint(0, 3)):
            words[r.randrange(80)] = f"w{r.randrange(9)}"
        rows.append((k, " ".join(words)))
    rows += [(100, None), (101, ""), (102, "two words"), (103, "Two  WORDS"), (5, rows[5][1])]
    sets = {k: {tuple((t or "").lower().split()[i:i + 5]) for i in range(max(1, len((t or "").split()) - 4)) if t} for k, t in rows}
    name = {k: k for k in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    got = {x["doc_id"]: x["component_id"] for x in shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == name


@pytest.mark.parametrize(("own", "pairs"), [(30, 0), (4, 780)])
def test_only_texts_near_the_threshold_are_paired(spark, own, pairs):
    r = np.random.default_rng(3)
    common = r.integers(0, 2**63, 170, dtype=np.uint64)
    sets = [np.concatenate([common, r.integers(0, 2**63, own, dtype=np.uint64)]) for _ in range(40)]
    rows = [(token, k, len(x), k, shingle_join.parity_sketch(x).tolist()) for k, x in enumerate(sets) for token in range(8)]
    entries = spark.createDataFrame(rows, "token bigint, key bigint, n bigint, group bigint, sketch array<bigint>")
    assert shingle_join._near_pairs(entries, 85).count() == pairs


def test_sketches_never_differ_in_more_bits_than_the_sets_in_shingles():
    r = np.random.default_rng(4)
    for n in (1, 20, 300, 5000):
        a, b = (r.integers(0, 2 * n, n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in range(2))
        a, b = np.unique(a), np.unique(b)
        bits = np.unpackbits((shingle_join.parity_sketch(a) ^ shingle_join.parity_sketch(b)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_texts_with_an_equal_anchor_are_tied_whichever_bits_differ(spark):
    common = list(range(1000, 1100))
    sets = spark.createDataFrame([(1, common), (2, [*common, 7, 56])], "key bigint, tokens array<int>")
    links = shingle_join._anchor_links(sets.selectExpr("key", "array(5L) anchors"), sets, 85).collect()
    assert [sorted(r) for r in links] == [[1, 2]]


@pytest.mark.parametrize("n", [900, 1024, 1100, 2048, 2300, 9000])
def test_similar_sets_have_a_similar_pair_of_pieces(n):
    r = np.random.default_rng(n)
    own = np.unique(r.integers(0, 2**64, n, dtype=np.uint64))
    for other in (own[r.permutation(n)[:-(-n * 85 // 100)]], np.concatenate([own[n // 13:], r.integers(0, 2**64, n // 13, dtype=np.uint64)])):
        cut = [shingle_join.set_pieces(np.unique(x), 85) for x in (own, other)]
        assert all(len(piece) < 1.4 * shingle_join.PIECE for pieces in cut for _, piece in pieces)
        assert any(a == b and 100 * len(np.intersect1d(x, y)) >= 85 * len(np.union1d(x, y)) for a, x in cut[0] for b, y in cut[1])


def test_long_similar_texts_are_grouped(spark):
    long = sentence(1, 2600).split()
    rows = [(1, " ".join(long)), (2, " ".join(long[300:])), (3, " ".join(long[:2000])), (4, " ".join(long[:1950] + sentence(2, 60).split())),
            (5, sentence(3, 1100)), (6, sentence(3, 1000)), (7, sentence(4, 1100))]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA), words=4, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7}
