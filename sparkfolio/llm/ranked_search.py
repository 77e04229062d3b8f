"""Ranked lexical search: the best documents for each item of a query table, exact.

Documents become counts of the terms that the items use, so only these move on. Each task indexes
its documents in shards. Inside a shard every term has a posting list, ordered so that similar
documents are neighbours and cut into blocks. A block stores the largest contribution of every
term among its documents. What these add up to for an item bounds the score of each document
there, and a block is skipped only if that bound stays below the item's worst result so far.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.textbytes import IS_SIGN, text_slices, word_hashes, word_spans
from sparkfolio.session import ship_package, store
from sparkfolio.sources.tables import read_table

BLOCK = 32
ITEMS_PER_ROUND = 512
_SHARD_CELLS = 1 << 22


def term_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The 64-bit hashes of each text's terms: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    found = []
    for first, last, data, starts in text_slices(texts):
        begins, ends, firsts = word_spans(data, starts, IS_SIGN)
        hashes = word_hashes(data, begins, ends, IS_SIGN)
        found += [hashes[firsts[k]:firsts[k + 1]] for k in range(last - first)]
    return found


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``length`` in terms, and ``terms`` of the sorted ``vocabulary`` with their ``counts``."""
    def count(batches):
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for hashes in term_hashes(batch.column(1)):
                place = np.searchsorted(vocabulary, hashes)
                place[place == len(vocabulary)] = 0
                own, n = np.unique(place[vocabulary[place] == hashes], return_counts=True)
                lengths.append(len(hashes))
                sizes.append(len(own))
                terms.append(own)
                counts.append(n)
            if lengths:
                offsets = pa.array(np.cumsum(sizes), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(terms), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts), pa.int64()))],
                    names=["doc_id", "length", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, length bigint, terms array<int>, counts array<bigint>")


class Queries:
    """Items as sets of term numbers, and what a term's blocks need to bound the items that hold it."""

    def __init__(self, items: list[np.ndarray], terms: int):
        self.items = items
        holds = np.zeros((terms, len(items)))
        for k, own in enumerate(items):
            holds[own, k] = 1
        self.items_of = [np.flatnonzero(row) for row in holds]
        self.near = [np.unique(np.concatenate([items[k] for k in own])) if len(own) else own for own in self.items_of]
        self.weights = [holds[np.ix_(near, own)] for near, own in zip(self.near, self.items_of, strict=True)]


def similarity_order(parts: np.ndarray) -> np.ndarray:
    """Order the rows so that those most like the same one of some evenly spread rows are neighbours."""
    unit = parts / np.maximum(np.linalg.norm(parts, axis=1, keepdims=True), 1e-300)
    likeness = unit @ unit[::max(1, int(len(parts) ** 0.5))].T
    return np.lexsort((likeness.max(axis=1), likeness.argmax(axis=1)))


def open_documents(parts: np.ndarray, queries: Queries, least: np.ndarray) -> np.ndarray:
    """Which documents (rows) to score for which items (columns): all that may reach the ``least`` scores.

    ``parts`` has each term's contribution to each document's score, in similarity order.
    """
    opened = np.zeros((len(parts), len(queries.items)), dtype=bool)
    terms, rows = np.nonzero(parts.T)
    for own in np.split(np.arange(len(terms)), np.flatnonzero(np.diff(terms)) + 1) if len(terms) else []:
        term, listed = terms[own[0]], rows[own]
        starts = np.arange(0, len(listed), BLOCK)
        summaries = np.maximum.reduceat(parts[np.ix_(listed, queries.near[term])], starts, axis=0)
        items = queries.items_of[term]
        reach = summaries @ queries.weights[term] >= least[items]
        some = np.flatnonzero(reach.any(axis=0))
        if len(some):
            opened[np.ix_(listed, items[some])] |= np.repeat(reach[:, some], np.diff([*starts, len(listed)]), axis=0)
    return opened


class Best:
    """The ``k`` best documents of each item so far; equal scores by ascending id, a null id last."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items)
        self.scores, self.ids = ([np.zeros(0, dtype=np.int64)] * items for _ in range(2))

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[item]
        scores, ids = np.concatenate([self.scores[item], scores[good].astype(np.int64)]), np.concatenate([self.ids[item], ids[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[item], self.ids[item] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[item] = scores[order[-1]]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text``. A score sums, over the item's different terms, the
    term's rarity times its saturated frequency in the document, damped by the document's length, all in
    whole numbers. Documents without a common term are not listed. A null text has no terms; items that
    repeat an id are one item with the terms of all; rows that repeat a ``doc_id`` are ranked on their own.
    Terms are told apart by 64-bit hashes. Items are answered in rounds of about 512, each of which
    reads all documents.
    """
    ship_package(docs.sparkSession)
    rounds = max(1, -(-items.count() // ITEMS_PER_ROUND))
    turn = F.pmod(F.xxhash64("item_id"), F.lit(rounds))
    return reduce(DataFrame.unionAll, [_answer(docs, items.where(turn == n), k) for n in range(rounds)])


def _answer(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    asked: dict[int | None, np.ndarray] = {}
    rows = items.select("item_id", "text").toArrow()
    for item, hashes in zip(rows["item_id"].to_pylist(), term_hashes(rows["text"]), strict=True):
        asked[item] = np.union1d(asked.get(item, hashes[:0]), hashes)
    names = pa.array(list(asked), pa.int64())
    vocabulary = np.unique(np.concatenate([*asked.values(), np.zeros(1, dtype=np.uint64)]))
    queries = [np.searchsorted(vocabulary, own) for own in asked.values()]
    counted = store(term_counts(docs, vocabulary), "term-counts")
    total = counted.agg(F.count_if(F.col("length") > 0).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    rarity = np.floor(1000 * np.log((2 * total["n"] + 2) / (2 * holders + 1))).astype(np.int64)

    def contributions(batch: pa.RecordBatch) -> np.ndarray:
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        row, term = np.repeat(np.arange(len(sizes)), sizes), batch.column("terms").flatten().to_numpy()
        n, length = batch.column("counts").flatten().to_numpy(), batch.column("length").to_numpy()
        damping = 50 + 50 * length * total["n"] // max(total["length"], 1)
        parts = np.zeros((len(sizes), len(vocabulary)))
        parts[row, term] = rarity[term] * (1_000_000_000 * n // (1000 * n + 20 * damping[row]))
        return parts

    def search(batches):
        asked_for, best = Queries(queries, len(vocabulary)), Best(len(queries), k)
        step = max(1, _SHARD_CELLS // len(vocabulary))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                shard = batch.slice(at, step)
                parts = contributions(shard)
                order = similarity_order(parts)
                parts = parts[order]
                ids = shard.column("doc_id").fill_null(2**63 - 1).to_numpy()[order]
                opened = open_documents(parts, asked_for, best.least)
                for item in np.flatnonzero(opened.any(axis=0)):
                    rows = np.flatnonzero(opened[:, item])
                    best.add(item, parts[np.ix_(rows, queries[item])].sum(axis=1), ids[rows])
        sizes = [len(s) for s in best.scores]
        if sum(sizes):
            ids = np.concatenate(best.ids)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                                              pa.array(ids, mask=ids == 2**63 - 1), pa.array(np.concatenate(best.scores))],
                                             names=["item_id", "doc_id", "score"])

    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (counted.where("size(terms) > 0").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")
            .withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def ranked_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each ``benchmark`` item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
