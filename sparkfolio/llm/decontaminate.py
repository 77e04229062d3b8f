"""Benchmark passages in training text, found by spaced seeds and verified word by word.

A seed is a window of words of which a fixed mask reads only some. Equal hashes of the read words
at the same mask are a hit even if an ignored word was replaced. Every hit gives an alignment of a
document with a benchmark item; the words around it are then compared place by place.
Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.textbytes import WORD
from sparkfolio.sources.tables import read_table

#: Offsets of the words that each mask reads, five each within eight places.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 7))


def words_of(text: Column) -> Column:
    """Words of the whole text with A-Z lower-cased; none for a null text."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(f"({WORD})"), F.lit(1)), F.array().cast("array<string>"))


def seeds(words: Column, number: int) -> Column:
    """``place`` and ``seed`` (a hash) wherever the mask of that number fits into the words, in order."""
    mask = MASKS[number]
    places = F.sequence(F.lit(0), F.size(words) - mask[-1] - 1)
    found = F.transform(places, lambda i: F.struct(
        i.alias("place"), F.xxhash64(F.lit(number), *(F.get(words, i + k) for k in mask)).alias("seed")))
    return F.when(F.size(words) > mask[-1], found).otherwise(F.array().cast("array<struct<place:int,seed:bigint>>"))


def _seed_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """A row per mask and place from one pass over ``hashes``: the kept columns, ``place`` and ``seed``."""
    return rows.select(*keep, F.inline(F.concat(*(seeds(F.col("hashes"), k) for k in range(len(MASKS))))))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, passage: int = 13,
                       broadcast_rows: int = 1_000_000) -> DataFrame:
    """Documents that hold benchmark items: ``row_key``, ``doc_id``, ``item_id``, ``same_words``, ``item_words``.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. An item is
    held if, laid along the document at a hit, at least ``similarity`` of its words agree, or a
    stretch of it scores ``passage`` with one point for an agreeing word and minus four for
    another. One row per document row and item, with the best alignment; ``row_key`` is a hash of
    the document's id and text. Null texts and items of under five words have no seeds and give
    no rows. Up to ``broadcast_rows`` benchmark seeds are sent to every task; more are joined by a
    shuffle.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item")).distinct()
    targets = _seed_rows(items.withColumn("hashes", F.transform("item", lambda w: F.xxhash64(w))), ["item_id", "item"]) \
        .select("seed", "item_id", F.col("place").alias("item_place"), F.xxhash64("item").alias("item_key"))
    if targets.count() <= broadcast_rows:
        targets = F.broadcast(targets)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    hashed = keyed.select("row_key", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    hits = (_seed_rows(hashed, ["row_key"]).join(targets, "seed")
            .select("row_key", "item_id", "item_key", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    pairs = (keyed.join(hits, "row_key").withColumn("words", words_of(F.col("text")))
             .join(items.withColumn("item_key", F.xxhash64("item")).withColumnRenamed("item_id", "own_id"),
                   ["item_key"]).where(F.col("item_id").eqNullSafe(F.col("own_id"))))
    agree = F.transform("item", lambda w, i: F.coalesce(
        F.when(i + F.col("shift") >= 0, F.get("words", i + F.col("shift"))) == w, F.lit(False)))
    run = F.aggregate("agree", F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), lambda at, same: F.struct(
        F.greatest(F.lit(0), at["now"] + F.when(same, 1).otherwise(-4)).alias("now"),
        F.greatest(at["best"], at["now"] + F.when(same, 1).otherwise(-4)).alias("best")))["best"]
    compared = (pairs.select("row_key", "doc_id", "item_id", F.size("item").alias("item_words"), agree.alias("agree"))
                .withColumn("same_words", F.size(F.filter("agree", lambda same: same))).withColumn("run", run))
    return (compared.where((F.col("same_words") >= similarity * F.col("item_words")) | (F.col("run") >= passage))
            .groupBy("row_key", "doc_id", "item_id", "item_words").agg(F.max("same_words").alias("same_words"))
            .select("row_key", "doc_id", "item_id", "same_words", "item_words"))


def benchmark_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it holds, with the number of agreeing words."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("row_key")
