"""From raw documents to training batches, in five stages over whole tables.

Each stage takes the documents that the previous one kept. ``run`` stores every stage's result in
the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.decontaminate import benchmark_overlaps
from sparkfolio.llm.languages import UNDETERMINED, train_identifier, with_language
from sparkfolio.llm.length_buckets import pack_documents
from sparkfolio.llm.line_templates import drop_recurring_lines
from sparkfolio.llm.shingle_join import similar_documents
from sparkfolio.session import store
from sparkfolio.sources.tables import read_table


#: Texts of fewer characters score lower, so they have a least score of their own.
SHORT_TEXT = 200


def least_scores(found: DataFrame, lost: float = 0.002) -> dict[bool, float]:
    """The score that all but a share ``lost`` of the rightly named documents reach, for short texts and others.

    Needs ``text``, ``lang`` and ``__found``.
    """
    right = found.where(F.col("__found.lang") == F.col("lang")).groupBy((F.length("text") < SHORT_TEXT).alias("short"))
    return {r["short"]: r["least"] for r in right.agg(F.percentile_approx("__found.score", lost, 10000).alias("least")).collect()}


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach; fill a missing ``lang`` with the prediction.

    A fifth of the texts teaches nothing and sets the score that a document must reach.
    """
    held_out = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(5)) == 0, F.lit(False))
    identify = train_identifier(docs.where(~held_out))
    least = least_scores(with_language(docs.where(held_out & F.col("lang").isNotNull()), identify, "__found"))
    needed = F.when(F.length("text") < SHORT_TEXT, least.get(True, 0.0)).otherwise(least.get(False, 0.0))
    named = with_language(docs, identify, "__found").where((F.col("__found.lang") != UNDETERMINED) & (F.col("__found.score") >= needed))
    return named.withColumn("lang", F.coalesce("lang", "__found.lang")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines of recurring templates, and documents of which nothing else is left."""
    left = drop_recurring_lines(docs).where("dropped_lines = 0 or text rlike '\\\\S'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, also those without an id."""
    leaks = benchmark_overlaps(docs, read_table(spark, folder, "benchmark")).select("row_key").distinct()
    return docs.join(leaks, F.xxhash64("doc_id", "text") == F.col("row_key"), "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the remaining documents into pieces and pack these into batches."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name}")
    return docs
