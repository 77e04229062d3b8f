"""Packing of documents into batches of equal padded length, with optimal length buckets.

Lengths are numbers of token ids. Documents longer than the model's context are cut into pieces, so
the histogram of lengths has at most ``context`` entries. Dynamic programming over it finds the
bucket bounds with the least padding in total. Inside each bucket, pieces form batches of a fixed
number of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.token_files import default_tokenizer, encode_texts
from sparkfolio.session import store
from sparkfolio.sources.tables import read_table


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise the total padding.

    ``lengths`` ascend; a piece is padded to the bound of the first bucket that holds it. The last
    bound is the greatest length. Ties go to the partition with the smaller earlier bounds.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    cost = np.full(n + 1, np.iinfo(np.int64).max // 4)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        # padded size of pieces i..j-1 in one bucket: their number times the longest length
        total = cost[:n, None] + (rows[None, 1:] - rows[:n, None]) * lengths[None, :]
        total[np.arange(n)[:, None] > np.arange(n)[None, :]] = np.iinfo(np.int64).max // 4
        choices.append(np.concatenate([[0], total.argmin(axis=0)]))
        cost = np.concatenate([[np.iinfo(np.int64).max // 4], total.min(axis=0)])
    bounds, j = [], n
    for choice in reversed(choices):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(choice[j])
    return bounds[::-1]


def pack_documents(docs: DataFrame, context: int = 2048, buckets: int = 16, batch_tokens: int = 65536,
                   batches_per_group: int = 16, tokenizer_file: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``first_token``, ``length``, ``bucket_length`` and ``batch_id``.

    A document's length is its number of token ids and an end id (so null and empty texts have 1);
    a longer one than ``context`` is cut into pieces. A batch holds up to ``batch_tokens //
    bucket_length`` pieces (at least one) of one bucket, never more. Busy buckets are dealt by id
    into groups of about ``batches_per_group`` batches that fill up by themselves, so only the
    last batch of a group may be short. Rows with equal ids are packed one by one.
    """
    encoded = encode_texts(docs, tokenizer_file or default_tokenizer())
    whole = store(encoded.select("doc_id", F.expr("cast(length(ids) div 4 as int)").alias("tokens")), "token-counts")
    piece = F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(context)))
    pieces = whole.select("doc_id", "tokens", piece.alias("first_token")).select(
        "doc_id", "first_token", F.least(F.lit(context), F.col("tokens") - F.col("first_token")).alias("length"))
    histogram = pieces.groupBy("length").count().toPandas().sort_values("length")
    if histogram.empty:
        return pieces.selectExpr("*", "length as bucket_length", "cast(null as string) as batch_id")
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    bounds = best_bounds(lengths, counts, buckets)
    held = np.bincount(np.searchsorted(bounds, lengths), weights=counts, minlength=len(bounds)).astype(int)
    plan = [(bound, max(1, batch_tokens // bound)) for bound in bounds]
    groups = [-(-int(n) // (size * batches_per_group)) for n, (_, size) in zip(held, plan, strict=True)]
    number = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("length")))

    def of_bucket(values):
        return F.element_at(F.array(*map(F.lit, values)), F.col("bucket") + 1)

    dealt = (pieces.withColumn("bucket", number)
             .withColumn("group", F.pmod(F.xxhash64("doc_id", "first_token"), of_bucket(groups)).cast("int")))
    turn = F.row_number().over(Window.partitionBy("bucket", "group").orderBy("length", "doc_id", "first_token")) - 1
    batch = F.floor(turn / of_bucket([size for _, size in plan]))
    return dealt.select("doc_id", "first_token", "length", of_bucket(bounds).alias("bucket_length"),
                        F.concat_ws("-", of_bucket(bounds), "group", batch).alias("batch_id"))


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches over every document: a row per piece with its bucket and batch."""
    return pack_documents(read_table(spark, folder, "documents"))
