"""Post changes merged into the posts table as they arrive, late rows included.

Posts are stored in spans of ids. A micro-batch writes new versions of the spans it touches and
leaves all other files alone; spans that no change ever touched stay in the starting table. Valid
creates are kept by month with their number per month. A new post's id follows from the number of creates
before it, so a late create moves the ids after it, and only these spans are written again. Edits and
deletes are kept by the span of the id they name, because they apply to whichever post holds that id
in the end.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions import date_label
from sparkfolio.operators.sequence import dense_ids
from sparkfolio.operators.text import clean_html
from sparkfolio.plans.blog import CONTENT, POST_COLUMNS, change_failures, merge_acts
from sparkfolio.session import checkpoint_root, new_output_dir
from sparkfolio.sources.tables import read_table
from sparkfolio.streaming.common import read_batches, run_to_end, stream_table, write_batch

SPAN_IDS = 4096
_AT = "struct<ts:timestamp_ntz,change_id:bigint>"
_SPAN_SCHEMA = "span bigint, batch_id bigint"


def _span(name: str, size: int) -> Column:
    return F.floor(F.col(name) / size)


def _stored(spark: SparkSession, path: str, up_to: int | None, schema: str) -> DataFrame:
    """Rows of all batches so far, or an empty table of that schema before the first row."""
    found = read_batches(spark, path, up_to)
    return spark.createDataFrame([], schema) if found is None else found


def _first_ids(counts: DataFrame, top: int) -> tuple[list[date], list[int]]:
    """The months with creates, and the first id of each, with the first free id at the end.

    One row per month is read to the driver: the calendar bounds it.
    """
    months = sorted(tuple(r) for r in counts.groupBy("month").agg(F.sum("n")).collect())
    return [d for d, _ in months], list(accumulate((n for _, n in months), initial=top + 1))


def _numbered_creates(creates: DataFrame, months: list[date], first: list[int], wanted: list[date]) -> DataFrame:
    """The creates of the ``wanted`` months with their ids."""
    spark, shifts, before = creates.sparkSession, [], 0
    for month in wanted:
        k = bisect_left(months, month)
        shifts.append((month, first[k] - before))
        before += first[k + 1] - first[k]
    placed = dense_ids(creates.where(F.col("month").isin(wanted)), [F.col("ts"), F.col("change_id")], 0, "place")
    return (placed.join(F.broadcast(spark.createDataFrame(shifts, "month date, shift bigint")), "month")
            .withColumn("id", F.col("place") + F.col("shift")))


def _handle(posts: DataFrame, accounts: DataFrame, output: str, size: int):
    top = posts.agg(F.max("id")).first()[0] or 0
    names = accounts.select("user_id", F.col("username").alias("user_name"))
    kept = ("change_id bigint, ts timestamp_ntz, user_name string, title string, subtitle string, img_url string, "
            "body string, timestamp string, month date, batch_id bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = change_failures(batch, accounts).where("valid").withColumn("body", clean_html("body"))
        write_batch(valid.join(names, "user_id", "left").withColumn("month", F.trunc("ts", "month")), f"{output}/changes", batch_id)
        changes = spark.read.parquet(f"{output}/changes").where(F.col("batch_id") == batch_id).drop("batch_id")
        acts = changes.where("action <> 'create'").select(
            F.col("post_id").alias("id"), "action", F.struct("ts", "change_id").cast(_AT).alias("__at"),
            *[F.col(c).alias(f"__{c}") for c in CONTENT], _span("post_id", size).alias("span"))
        write_batch(acts.repartition("span"), f"{output}/acts", batch_id, ["span"])

        new_months = [r[0] for r in changes.where("action = 'create'").select("month").distinct().collect()]
        earlier = _stored(spark, f"{output}/creates", batch_id - 1, kept).where(F.col("month").isin(new_months))
        creates = (changes.where("action = 'create'").withColumn("timestamp", date_label("ts"))
                   .join(earlier.select("change_id", "month"), ["change_id", "month"], "left_anti")
                   .select("change_id", "ts", "user_name", *CONTENT, "timestamp", "month"))
        write_batch(creates.repartition("month"), f"{output}/creates", batch_id, ["month"])
        every = _stored(spark, f"{output}/creates", batch_id, kept)
        write_batch(every.where(F.col("batch_id") == batch_id).groupBy("month").agg(F.count(F.lit(1)).alias("n")),
                    f"{output}/counts", batch_id)
        counts = _stored(spark, f"{output}/counts", batch_id, "month date, n bigint, batch_id bigint")
        months, first = _first_ids(counts, top)
        earliest = every.where(F.col("batch_id") == batch_id).agg(F.min(F.struct("ts", "change_id", "month"))).first()[0]

        spans = {r[0] for r in acts.select("span").distinct().collect()}
        if earliest is not None:
            before = every.where((F.col("month") == earliest["month"]) & (
                F.struct("ts", "change_id").cast(_AT) < F.struct(F.lit(str(earliest["ts"])), F.lit(earliest["change_id"])).cast(_AT))).count()
            moved = first[bisect_left(months, earliest["month"])] + before
            spans |= set(range(moved // size, (first[-1] - 1) // size + 1))
        if not spans:
            return
        touched = spark.createDataFrame([(s,) for s in sorted(spans)], "span bigint")
        wanted = [d for k, d in enumerate(months)
                  if any(s in spans for s in range(first[k] // size, (first[k + 1] - 1) // size + 1))]
        old = (posts.where(F.col("id").between(min(spans) * size, (max(spans) + 1) * size - 1))
               .select(*POST_COLUMNS, F.lit(None).cast(_AT).alias("__born")))
        if wanted:
            old = old.unionByName(_numbered_creates(every, months, first, wanted).select(
                *POST_COLUMNS, F.struct("ts", "change_id").cast(_AT).alias("__born")))
        named = _stored(spark, f"{output}/acts", batch_id, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in acts.schema))
        old = old.withColumn("span", _span("id", size)).join(F.broadcast(touched), "span", "left_semi").drop("span")
        merged = merge_acts(old, named.join(F.broadcast(touched), "span", "left_semi").drop("span", "batch_id"), F.col("__body"))
        write_batch(merged.withColumn("span", _span("id", size)).repartition("span"), f"{output}/posts", batch_id, ["span"])
        write_batch(touched, f"{output}/spans", batch_id)
    return handle


def start_stream_post_changes(changes: DataFrame, posts: DataFrame, accounts: DataFrame, output: str,
                              checkpoint: str, span_ids: int = SPAN_IDS):
    """Start the query; each table version covers ``span_ids`` ids."""
    checkpoint_root(posts.sparkSession)
    return (changes.writeStream.foreachBatch(_handle(posts, accounts, output, span_ids))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_stream_posts(spark: SparkSession, output: str, posts: DataFrame, span_ids: int = SPAN_IDS) -> DataFrame:
    """The posts as of the last batch: the latest version of every touched span, the rest from ``posts``."""
    latest = _stored(spark, f"{output}/spans", None, _SPAN_SCHEMA).groupBy("span").agg(F.max("batch_id").alias("batch_id"))
    schema = ", ".join(f"{c} {t}" for c, t in posts.select(*POST_COLUMNS).dtypes)
    versions = _stored(spark, f"{output}/posts", None, f"{schema}, {_SPAN_SCHEMA}")
    untouched = posts.select(*POST_COLUMNS, _span("id", span_ids).alias("span")).join(latest, "span", "left_anti")
    return versions.join(latest, ["span", "batch_id"], "left_semi").select(*POST_COLUMNS).unionByName(untouched.select(*POST_COLUMNS))


def stream_post_changes_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or new_output_dir(spark, "stream_posts")
    posts = read_table(spark, folder, "blog_posts")
    query = start_stream_post_changes(stream_table(spark, folder, "post_changes"), posts, read_table(spark, folder, "accounts"),
                                      out, f"{out}/_checkpoint")
    run_to_end(query)
    return read_stream_posts(spark, out, posts)
