"""Price-move alerts as new daily closes arrive, with the news as it stood then.

Responses are read as a stream. Close entries and news responses meet in a per-symbol state
(``applyInPandasWithState``), which keeps the latest close of each day, when that day was first
fetched, and when each news response was fetched; so it grows with the calendar and the number of
responses, not with their texts. Every move that passes the threshold gets up to three articles of the
latest news response fetched by the time its close was first fetched. New, late or restated closes
and late news give a move again, which replaces the earlier one, so alerts do not depend on how the
responses fall into batches. Messages go to an outbox with one folder per micro-batch; a replayed
batch replaces its own folder.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from datetime import date
from itertools import pairwise
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from sparkfolio.functions import alert_message, move_arrow
from sparkfolio.operators.text import unescape_html
from sparkfolio.plans.market import ALERT_THRESHOLD, ARTICLES_PER_ALERT
from sparkfolio.session import new_output_dir, ship_package
from sparkfolio.sources.payloads import daily_close_entries, news_responses
from sparkfolio.streaming.common import read_batches, run_to_end, stream_table, write_batch

ROW_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("rounded_pct", T.LongType()),
    T.StructField("news_id", T.LongType()),
    T.StructField("articles", T.StringType()),
])
# As JSON: closes of each day as [fetched_at, fetch_id, close, first fetched_at], and [fetched_at, fetch_id] of all news.
STATE_SCHEMA = T.StructType([T.StructField("known", T.StringType())])
_ARTICLES = "array<struct<title:string,description:string>>"


def price_and_news_events(payloads: DataFrame) -> DataFrame:
    """Close entries (``day`` and ``close``) and news responses (``articles`` as JSON, three at most) in one table."""
    closes = daily_close_entries(payloads).select("symbol", "fetched_at", "fetch_id", "day", "close", F.lit(None).cast("string").alias("articles"))
    first = F.transform(F.slice("articles", 1, ARTICLES_PER_ALERT), lambda a: F.struct(a["title"].alias("title"), a["description"].alias("description")))
    news = news_responses(payloads).select("symbol", "fetched_at", "fetch_id", F.lit(None).cast("date").alias("day"),
                                           F.lit(None).cast("double").alias("close"), F.to_json(first).alias("articles"))
    return closes.unionByName(news)


def moves(closes: dict[str, list], news: list[list]) -> dict[str, tuple]:
    """For each day but the first: close, previous close, rounded percent change, and the latest news by then."""
    out = {}
    for prev, day in pairwise(sorted(closes)):
        before, close = closes[prev][2], closes[day][2]
        at = bisect_right(news, [closes[day][3], float("inf")])
        out[day] = (close, before, None if before == 0 else round((close - before) / before * 100), news[at - 1][1] if at else None)
    return out


def track_symbol(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Pass news on, and give the moves that new, late or restated closes or late news change."""
    closes, news = json.loads(state.get[0]) if state.exists else ({}, [])
    before = moves(closes, news)
    out = []
    for rows in pdfs:
        for r in rows.itertuples(index=False):
            at = r.fetched_at.isoformat(timespec="microseconds")
            if isinstance(r.articles, str):
                news.append([at, int(r.fetch_id)])
                out.append(("news", key[0], None, None, None, None, int(r.fetch_id), r.articles))
                continue
            day, entry = r.day.isoformat(), [at, int(r.fetch_id), float(r.close)]
            known = closes.get(day, [*entry, at])
            closes[day] = [*max(known[:3], entry, key=itemgetter(0, 1)), min(known[3], at)]
    news = sorted(map(list, {tuple(x) for x in news}))
    state.update((json.dumps([closes, news]),))
    out += [("move", key[0], date.fromisoformat(day), *move, None) for day, move in moves(closes, news).items() if before.get(day) != move]
    if out:
        yield pd.DataFrame(out, columns=ROW_SCHEMA.names).astype({"rounded_pct": "Int64", "news_id": "Int64"})


def _handle(output: str):
    def handle(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        write_batch(rows, f"{output}/events", batch_id, ["kind"])
        log = read_batches(spark, f"{output}/events", batch_id)
        if log is None:
            return
        # A move that does not fire gives a row without a message, which takes back an earlier alert.
        changed = log.where((F.col("kind") == "move") & (F.col("batch_id") == batch_id)).drop("articles")
        news = log.where(F.col("kind") == "news").select(F.col("symbol").alias("about"), F.col("news_id").alias("id"), "articles").distinct()
        fires = F.abs("rounded_pct") > ALERT_THRESHOLD
        told = changed.join(news, (F.col("symbol") == F.col("about")) & (F.col("news_id") == F.col("id")) & fires, "left").select(
            "symbol", "day", "close", "prev_close", "rounded_pct", F.posexplode_outer(F.from_json("articles", _ARTICLES)).alias("pos", "article"))
        messages = told.select("symbol", "day", "pos", F.when(F.col("pos").isNotNull(), alert_message(
            "symbol", move_arrow(F.col("close") - F.col("prev_close")), F.abs("rounded_pct"),
            unescape_html("article.title"), unescape_html("article.description"))).alias("message"))
        write_batch(messages, f"{output}/outbox", batch_id)
    return handle


def start_stream_price_alerts(payloads: DataFrame, output: str, checkpoint: str):
    """Start the query on a stream of saved responses."""
    ship_package(payloads.sparkSession)
    changes = price_and_news_events(payloads).groupBy("symbol").applyInPandasWithState(
        track_symbol, ROW_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (changes.writeStream.outputMode("append").foreachBatch(_handle(output))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alert_outbox(spark: SparkSession, output: str) -> DataFrame:
    log = read_batches(spark, f"{output}/outbox")
    if log is None:
        return spark.createDataFrame([], "symbol string, day date, pos int, message string")
    latest = F.rank().over(Window.partitionBy("symbol", "day").orderBy(F.col("batch_id").desc()))
    return log.withColumn("age", latest).where("age = 1 and message is not null").select("symbol", "day", "pos", "message")


def stream_price_alerts_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or new_output_dir(spark, "stream_alerts")
    query = start_stream_price_alerts(stream_table(spark, folder, "api_payloads"), out, f"{out}/_checkpoint")
    run_to_end(query)
    return read_alert_outbox(spark, out)
