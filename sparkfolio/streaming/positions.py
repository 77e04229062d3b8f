"""Net positions kept current as ledger rows arrive.

A streaming aggregation per (user_id, symbol) in update mode: its state holds one running sum per
position, and each micro-batch appends the changed positions to a log; the positions table is
the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions import normalize_symbol
from sparkfolio.session import new_output_dir
from sparkfolio.streaming.common import latest_by_key, read_batches, run_to_end, stream_table, write_batch

KEYS = ["user_id", "symbol"]


def position_updates(trades: DataFrame) -> DataFrame:
    return trades.groupBy("user_id", normalize_symbol("symbol").alias("symbol")).agg(
        F.sum("shares").alias("shares"), F.count(F.lit(1)).alias("trades"))


def start_stream_positions(trades: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    writer = (position_updates(trades).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, f"{output}/log", batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_positions(spark: SparkSession, output: str) -> DataFrame:
    log = read_batches(spark, f"{output}/log")
    if log is None:
        return spark.createDataFrame([], "user_id bigint, symbol string, shares bigint, trades bigint")
    return latest_by_key(log, KEYS).select("user_id", "symbol", "shares", "trades")


def stream_positions_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or new_output_dir(spark, "stream_positions")
    run_to_end(start_stream_positions(stream_table(spark, folder, "trades"), out, f"{out}/_checkpoint"))
    return read_stream_positions(spark, out)
