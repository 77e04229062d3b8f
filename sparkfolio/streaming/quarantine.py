"""Trade-request validation as requests arrive, with invalid ones diverted to quarantine.

Each micro-batch is tagged with the form rules it fails and written once to a table partitioned
by validity and by a range bucket of request_id: ``valid=false`` is the quarantine output and
``valid=true`` the accepted one. Repeated deliveries are dropped within the batch and against
earlier batches; since request ids rise with arrival, only the buckets the batch touches are read
for that check, so the cost follows the batch, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.plans.brokerage import request_failures
from sparkfolio.session import new_output_dir
from sparkfolio.streaming.common import path_exists, run_to_end, stream_table

# Width of one request_id range bucket of the output.
BUCKET_WIDTH = 1_000_000


def _handle(output: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = request_failures(batch).withColumn("bucket", F.floor(F.col("request_id") / BUCKET_WIDTH))
        if path_exists(spark, output):
            seen = (spark.read.schema(tagged.schema).parquet(output)
                    .join(tagged.select("bucket").distinct(), "bucket", "left_semi").select("request_id"))
            tagged = tagged.join(seen, "request_id", "left_anti")
        tagged.write.mode("append").partitionBy("valid", "bucket").parquet(output)
    return handle


def start_stream_request_quarantine(requests: DataFrame, output: str, checkpoint: str):
    return (requests.writeStream.foreachBatch(_handle(f"{output}/checked"))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_request_checks(spark: SparkSession, output: str) -> DataFrame:
    checked = spark.read.parquet(f"{output}/checked")
    return checked.select("request_id", "user_id", "ts", "failures", F.col("valid").cast("boolean").alias("valid"))


def quarantine_path(output: str) -> str:
    return f"{output}/checked/valid=false"


def accepted_path(output: str) -> str:
    return f"{output}/checked/valid=true"


def stream_request_quarantine_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or new_output_dir(spark, "stream_quarantine")
    run_to_end(start_stream_request_quarantine(stream_table(spark, folder, "trade_requests"), out,
                                               f"{out}/_checkpoint"))
    return read_request_checks(spark, out)
