"""Vaccination coverage kept current as vaccination rows load, restatements included.

A restated row changes the running totals of later days, so each micro-batch recomputes the
coverage of only the locations it touches, from every load of those locations so far, and
upserts those rows (latest batch wins per location and date). Loads are logged by a hash bucket
of the location, so the recomputation reads only the touched buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.plans.covid import vaccination_coverage
from sparkfolio.session import new_output_dir
from sparkfolio.sources.tables import read_table
from sparkfolio.streaming.common import latest_by_key, read_batches, run_to_end, stream_table, write_batch

BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("location"), F.lit(BUCKETS))


def _handle(cases: DataFrame, output: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.withColumn("bucket", _bucket()), f"{output}/loads", batch_id, ["bucket"])
        touched = batch.select("location").distinct()
        buckets = [r.b for r in touched.select(_bucket().alias("b")).distinct().collect()]
        loads = (read_batches(spark, f"{output}/loads", batch_id).where(F.col("bucket").isin(buckets))
                 .join(touched, "location", "left_semi").drop("bucket", "batch_id"))
        coverage = vaccination_coverage(cases.join(touched, "location", "left_semi"), loads)
        write_batch(coverage, f"{output}/coverage", batch_id)
    return handle


def start_stream_vaccination_coverage(vaccinations: DataFrame, cases: DataFrame, output: str, checkpoint: str):
    return (vaccinations.writeStream.foreachBatch(_handle(cases, output))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_stream_coverage(spark: SparkSession, output: str) -> DataFrame:
    log = read_batches(spark, f"{output}/coverage")
    cols = ["continent", "location", "date", "population", "new_vaccinations", "rolling_num_vac", "vac_rate"]
    return latest_by_key(log, ["location", "date"]).select(*cols)


def stream_vaccination_coverage_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or new_output_dir(spark, "stream_coverage")
    query = start_stream_vaccination_coverage(stream_table(spark, folder, "covid_vaccinations"),
                                              read_table(spark, folder, "covid_cases"), out, f"{out}/_checkpoint")
    run_to_end(query)
    return read_stream_coverage(spark, out)
