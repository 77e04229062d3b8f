"""Shared pieces of the streaming jobs: stream sources over table folders and idempotent
per-batch sinks.

Every sink writes a micro-batch into a partition named by its batch id with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output instead of adding to it.
Current tables are read back as the latest row per key across batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.operators.relational import first_per_key
from sparkfolio.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` as a file stream (new files are picked up as they land).

    The table may be one file or, as Spark writes it, a folder of part files.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    if is_folder(spark, table_path(folder, name)):
        return stream_files(spark, table_path(folder, name), schema, max_files_per_trigger=max_files_per_trigger)
    return stream_files(spark, folder, schema, f"{name}.parquet", max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a folder matching ``glob`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``batch_id=<id>``; a replay of the batch replaces it."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), "batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame | None:
    """All batches written to ``path`` (up to ``up_to`` inclusive), or None before the first."""
    if not path_exists(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df if up_to is None else df.where(F.col("batch_id") <= up_to)


def latest_by_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key, without the batch id."""
    return first_per_key(log, keys, [F.col("batch_id").desc()]).drop("batch_id")


def start_with(spark: SparkSession, writer, key: str, value: str):
    """Start a query under a session setting that it keeps, and give the session its old value back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to process everything present and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
