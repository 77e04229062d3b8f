"""Writers: immutable snapshots, replaced staging tables and day-partitioned outboxes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` (which must not exist) and read it back.

    Reading back cuts the lineage, so later steps and retries start from stored files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic overwrite), keeping the rest.

    A rerun for the same partition values replaces their rows, so reruns never duplicate.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, name: str, columns_ddl: str, path: str) -> DataFrame:
    """Drop the catalog table ``name``, recreate it with the declared columns at ``path`` and fill
    it from ``df`` by position. Returns the stored table. Every run fills a new folder below ``path``,
    so a rerun replaces the table's rows; older folders stay as they are."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION '{path}/run-{uuid.uuid4().hex[:12]}'")
    target = spark.table(name).schema
    df.select(*[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]) \
        .write.insertInto(name)
    return spark.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL in this session and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
