"""Stored tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read every row of a stored table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from literal rows and a DDL schema, such as ``"age string, power bigint"``."""
    return spark.createDataFrame(rows, schema)


def rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """The same rows with the columns renamed by position, as a column list on a named subquery."""
    return df.toDF(*names)
