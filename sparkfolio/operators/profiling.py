"""Profiling operators: shape, missing values, extremes and value counts of a table.

Every profile is one aggregation pass over the table; per-column results are turned into rows
with ``explode`` inside Spark, so nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.DoubleType, T.FloatType)


def present(field: T.StructField) -> Column:
    """True where the column holds a value: not NULL and, for floating point, not NaN."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _FLOATS):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def null_mask(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A boolean per cell: True where the value is missing (NULL or NaN). Columns in ``keep`` stay as they are."""
    return df.select(*[F.col(f"`{f.name}`") if f.name in keep else (~present(f)).alias(f.name) for f in df.schema.fields])


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows with no missing value in any column."""
    if not df.schema.fields:
        return df
    return df.where(reduce(lambda a, b: a & b, [present(f) for f in df.schema.fields]))


def fill_missing(df: DataFrame, value, columns: list[str] | None = None) -> DataFrame:
    """Replace missing values (NULL and NaN) of numeric columns with ``value``."""
    return df.na.fill(value, subset=columns)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, name, type, the table's row count, the column's present
    count, and whether any cell of the table is missing."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.when(present(f), 1)).alias(f"__n{i}") for i, f in enumerate(fields)])
    per_column = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"__n{i}").alias("non_null_count"))
        for i, f in enumerate(fields)])
    any_missing = reduce(lambda a, b: a | b, [F.col(f"__n{i}") < F.col("__rows") for i in range(len(fields))],
                         F.lit(False))
    return counts.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"),
                         any_missing.alias("any_missing"), F.explode(per_column).alias("c")).select(
        "table_name", F.col("c.position").cast("int").alias("position"), "c.column_name", "c.data_type",
        "row_count", F.col("c.non_null_count").cast("bigint").alias("non_null_count"), "any_missing")


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count as one row."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def non_null_counts(df: DataFrame) -> DataFrame:
    """Present values per column, as one row."""
    return df.agg(*[F.count(F.when(present(f), 1)).alias(f.name) for f in df.schema.fields])


def any_missing(df: DataFrame) -> DataFrame:
    """One row telling whether any cell is missing; false for an empty table."""
    checks = [F.bool_or(~present(f)) for f in df.schema.fields]
    combined = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in checks], F.lit(False))
    return df.agg(combined.alias("any_missing"))


def column_extremes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Smallest and largest value of each column, as one row."""
    return df.agg(*[agg(c).alias(f"{name}_{c}") for c in columns
                    for name, agg in (("min", F.min), ("max", F.max))])


def arg_extreme(df: DataFrame, column: str, id_col: str, largest: bool = True) -> DataFrame:
    """The row holding the largest (or smallest) non-NULL value of ``column``; the lowest id wins
    ties. One row, or none when the column has no value."""
    rows = df.where(F.col(column).isNotNull())
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    if largest:
        pick = F.max_by(whole, F.struct(F.col(column), -F.col(id_col)))
    else:
        pick = F.min_by(whole, F.struct(F.col(column), F.col(id_col)))
    return rows.agg(pick.alias("__r")).where(F.col("__r").isNotNull()).select("__r.*")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value, compared exactly; NULL is a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
