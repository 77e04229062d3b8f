"""Long-to-wide and wide-to-long reshaping. Computation stays in long form; the wide form is an
output only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wide(df: DataFrame, index: str, column: str, value: str, values: list | None = None) -> DataFrame:
    """One row per ``index`` and one column per ``column`` value (sorted), without aggregating:
    a repeated (index, column) pair fails the job. Passing ``values`` saves the scan that finds
    them."""
    cells = df.groupBy(index, column).agg(F.count(F.lit(1)).alias("__n"), F.first(value).alias("__v"))
    checked = cells.select(index, column, F.when(F.col("__n") > 1, F.raise_error(F.concat(
        F.lit("repeated pair: "), F.col(index).cast("string"), F.lit(" / "), F.col(column).cast("string"))))
        .cast(df.schema[value].dataType).alias("__err"), "__v")
    if values is None:
        values = sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
    return (checked.select(index, column, F.coalesce("__err", "__v").alias(value))
            .groupBy(index).pivot(column, sorted(values)).agg(F.first(value)))


def series_long(wide: DataFrame, index: str, columns: list[str], name: str = "series",
                value: str = "value") -> DataFrame:
    """The chosen columns of a wide table as (index, series, value) rows, NULL cells kept."""
    return wide.unpivot([F.col(f"`{index}`")], [F.col(f"`{c}`") for c in columns], name, value)
