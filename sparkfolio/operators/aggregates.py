"""Grouped aggregates: sums, counts, means, peaks and rates per group.

All are single ``groupBy().agg`` calls, so Spark combines partial results map-side before the
shuffle; a group with a large share of the rows is pre-reduced in every input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.functions import percent, whole_number

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def group_sum(df: DataFrame, keys: list[str], cols: list[str] | None = None) -> DataFrame:
    """Sum of numeric columns per group (text columns are not aggregated)."""
    cols = cols or numeric_columns(df, keys)
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def group_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Present values of every other column per group."""
    return df.groupBy(*keys).agg(*[F.count(c).alias(c) for c in df.columns if c not in keys])


def group_mean(df: DataFrame, keys: list[str], cols: list[str] | None = None) -> DataFrame:
    """Mean of numeric columns per group, skipping NULLs."""
    cols = cols or numeric_columns(df, keys)
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols])


def group_peak(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Largest value of a counter stored as text, compared as a number."""
    return df.groupBy(*keys).agg(F.max(whole_number(col)).alias(out))


def peak_rate(df: DataFrame, keys: list[str], num: str, den: str) -> DataFrame:
    """Largest ``num`` and largest ``num / den * 100`` per group."""
    return df.groupBy(*keys).agg(F.max(num).alias(f"max_{num}"), F.max(percent(num, den)).alias("max_rate"))


def ratio_of_sums(df: DataFrame, keys: list[str], num, den) -> DataFrame:
    """Two sums per group and their percentage; each sum skips its own NULLs."""
    n, d = F.sum(num), F.sum(den)
    return df.groupBy(*keys).agg(d.alias("den_total"), n.alias("num_total"), percent(n, d).alias("rate"))


def global_ratio(df: DataFrame, num, den) -> DataFrame:
    """Two sums and their percentage over the whole table: always exactly one row."""
    n, d = F.sum(num), F.sum(den)
    return df.agg(d.alias("den_total"), n.alias("num_total"), percent(n, d).alias("rate"))
