"""Cleaning operators: filling from sibling rows and finding repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.operators.relational import null_safe_join


def sibling_donors(df: DataFrame, key: str, id_col: str, value: str) -> DataFrame:
    """Per ``key``, the non-NULL ``value`` of the row with the lowest ``id_col`` (one row per key).

    A partial aggregation: each input partition sends at most one row per key to the shuffle.
    """
    return (df.where(F.col(value).isNotNull() & F.col(key).isNotNull())
            .groupBy(key).agg(F.min_by(value, id_col).alias("__donor")))


def fill_from_siblings(df: DataFrame, key: str, id_col: str, value: str) -> DataFrame:
    """Fill a NULL ``value`` from the lowest-id row of the same ``key`` that has one.

    Rows that already have a value pass straight through; only the rows to fill meet the donor
    table in a join, so the join moves a small fraction of the table. The row count never
    changes and a second run changes nothing.
    """
    donors = sibling_donors(df, key, id_col, value)
    present = df.where(F.col(value).isNotNull())
    missing = (df.where(F.col(value).isNull()).join(donors, key, "left")
               .withColumn(value, F.col("__donor")).drop("__donor"))
    return present.unionByName(missing.select(*df.columns))


def sibling_pairs(df: DataFrame, key: str, id_col: str, value: str) -> DataFrame:
    """Every row lacking ``value`` paired with each other row of its ``key``."""
    a = df.where(F.col(value).isNull()).select(F.col(id_col).alias("a_id"), key)
    b = df.select(F.col(id_col).alias("b_id"), key, F.col(value).alias("b_value"))
    return a.join(b, key, "inner").where(F.col("a_id") != F.col("b_id"))


def duplicate_groups(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Per group of rows equal in ``keys`` (NULL equal to NULL): the lowest id and the group size."""
    return df.groupBy(*keys).agg(F.min(id_col).alias("kept_" + id_col),
                                 F.count(F.lit(1)).alias("group_size"))


def keep_first_of_duplicates(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Keep only the lowest-id row of each group of rows equal in ``keys`` (NULL equal to NULL).

    The group minimum comes from a partial aggregation and the rows are kept with a semi-join on
    the unique id, which spreads evenly even when one group is very large.
    """
    kept = duplicate_groups(df, keys, id_col).select(F.col("kept_" + id_col).alias(id_col))
    return df.join(kept, id_col, "left_semi")


def duplicates_with_kept(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Rows that repeat an earlier row in ``keys``, with the id kept and the group size."""
    groups = duplicate_groups(df, keys, id_col).where(F.col("group_size") > 1)
    return (null_safe_join(df.select(id_col, *keys), groups, keys, "inner")
            .where(F.col(id_col) != F.col("kept_" + id_col)))
