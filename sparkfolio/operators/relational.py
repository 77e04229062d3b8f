"""Selections, joins and ordered picks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other; the key columns appear once, from the left."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def filter_like(df: DataFrame, column: str, pattern: str, case_sensitive: bool = False) -> DataFrame:
    """SQL ``LIKE`` that ignores trailing spaces and, unless asked, case."""
    subject = F.rtrim(F.col(column))
    if case_sensitive:
        return df.where(subject.like(pattern))
    return df.where(F.lower(subject).like(pattern.lower()))


def insert_column(df: DataFrame, position: int, name: str, expr: Column) -> DataFrame:
    """Add a derived column at a 0-based position."""
    cols = [c for c in df.columns if c != name]
    return df.select(*cols[:position], expr.alias(name), *cols[position:])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns, failing on a name the table does not have."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*names)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key in ``order``.

    Planned as a partial window group limit below the shuffle, so a hot key is cut to one row
    per input partition before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in ``order`` with their 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table in ``order`` (a take-ordered, no full sort)."""
    ranked = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return ranked.withColumn(rank_col, F.row_number().over(w))


def project(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Select and rename: ``{output name: column or expression}``."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def filter_null(df: DataFrame, column: str, is_null: bool = True) -> DataFrame:
    """Rows where ``column`` is (or is not) NULL."""
    return df.where(F.col(column).isNull() if is_null else F.col(column).isNotNull())


def filter_keys(df: DataFrame, **values) -> DataFrame:
    """Rows equal to bound values, such as ``filter_keys(trades, user_id=1)``."""
    cond = F.lit(True)
    for name, v in values.items():
        cond = cond & (F.col(name) == F.lit(v))
    return df.where(cond)


def row_at(df: DataFrame, id_col: str, label, columns: list[str] | None = None) -> DataFrame:
    """The row (or chosen cells) whose explicit row id equals ``label``."""
    rows = df.where(F.col(id_col) == F.lit(label))
    return rows.select(*columns) if columns else rows


def sort_rows(df: DataFrame, keys: list, ascending: bool | list[bool] = True) -> DataFrame:
    """Sort by names or by 1-based column positions; NULLs sort lowest, as in SQL."""
    names = [df.columns[k - 1] if isinstance(k, int) else k for k in keys]
    flags = ascending if isinstance(ascending, list) else [ascending] * len(names)
    return df.orderBy(*[F.col(n).asc_nulls_first() if a else F.col(n).desc_nulls_last()
                        for n, a in zip(names, flags)])


def head_rows(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ``order``, returned in that same ascending order."""
    last = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return last.orderBy(*order)


def equi_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys; NULL keys never match (use :func:`null_safe_join` when they should)."""
    return left.join(right, keys, how)


def lookup_join(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Attach the columns of a one-row-per-key table; rows without a match keep NULLs. Adaptive
    execution broadcasts ``dim`` when its measured size is small and shuffles it otherwise."""
    return df.join(dim, key, "left")


def split_by_existence(df: DataFrame, dim: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` exists in ``dim`` and rows whose key does not (semi and anti join)."""
    keys = dim.select(key).distinct()
    return df.join(keys, key, "left_semi"), df.join(keys, key, "left_anti")
