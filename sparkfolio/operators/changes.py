"""Table changes as new snapshots: derived columns, conditional rewrites, and keyed inserts,
updates and deletes. Inputs are never modified; each operator returns the next table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.operators.relational import first_per_key


def add_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add (or replace) several derived columns in one projection."""
    return df.withColumns(exprs)


def update_where(df: DataFrame, assignments: dict[str, Column], cond: Column) -> DataFrame:
    """Rewrite columns on the rows where ``cond`` holds, keeping each column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({name: F.when(cond, expr).otherwise(F.col(name)).cast(types[name])
                           for name, expr in assignments.items()})


def append_rows(df: DataFrame, new: DataFrame, id_col: str, order: list[Column],
                defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append ``new`` rows with fresh ids after the table's largest, numbered densely in
    ``order``; columns the new rows lack take ``defaults`` (else NULL)."""
    from sparkfolio.operators.sequence import dense_ids
    start = df.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).first()[0]
    numbered = dense_ids(new, order, start, id_col)
    filled = numbered.withColumns(defaults or {})
    shaped = filled.select(*[(F.col(c) if c in filled.columns else F.lit(None)).cast(t).alias(c)
                             for c, t in ((f.name, f.dataType) for f in df.schema.fields)])
    return df.unionByName(shaped)


def insert_unique(df: DataFrame, new: DataFrame, key: str, order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """Insert rows whose ``key`` is not yet present; within ``new`` the first in ``order`` wins.

    Returns (table after the insert, rejected rows): rows whose key exists already, or that lost
    to an earlier row of the same key in the batch.
    """
    ranked = new.withColumn("__rn", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    existing = df.select(key).distinct().withColumn("__exists", F.lit(True))
    tagged = ranked.join(existing, key, "left")
    accepted = tagged.where((F.col("__rn") == 1) & F.col("__exists").isNull()).select(*new.columns)
    rejected = tagged.where((F.col("__rn") > 1) | F.col("__exists").isNotNull()).select(*new.columns)
    return df.unionByName(accepted.select(*df.columns)), rejected


def update_by_key(df: DataFrame, changes: DataFrame, key: str, order: list[Column],
                  columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of rows whose ``key`` has a change; the latest change in ``order``
    wins and may set NULL. Keys absent from ``df`` insert nothing."""
    latest = first_per_key(changes, [key], order).select(
        key, F.lit(True).alias("__hit"), *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = df.join(latest, key, "left")
    return joined.select(*[F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in df.columns])


def delete_by_key(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among ``keys``."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
