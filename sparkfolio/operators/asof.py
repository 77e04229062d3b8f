"""As-of lookups: for each left row, the latest right row of the same key at or before its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              right_tiebreak: str, values: list[str], chunk=None, prefix: str = "") -> DataFrame:
    """Add to each ``left`` row the ``values`` of the latest ``right`` row with the same ``key``
    and ``right_time <= left_time`` (ties on time go to the greatest ``right_tiebreak``).

    Both sides are unioned and ordered by time within each key, and the last right row seen is
    carried forward. ``chunk`` maps a time column to a coarser bucket (such as the day); the
    carry then runs per (key, bucket), and the last right row of earlier buckets comes from a
    small per-bucket table. A key with a large share of the rows is spread over many tasks, and
    no pair of rows is ever formed. Left rows with a NULL key or time get NULL values.
    """
    chunk = chunk or (lambda c: F.lit(0))
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    r = right.select(F.col(key).alias("__k"), F.col(right_time).alias("__t"), F.lit(0).alias("__side"),
                     F.col(right_tiebreak).cast("long").alias("__tb"), payload.alias("__v"))
    lcols = left.columns
    present = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull())
    l_ = present.select(F.col(key).alias("__k"), F.col(left_time).alias("__t"), F.lit(1).alias("__side"),
                     F.lit(None).cast("long").alias("__tb"), F.lit(None).cast(r.schema["__v"].dataType).alias("__v"),
                     F.struct(*[F.col(c) for c in lcols]).alias("__left"))
    both = (r.withColumn("__left", F.lit(None).cast(l_.schema["__left"].dataType))
            .unionByName(l_).withColumn("__chunk", chunk(F.col("__t"))))
    order = [F.col("__t"), F.col("__side"), F.col("__tb")]
    w = Window.partitionBy("__k", "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("__within", F.last("__v", ignorenulls=True).over(w))
    ends = (both.where(F.col("__side") == 0).groupBy("__k", "__chunk")
            .agg(F.max_by("__v", F.struct("__t", "__tb")).alias("__end")))
    chunks = both.select("__k", "__chunk").distinct().join(ends, ["__k", "__chunk"], "left")
    wc = Window.partitionBy("__k").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("__k", "__chunk", F.last("__end", ignorenulls=True).over(wc).alias("__carry"))
    looked = (carried.where(F.col("__side") == 1).join(carry, ["__k", "__chunk"], "left")
              .withColumn("__v", F.coalesce("__within", "__carry")))
    matched = looked.select("__left.*", *[F.col(f"__v.{v}").alias(prefix + v) for v in values])
    missing = left.where(F.col(key).isNull() | F.col(left_time).isNull()).select(
        *lcols, *[F.lit(None).cast(right.schema[v].dataType).alias(prefix + v) for v in values])
    return matched.unionByName(missing)


def day_chunk(c: Column) -> Column:
    """Bucket of a timestamp by calendar day."""
    return F.to_date(c)
