"""Dense, gap-free ids in a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.session import checkpoint_root


def dense_ids(df: DataFrame, order: list[Column], start, name: str) -> DataFrame:
    """Number the rows ``start``, ``start + 1``, ... in ``order`` (which must be unique).

    The rows are range-partitioned and sorted, then checkpointed so every pass sees the same
    partitions. Each row's offset inside its partition comes from ``monotonically_increasing_id``
    and each partition's first id from a table with one row per partition, which is small by
    construction and broadcast. No step gathers the rows in one task.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("__p", F.spark_partition_id())
              .withColumn("__in", F.monotonically_increasing_id() - F.shiftleft(F.col("__p").cast("long"), 33)))
    counts = tagged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "__p")
            .withColumn(name, (start_col + F.col("__off") + F.col("__in")).cast("bigint"))
            .drop("__p", "__in", "__off"))
