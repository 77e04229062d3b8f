"""Window operators: running totals, moving averages and previous-row lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.operators.relational import null_safe_join


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                chunk: Column | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per ``keys`` in ``order``; rows tied in ``order`` share a total.

    NULL values are skipped and the total is NULL until a value is present. With ``chunk`` (an
    expression that never decreases with ``order``, such as the month of a date), the window runs
    per ``(keys, chunk)`` and each chunk starts from the total of the chunks before it, taken from
    a small table of chunk sums. A key holding a large share of the rows is then spread over many
    tasks instead of one.
    """
    frame = (Window.unboundedPreceding, Window.currentRow)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(order).rangeBetween(*frame)
        return df.withColumn(out, F.sum(value).over(w))
    d = df.withColumn("__chunk", chunk)
    sums = d.groupBy(*keys, "__chunk").agg(F.sum(value).alias("__chunk_sum"))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*keys, "__chunk", F.sum("__chunk_sum").over(before).alias("__carry"))
    joined = null_safe_join(d, carry, [*keys, "__chunk"], "left")
    w = Window.partitionBy(*keys, "__chunk").orderBy(order).rangeBetween(*frame)
    within = F.sum(value).over(w)
    total = (F.when(within.isNull() & F.col("__carry").isNull(), F.lit(None))
             .otherwise(F.coalesce(within, F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0))))
    sum_type = d.select(F.sum(value)).schema[0].dataType
    return joined.withColumn(out, total.cast(sum_type)).drop("__chunk", "__carry")


def rolling_mean_rows(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                      n: int) -> DataFrame:
    """Mean of the last ``n`` rows (this one included); NULL until ``n`` values are present."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.when(F.count(value).over(w) == n, F.avg(value).over(w)))


def previous_row(df: DataFrame, keys: list[str], order: list[str], cols: dict[str, str]) -> DataFrame:
    """Adds, for each ``{out: source}``, the value of ``source`` on the previous row of the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({out: F.lag(src).over(w) for out, src in cols.items()})


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], cols: dict[str, str],
                      chunk: Column | None = None) -> DataFrame:
    """Adds, for each ``{out: source}``, ``source`` on the key's previous row in ``order``.

    ``order`` must be unique within a key. With ``chunk`` (never decreasing along ``order``, such
    as the year of a date) the lookup runs per ``(keys, chunk)``; the first row of a chunk takes
    the last row of the nearest earlier chunk from a small table of chunk ends. A key with a
    large share of the rows is then spread over many tasks.
    """
    if chunk is None:
        return previous_row(df, keys, order, cols)
    d = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    d = d.withColumns({f"__lag_{out}": F.lag(src).over(w) for out, src in cols.items()}) \
        .withColumn("__first", F.row_number().over(w) == 1)
    sources = sorted(set(cols.values()))
    ends = d.groupBy(*keys, "__chunk").agg(
        F.max_by(F.struct(*[F.col(s).alias(s) for s in sources]), F.struct(*order)).alias("__end"))
    wc = Window.partitionBy(*keys).orderBy("__chunk")
    carry = ends.select(*keys, "__chunk", F.lag("__end").over(wc).alias("__carry"))
    joined = null_safe_join(d, carry, [*keys, "__chunk"], "left")
    return joined.withColumns({
        out: F.when(F.col("__first"), F.col(f"__carry.{src}")).otherwise(F.col(f"__lag_{out}"))
        for out, src in cols.items()
    }).drop("__chunk", "__first", "__carry", *[f"__lag_{out}" for out in cols])


def dedupe_keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row in ``order`` of each group of rows equal in ``keys`` (NULL equal to
    NULL). Planned as a partial window group limit, so repeats are cut before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def period_change(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Change and percent change of ``value`` from the key's previous row in ``order``."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(value).over(w)
    return (df.withColumn("prev_" + value, prev)
            .withColumn("change", F.col(value) - F.col("prev_" + value))
            .withColumn("change_pct", F.try_divide(F.col("change"), F.col("prev_" + value)) * F.lit(100.0)))
