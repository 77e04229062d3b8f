"""Monthly tag-count jobs: totals, shares, yearly growth, the wide month-by-tag table and the
zero-filled trend with a six-month moving average.

``tag_posts`` holds one row per month and tag with the month as text ``YYYY-MM-01 00:00:00``; a
month without a row means no posts. Every computation stays in long form, partitioned by tag;
the wide table is produced only as an output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.functions import parse_timestamp, percent
from sparkfolio.operators.relational import top_k
from sparkfolio.operators.windows import rolling_mean_rows
from sparkfolio.sources.files import read_csv_positional
from sparkfolio.sources.tables import read_table

# Columns of the monthly counts file, by position.
TAG_POSTS_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("posts", T.LongType()),
])
# Rows of the grid table small enough to broadcast without a second thought.
BROADCAST_ROWS = 1_000_000


def load_tag_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly counts from a CSV whose header titles are ignored: columns named by position."""
    return read_csv_positional(spark, path, TAG_POSTS_SCHEMA)


def unique_cells(posts: DataFrame, index: str, column: str, value: str) -> DataFrame:
    """One row per (index, column); the job fails if a pair occurs twice instead of guessing."""
    cells = posts.groupBy(index, column).agg(F.count(F.lit(1)).alias("__n"), F.first(value).alias(value))
    checked = F.when(F.col("__n") > 1, F.raise_error(
        F.concat(F.lit("repeated pair: "), F.col(index).cast("string"), F.lit(" / "), F.col(column))))
    return cells.select(index, column, F.coalesce(checked.cast(posts.schema[value].dataType),
                                                 F.col(value)).alias(value))


def smoothed_trends(posts: DataFrame, window: int = 6) -> DataFrame:
    """Posts per tag on the shared grid of months, missing months as 0, with a moving average.

    The grid is every month present for some tag crossed with every tag. Months are numbered
    once (a small table bounded by the calendar); each tag then expands to all month numbers,
    so no Cartesian product is planned. The average covers this month and the ``window - 1``
    grid months before it, zeros included, and is NULL until ``window`` months exist.
    """
    cells = unique_cells(posts.withColumn("date", parse_timestamp("date")), "date", "tag", "posts")
    months = cells.select("date").distinct()
    # One row per distinct month: bounded by the calendar, so numbering it in one task is cheap.
    numbered = months.withColumn("__i", F.row_number().over(Window.orderBy("date")) - 1)
    n_months = numbered.count()
    if n_months <= BROADCAST_ROWS:
        numbered = F.broadcast(numbered)
    tags = cells.select("tag").distinct()
    grid = (tags.withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(max(n_months - 1, 0)))))
            .where(F.lit(n_months) > 0)
            .join(numbered, "__i")
            # The few tasks that list the tags would otherwise sort the whole grid.
            .repartition("date", "tag"))
    filled = (grid.join(cells, ["date", "tag"], "left")
              .withColumn("posts", F.coalesce("posts", F.lit(0)).cast("bigint")))
    smoothed = rolling_mean_rows(filled, ["tag"], "__i", "posts", "rolling_mean", window)
    return smoothed.select("date", "tag", "posts", "rolling_mean")


def tag_chart_series(posts: DataFrame, tags: Sequence[str] | None = None) -> DataFrame:
    """The monthly series behind a chart of the chosen tags (all by default), gaps as 0.

    Every month of the table occurs in every series. A tag that the table lacks raises an error.
    """
    dated = posts.withColumn("date", parse_timestamp("date"))
    months = [r[0] for r in dated.select("date").distinct().collect()]  # bounded by the calendar
    chosen = dated if tags is None else dated.where(F.col("tag").isin(list(tags)))
    names = chosen.select("tag").distinct()
    if tags is not None and (missing := set(tags) - {r[0] for r in names.collect()}):
        raise ValueError(f"no such tags: {sorted(missing)}")
    gaps = names.select(F.explode(F.array([F.lit(m) for m in months]).cast("array<timestamp_ntz>")).alias("date"), "tag", F.lit(0).cast("bigint").alias("posts"))
    return chosen.select("date", "tag", "posts").unionAll(gaps).groupBy("date", "tag").agg(F.sum("posts").alias("posts"))


TAG_CHART_SERIES_SQL = r"""
SELECT strptime(d.date, '%Y-%m-%d %H:%M:%S') AS date, t.tag, CAST(coalesce(SUM(p.posts), 0) AS BIGINT) AS posts
FROM (SELECT DISTINCT date FROM tag_posts) d CROSS JOIN (SELECT DISTINCT tag FROM tag_posts) t
LEFT JOIN tag_posts p ON p.date = d.date AND p.tag = t.tag
GROUP BY 1, 2
"""


SMOOTHED_TRENDS_SQL = r"""
WITH d AS (SELECT DISTINCT date FROM tag_posts), t AS (SELECT DISTINCT tag FROM tag_posts),
g AS (
  SELECT strptime(d.date, '%Y-%m-%d %H:%M:%S') AS date, t.tag, coalesce(p.posts, 0) AS posts
  FROM d CROSS JOIN t LEFT JOIN tag_posts p ON p.date = d.date AND p.tag = t.tag
)
SELECT date, tag, posts,
       CASE WHEN COUNT(*) OVER w = 6 THEN AVG(posts) OVER w END AS rolling_mean
FROM g WINDOW w AS (PARTITION BY tag ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""


def tag_post_totals(posts: DataFrame) -> DataFrame:
    """Total posts, reported months, first and last month per tag."""
    return posts.groupBy("tag").agg(F.sum("posts").alias("total_posts"),
                                    F.count(F.lit(1)).alias("months"),
                                    F.min("date").alias("first_date"), F.max("date").alias("last_date"))


TAG_POST_TOTALS_SQL = r"""
SELECT tag, CAST(SUM(posts) AS BIGINT) AS total_posts, COUNT(*) AS months, MIN(date) AS first_date,
       MAX(date) AS last_date
FROM tag_posts GROUP BY tag
"""


def tag_posts_wide(posts: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """One row per month and one column per tag (columns sorted), failing on a repeated month
    and tag. Passing ``tags`` saves the scan that finds them."""
    cells = unique_cells(posts.withColumn("date", parse_timestamp("date")), "date", "tag", "posts")
    if tags is None:
        tags = sorted(r.tag for r in cells.select("tag").distinct().collect())
    return cells.groupBy("date").pivot("tag", sorted(tags)).agg(F.first("posts"))


def tag_posts_first_last(posts: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` rows in time order (then tag), each end ranked ascending."""
    keyed = posts.withColumn("__t", parse_timestamp("date"))
    head = top_k(keyed, [F.col("__t").asc(), F.col("tag").asc()], n).withColumn("which_end", F.lit("head"))
    tail = (top_k(keyed, [F.col("__t").desc(), F.col("tag").desc()], n, "__back")
            .withColumn("rank", (F.count(F.lit(1)).over(Window.partitionBy()) + 1
                                 - F.col("__back")).cast("int"))
            .withColumn("which_end", F.lit("tail")))
    cols = ["which_end", F.col("rank").cast("int").alias("rank"), "date", "tag", "posts"]
    return head.select(*cols).unionByName(tail.select(*cols))


TAG_POSTS_FIRST_LAST_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY strptime(date, '%Y-%m-%d %H:%M:%S'), tag) AS fwd,
            COUNT(*) OVER () AS n FROM tag_posts
)
SELECT 'head' AS which_end, CAST(fwd AS INTEGER) AS rank, date, tag, posts FROM r WHERE fwd <= 5
UNION ALL
SELECT 'tail', CAST(fwd - (n - least(n, 5)) AS INTEGER), date, tag, posts FROM r WHERE fwd > n - 5
"""


def tag_share_by_month(posts: DataFrame) -> DataFrame:
    """Each tag's share of all posts of its month.

    Month totals come from a partial aggregation (one row per month) joined back; adaptive
    execution broadcasts that table when its measured size is small.
    """
    totals = posts.groupBy("date").agg(F.sum("posts").alias("month_total"))
    return (posts.join(totals, "date")
            .select("date", "tag", "posts", "month_total",
                    percent("posts", "month_total").alias("share_pct")))


TAG_SHARE_BY_MONTH_SQL = r"""
SELECT date, tag, posts, CAST(SUM(posts) OVER (PARTITION BY date) AS BIGINT) AS month_total,
       CAST(posts AS DOUBLE) / NULLIF(CAST(SUM(posts) OVER (PARTITION BY date) AS DOUBLE), 0) * 100 AS share_pct
FROM tag_posts
"""


def tag_year_over_year(posts: DataFrame) -> DataFrame:
    """Yearly posts per tag and growth against the tag's previous calendar year."""
    yearly = (posts.groupBy("tag", F.substring("date", 1, 4).cast("int").alias("year"))
              .agg(F.sum("posts").alias("posts")))
    prev = yearly.select("tag", (F.col("year") + 1).alias("year"), F.col("posts").alias("prev_year_posts"))
    return (yearly.join(prev, ["tag", "year"], "left")
            .select("tag", "year", "posts", "prev_year_posts",
                    percent(F.col("posts") - F.col("prev_year_posts"), "prev_year_posts").alias("growth_pct")))


TAG_YEAR_OVER_YEAR_SQL = r"""
WITH y AS (
  SELECT tag, CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(SUM(posts) AS BIGINT) AS posts
  FROM tag_posts GROUP BY 1, 2
)
SELECT y.tag, y.year, y.posts, p.posts AS prev_year_posts,
       CAST(y.posts - p.posts AS DOUBLE) / NULLIF(CAST(p.posts AS DOUBLE), 0) * 100 AS growth_pct
FROM y LEFT JOIN y p ON p.tag = y.tag AND p.year = y.year - 1
"""


def _posts(spark, folder):
    return read_table(spark, folder, "tag_posts")


def smoothed_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return smoothed_trends(_posts(spark, folder))


def tag_post_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_post_totals(_posts(spark, folder))


def tag_posts_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_posts_wide(_posts(spark, folder))


def tag_posts_first_last_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_posts_first_last(_posts(spark, folder))


def tag_share_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_share_by_month(_posts(spark, folder))


def tag_year_over_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_year_over_year(_posts(spark, folder))


def tag_chart_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_chart_series(read_table(spark, folder, "tag_posts"))
