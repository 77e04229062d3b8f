"""Salary-survey jobs: loading the survey CSV, extremes, rankings and group means.

``major_salaries`` holds one row per undergraduate major with its median and percentile salaries;
``row_id`` is the row's position in the original file and breaks ties. The file ends with a
footnote row that has only ``major`` filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators.aggregates import group_count
from sparkfolio.operators.profiling import null_mask
from sparkfolio.operators.relational import top_n_per_key
from sparkfolio.sources.files import read_csv_inferred
from sparkfolio.sources.tables import read_table

# The four rankings: name, measure column and whether the highest values come first.
RANKINGS = [
    ("lowest_spread", "spread", False),
    ("highest_p90", "mid_p90", True),
    ("highest_spread", "spread", True),
    ("highest_mid_median", "mid_median", True),
]
MEASURES = ["start_median", "mid_median"]
SALARY_COLUMNS = ["start_median", "mid_median", "mid_p10", "mid_p25", "mid_p75", "mid_p90"]


def load_salary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The survey as a CSV file with a header: names from the header, types inferred."""
    return read_csv_inferred(spark, path)


def salary_rankings(salaries: DataFrame, k: int = 5) -> DataFrame:
    """Four top-``k`` lists of complete rows, by spread (p90 - p10), p90 and mid-career median.

    The rows are stacked once into (ranking, value) form and cut with one windowed top-k per
    ranking, which Spark runs as a partial limit before the shuffle.
    """
    complete = salaries.na.drop(how="any").withColumn("spread", F.col("mid_p90") - F.col("mid_p10"))
    stacked = complete.select("row_id", "major", "spread", F.explode(F.array(*[
        F.struct(F.lit(name).alias("ranking"), F.col(measure).alias("value"),
                 (-F.col(measure) if highest else F.col(measure)).alias("sort_key"))
        for name, measure, highest in RANKINGS])).alias("r")).select("r.*", "row_id", "major", "spread")
    top = top_n_per_key(stacked, ["ranking"], [F.col("sort_key"), F.col("row_id")], k)
    return top.select("ranking", F.col("rank").cast("int").alias("rank"), "row_id", "major", "value", "spread")


def _ranking_sql(name: str, measure: str, highest: bool) -> str:
    direction = "DESC" if highest else "ASC"
    return (f"SELECT '{name}' AS ranking, row_number() OVER (ORDER BY {measure} {direction}, row_id) AS rank, "
            f"row_id, major, {measure} AS value, spread FROM c")


SALARY_RANKINGS_SQL = r"""
WITH c AS (
  SELECT *, mid_p90 - mid_p10 AS spread FROM major_salaries
  WHERE row_id IS NOT NULL AND major IS NOT NULL AND start_median IS NOT NULL AND mid_median IS NOT NULL
    AND mid_p10 IS NOT NULL AND mid_p25 IS NOT NULL AND mid_p75 IS NOT NULL AND mid_p90 IS NOT NULL
    AND major_group IS NOT NULL
), r AS (
""" + "\n  UNION ALL ".join(_ranking_sql(*r) for r in RANKINGS) + r"""
)
SELECT ranking, CAST(rank AS INTEGER) AS rank, row_id, major, value, spread FROM r WHERE rank <= 5
"""


def salary_extremes(salaries: DataFrame) -> DataFrame:
    """Lowest and highest starting and mid-career medians, as one row."""
    return salaries.agg(F.min("start_median").alias("min_start_median"),
                        F.max("start_median").alias("max_start_median"),
                        F.min("mid_median").alias("min_mid_median"),
                        F.max("mid_median").alias("max_mid_median"))


SALARY_EXTREMES_SQL = r"""
SELECT MIN(start_median) AS min_start_median, MAX(start_median) AS max_start_median,
       MIN(mid_median) AS min_mid_median, MAX(mid_median) AS max_mid_median
FROM major_salaries
"""


def salary_arg_extremes(salaries: DataFrame) -> DataFrame:
    """The rows holding the highest and lowest value of each median; ties go to the lowest row_id."""
    long = salaries.select("row_id", "major", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("m")) \
        .select("m.*", "row_id", "major").where(F.col("value").isNotNull())
    row = F.struct("row_id", "major", "value")
    picked = long.groupBy("measure").agg(
        F.max_by(row, F.struct(F.col("value"), -F.col("row_id"))).alias("max"),
        F.min_by(row, F.struct(F.col("value"), F.col("row_id"))).alias("min"))
    both = picked.select("measure", F.explode(F.array(
        F.struct(F.lit("max").alias("extreme"), F.col("max").alias("r")),
        F.struct(F.lit("min").alias("extreme"), F.col("min").alias("r")))).alias("e"))
    return both.select("measure", "e.extreme", "e.r.row_id", "e.r.major", "e.r.value")


SALARY_ARG_EXTREMES_SQL = r"""
WITH l AS (
  SELECT 'start_median' AS measure, row_id, major, start_median AS value FROM major_salaries WHERE start_median IS NOT NULL
  UNION ALL
  SELECT 'mid_median', row_id, major, mid_median FROM major_salaries WHERE mid_median IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, row_id) AS hi,
            row_number() OVER (PARTITION BY measure ORDER BY value ASC, row_id) AS lo FROM l
)
SELECT measure, 'max' AS extreme, row_id, major, value FROM r WHERE hi = 1
UNION ALL
SELECT measure, 'min', row_id, major, value FROM r WHERE lo = 1
"""


def salary_group_stats(salaries: DataFrame) -> DataFrame:
    """Majors and mean salaries per major group; NULL is a group of its own."""
    return salaries.groupBy("major_group").agg(
        F.count(F.lit(1)).alias("majors"),
        *[F.avg(c).alias(f"avg_{c}") for c in ["start_median", "mid_median", "mid_p10", "mid_p90"]])


SALARY_GROUP_STATS_SQL = r"""
SELECT major_group, COUNT(*) AS majors, AVG(start_median) AS avg_start_median, AVG(mid_median) AS avg_mid_median,
       AVG(mid_p10) AS avg_mid_p10, AVG(mid_p90) AS avg_mid_p90
FROM major_salaries GROUP BY major_group
"""


def salary_group_counts(salaries: DataFrame) -> DataFrame:
    """Present values of every column per major group, and rows with no missing value at all.

    NaN counts as missing; a NULL group is a group of its own and has no complete rows.
    """
    filled = salaries.select([F.nullif(c, F.lit(float("nan"))).alias(c) if t == "double" else F.col(c) for c, t in salaries.dtypes])
    whole = F.when(~F.exists(F.array([F.col(c).isNull() for c in salaries.columns]), lambda gap: gap), 1)
    return group_count(filled.withColumn("complete_rows", whole), ["major_group"]).drop("row_id")


SALARY_GROUP_COUNTS_SQL = r"""
WITH s AS (SELECT row_id, major, major_group, """ + ", ".join(
    f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in SALARY_COLUMNS) + r""" FROM major_salaries)
SELECT major_group, COUNT(major) AS major, """ + ", ".join(f"COUNT({c}) AS {c}" for c in SALARY_COLUMNS) + r""",
       COUNT(*) FILTER (WHERE row_id IS NOT NULL AND major IS NOT NULL AND major_group IS NOT NULL AND """ + " AND ".join(
    f"{c} IS NOT NULL" for c in SALARY_COLUMNS) + r""") AS complete_rows
FROM s GROUP BY major_group
"""


def salary_row_lookup(salaries: DataFrame, labels: Sequence[int] = (43, 8)) -> DataFrame:
    """The rows with the given ``row_id`` labels among those without a missing value.

    Every distinct label gives one row; ``found`` is false, and the rest NULL, if no complete row
    has it.
    """
    asked = salaries.sparkSession.createDataFrame([(x,) for x in dict.fromkeys(labels)], "row_id bigint")
    rows = salaries.where(F.col("row_id").isin(list(labels))).dropna().dropDuplicates(["row_id"]).withColumn("found", F.lit(True))
    return asked.join(rows, "row_id", "left").select(
        "row_id", F.coalesce("found", F.lit(False)).alias("found"), *[c for c in salaries.columns if c != "row_id"])


SALARY_ROW_LOOKUP_SQL = r"""
SELECT l.row_id, s.row_id IS NOT NULL AS found, s.* EXCLUDE (row_id)
FROM (SELECT unnest([43, 8])::BIGINT AS row_id) l LEFT JOIN (
  SELECT DISTINCT * FROM major_salaries
  WHERE major IS NOT NULL AND major_group IS NOT NULL AND """ + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in SALARY_COLUMNS) + r""") s ON s.row_id = l.row_id
"""


def salary_missing_cells(salaries: DataFrame) -> DataFrame:
    """For every survey row, which of its cells are missing (NULL or NaN)."""
    return null_mask(salaries, keep=["row_id"])


SALARY_MISSING_CELLS_SQL = """
SELECT row_id, major IS NULL AS major, """ + ", ".join(
    f"{c} IS NULL OR isnan({c}) AS {c}" for c in ("start_median", "mid_median", "mid_p10", "mid_p25", "mid_p75", "mid_p90")) + """,
       major_group IS NULL AS major_group FROM major_salaries
"""


def _salaries(spark, folder):
    return read_table(spark, folder, "major_salaries")


def salary_rankings_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_rankings(_salaries(spark, folder))


def salary_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_extremes(_salaries(spark, folder))


def salary_arg_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_arg_extremes(_salaries(spark, folder))


def salary_group_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_group_stats(_salaries(spark, folder))


def salary_group_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_group_counts(_salaries(spark, folder))


def salary_row_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_row_lookup(_salaries(spark, folder))


def salary_missing_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return salary_missing_cells(_salaries(spark, folder))
