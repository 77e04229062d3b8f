"""Table profiles: row count and each column's type and present-value count, for the survey,
the monthly tag counts and the case panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.operators.profiling import column_profile
from sparkfolio.sources.tables import read_table

# Tables profiled by the job, with their columns and Spark type names in table order.
PROFILED_TABLES = {
    "major_salaries": [("row_id", "bigint"), ("major", "string"), ("start_median", "double"),
                       ("mid_median", "double"), ("mid_p10", "double"), ("mid_p25", "double"),
                       ("mid_p75", "double"), ("mid_p90", "double"), ("major_group", "string")],
    "tag_posts": [("date", "string"), ("tag", "string"), ("posts", "bigint")],
    "covid_cases": [("iso_code", "string"), ("continent", "string"), ("location", "string"), ("date", "date"),
                    ("population", "double"), ("total_cases", "double"), ("new_cases", "double"),
                    ("total_deaths", "string"), ("new_deaths", "string"), ("icu_patients", "double")],
}


def table_profile(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Profile of one table of ``folder``."""
    return column_profile(read_table(spark, folder, table), table)


def table_profile_job(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Profiles of several tables (by default the survey, the tag counts and the case panel)."""
    names = tables or list(PROFILED_TABLES)
    return reduce(DataFrame.unionByName, [table_profile(spark, folder, t) for t in names])


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    def present(name, dtype):
        return f'"{name}" IS NOT NULL' + (f' AND NOT isnan("{name}")' if dtype == "double" else "")
    counts = ", ".join(f"COUNT(*) FILTER (WHERE {present(n, t)}) AS c{i}" for i, (n, t) in enumerate(columns))
    missing = " OR ".join(f"c{i} < n" for i in range(len(columns)))
    rows = "\n  UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {i + 1} AS position, '{n}' AS column_name, '{t}' AS data_type, "
        f"n AS row_count, c{i} AS non_null_count, ({missing}) AS any_missing FROM k"
        for i, (n, t) in enumerate(columns))
    return f"(WITH k AS (SELECT COUNT(*) AS n, {counts} FROM {table})\n  {rows})"


TABLE_PROFILE_SQL = "SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, " \
    "row_count, non_null_count, any_missing FROM (\n" + "\nUNION ALL\n".join(
        _profile_sql(t, cols) for t, cols in PROFILED_TABLES.items()) + "\n) p"
