"""Disease-panel jobs: rates, peaks, vaccination coverage and panel checks.

The case panel (``covid_cases``) holds one row per location and day; rows with a NULL continent are
pre-aggregated totals (World, continents, income groups) that double-count the country rows. The
vaccination panel (``covid_vaccinations``) is stored as loaded: exact repeats and later
restatements of a (location, date) both occur, so every job that reads doses first keeps the
latest load of each key.

Each job has a DataFrame form (taking the panels) and a ``*_job(spark, folder)`` form that reads
the tables from a folder. The ``*_SQL`` constants state the same results in plain SQL over the
tables, for checking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions import percent, whole_number
from sparkfolio.operators.relational import filter_like, first_per_key
from sparkfolio.operators.windows import running_sum
from sparkfolio.session import new_output_dir
from sparkfolio.sources.sinks import stage_table, write_snapshot
from sparkfolio.sources.tables import read_table

COVERAGE_VIEW = "percent_population_vaccinated"
STORED_COVERAGE_VIEW = "PercentPopulationVaccinated"


def countries(cases: DataFrame) -> DataFrame:
    """Country rows only: pre-aggregated rows carry a NULL continent."""
    return cases.where(F.col("continent").isNotNull())


def latest_vaccination_loads(vaccinations: DataFrame) -> DataFrame:
    """One row per (location, date): the load with the latest ``loaded_at``."""
    return first_per_key(vaccinations, ["location", "date"], [F.col("loaded_at").desc()])


# --- vaccination coverage ---------------------------------------------------------------------

def vaccination_coverage(cases: DataFrame, vaccinations: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Doses given so far and doses per hundred people, per country and day.

    Country rows of the case panel are joined on exact (location, date) to the latest load of
    the vaccination panel; days without a vaccination row neither appear nor count. After the
    join a location has at most one row per calendar day, so its running-total window is bounded
    by the calendar however large the panel grows; the join is computed once and shuffled once
    by location for the window. ``carried`` names further columns of the case panel to keep.
    """
    v = latest_vaccination_loads(vaccinations.select("location", "date", "new_vaccinations", "loaded_at"))
    c = countries(cases).select("continent", "location", "date", "population", *carried)
    joined = (c.join(v, ["location", "date"], "inner")
              .select("continent", "location", "date", "population", *carried,
                      whole_number("new_vaccinations").alias("new_vaccinations")))
    rolled = running_sum(joined, ["location"], "date", "new_vaccinations", "rolling_num_vac")
    return rolled.select("continent", "location", "date", "population", "new_vaccinations",
                         "rolling_num_vac",
                         percent("rolling_num_vac", "population").alias("vac_rate"), *carried)


def vaccination_coverage_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Batch entry point: write the coverage table and register it as a view."""
    result = vaccination_coverage(read_table(spark, folder, "covid_cases"),
                                  read_table(spark, folder, "covid_vaccinations"))
    stored = write_snapshot(result, output or new_output_dir(spark, COVERAGE_VIEW))
    stored.createOrReplaceTempView(COVERAGE_VIEW)
    return stored


_LATEST_LOADS_SQL = r"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) AS rn
    FROM covid_vaccinations) t WHERE rn = 1
"""

_WHOLE = r"TRY_CAST(regexp_extract({0}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"

VACCINATION_COVERAGE_SQL = r"""
WITH v AS (""" + _LATEST_LOADS_SQL + r"""),
j AS (
  SELECT c.continent, c.location, c.date, c.population,
         """ + _WHOLE.format("v.new_vaccinations") + r""" AS new_vaccinations
  FROM covid_cases c JOIN v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL
), r AS (
  SELECT *, CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_num_vac
  FROM j
)
SELECT continent, location, date, population, new_vaccinations, rolling_num_vac,
       CAST(rolling_num_vac AS DOUBLE) / NULLIF(population, 0) * 100 AS vac_rate
FROM r
"""


STORED_COVERAGE_SQL = "SELECT continent, location, date, population, new_vaccinations, rolling_num_vac FROM (" \
    + VACCINATION_COVERAGE_SQL + ") coverage"


def store_coverage_view(spark: SparkSession, cases: str, vaccinations: str, name: str = STORED_COVERAGE_VIEW) -> DataFrame:
    """Create or replace the permanent view ``name`` over two catalog tables, and read it by name.

    The view stores the query: it shows later changes of the tables, and other sessions of the
    same catalog can read it. Give table names with their database, so that temporary views of
    the same name do not get in the way.
    """
    spark.sql(rf"""
        CREATE OR REPLACE VIEW {name} AS
        WITH latest AS (
          SELECT location, date, max_by(new_vaccinations, loaded_at) AS doses FROM {vaccinations} GROUP BY location, date
        ), days AS (
          SELECT c.continent, c.location, c.date, c.population,
                 try_cast(regexp_extract(v.doses, r'^\s*([+-]?[0-9]+)\s*$', 1) AS bigint) AS new_vaccinations
          FROM {cases} c JOIN latest v ON c.location = v.location AND c.date = v.date WHERE c.continent IS NOT NULL
        )
        SELECT *, sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS rolling_num_vac FROM days""")
    return spark.table(name)


def stored_coverage_view_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Put both panels into catalog tables at a new place and save the coverage query over them as a view."""
    out, database = output or new_output_dir(spark, "coverage-tables"), spark.catalog.currentDatabase()
    names = []
    for table in ("covid_cases", "covid_vaccinations"):
        panel = read_table(spark, folder, table)
        names.append(f"{database}.coverage_view_{table}")
        stage_table(panel, names[-1], ", ".join(f"{c} {t}" for c, t in panel.dtypes), f"{out}/{table}")
    return store_coverage_view(spark, *names, f"{database}.{STORED_COVERAGE_VIEW}")


def death_rate_by_coverage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cases, deaths and deaths per hundred cases at each ten points of vaccination coverage.

    Country-days without a known coverage form a group of their own.
    """
    days = vaccination_coverage(cases, vaccinations, carried=["new_cases", "new_deaths"])
    sums = days.groupBy((F.floor(F.col("vac_rate") / 10) * 10).cast("bigint").alias("coverage_from")).agg(
        F.count(F.lit(1)).alias("country_days"), F.sum("new_cases").alias("cases"),
        F.sum(whole_number("new_deaths")).alias("deaths"))
    return sums.withColumn("death_percentage", percent("deaths", "cases"))


DEATH_RATE_BY_COVERAGE_SQL = r"""
WITH coverage AS (""" + VACCINATION_COVERAGE_SQL + r"""), s AS (
  SELECT CAST(floor(v.vac_rate / 10) * 10 AS BIGINT) AS coverage_from, COUNT(*) AS country_days,
         SUM(c.new_cases) AS cases, CAST(SUM(""" + _WHOLE.format("c.new_deaths") + r""") AS BIGINT) AS deaths
  FROM coverage v JOIN covid_cases c ON c.location = v.location AND c.date = v.date AND c.continent IS NOT NULL
  GROUP BY 1
)
SELECT *, CAST(deaths AS DOUBLE) / NULLIF(cases, 0) * 100 AS death_percentage FROM s
"""


def death_rate_by_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return death_rate_by_coverage(read_table(spark, folder, "covid_cases"), read_table(spark, folder, "covid_vaccinations"))


# --- staged coverage --------------------------------------------------------------------------

# Declared columns of the staging table.
STAGING_COLUMNS = ("continent STRING, location STRING, date TIMESTAMP_NTZ, population BIGINT, "
                   "new_vaccinations BIGINT, rolling_num_vac BIGINT")


def vaccination_staging_job(spark: SparkSession, folder: str, table: str = "vaccination_staging",
                            output: str | None = None) -> DataFrame:
    """Fill a typed staging table of coverage, dropped and recreated on every run, and read the
    coverage rate back from its stored values (true division, not integer division)."""
    coverage = vaccination_coverage(read_table(spark, folder, "covid_cases"),
                                    read_table(spark, folder, "covid_vaccinations"))
    staged = coverage.select(
        "continent", "location", F.col("date").cast("timestamp_ntz"),
        F.col("population").try_cast("bigint"), "new_vaccinations", "rolling_num_vac")
    stored = stage_table(staged, table, STAGING_COLUMNS, output or new_output_dir(spark, table))
    return stored.withColumn("vac_rate", percent("rolling_num_vac", "population"))


VACCINATION_STAGING_SQL = r"""
WITH c AS (""" + VACCINATION_COVERAGE_SQL + r""")
SELECT continent, location, CAST(date AS TIMESTAMP) AS date,
       TRY_CAST(trunc(population) AS BIGINT) AS population, new_vaccinations, rolling_num_vac,
       CAST(rolling_num_vac AS DOUBLE) / NULLIF(CAST(TRY_CAST(trunc(population) AS BIGINT) AS DOUBLE), 0) * 100 AS vac_rate
FROM c
"""


# --- panel listings and rates -----------------------------------------------------------------

def country_panel(cases: DataFrame) -> DataFrame:
    """Country rows with their core columns; death counts read as numbers."""
    return countries(cases).select("location", "date", "population", "total_cases", "new_cases",
                                   whole_number("total_deaths").alias("total_deaths"))


COUNTRY_PANEL_SQL = r"""
SELECT location, date, population, total_cases, new_cases,
       """ + _WHOLE.format("total_deaths") + r""" AS total_deaths
FROM covid_cases WHERE continent IS NOT NULL
"""


def location_rates(cases: DataFrame, pattern: str = "%ia") -> DataFrame:
    """Deaths per hundred cases and cases per hundred people for locations matching ``pattern``
    (SQL LIKE, ignoring case and trailing spaces); aggregate rows qualify too."""
    rows = filter_like(cases, "location", pattern)
    deaths = whole_number("total_deaths")
    return rows.select("location", "date", "population", "total_cases",
                       deaths.alias("total_deaths"),
                       percent(deaths, "total_cases").alias("death_percentage"),
                       percent("total_cases", "population").alias("infection_percentage"))


LOCATION_RATES_SQL = r"""
SELECT location, date, population, total_cases,
       """ + _WHOLE.format("total_deaths") + r""" AS total_deaths,
       CAST(""" + _WHOLE.format("total_deaths") + r""" AS DOUBLE) / NULLIF(total_cases, 0) * 100 AS death_percentage,
       total_cases / NULLIF(population, 0) * 100 AS infection_percentage
FROM covid_cases WHERE lower(rtrim(location)) LIKE '%ia'
"""


def infection_peak_by_location(cases: DataFrame) -> DataFrame:
    """Highest case count and highest share of the population infected, per country."""
    return (countries(cases).groupBy("location", "population")
            .agg(F.max("total_cases").alias("highest_infection_count"),
                 F.max(percent("total_cases", "population")).alias("infection_percentage")))


INFECTION_PEAK_BY_LOCATION_SQL = r"""
SELECT location, population, MAX(total_cases) AS highest_infection_count,
       MAX(total_cases / NULLIF(population, 0) * 100) AS infection_percentage
FROM covid_cases WHERE continent IS NOT NULL GROUP BY location, population
"""


def death_peak_by_location(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per country, compared as numbers."""
    return (countries(cases).groupBy("location")
            .agg(F.max(whole_number("total_deaths")).alias("total_death_count")))


DEATH_PEAK_BY_LOCATION_SQL = r"""
SELECT location, MAX(""" + _WHOLE.format("total_deaths") + r""") AS total_death_count
FROM covid_cases WHERE continent IS NOT NULL GROUP BY location
"""


def death_peak_by_aggregate(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count of each pre-aggregated row (World, continents), leaving out
    income groups. A peak of the stored aggregate, not a sum over countries."""
    rows = cases.where(F.col("continent").isNull() & ~F.lower("location").contains("income"))
    return rows.groupBy("location").agg(F.max(whole_number("total_deaths")).alias("total_death_count"))


DEATH_PEAK_BY_AGGREGATE_SQL = r"""
SELECT location, MAX(""" + _WHOLE.format("total_deaths") + r""") AS total_death_count
FROM covid_cases WHERE continent IS NULL AND NOT contains(lower(location), 'income') GROUP BY location
"""


def death_peak_by_continent(cases: DataFrame) -> DataFrame:
    """Per continent, the highest cumulative death count of any one of its countries."""
    return (countries(cases).groupBy("continent")
            .agg(F.max(whole_number("total_deaths")).alias("total_death_count")))


DEATH_PEAK_BY_CONTINENT_SQL = r"""
SELECT continent, MAX(""" + _WHOLE.format("total_deaths") + r""") AS total_death_count
FROM covid_cases WHERE continent IS NOT NULL GROUP BY continent
"""


def _death_rate_aggs():
    total_cases = F.sum("new_cases")
    total_deaths = F.sum(whole_number("new_deaths"))
    return [total_cases.alias("total_cases"), total_deaths.alias("total_deaths"),
            percent(total_deaths, total_cases).alias("death_percentage")]


def global_daily_death_rate(cases: DataFrame) -> DataFrame:
    """Per day, new cases and deaths summed over countries, and deaths per hundred cases."""
    return countries(cases).groupBy("date").agg(*_death_rate_aggs())


GLOBAL_DAILY_DEATH_RATE_SQL = r"""
SELECT date, SUM(new_cases) AS total_cases,
       CAST(SUM(""" + _WHOLE.format("new_deaths") + r""") AS BIGINT) AS total_deaths,
       CAST(SUM(""" + _WHOLE.format("new_deaths") + r""") AS DOUBLE) / NULLIF(SUM(new_cases), 0) * 100 AS death_percentage
FROM covid_cases WHERE continent IS NOT NULL GROUP BY date
"""


def global_death_rate(cases: DataFrame) -> DataFrame:
    """New cases and deaths over every country row, as exactly one row."""
    return countries(cases).agg(*_death_rate_aggs())


GLOBAL_DEATH_RATE_SQL = r"""
SELECT SUM(new_cases) AS total_cases,
       CAST(SUM(""" + _WHOLE.format("new_deaths") + r""") AS BIGINT) AS total_deaths,
       CAST(SUM(""" + _WHOLE.format("new_deaths") + r""") AS DOUBLE) / NULLIF(SUM(new_cases), 0) * 100 AS death_percentage
FROM covid_cases WHERE continent IS NOT NULL
"""


# --- coverage summaries -----------------------------------------------------------------------

def vaccination_latest_coverage(coverage: DataFrame) -> DataFrame:
    """Each country's latest coverage and its rank within its continent.

    The latest row is the latest date with a running total, or else the latest date. Equal rates
    share a rank; a NULL rate has no rank and does not push others down.
    """
    latest = first_per_key(coverage, ["location"],
                           [F.col("rolling_num_vac").isNotNull().desc(), F.col("date").desc()])
    w = Window.partitionBy("continent").orderBy(F.desc_nulls_last("vac_rate"))
    rank = F.when(F.col("vac_rate").isNotNull(), F.rank().over(w)).cast("bigint")
    return latest.select("continent", "location", "date", "rolling_num_vac", "vac_rate",
                         rank.alias("rank_in_continent"))


VACCINATION_LATEST_COVERAGE_SQL = r"""
WITH c AS (""" + VACCINATION_COVERAGE_SQL + r"""),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location
        ORDER BY (rolling_num_vac IS NOT NULL) DESC, date DESC) AS rn FROM c) t WHERE rn = 1
)
SELECT continent, location, date, rolling_num_vac, vac_rate,
       CASE WHEN vac_rate IS NOT NULL THEN
         CAST(1 + (SELECT COUNT(*) FROM l l2 WHERE l2.continent = l.continent AND l2.vac_rate > l.vac_rate) AS BIGINT)
       END AS rank_in_continent
FROM l
"""


def coverage_threshold_dates(coverage: DataFrame) -> DataFrame:
    """First day each country's doses reached half of, and all of, its population."""
    return coverage.groupBy("location").agg(
        F.min(F.when(F.col("vac_rate") >= 50, F.col("date"))).alias("date_50"),
        F.min(F.when(F.col("vac_rate") >= 100, F.col("date"))).alias("date_100"))


COVERAGE_THRESHOLD_DATES_SQL = r"""
WITH c AS (""" + VACCINATION_COVERAGE_SQL + r""")
SELECT location, MIN(CASE WHEN vac_rate >= 50 THEN date END) AS date_50,
       MIN(CASE WHEN vac_rate >= 100 THEN date END) AS date_100
FROM c GROUP BY location
"""


def continent_daily_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """Doses per continent and day from the latest loads, with the continent's running total
    (one row per continent and day, so each window is bounded by the calendar)."""
    v = latest_vaccination_loads(vaccinations.select("continent", "location", "date",
                                                     "new_vaccinations", "loaded_at"))
    daily = (v.where(F.col("continent").isNotNull()).groupBy("continent", "date")
             .agg(F.sum(whole_number("new_vaccinations")).alias("doses")))
    return running_sum(daily, ["continent"], "date", "doses", "cumulative_doses")


CONTINENT_DAILY_VACCINATIONS_SQL = r"""
WITH v AS (""" + _LATEST_LOADS_SQL + r"""),
d AS (
  SELECT continent, date, CAST(SUM(""" + _WHOLE.format("new_vaccinations") + r""") AS BIGINT) AS doses
  FROM v WHERE continent IS NOT NULL GROUP BY continent, date
)
SELECT continent, date, doses,
       CAST(SUM(doses) OVER (PARTITION BY continent ORDER BY date) AS BIGINT) AS cumulative_doses
FROM d
"""


def vaccination_load_dedupe(vaccinations: DataFrame) -> DataFrame:
    """One current row per (location, date), with the number of copies and distinct loads.

    Two partial aggregations: first per load (exact repeats collapse), then per key. Both
    combine map-side, so a key loaded many times never gathers its raw rows in one place.
    """
    cols = vaccinations.columns
    per_load = (vaccinations.groupBy("location", "date", "loaded_at")
                .agg(F.count(F.lit(1)).alias("__n"),
                     F.first(F.struct(*cols)).alias("__row")))
    per_key = (per_load.groupBy("location", "date")
               .agg(F.max_by("__row", "loaded_at").alias("__row"),
                    F.sum("__n").alias("copies"),
                    F.count(F.lit(1)).alias("versions")))
    return per_key.select(*[F.col(f"__row.{c}").alias(c) for c in cols], "copies", "versions")


def vaccination_load_dedupe_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the current snapshot of the vaccination panel to a new location."""
    result = vaccination_load_dedupe(read_table(spark, folder, "covid_vaccinations"))
    return write_snapshot(result, output or new_output_dir(spark, "covid_vaccinations_current"))


VACCINATION_LOAD_DEDUPE_SQL = r"""
WITH k AS (
  SELECT location, date, COUNT(*) AS copies, COUNT(DISTINCT loaded_at) AS versions
  FROM covid_vaccinations GROUP BY location, date
), v AS (""" + _LATEST_LOADS_SQL + r""")
SELECT v.iso_code, v.continent, v.location, v.date, v.new_vaccinations, v.total_vaccinations,
       v.people_vaccinated, v.loaded_at, k.copies, k.versions
FROM v JOIN k ON v.location = k.location AND v.date = k.date
"""


# --- panel checks -----------------------------------------------------------------------------

def case_total_consistency(cases: DataFrame) -> DataFrame:
    """Rows whose cumulative cases differ from the previous report plus the day's new cases.

    A location has at most one row per day, so its window holds at most one row per calendar day.
    """
    w = Window.partitionBy("location").orderBy("date")
    with_prev = cases.select("location", "date", "new_cases", "total_cases",
                             F.lag("date").over(w).alias("prev_date"),
                             F.lag("total_cases").over(w).alias("prev_total_cases"))
    bad = with_prev.where(F.col("total_cases").isNotNull() & F.col("new_cases").isNotNull()
                          & F.col("prev_total_cases").isNotNull()
                          & (F.col("total_cases") != F.col("prev_total_cases") + F.col("new_cases")))
    return bad.select("location", "date", "prev_date", "prev_total_cases", "new_cases", "total_cases",
                      F.datediff("date", "prev_date").alias("gap_days"))


CASE_TOTAL_CONSISTENCY_SQL = r"""
WITH p AS (
  SELECT location, date, new_cases, total_cases,
         lag(date) OVER (PARTITION BY location ORDER BY date) AS prev_date,
         lag(total_cases) OVER (PARTITION BY location ORDER BY date) AS prev_total_cases
  FROM covid_cases
)
SELECT location, date, prev_date, prev_total_cases, new_cases, total_cases,
       CAST(date_diff('day', prev_date, date) AS INTEGER) AS gap_days
FROM p
WHERE total_cases IS NOT NULL AND new_cases IS NOT NULL AND prev_total_cases IS NOT NULL
  AND total_cases <> prev_total_cases + new_cases
"""


def rolling_weekly_cases(cases: DataFrame) -> DataFrame:
    """Seven-calendar-day average of new cases per country row; missing days are absent, not 0."""
    w = Window.partitionBy("location").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return countries(cases).select(
        "location", "date", "new_cases",
        F.count("new_cases").over(w).cast("int").alias("days_reported"),
        F.avg("new_cases").over(w).alias("avg_7d"))


ROLLING_WEEKLY_CASES_SQL = r"""
SELECT location, date, new_cases,
       CAST(COUNT(new_cases) OVER w AS INTEGER) AS days_reported,
       AVG(new_cases) OVER w AS avg_7d
FROM covid_cases WHERE continent IS NOT NULL
WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def approx_case_quantiles_by_continent(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily new cases per continent.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is one partial
    aggregation; the rank error is at most ``1 / accuracy`` of the group size.
    """
    rows = countries(cases).where(F.col("new_cases").isNotNull())
    q = F.percentile_approx("new_cases", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("continent").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("continent", "n", *[F.col("__q")[i].cast("double").alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])])


# --- reconciliation ---------------------------------------------------------------------------

def continent_income_split(cases: DataFrame) -> DataFrame:
    """Day-by-day reconciliation of country rows with the pre-aggregated rows of the same panel.

    For every date and aggregate row it reports the row's stored new cases beside the sum over
    the rows it should cover: a continent row against that continent's countries, World against
    all countries, and World against the sum of the income-group rows. ``kind`` names the check;
    ``difference`` is stored minus computed. Other aggregates (such as International) have no
    member rows and are listed as ``unmatched`` with a NULL computed value.
    """
    aggregates = cases.where(F.col("continent").isNull()).select("location", "date", "new_cases")
    is_income = F.lower("location").contains("income")
    country = countries(cases)

    def members(df, name):
        return df.agg(F.sum("new_cases").alias("computed_new_cases"),
                      F.count(F.lit(1)).alias("member_rows")).withColumn("kind", F.lit(name))

    targets = (members(country.groupBy(F.col("continent").alias("location"), "date"), "continent_vs_countries")
               .unionByName(members(country.groupBy(F.lit("World").alias("location"), "date"),
                                    "world_vs_countries")))
    plain = (aggregates.where(~is_income).join(targets, ["location", "date"], "left")
             .withColumn("kind", F.when(F.col("location") == "World", F.lit("world_vs_countries"))
                         .otherwise(F.coalesce("kind", F.lit("unmatched")))))
    income = members(aggregates.where(is_income).groupBy(F.lit("World").alias("location"), "date"),
                     "world_vs_income_groups")
    world_income = aggregates.where(F.col("location") == "World").join(income, ["location", "date"], "inner")
    return plain.unionByName(world_income).select(
        "date", "location", "kind", F.col("new_cases").alias("stored_new_cases"), "computed_new_cases",
        F.coalesce("member_rows", F.lit(0)).alias("member_rows"),
        (F.col("new_cases") - F.col("computed_new_cases")).alias("difference"))


# --- folder entry points ----------------------------------------------------------------------

def _cases(spark, folder):
    return read_table(spark, folder, "covid_cases")


def _coverage(spark, folder):
    return vaccination_coverage(_cases(spark, folder), read_table(spark, folder, "covid_vaccinations"))


def country_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_panel(_cases(spark, folder))


def location_rates_job(spark: SparkSession, folder: str, pattern: str = "%ia") -> DataFrame:
    return location_rates(_cases(spark, folder), pattern)


def infection_peak_by_location_job(spark: SparkSession, folder: str) -> DataFrame:
    return infection_peak_by_location(_cases(spark, folder))


def death_peak_by_location_job(spark: SparkSession, folder: str) -> DataFrame:
    return death_peak_by_location(_cases(spark, folder))


def death_peak_by_aggregate_job(spark: SparkSession, folder: str) -> DataFrame:
    return death_peak_by_aggregate(_cases(spark, folder))


def death_peak_by_continent_job(spark: SparkSession, folder: str) -> DataFrame:
    return death_peak_by_continent(_cases(spark, folder))


def global_daily_death_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return global_daily_death_rate(_cases(spark, folder))


def global_death_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return global_death_rate(_cases(spark, folder))


def vaccination_latest_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return vaccination_latest_coverage(_coverage(spark, folder))


def coverage_threshold_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_threshold_dates(_coverage(spark, folder))


def case_total_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    return case_total_consistency(_cases(spark, folder))


def rolling_weekly_cases_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_weekly_cases(_cases(spark, folder))


def continent_daily_vaccinations_job(spark: SparkSession, folder: str) -> DataFrame:
    return continent_daily_vaccinations(read_table(spark, folder, "covid_vaccinations"))


def approx_case_quantiles_by_continent_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_case_quantiles_by_continent(_cases(spark, folder))


def continent_income_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return continent_income_split(_cases(spark, folder))
