"""Disease-panel jobs against their SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkfolio.plans import covid
from sparkfolio.operators.windows import running_sum
from tests.conftest import assert_same_rows

SQL_CHECKED = [
    (covid.country_panel_job, covid.COUNTRY_PANEL_SQL),
    (covid.location_rates_job, covid.LOCATION_RATES_SQL),
    (covid.infection_peak_by_location_job, covid.INFECTION_PEAK_BY_LOCATION_SQL),
    (covid.death_peak_by_location_job, covid.DEATH_PEAK_BY_LOCATION_SQL),
    (covid.death_peak_by_aggregate_job, covid.DEATH_PEAK_BY_AGGREGATE_SQL),
    (covid.death_peak_by_continent_job, covid.DEATH_PEAK_BY_CONTINENT_SQL),
    (covid.global_daily_death_rate_job, covid.GLOBAL_DAILY_DEATH_RATE_SQL),
    (covid.global_death_rate_job, covid.GLOBAL_DEATH_RATE_SQL),
    (covid.vaccination_coverage_job, covid.VACCINATION_COVERAGE_SQL),
    (covid.vaccination_staging_job, covid.VACCINATION_STAGING_SQL),
    (covid.vaccination_latest_coverage_job, covid.VACCINATION_LATEST_COVERAGE_SQL),
    (covid.coverage_threshold_dates_job, covid.COVERAGE_THRESHOLD_DATES_SQL),
    (covid.case_total_consistency_job, covid.CASE_TOTAL_CONSISTENCY_SQL),
    (covid.rolling_weekly_cases_job, covid.ROLLING_WEEKLY_CASES_SQL),
    (covid.continent_daily_vaccinations_job, covid.CONTINENT_DAILY_VACCINATIONS_SQL),
    (covid.stored_coverage_view_job, covid.STORED_COVERAGE_SQL),
    (covid.vaccination_load_dedupe_job, covid.VACCINATION_LOAD_DEDUPE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("copy", ["small", "odd"])
def test_matches_sql(spark, job, sql, copy, request):
    folder = request.getfixturevalue(copy)
    assert_same_rows(job(spark, folder), folder, sql)


def test_running_sum_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("a", 2, 7), ("a", 3, None)],
                               "k string, d int, v bigint")
    for chunk in (None, F.col("d")):
        got = running_sum(df, ["k"], "d", "v", "t", chunk=chunk).orderBy("d", "v").collect()
        assert [r.t for r in got] == [None, 12, 12, 12]


def test_running_sum_chunked_equals_plain(spark):
    rows = [("k%d" % (i % 3), i, None if i % 5 == 0 else i * 3) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, d int, v bigint")
    plain = running_sum(df, ["k"], "d", "v", "t")
    chunked = running_sum(df, ["k"], "d", "v", "t", chunk=F.floor(F.col("d") / 17))
    assert sorted(plain.collect()) == sorted(chunked.collect())


def test_approx_quantiles_rank_bounds(spark, odd):
    cases = spark.read.parquet(f"{odd}/covid_cases.parquet")
    got = covid.approx_case_quantiles_by_continent(cases).collect()
    values = {}
    for r in covid.countries(cases).where("new_cases IS NOT NULL").select("continent", "new_cases").collect():
        values.setdefault(r.continent, []).append(r.new_cases)
    assert {r.continent for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.continent])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = max(1, int(q * n - 0.01 * n)), min(n, int(q * n + 0.01 * n + 1))
            assert v in vals[lo - 1:hi]


def test_global_death_rate_one_row_when_empty(spark):
    empty = spark.createDataFrame([], "continent string, location string, date date, new_cases double, new_deaths string")
    rows = covid.global_death_rate(empty).collect()
    assert len(rows) == 1 and rows[0].total_cases is None and rows[0].death_percentage is None


def test_continent_income_split_world_matches(spark, small):
    cases = spark.read.parquet(f"{small}/covid_cases.parquet")
    out = covid.continent_income_split(cases)
    kinds = {r.kind for r in out.select("kind").distinct().collect()}
    assert "world_vs_countries" in kinds
    world_days = cases.where("location = 'World'").count()
    assert out.where("kind = 'world_vs_countries'").count() == world_days
    assert out.where(F.col("date") < dt.date(1900, 1, 1)).count() == 0


def test_stored_view_is_permanent_and_shows_changed_tables(spark, small):
    for _ in range(2):
        before = covid.stored_coverage_view_job(spark, small).count()
    found = [v for v in spark.sql("SHOW VIEWS").collect() if v.viewName.lower() == covid.STORED_COVERAGE_VIEW.lower()]
    assert [v.isTemporary for v in found] == [False]
    spark.sql("INSERT INTO coverage_view_covid_cases SELECT 'X', 'Europe', 'Nowhere', DATE'2030-01-01', 10, 1, 1, '0', '0', 0")
    spark.sql("""INSERT INTO coverage_view_covid_vaccinations
                 SELECT 'X', 'Europe', 'Nowhere', DATE'2030-01-01', '7', '7', 7, TIMESTAMP_NTZ'2030-01-02 00:00:00'""")
    changed = spark.newSession().table(covid.STORED_COVERAGE_VIEW)
    assert changed.count() == before + 1 and changed.where("location = 'Nowhere'").first().rolling_num_vac == 7
