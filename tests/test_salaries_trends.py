"""Salary-survey and tag-trend jobs against their SQL statements, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkfolio.plans import salaries, trends
from tests.conftest import assert_same_rows

SQL_CHECKED = [
    (salaries.salary_rankings_job, salaries.SALARY_RANKINGS_SQL),
    (salaries.salary_extremes_job, salaries.SALARY_EXTREMES_SQL),
    (salaries.salary_arg_extremes_job, salaries.SALARY_ARG_EXTREMES_SQL),
    (salaries.salary_group_stats_job, salaries.SALARY_GROUP_STATS_SQL),
    (salaries.salary_missing_cells_job, salaries.SALARY_MISSING_CELLS_SQL),
    (trends.smoothed_trends_job, trends.SMOOTHED_TRENDS_SQL),
    (trends.tag_post_totals_job, trends.TAG_POST_TOTALS_SQL),
    (trends.tag_posts_first_last_job, trends.TAG_POSTS_FIRST_LAST_SQL),
    (trends.tag_share_by_month_job, trends.TAG_SHARE_BY_MONTH_SQL),
    (trends.tag_year_over_year_job, trends.TAG_YEAR_OVER_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("copy", ["small", "odd"])
def test_matches_sql(spark, job, sql, copy, request):
    folder = request.getfixturevalue(copy)
    assert_same_rows(job(spark, folder), folder, sql)


def test_rolling_mean_hand_case(spark):
    rows = [(f"2020-{m:02d}-01 00:00:00", "t", m) for m in range(1, 8)]
    df = spark.createDataFrame(rows, "date string, tag string, posts long")
    got = [r.rolling_mean for r in trends.smoothed_trends(df).orderBy("date").collect()]
    assert got == [None] * 5 + [3.5, 4.5]


def test_grid_fills_zeros(spark):
    rows = [("2020-01-01 00:00:00", "a", 1), ("2020-02-01 00:00:00", "b", 2)]
    df = spark.createDataFrame(rows, "date string, tag string, posts long")
    got = {(r.date, r.tag): r.posts for r in trends.smoothed_trends(df).collect()}
    assert got == {(dt.datetime(2020, 1, 1), "a"): 1, (dt.datetime(2020, 1, 1), "b"): 0,
                   (dt.datetime(2020, 2, 1), "a"): 0, (dt.datetime(2020, 2, 1), "b"): 2}


def test_repeated_pair_fails(spark):
    rows = [("2020-01-01 00:00:00", "a", 1), ("2020-01-01 00:00:00", "a", 2)]
    df = spark.createDataFrame(rows, "date string, tag string, posts long")
    with pytest.raises(Exception, match="repeated pair"):
        trends.smoothed_trends(df).collect()
    with pytest.raises(Exception, match="repeated pair"):
        trends.tag_posts_wide(df).collect()


def test_wide_table_round_trip(spark, small):
    posts = spark.read.parquet(f"{small}/tag_posts.parquet")
    wide = trends.tag_posts_wide(posts)
    tags = sorted(r.tag for r in posts.select("tag").distinct().collect())
    assert wide.columns == ["date"] + tags
    cells = sum(1 for r in wide.collect() for t in tags if r[t] is not None)
    assert cells == posts.count()


def test_first_last_small_table(spark):
    rows = [("2020-01-01 00:00:00", "b", 1), ("2020-01-01 00:00:00", "a", 2), ("2019-01-01 00:00:00", "z", 3)]
    df = spark.createDataFrame(rows, "date string, tag string, posts long")
    got = sorted((r.which_end, r.rank, r.tag) for r in trends.tag_posts_first_last(df).collect())
    assert got == [("head", 1, "z"), ("head", 2, "a"), ("head", 3, "b"),
                   ("tail", 1, "z"), ("tail", 2, "a"), ("tail", 3, "b")]


def test_rankings_ties_and_footnote(spark):
    rows = [(0, "A", 1.0, 2.0, 10.0, 1.0, 1.0, 20.0, "S"), (1, "B", 1.0, 2.0, 10.0, 1.0, 1.0, 20.0, "S"),
            (2, "note", None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "row_id long, major string, start_median double, mid_median double, "
                                     "mid_p10 double, mid_p25 double, mid_p75 double, mid_p90 double, major_group string")
    got = salaries.salary_rankings(df).where("ranking = 'highest_spread'").orderBy("rank").collect()
    assert [(r.rank, r.row_id, r.value) for r in got] == [(1, 0, 10.0), (2, 1, 10.0)]
