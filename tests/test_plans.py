"""Physical-plan checks: pushdown, pruning, partial limits before shuffles, and Python only where
it is needed."""

from __future__ import annotations

import re

from sparkfolio.plans import brokerage, covid, housing, trends


def physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    cases = spark.read.parquet(f"{small}/covid_cases.parquet")
    plan = physical(covid.country_panel(cases))
    assert "PushedFilters: [IsNotNull(continent)]" in plan
    assert "icu_patients" not in plan and "iso_code" not in plan
    history = physical(brokerage.trade_history(spark.read.parquet(f"{small}/trades.parquet"), 1))
    assert re.search(r"PushedFilters: \[IsNotNull\(user_id\), EqualTo\(user_id,1\)\]", history)


def test_flagship_has_no_global_window_and_cuts_repeats_early(spark, small):
    read = lambda t: spark.read.parquet(f"{small}/{t}.parquet")
    plan = physical(covid.vaccination_coverage(read("covid_cases"), read("covid_vaccinations")))
    assert "SinglePartition" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_settlement_runs_python_only_in_the_fold(spark, small):
    read = lambda t: spark.read.parquet(f"{small}/{t}.parquet")
    plan = physical(brokerage.settle_trades(read("trade_requests"), read("accounts"), read("trades"),
                                            read("api_payloads")))
    assert plan.count("MapInPandas") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_cleaning_and_trends_stay_in_the_jvm(spark, small):
    sales = spark.read.parquet(f"{small}/housing_sales.parquet")
    plan = physical(housing.clean_housing(sales))
    assert "Python" not in plan
    posts = spark.read.parquet(f"{small}/tag_posts.parquet")
    plan = physical(trends.tag_share_by_month(posts))
    assert "Python" not in plan


def test_month_grid_is_dealt_to_tasks_before_it_is_sorted(spark, small):
    """The list of tags is short; the grid of tags and months is not."""
    plan = physical(trends.smoothed_trends(spark.read.parquet(f"{small}/tag_posts.parquet")))
    sort_to_grid = plan[plan.index("Window"):plan.index("Generate explode")]
    assert "Exchange hashpartitioning(tag" in sort_to_grid
