"""Profiling operators and the table profile job."""

from __future__ import annotations

import math

import pytest

from sparkfolio.operators import profiling
from sparkfolio.plans import profiles
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("copy", ["small", "odd"])
def test_profile_matches_sql(spark, copy, request):
    folder = request.getfixturevalue(copy)
    assert_same_rows(profiles.table_profile_job(spark, folder), folder, profiles.TABLE_PROFILE_SQL)


def test_profile_counts_nan_as_missing_and_empty_table(spark):
    df = spark.createDataFrame([(1.0, "a"), (math.nan, None), (None, "c")], "x double, y string")
    got = {r.column_name: r for r in profiling.column_profile(df, "t").collect()}
    assert got["x"].non_null_count == 1 and got["y"].non_null_count == 2 and got["x"].any_missing
    empty = spark.createDataFrame([], "x double")
    rows = profiling.column_profile(empty, "e").collect()
    assert rows[0].row_count == 0 and rows[0].any_missing is False
    assert profiling.any_missing(empty).first().any_missing is False


def test_arg_extreme_ties_and_nulls(spark):
    df = spark.createDataFrame([(0, None), (1, 5.0), (2, 7.0), (4, 7.0)], "row_id long, v double")
    assert profiling.arg_extreme(df, "v", "row_id", True).first().row_id == 2
    assert profiling.arg_extreme(df, "v", "row_id", False).first().row_id == 1
    none = df.where("v IS NULL")
    assert profiling.arg_extreme(none, "v", "row_id", True).count() == 0


def test_null_mask_drop_fill(spark):
    df = spark.createDataFrame([(1.0, 2), (math.nan, None)], "a double, b long")
    assert [tuple(r) for r in profiling.null_mask(df).collect()] == [(False, False), (True, True)]
    assert profiling.drop_missing(df).count() == 1
    assert [tuple(r) for r in profiling.fill_missing(df, 0).collect()] == [(1.0, 2), (0.0, 0)]
