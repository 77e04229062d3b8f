"""Generic operators on small hand-made tables, including NULLs, repeats and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkfolio.functions import (dollars, first_present, format_amount, move_signal, percent, recode,
                                  signed_trade, whole_number)
from sparkfolio.operators import aggregates, changes, relational, reshape, windows
from sparkfolio.operators.asof import asof_join
from sparkfolio.sources.sinks import stage_table


def test_whole_numbers_and_percent(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), ("1.5",), ("+7",), ("-3",), ("1e3",), ("２",), (None,)], "s string")
    assert [r[0] for r in df.select(whole_number("s")).collect()] == [12, None, None, 7, -3, None, None, None]
    p = spark.createDataFrame([(50.0, 200.0), (1.0, 0.0), (None, 5.0)], "n double, d double")
    assert [r[0] for r in p.select(percent("n", "d")).collect()] == [25.0, None, None]


def test_recode_and_formatting(spark):
    df = spark.createDataFrame([("Y",), ("n ",), ("Yes",), ("maybe",), (None,)], "v string")
    got = [r[0] for r in df.select(recode("v", {"Y": "Yes", "N": "No"})).collect()]
    assert got == ["Yes", "No", "Yes", "maybe", None]
    money = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("-1234.5"),), (Decimal("2.675"),)], "m decimal(18,4)")
    assert [r[0] for r in money.select(dollars("m")).collect()] == ["$1,234.50", "$-1,234.50", "$2.68"]
    assert money.select(format_amount("m")).first()[0] == "1,234.50"
    assert spark.range(1).select(first_present(F.lit(None), F.lit(3))).first()[0] == 3


def test_signed_trade_and_signal(spark):
    df = spark.createDataFrame([("buy", 3, Decimal("2.5")), ("sell", 2, Decimal("4"))], "side string, n long, p decimal(18,4)")
    got = [tuple(r[0]) for r in df.select(signed_trade("side", "n", "p")).collect()]
    assert got == [(3, Decimal("-7.5000")), (-2, Decimal("8.0000"))]
    s = spark.createDataFrame([(1.0, 5.5), (-1.0, -6.5), (0.0, None)], "c double, p double")
    assert [tuple(r[0]) for r in s.select(move_signal("c", "p")).collect()] == [
        (6, "\U0001F4C8", True), (-6, "\U0001F4C9", True), (None, None, False)]


def test_keyed_changes(spark):
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id long, name string, v long")
    new = spark.createDataFrame([(2, "x", 1, 0), (3, "c", 30, 2), (3, "d", 31, 1)], "id long, name string, v long, seq int")
    table, rejected = changes.insert_unique(base, new.drop("seq"), "id", [F.col("v").desc()])
    assert sorted(tuple(r) for r in table.collect()) == [(1, "a", 10), (2, "b", 20), (3, "d", 31)]
    assert sorted(tuple(r) for r in rejected.collect()) == [(2, "x", 1), (3, "c", 30)]
    upd = spark.createDataFrame([(1, None, 1), (1, "z", 0), (9, "q", 0)], "id long, name string, seq int")
    got = changes.update_by_key(base, upd, "id", [F.col("seq").desc()], ["name"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, None, 10), (2, "b", 20)]
    keys = spark.createDataFrame([(2,), (2,), (None,), (7,)], "id long")
    assert [r.id for r in changes.delete_by_key(base, keys, "id").collect()] == [1]
    appended = changes.append_rows(base, spark.createDataFrame([("e",), ("f",)], "name string"), "id",
                                   [F.col("name")], {"v": F.lit(0)})
    assert sorted(tuple(r) for r in appended.collect())[-2:] == [(3, "e", 0), (4, "f", 0)]
    upd2 = changes.update_where(base, {"v": F.lit(1.9)}, F.col("id") == 1)
    assert upd2.schema["v"].dataType.simpleString() == "bigint"


def test_aggregates_skip_text_and_keep_null_groups(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("a", None, "y"), (None, 3.0, None)], "g string, v double, t string")
    assert sorted([tuple(r) for r in aggregates.group_sum(df, ["g"]).collect()], key=repr) == [("a", 1.0), (None, 3.0)]
    assert sorted([tuple(r) for r in aggregates.group_count(df, ["g"]).collect()], key=repr) == [("a", 1, 2), (None, 1, 0)]
    one = aggregates.global_ratio(df.where("g = 'zzz'"), "v", "v").collect()
    assert len(one) == 1 and one[0].rate is None


def test_pivot_and_unpivot(spark):
    df = spark.createDataFrame([("m1", "b.x", 1), ("m1", "a", 2), ("m2", "a", 3)], "m string, t string, n long")
    wide = reshape.pivot_wide(df, "m", "t", "n")
    assert wide.columns == ["m", "a", "b.x"]
    long = reshape.series_long(wide, "m", ["a", "b.x"])
    assert long.count() == 4 and long.where("value IS NULL").count() == 1
    dup = spark.createDataFrame([("m1", "a", 1), ("m1", "a", 2)], "m string, t string, n long")
    with pytest.raises(Exception, match="repeated pair"):
        reshape.pivot_wide(dup, "m", "t", "n").collect()


def test_ordering_helpers(spark):
    df = spark.createDataFrame([(i, None if i == 3 else i % 4) for i in range(8)], "id long, v long")
    assert [r.id for r in relational.tail_rows(df, ["id"], 3).collect()] == [5, 6, 7]
    assert [r.id for r in relational.head_rows(df, [F.col("id").desc()], 2).collect()] == [7, 6]
    assert relational.sort_rows(df, [2, 1]).first().id == 3
    assert relational.row_at(df, "id", 4, ["v"]).first().v == 0
    assert relational.filter_keys(df, v=1).count() == 2


def test_dedupe_keep_first_null_keys_group(spark):
    df = spark.createDataFrame([(9, None, "a"), (4, None, "a"), (5, "k", "a")], "id long, k string, w string")
    got = windows.dedupe_keep_first(df, ["k", "w"], [F.col("id")])
    assert sorted(r.id for r in got.collect()) == [4, 5]


def test_asof_join_ties_chunks_and_nulls(spark):
    left = spark.createDataFrame(
        [(1, "A", dt.datetime(2021, 1, 1, 10)), (2, "A", dt.datetime(2021, 1, 3, 9)), (3, "B", dt.datetime(2021, 1, 1)),
         (4, None, dt.datetime(2021, 1, 1)), (5, "A", dt.datetime(2021, 1, 1, 8))],
        "id long, k string, t timestamp_ntz")
    right = spark.createDataFrame(
        [("A", dt.datetime(2021, 1, 1, 10), 1, 1.0), ("A", dt.datetime(2021, 1, 1, 10), 2, 2.0),
         ("A", dt.datetime(2021, 1, 2, 0), 3, 3.0)], "k string, t2 timestamp_ntz, fid long, v double")
    got = {r.id: r.v for r in asof_join(left, right, "k", "t", "t2", "fid", ["v"], chunk=F.to_date).collect()}
    assert got == {1: 2.0, 2: 3.0, 3: None, 4: None, 5: None}


def test_stage_table_replaces(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.9)], "s string, x double")
    first = stage_table(df, "t_stage", "s STRING, x BIGINT", str(tmp_path / "one"))
    again = stage_table(df, "t_stage", "s STRING, x BIGINT", str(tmp_path / "two"))
    assert first.count() == 1 and again.count() == 1 and again.first().x == 1


def test_joins_and_rule_validation(spark):
    from sparkfolio.functions import is_url
    from sparkfolio.operators.validation import required_or_length, validate_rows
    left = spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "k long, v string")
    dim = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k long, w string")
    assert relational.equi_join(left, dim.distinct(), ["k"]).count() == 2
    assert relational.lookup_join(left, dim.distinct(), "k").count() == 3
    known, unknown = relational.split_by_existence(left, dim, "k")
    assert sorted(r.k for r in known.collect()) == [1, 2] and [r.v for r in unknown.collect()] == ["c"]
    # Made-up form posts for the test.
    forms = spark.createDataFrame([("   ", "http://a.org"), ("abcd", "not a url"), ("abcdefghijklmnop", None)],
                                  "user string, url string")
    got = validate_rows(forms, [("username", required_or_length("user", 4, 15).isNotNull()),
                                ("url", ~is_url("url"))]).collect()
    assert [(r.failures, r.valid) for r in got] == [(["username"], False), (["url"], False), (["username", "url"], False)]
