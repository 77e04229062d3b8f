"""Reports checked against their SQL, or against a plain loop over rows that the test makes up."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from sparkfolio.functions import is_email, is_json
from sparkfolio.operators.settlement import settle
from sparkfolio.plans import blog, brokerage, covid, gains, housing, messages, salaries, trends
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("copy", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [
    (covid.death_rate_by_coverage_job, covid.DEATH_RATE_BY_COVERAGE_SQL),
    (salaries.salary_group_counts_job, salaries.SALARY_GROUP_COUNTS_SQL),
    (salaries.salary_row_lookup_job, salaries.SALARY_ROW_LOOKUP_SQL),
    (trends.tag_chart_series_job, trends.TAG_CHART_SERIES_SQL),
    (messages.validate_contact_messages_job, messages.VALIDATE_CONTACT_MESSAGES_SQL),
])
def test_report_matches_sql(spark, copy, job, sql, request):
    folder = request.getfixturevalue(copy)
    assert_same_rows(job(spark, folder), folder, sql)


def test_chart_series_of_chosen_tags(spark):
    posts = spark.createDataFrame([("2020-01-01 00:00:00", "a", 3), ("2020-02-01 00:00:00", "b", 4)], "date string, tag string, posts bigint")
    assert sorted((r.date.month, r.posts) for r in trends.tag_chart_series(posts, ["a", "a"]).collect()) == [(1, 3), (2, 0)]
    with pytest.raises(ValueError):
        trends.tag_chart_series(posts, ["a", "c"])


def test_gains_match_a_queue_of_purchases(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), rng.choice(["A", " a", "B"]), rng.choice([-7, -3, -1, 0, 2, 4, 5]), Decimal(rng.randrange(1, 90000)) / 10000,
             datetime(2024, 1, 1) + timedelta(days=rng.randrange(40))) for i in range(600)]
    trades = spark.createDataFrame(rows, "txn_id bigint, user_id bigint, symbol string, shares bigint, price decimal(18,4), transaction_date timestamp_ntz")
    lots, want = defaultdict(list), {}
    for i, user, symbol, shares, price, _day in sorted(rows, key=lambda r: (r[5], r[0])):
        own = lots[user, symbol.strip().upper()]
        own += [price] * max(shares, 0)
        if shares < 0:
            out, own[:] = own[:-shares], own[-shares:]
            want[i] = (-shares, len(out), sum(out), len(out) * price, len(out) * price - sum(out))
    got = {r.txn_id: (r.sold, r.covered, r.cost, r.proceeds, r.gain) for r in gains.realised_gains(trades).collect()}
    assert got == want


def test_post_history_ends_in_the_merged_posts(spark, small):
    versions = blog.post_history_job(spark, small).collect()
    merged = blog.apply_post_changes(*blog._tables(spark, small)).collect()
    text = lambda r: (r.id, r.user_name, r.title, r.subtitle, r.img_url, r.body)
    assert sorted(text(v) for v in versions if v.valid_to is None) == sorted(map(text, merged))
    by_key = {(v.id, v.version): v for v in versions}
    assert len(by_key) == len(versions) > len(merged)
    for v in versions:
        assert v.version == 1 or v.valid_from == by_key[v.id, v.version - 1].valid_to


def test_price_index_matches_least_squares(spark):
    quarters = [date(2020, 1, 5), date(2020, 4, 5), date(2020, 7, 5), date(2021, 1, 5), date(2022, 1, 5), date(2022, 4, 5)]
    # Parcels sold twice; the last two quarters are linked to each other only.
    pairs = [(0, 1, 200.0, 260.0), (0, 2, 300.0, 330.0), (1, 2, 500.0, 450.0), (2, 3, 150.0, 400.0), (4, 5, 200.0, 400.0), (0, 3, 100.0, 900.0)]
    rows = [(2 * i + k, f"P{i}", datetime(d.year, d.month, d.day), p, f"L{i}{k}", None)
            for i, (a, b, x, y) in enumerate(pairs) for k, (d, p) in enumerate([(quarters[a], x), (quarters[b], y)])]
    sales = spark.createDataFrame(rows, "unique_id bigint, parcel_id string, sale_date timestamp_ntz, sale_price double, legal_reference string, property_address string")
    design = np.array([[(c == b) * 1.0 - (c == a) for c in (1, 2, 3)] for a, b, _, _ in pairs[:4]])
    level = np.linalg.lstsq(design, np.array([math.log(y / x) for _, _, x, y in pairs[:4]]), rcond=None)[0]
    got = [r.price_index for r in housing.housing_price_index(sales).orderBy("quarter").collect()]
    assert got[:4] == pytest.approx([100, *(100 * np.exp(level))]) and got[4:] == [None, None]
    assert housing.housing_price_index(sales.limit(0)).count() == 0


def test_emails_and_json(spark):
    emails = {"a@b": True, " A.b+c'd@x-1.org\n": True, "a@b..c": False, "a@-b": False, "a@b@c": False, "@b": False, "a b@c": False,
              f"a@{'x' * 63}": True, f"a@{'x' * 64}": False, None: False}
    texts = {'{"a": 1, "a": 2}': True, "12 errors": False, "12": True, "": False, "1, 2": False, "1] x": False, '{"a": "it\'s"}': True,
             "{'a': 1}": False, None: False}
    for rule, cases in ((is_email, emails), (is_json, texts)):
        rows = spark.createDataFrame([(c,) for c in cases], "c string")
        assert {r.c: r.ok for r in rows.select("c", rule("c").alias("ok")).collect()} == cases


def test_settlement_keeps_large_share_counts(spark):
    at = datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, 1, at, "buy", "A", 9007199254740993, Decimal("0.0001"), "Co"), (2, 1, at, "buy", "A", None, Decimal(1), "Co"),
                                      (3, 1, at, "buy", "A", 9223372036854775807, Decimal(1), "Co")],
                                     "request_id bigint, user_id bigint, ts timestamp_ntz, side string, symbol string, shares bigint, price decimal(18,4), company_name string")
    accounts = spark.createDataFrame([(1, Decimal(10) ** 13)], "user_id bigint, cash decimal(18,4)")
    got = settle(requests, accounts, spark.createDataFrame([], "user_id bigint, symbol string, position bigint")).orderBy("request_id").collect()
    assert [(r.shares, r.reason, r.position_after) for r in got] == [
        (9007199254740993, None, 9007199254740993), (None, "not_integer", 9007199254740993), (9223372036854775807, "insufficient_cash", 9007199254740993)]


def test_portfolio_values_small_prices_and_large_holdings(spark):
    at = datetime(2024, 1, 1)
    trades = spark.createDataFrame([(1, 1, "A", 1_000_000, at), (2, 2, "B", 2_000_000_000, at)],
                                   "txn_id bigint, user_id bigint, symbol string, shares bigint, transaction_date timestamp_ntz")
    closes = spark.createDataFrame([("A", date(2024, 1, 1), 0.00000049), ("B", date(2024, 1, 1), 6000.0)], "symbol string, day date, close double")
    got = {r.user_id: r.holdings_value for r in brokerage.daily_portfolio_value(trades, closes).collect()}
    assert got == {1: pytest.approx(0.49), 2: pytest.approx(1.2e13)}
