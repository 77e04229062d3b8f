"""Brokerage jobs against SQL statements or brute-force Python versions."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from sparkfolio.operators.sequence import dense_ids
from sparkfolio.plans import brokerage
from tests.conftest import assert_same_rows

SQL_CHECKED = [
    (brokerage.validate_trade_requests_job, brokerage.VALIDATE_TRADE_REQUESTS_SQL, ["small", "odd"]),
    (brokerage.net_positions_job, brokerage.NET_POSITIONS_SQL, ["small", "odd"]),
    (brokerage.account_valuation_job, brokerage.ACCOUNT_VALUATION_SQL, ["small", "odd"]),
    (brokerage.symbol_existence_job, brokerage.SYMBOL_EXISTENCE_SQL, ["small", "odd"]),
    (brokerage.symbol_daily_volume_job, brokerage.SYMBOL_DAILY_VOLUME_SQL, ["small", "odd"]),
    (brokerage.top_holders_per_symbol_job, brokerage.TOP_HOLDERS_PER_SYMBOL_SQL, ["small", "odd"]),
    (brokerage.daily_portfolio_value_job, brokerage.DAILY_PORTFOLIO_VALUE_SQL, ["small"]),
]
CASES = [(j, s, c) for j, s, copies in SQL_CHECKED for c in copies]


@pytest.mark.parametrize("job,sql,copy", CASES, ids=[f"{j.__name__}-{c}" for j, _, c in CASES])
def test_matches_sql(spark, job, sql, copy, request):
    folder = request.getfixturevalue(copy)
    assert_same_rows(job(spark, folder), folder, sql)


WHOLE = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
DECIMAL = re.compile(r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\s*$")


def _usable_quotes(payload_rows):
    out = defaultdict(list)
    for p in payload_rows:
        if p.endpoint != "quote" or p.status != 200 or p.payload is None:
            continue
        try:
            body = json.loads(p.payload)
        except ValueError:
            continue
        if not isinstance(body, dict) or body.get("symbol") is None or body.get("companyName") is None:
            continue
        price = body.get("latestPrice")
        text = None if price is None or isinstance(price, bool) else str(price)
        if text is None or not DECIMAL.match(text):
            continue
        value = Decimal(DECIMAL.match(text).group(1)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        out[body["symbol"].upper()].append((p.fetched_at, p.fetch_id, value, body["companyName"]))
    return out


def brute_force_settlement(requests, accounts, trades, payloads):
    """Straightforward per-user loop over the rules, for comparison."""
    quotes = _usable_quotes(payloads)
    cash = {a.user_id: a.cash for a in accounts}
    hold = defaultdict(int)
    for t in trades:
        hold[(t.user_id, t.symbol.strip(" ").upper())] += t.shares
    unique = {r.request_id: r for r in requests}
    result = {}
    by_user = defaultdict(list)
    for r in unique.values():
        by_user[r.user_id].append(r)
    for user, rows in by_user.items():
        c = cash.get(user)
        for r in sorted(rows, key=lambda r: (r.ts, r.request_id)):
            sym = None if r.symbol is None else r.symbol.strip(" ").upper()
            m = WHOLE.match(r.shares) if r.shares is not None else None
            n = int(m.group(1)) if m else None
            cands = [q for q in quotes.get(sym, []) if q[0] <= r.ts] if sym else []
            price = max(cands)[2] if cands else None
            pos = hold[(user, sym)] if sym else None
            reason = None
            if c is None:
                reason = "unknown_user"
            elif not sym:
                reason = "missing_symbol"
            elif price is None:
                reason = "unknown_symbol"
            elif n is None:
                reason = "not_integer"
            elif r.side == "buy":
                if n <= 0:
                    reason = "not_positive"
                elif n * price > c:
                    reason = "insufficient_cash"
                else:
                    c -= n * price
                    hold[(user, sym)] += n
            else:
                if pos <= 0:
                    reason = "no_position"
                elif n <= 0:
                    reason = "not_positive"
                elif n > pos:
                    reason = "insufficient_shares"
                else:
                    c += n * price
                    hold[(user, sym)] -= n
            result[r.request_id] = (sym, n, price, "rejected" if reason else "accepted", reason, c,
                                    hold[(user, sym)] if sym else None)
    return result


@pytest.mark.parametrize("stretch_rows", [brokerage.STRETCH_ROWS, 200])
@pytest.mark.parametrize("copy", ["small", "odd"])
def test_settlement_matches_brute_force(spark, copy, stretch_rows, request):
    """With 200 rows to a stretch, the busiest user's requests are decided in several tasks."""
    folder = request.getfixturevalue(copy)
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet")
    decisions = brokerage.settle_trades(read("trade_requests"), read("accounts"), read("trades"),
                                        read("api_payloads"), stretch_rows).collect()
    want = brute_force_settlement(read("trade_requests").collect(), read("accounts").collect(),
                                  read("trades").collect(), read("api_payloads").collect())
    assert len(decisions) == len(want)
    for d in decisions:
        assert (d.symbol, d.shares, d.price, d.status, d.reason, d.cash_after, d.position_after) \
            == want[d.request_id], d
        if d.cash_after is not None:
            assert d.cash_after >= 0


def test_settlement_hand_case(spark):
    # Made-up accounts, quotes and requests for the test.
    accounts = spark.createDataFrame([(7, "u", Decimal("1000"))], "user_id long, username string, cash decimal(18,4)")
    trades = spark.createDataFrame([], "txn_id long, user_id long, company_name string, symbol string, "
                                       "shares long, price decimal(18,4), transaction_type string, "
                                       "transaction_date timestamp_ntz")
    payloads = spark.createDataFrame(
        [(1, "2021-01-01 00:00:00", "quote", "ABC", 200,
          '{"symbol": "ABC", "companyName": "Abc", "latestPrice": 100}')],
        "fetch_id long, fetched_at string, endpoint string, symbol string, status long, payload string"
    ).withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))
    reqs = spark.createDataFrame(
        [(i, f"2021-01-02 10:00:0{i}", 7, side, " abc", n) for i, (side, n) in
         enumerate([("buy", "5"), ("buy", "6"), ("buy", "5"), ("sell", "8"), ("sell", "3")])],
        "request_id long, ts string, user_id long, side string, symbol string, shares string"
    ).withColumn("ts", F.to_timestamp_ntz("ts"))
    got = brokerage.settle_trades(reqs, accounts, trades, payloads).orderBy("request_id").collect()
    assert [g.reason for g in got] == [None, "insufficient_cash", None, None, "insufficient_shares"]
    assert got[-1].cash_after == Decimal("800.0000") and got[-1].position_after == 2


@pytest.mark.parametrize("copy", ["small", "odd"])
def test_ledger_ids_dense_and_increasing(spark, copy, request):
    folder = request.getfixturevalue(copy)
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet")
    decisions = brokerage.settle_trades(read("trade_requests"), read("accounts"), read("trades"),
                                        read("api_payloads"))
    rows = brokerage.ledger_rows(decisions, read("trades")).orderBy("txn_id").collect()
    start = read("trades").agg(F.max("txn_id")).first()[0] + 1
    assert [r.txn_id for r in rows] == list(range(start, start + len(rows)))
    assert [r.transaction_date for r in rows] == sorted(r.transaction_date for r in rows)


def test_dense_ids_many_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"))
    got = dense_ids(df, [F.col("k")], 5, "n").collect()
    assert sorted((r.k, r.n) for r in got) == [(k, k + 5) for k in range(1000)]


def test_trade_history_prices(spark, small):
    trades = spark.read.parquet(f"{small}/trades.parquet")
    got = brokerage.trade_history(trades, 1).collect()
    want = trades.where("user_id = 1").collect()
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want)):
        q = w.price.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert g.price_text == f"${q:,.2f}"


def test_approx_traders_within_bounds(spark, odd):
    trades = spark.read.parquet(f"{odd}/trades.parquet")
    got = brokerage.approx_distinct_traders_per_symbol(trades).collect()
    exact = (trades.groupBy(F.upper(F.trim("symbol")).alias("symbol"),
                            F.trunc("transaction_date", "month").alias("month"))
             .agg(F.countDistinct("user_id").alias("d"), F.count("*").alias("n")).collect())
    e = {(r.symbol, r.month): r for r in exact}
    assert len(got) == len(e)
    for r in got:
        x = e[(r.symbol, r.month)]
        assert r.trades == x.n and r.traders <= r.trades and abs(r.traders - x.d) <= 0.05 * x.d


def test_only_very_busy_users_are_cut_into_stretches(spark):
    """Made-up requests: deciding 250,000 of them in one task takes less time than rounds over stretches."""
    requests = spark.range(250_000).selectExpr("1L AS user_id", "timestamp_ntz'2024-01-01' + make_dt_interval(CAST(id % 9 AS INT)) AS ts")
    assert brokerage.busy_days(requests).isEmpty()
    assert brokerage.busy_days(requests, 100_000).count() == 9
