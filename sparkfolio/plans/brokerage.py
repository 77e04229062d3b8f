"""Brokerage jobs: request validation, settlement, the ledger, positions, valuation and volume.

Tables: ``accounts`` (cash per user), ``trade_requests`` (buy and sell form posts as delivered,
repeats included), ``trades`` (the ledger of executed trades, shares signed) and the saved quote
responses in ``api_payloads``. Symbols arrive as typed, so every job trims and upper-cases them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions import dollars, is_blank, normalize_symbol, whole_number
from sparkfolio.operators.asof import asof_join, day_chunk
from sparkfolio.operators.relational import first_per_key, top_n_per_key
from sparkfolio.operators.sequence import dense_ids
from sparkfolio.operators.settlement import DECISION_FIELDS, settle
from sparkfolio.operators.stretches import STRETCH_ROWS, busy_days
from sparkfolio.plans.market import (
    DAILY_CLOSES_SQL,
    QUOTE_SNAPSHOT_SQL,
    QUOTES_SQL,
    daily_closes,
    quote_snapshot,
)
from sparkfolio.session import checkpoint_root, new_output_dir
from sparkfolio.sources.payloads import quotes
from sparkfolio.sources.sinks import write_snapshot
from sparkfolio.sources.tables import read_table

# Rows of a table broadcast to every task without a second thought.
BROADCAST_ROWS = 5_000_000
# Ledger labels of a buy and a sell.
BUY_LABEL = "Buy"
SELL_LABEL = "sell"


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id. Repeated deliveries are identical copies, so a hash distinct over
    the whole row removes them (combining map-side) without picking among columns."""
    return requests.distinct()


def holdings(trades: DataFrame) -> DataFrame:
    """Net shares per (user_id, symbol) over the ledger."""
    return (trades.groupBy("user_id", normalize_symbol("symbol").alias("symbol"))
            .agg(F.sum("shares").alias("shares")))


# --- request validation -----------------------------------------------------------------------

def request_failures(requests: DataFrame) -> DataFrame:
    """Tag each request with the form rules it fails, at most one per field, in rule order."""
    shares = whole_number("shares")
    failures = F.array_compact(F.array(
        F.when(~F.col("side").isin("buy", "sell") | F.col("side").isNull(), F.lit("bad_side")),
        F.when(is_blank("symbol"), F.lit("missing_symbol")),
        F.when(shares.isNull(), F.lit("not_integer")).when(shares <= 0, F.lit("not_positive"))))
    return (unique_requests(requests)
            .select("request_id", "user_id", "ts", failures.alias("failures"))
            .withColumn("valid", F.size("failures") == 0))


def validate_trade_requests_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tag every request; write valid and rejected requests to separate outputs."""
    out = output or new_output_dir(spark, "trade_request_checks")
    tagged = write_snapshot(request_failures(read_table(spark, folder, "trade_requests")), f"{out}/all")
    tagged.where("valid").write.parquet(f"{out}/valid")
    tagged.where("NOT valid").write.parquet(f"{out}/rejected")
    return tagged


_WHOLE = r"TRY_CAST(regexp_extract({0}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"

VALIDATE_TRADE_REQUESTS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, user_id, ts, side, symbol, shares FROM trade_requests),
f AS (
  SELECT request_id, user_id, ts, list_filter([
    CASE WHEN side IS NULL OR side NOT IN ('buy', 'sell') THEN 'bad_side' END,
    CASE WHEN symbol IS NULL OR NOT regexp_matches(symbol, '\S') THEN 'missing_symbol' END,
    CASE WHEN """ + _WHOLE.format("shares") + r""" IS NULL THEN 'not_integer'
         WHEN """ + _WHOLE.format("shares") + r""" <= 0 THEN 'not_positive' END
  ], lambda x: x IS NOT NULL) AS failures FROM r
)
SELECT request_id, user_id, ts, failures, len(failures) = 0 AS valid FROM f
"""


# --- settlement -------------------------------------------------------------------------------

def priced_requests(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Requests with parsed shares and the latest usable quote at or before each request (an
    as-of lookup chunked by day). Repeated deliveries are kept; the fold decides each once."""
    reqs = requests.select("request_id", "user_id", "ts", "side", normalize_symbol("symbol").alias("symbol"),
                           whole_number("shares").alias("shares"))
    q = quotes(payloads).select("symbol", "fetched_at", "fetch_id", "price", F.col("name").alias("company_name"))
    return asof_join(reqs, q, "symbol", "ts", "fetched_at", "fetch_id", ["price", "company_name"], chunk=day_chunk)


def settle_trades(requests: DataFrame, accounts: DataFrame, trades: DataFrame,
                  payloads: DataFrame, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Decide every request in (ts, request_id) order per user; one row per request_id with the
    decision, the reason and the user's cash and position after it (plus the quote's company
    name, used for the ledger). A user with more than ``stretch_rows`` requests is spread over tasks."""
    opening = holdings(trades).select("user_id", "symbol", F.col("shares").alias("position"))
    return settle(priced_requests(requests, payloads), accounts, opening, busy=busy_days(requests, stretch_rows))


def ledger_rows(decisions: DataFrame, trades: DataFrame) -> DataFrame:
    """Accepted decisions as ledger rows with new increasing ids after the ledger's largest."""
    accepted = decisions.where(F.col("status") == "accepted")
    start = trades.agg(F.coalesce(F.max("txn_id"), F.lit(0)) + 1).first()[0]
    signed = F.when(F.col("side") == "buy", F.col("shares")).otherwise(-F.col("shares"))
    rows = accepted.select(
        "user_id", "company_name", "symbol", signed.alias("shares"), "price",
        F.when(F.col("side") == "buy", F.lit(BUY_LABEL)).otherwise(F.lit(SELL_LABEL)).alias("transaction_type"),
        F.col("ts").alias("transaction_date"), "request_id")
    numbered = dense_ids(rows, [F.col("transaction_date"), F.col("request_id")], start, "txn_id")
    return numbered.select(*trades.columns)


def closing_cash(decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with cash after each user's last decided request."""
    last = (first_per_key(decisions.where(F.col("cash_after").isNotNull()), ["user_id"],
                          [F.col("ts").desc(), F.col("request_id").desc()])
            .select("user_id", F.col("cash_after")))
    return (accounts.join(last, "user_id", "left")
            .withColumn("cash", F.coalesce("cash_after", "cash").cast("decimal(18,4)"))
            .select(*accounts.columns))


def settle_trades_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole settlement job: decide, append accepted trades to a new ledger snapshot, write the
    new account cash and the rejected requests. Returns the decisions."""
    out = output or new_output_dir(spark, "settlement")
    requests = read_table(spark, folder, "trade_requests")
    accounts = read_table(spark, folder, "accounts")
    trades = read_table(spark, folder, "trades")
    payloads = read_table(spark, folder, "api_payloads")
    decisions = write_snapshot(settle_trades(requests, accounts, trades, payloads), f"{out}/decisions")
    trades.unionByName(ledger_rows(decisions, trades)).write.parquet(f"{out}/ledger")
    closing_cash(decisions, accounts).write.parquet(f"{out}/accounts")
    decisions.where(F.col("status") == "rejected").write.parquet(f"{out}/rejected")
    return decisions.select(*[f.name for f in DECISION_FIELDS])


def request_rejection_summary(decisions: DataFrame) -> DataFrame:
    """Daily counts of decided requests by outcome: accepted or the rejection reason."""
    outcome = F.when(F.col("status") == "accepted", F.lit("accepted")).otherwise(F.col("reason"))
    return decisions.groupBy(F.to_date("ts").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"))


def request_rejection_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    decisions = settle_trades(read_table(spark, folder, "trade_requests"), read_table(spark, folder, "accounts"),
                              read_table(spark, folder, "trades"), read_table(spark, folder, "api_payloads"))
    return request_rejection_summary(decisions)


# --- ledger views -----------------------------------------------------------------------------

def net_positions(trades: DataFrame) -> DataFrame:
    """Net shares per user and symbol with the latest trade's company name and price."""
    latest = F.max_by(F.struct("company_name", "price"), "txn_id")
    agg = (trades.groupBy("user_id", normalize_symbol("symbol").alias("symbol"))
           .agg(F.sum("shares").alias("shares"), latest.alias("__l"), F.count(F.lit(1)).alias("trades")))
    return agg.select("user_id", "symbol", "shares", "__l.company_name", "__l.price", "trades")


NET_POSITIONS_SQL = r"""
SELECT user_id, upper(trim(symbol)) AS symbol, CAST(SUM(shares) AS BIGINT) AS shares,
       arg_max(company_name, txn_id) AS company_name, arg_max(price, txn_id) AS price, COUNT(*) AS trades
FROM trades GROUP BY 1, 2
"""


STREAM_POSITIONS_SQL = r"""
SELECT user_id, upper(trim(symbol)) AS symbol, CAST(SUM(shares) AS BIGINT) AS shares, COUNT(*) AS trades
FROM trades GROUP BY 1, 2
"""


def account_valuation(accounts: DataFrame, trades: DataFrame, payloads: DataFrame) -> DataFrame:
    """Cash plus every non-zero holding at its latest usable quote, for every account; the value
    is NULL when a holding has no quote, and those holdings are counted."""
    held = holdings(trades).where(F.col("shares") != 0)
    prices = quote_snapshot(payloads).select("symbol", "price")
    valued = held.join(prices, "symbol", "left")
    per_user = valued.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced_positions"),
        F.sum(F.col("shares").cast("decimal(20,0)") * F.col("price")).alias("__value"))
    joined = accounts.join(per_user, "user_id", "left")
    positions = F.coalesce("positions", F.lit(0))
    unpriced = F.coalesce("unpriced_positions", F.lit(0))
    value = (F.when(unpriced > 0, F.lit(None))
             .otherwise(F.coalesce("__value", F.lit(0))).cast("decimal(38,4)"))
    return joined.select("user_id", "username", "cash", positions.alias("positions"),
                         unpriced.alias("unpriced_positions"), value.alias("holdings_value"),
                         (F.col("cash") + value).cast("decimal(38,4)").alias("total"))


ACCOUNT_VALUATION_SQL = r"""
WITH q AS (""" + QUOTE_SNAPSHOT_SQL + r"""),
h AS (
  SELECT user_id, upper(trim(symbol)) AS symbol, CAST(SUM(shares) AS BIGINT) AS shares FROM trades
  GROUP BY 1, 2 HAVING SUM(shares) <> 0
), v AS (
  SELECT h.user_id, COUNT(*) AS positions, COUNT(*) FILTER (WHERE q.price IS NULL) AS unpriced,
         SUM(CAST(h.shares AS DECIMAL(38,4)) * q.price) AS value
  FROM h LEFT JOIN q ON q.symbol = h.symbol GROUP BY 1
)
SELECT a.user_id, a.username, a.cash, coalesce(v.positions, 0) AS positions,
       coalesce(v.unpriced, 0) AS unpriced_positions,
       CAST(CASE WHEN coalesce(v.unpriced, 0) > 0 THEN NULL ELSE coalesce(v.value, 0) END AS DECIMAL(38,4)) AS holdings_value,
       CAST(a.cash + CASE WHEN coalesce(v.unpriced, 0) > 0 THEN NULL ELSE coalesce(v.value, 0) END AS DECIMAL(38,4)) AS total
FROM accounts a LEFT JOIN v ON v.user_id = a.user_id
"""


def trade_history(trades: DataFrame, user_id: int = 1) -> DataFrame:
    """One user's ledger lines with the price printed as dollars."""
    return (trades.where(F.col("user_id") == user_id)
            .select("txn_id", "symbol", "shares", dollars("price").alias("price_text"), "transaction_date"))


TRADE_HISTORY_SQL = r"""
SELECT txn_id, symbol, shares, '$' || replace(format('{:,.2f}', CAST(round(price, 2) AS DOUBLE)), ' ', '') AS price_text,
       transaction_date
FROM trades WHERE user_id = 1
"""


def symbol_existence(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Symbols named by requests, with their request counts and whether any usable quote exists."""
    reqs = (unique_requests(requests).select("request_id", normalize_symbol("symbol").alias("symbol"))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")))
    known = quotes(payloads).select("symbol").distinct().withColumn("known", F.lit(True))
    counts = reqs.groupBy("symbol").agg(F.count(F.lit(1)).alias("requests"))
    return (counts.join(known, "symbol", "left")
            .select("symbol", "requests", F.coalesce("known", F.lit(False)).alias("known")))


SYMBOL_EXISTENCE_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, upper(trim(symbol)) AS symbol FROM trade_requests),
k AS (SELECT DISTINCT symbol FROM (""" + QUOTES_SQL + r""") q
      WHERE symbol IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL)
SELECT symbol, COUNT(*) AS requests, symbol IN (SELECT symbol FROM k) AS known
FROM r WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol
"""


def symbol_daily_volume(trades: DataFrame) -> DataFrame:
    """Per symbol and day: trades, shares bought and sold, and traded value (exact decimal)."""
    return trades.groupBy(normalize_symbol("symbol").alias("symbol"),
                          F.to_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(F.when(F.col("shares") > 0, F.col("shares"))), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(F.when(F.col("shares") < 0, -F.col("shares"))), F.lit(0)).alias("sold"),
        F.sum(F.abs("shares").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,4)").alias("notional"))


SYMBOL_DAILY_VOLUME_SQL = r"""
SELECT upper(trim(symbol)) AS symbol, CAST(transaction_date AS DATE) AS day, COUNT(*) AS trades,
       CAST(coalesce(SUM(CASE WHEN shares > 0 THEN shares END), 0) AS BIGINT) AS bought,
       CAST(coalesce(SUM(CASE WHEN shares < 0 THEN -shares END), 0) AS BIGINT) AS sold,
       CAST(SUM(abs(shares) * price) AS DECIMAL(38,4)) AS notional
FROM trades GROUP BY 1, 2
"""


def top_holders_per_symbol(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the largest net long position in each symbol (ties to the lower id)."""
    longs = holdings(trades).where(F.col("shares") > 0)
    top = top_n_per_key(longs, ["symbol"], [F.col("shares").desc(), F.col("user_id")], n)
    return top.select("symbol", F.col("rank").cast("int").alias("rank"), "user_id", "shares")


TOP_HOLDERS_PER_SYMBOL_SQL = r"""
WITH h AS (SELECT user_id, upper(trim(symbol)) AS symbol, SUM(shares) AS shares FROM trades GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY shares DESC, user_id) AS rank FROM h WHERE shares > 0)
SELECT symbol, CAST(rank AS INTEGER) AS rank, user_id, CAST(shares AS BIGINT) AS shares FROM r WHERE rank <= 10
"""


def approx_distinct_traders_per_symbol(trades: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per symbol and month: the trade count and the number of distinct traders.

    By default the trader count is exact and still fully distributed: distinct (symbol, month,
    user) triples are reduced by a first partial aggregation and then counted, so every figure
    meets any error bound, small groups included. With ``rsd`` it is a HyperLogLog++ estimate
    with that relative standard deviation instead, which needs less shuffle for very large
    groups but can be off by one or more on small ones. It never exceeds the trade count.
    """
    symbol = normalize_symbol("symbol").alias("symbol")
    month = F.trunc("transaction_date", "month").alias("month")
    if rsd is not None:
        agg = trades.groupBy(symbol, month).agg(F.count(F.lit(1)).alias("trades"),
                                                F.approx_count_distinct("user_id", rsd).alias("__est"))
    else:
        per_user = trades.groupBy(symbol, month, "user_id").agg(F.count(F.lit(1)).alias("__n"))
        agg = per_user.groupBy("symbol", "month").agg(F.sum("__n").alias("trades"),
                                                      F.count(F.lit(1)).alias("__est"))
    return agg.select("symbol", "month", "trades", F.least("__est", "trades").alias("traders"))


def daily_portfolio_value(trades: DataFrame, closes: DataFrame,
                          broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Market value of every user's holdings on every calendar day from their first trade.

    The calendar is the set of days with closes, numbered once (bounded by the calendar). A
    trade counts from the first calendar day on or after its date. Trades are summed
    per user, symbol and day before they are brought together by user; per (user, symbol) the position is kept as intervals of constant shares and
    expanded to the calendar days it covers. The closes, carried forward per symbol to every
    calendar day, are broadcast when their size (symbols x days) is below ``broadcast_rows``,
    so the expanded rows are priced and summed per user and day inside the
    task that made them; a user's work is bounded by symbols held times calendar days, however
    many trades the user has. Each symbol's closes form one array over the calendar, and each
    holding interval takes its slice of it, so no per-day join is needed.
    """
    spark = trades.sparkSession
    checkpoint_root(spark)
    closes = closes.select("symbol", "day", "close").checkpoint()
    calendar = closes.select("day").distinct()
    numbered = calendar.withColumn("i", F.row_number().over(Window.orderBy("day")) - 1)
    bounds = numbered.agg(F.max("i"), F.max("day")).first()
    last_i, hi = bounds[0], bounds[1]
    if last_i is None:
        return spark.createDataFrame([], "user_id bigint, day date, holdings_value double, unpriced bigint")
    lo = trades.agg(F.min(F.to_date("transaction_date"))).first()[0] or hi
    # ``numbered`` has one row per calendar day and ``day_map`` one per date from the first trade
    # to the last close: both are bounded by the calendar span, never by the data, so they are
    # broadcast to every task below.
    span = spark.range(1).select(F.explode(F.sequence(F.lit(min(lo, hi)), F.lit(hi))).alias("d"))
    w_next = Window.orderBy("d").rowsBetween(0, Window.unboundedFollowing)
    day_map = (span.join(numbered.withColumnRenamed("day", "d"), "d", "left")
               .select("d", F.first("i", ignorenulls=True).over(w_next).alias("i"))
               .where(F.col("i").isNotNull()))
    dated = (trades.select("user_id", normalize_symbol("symbol").alias("symbol"), "shares",
                           F.to_date("transaction_date").alias("d"))
             .join(F.broadcast(day_map), "d"))
    changes = dated.groupBy("user_id", "symbol", "i").agg(F.sum("shares").alias("delta")).repartition("user_id")
    w_pos = Window.partitionBy("user_id", "symbol").orderBy("i")
    intervals = changes.select(
        "user_id", "symbol", "i",
        F.sum("delta").over(w_pos.rowsBetween(Window.unboundedPreceding, 0)).alias("shares"),
        F.coalesce(F.lead("i").over(w_pos) - 1, F.lit(last_i)).alias("until"))
    indexed = closes.join(F.broadcast(numbered), "day").select("symbol", "i", "close")
    w_fill = Window.partitionBy("symbol").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    symbols = indexed.select("symbol").distinct()
    carried = (symbols.select("symbol", F.explode(F.sequence(F.lit(0), F.lit(last_i))).alias("i"))
               .join(indexed, ["symbol", "i"], "left")
               .select("symbol", "i", F.last("close", ignorenulls=True).over(w_fill).alias("close")))
    series = (carried.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("i", "close"))).alias("s"))
              .select("symbol", F.col("s.close").alias("closes")))
    if symbols.count() * (last_i + 1) <= broadcast_rows:
        series = F.broadcast(series)
    length = F.col("until") - F.col("i") + 1
    window_closes = F.coalesce(F.slice("closes", F.col("i") + 1, length),
                               F.array_repeat(F.lit(None).cast("double"), length))
    held = (intervals.where(F.col("shares") != 0).join(series, "symbol", "left")
            .select("user_id", "i", "shares", F.posexplode(window_closes).alias("k", "close")))
    priced = held.select("user_id", (F.col("i") + F.col("k")).alias("i"),
                         (F.col("shares").cast("double") * F.col("close")).alias("value"),
                         F.when(F.col("close").isNull(), 1).otherwise(0).alias("unpriced"))
    starts = changes.groupBy("user_id").agg(F.min("i").alias("first"))
    grid = starts.select("user_id", F.explode(F.sequence("first", F.lit(last_i))).alias("i"),
                         F.lit(None).cast("double").alias("value"), F.lit(0).alias("unpriced"))
    per_day = priced.unionByName(grid).groupBy("user_id", "i").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("holdings_value"),
        F.sum("unpriced").cast("bigint").alias("unpriced"))
    return per_day.join(F.broadcast(numbered), "i").select("user_id", "day", "holdings_value", "unpriced")


DAILY_PORTFOLIO_VALUE_SQL = r"""
WITH c AS (""" + DAILY_CLOSES_SQL + r"""),
cal AS (SELECT DISTINCT day FROM c),
t AS (SELECT user_id, upper(trim(symbol)) AS symbol, shares, CAST(transaction_date AS DATE) AS d FROM trades),
ud AS (
  SELECT u.user_id, cal.day FROM (SELECT user_id, min(d) AS first_day FROM t GROUP BY 1) u
  JOIN cal ON cal.day >= u.first_day
), h AS (
  SELECT ud.user_id, ud.day, t.symbol, SUM(t.shares) AS shares FROM ud JOIN t ON t.user_id = ud.user_id AND t.d <= ud.day
  GROUP BY 1, 2, 3 HAVING SUM(t.shares) <> 0
), p AS (
  SELECT h.user_id, h.day, h.symbol, h.shares, c.close FROM h ASOF LEFT JOIN c ON h.symbol = c.symbol AND h.day >= c.day
)
SELECT ud.user_id, ud.day,
       coalesce(SUM(CAST(p.shares AS DOUBLE) * p.close), 0) AS holdings_value,
       COUNT(p.symbol) FILTER (WHERE p.close IS NULL) AS unpriced
FROM ud LEFT JOIN p ON p.user_id = ud.user_id AND p.day = ud.day GROUP BY 1, 2
"""


# --- folder entry points ----------------------------------------------------------------------

def net_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return net_positions(read_table(spark, folder, "trades"))


def account_valuation_job(spark: SparkSession, folder: str) -> DataFrame:
    return account_valuation(read_table(spark, folder, "accounts"), read_table(spark, folder, "trades"),
                             read_table(spark, folder, "api_payloads"))


def trade_history_job(spark: SparkSession, folder: str, user_id: int = 1) -> DataFrame:
    return trade_history(read_table(spark, folder, "trades"), user_id)


def symbol_existence_job(spark: SparkSession, folder: str) -> DataFrame:
    return symbol_existence(read_table(spark, folder, "trade_requests"), read_table(spark, folder, "api_payloads"))


def symbol_daily_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return symbol_daily_volume(read_table(spark, folder, "trades"))


def top_holders_per_symbol_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_holders_per_symbol(read_table(spark, folder, "trades"))


def approx_distinct_traders_per_symbol_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_traders_per_symbol(read_table(spark, folder, "trades"))


def daily_portfolio_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_portfolio_value(read_table(spark, folder, "trades"),
                                 daily_closes(read_table(spark, folder, "api_payloads")))
