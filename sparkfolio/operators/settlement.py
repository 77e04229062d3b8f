"""Sequential trade settlement: each user's requests decided one at a time against running cash
and holdings.

A rejected request leaves the balance unchanged, so acceptance cannot be computed with a running
sum; it is a fold over each user's requests in time order. Users are independent, so the fold
runs on user-partitioned, time-sorted rows with ``mapInPandas``: each task walks its rows in
Arrow batches and keeps only the current user's cash and holdings, so memory stays bounded even
for a user with a very large share of the requests. Such a user's requests are cut into stretches,
whose entry balances are worked out first (see ``stretches``), so that they spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfolio.operators.stretches import CASH, entry_balances
from sparkfolio.session import ship_package, store

# Reasons, in the order they are checked for each side.
BUY_CHECKS = ["missing_symbol", "unknown_symbol", "not_integer", "not_positive", "insufficient_cash"]
SELL_CHECKS = ["missing_symbol", "unknown_symbol", "not_integer", "no_position", "not_positive",
               "insufficient_shares"]

DECISION_FIELDS = [
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("side", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("shares", T.LongType()),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("cash_after", T.DecimalType(18, 4)),
    T.StructField("position_after", T.LongType()),
]
DECISION_SCHEMA = T.StructType(DECISION_FIELDS + [T.StructField("company_name", T.StringType())])


def units(money: str) -> Column:
    """An amount with four decimals as a whole number of its smallest unit. Python adds and compares these fastest."""
    return (F.col(money).cast("decimal(18,4)") * 10_000).cast("bigint").alias(money)


def amount(count: str) -> Column:
    """The amount that ``units`` made a whole number."""
    return (F.col(count).cast("decimal(19,0)") * F.lit(Decimal("0.0001"))).cast("decimal(18,4)").alias(count)


def decide(side, symbol, shares, price, cash, position):
    """One request against the user's state. Returns (reason or None, cash, position) after it.

    ``cash`` is None for a user without an account; ``position`` is the holding of ``symbol``.
    ``price`` and ``cash`` are both decimals or both ``units``.
    """
    if cash is None:
        return "unknown_user", cash, position
    if side not in ("buy", "sell"):
        return "bad_side", cash, position
    if symbol is None or symbol == "":
        return "missing_symbol", cash, position
    if price is None:
        return "unknown_symbol", cash, position
    if shares is None:
        return "not_integer", cash, position
    if side == "buy":
        if shares <= 0:
            return "not_positive", cash, position
        cost = shares * price
        if cost > cash:
            return "insufficient_cash", cash, position
        return None, cash - cost, position + shares
    if position <= 0:
        return "no_position", cash, position
    if shares <= 0:
        return "not_positive", cash, position
    if shares > position:
        return "insufficient_shares", cash, position
    return None, cash + shares * price, position - shares


# Row kinds of the settlement input, in the order they sort within a user.
ACCOUNT, HOLDING, REQUEST = 0, 1, 2
# Numbers travel as whole numbers without gaps, which pandas keeps exact and Python handles fastest; ``missing``
# adds up the marks of those that are NULL.
MISSING = {"shares": 1, "price": 2, "cash": 4}
INPUT_COLUMNS = ["kind", "user_id", "request_id", "ts", "side", "symbol", "shares", "price", "company_name",
                 "cash", "position", "stretch"]
SETTLED = ("request_id bigint, user_id bigint, ts timestamp_ntz, side string, symbol string, shares bigint, price bigint, "
           "company_name string, missing int, reason string, cash_after bigint, position_after bigint")


def settle_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold over rows sorted by (user_id, stretch, kind, ts, request_id), one user's state at a time.

    The rows of a user's stretch start with its account row (opening cash) and its holding rows (opening
    position per symbol), then its requests. Repeated deliveries of a request sort next to
    each other and are decided once.
    """
    user = object()
    cash_now = None
    holdings: dict = {}
    last_request = None
    for batch in batches:
        new, reasons, cashes, positions = [], [], [], []
        columns = ["user_id", "stretch", "kind", "request_id", "side", "symbol", "shares", "price", "cash", "position", "missing"]
        for i, (user_id, stretch, kind, request_id, side, symbol, shares, price, cash, position, missing) in enumerate(
                zip(*(batch[c].tolist() for c in columns), strict=True)):
            if (user_id, stretch) != user:
                user, cash_now, holdings, last_request = (user_id, stretch), None, {}, None
            if kind == ACCOUNT:
                cash_now = None if missing & MISSING["cash"] else cash
                continue
            if kind == HOLDING:
                holdings[symbol] = position
                continue
            if request_id == last_request:
                continue
            last_request = request_id
            reason, cash_now, position = decide(side, symbol, None if missing & MISSING["shares"] else shares,
                                               None if missing & MISSING["price"] else price, cash_now, holdings.get(symbol, 0) if symbol else 0)
            if symbol:
                holdings[symbol] = position
            new.append(i)
            reasons.append(reason)
            cashes.append(cash_now)
            positions.append(position if symbol else None)
        decided = batch.iloc[new][["request_id", "user_id", "ts", "side", "symbol", "shares", "price", "company_name", "missing"]].reset_index(drop=True)
        # Beside a missing value, pandas would turn whole numbers into floats and lose digits.
        yield decided.assign(reason=pd.Series(reasons, dtype=object), cash_after=pd.Series(cashes, dtype=object),
                             position_after=pd.Series(positions, dtype=object))


def settle(requests: DataFrame, accounts: DataFrame, holdings: DataFrame,
           partitions: int | None = None, busy: DataFrame | None = None) -> DataFrame:
    """Run the fold.

    ``requests``: request_id, user_id, ts, side, symbol, shares (bigint), price (decimal) and
    company_name; repeated deliveries may be present. ``accounts``: user_id and cash.
    ``holdings``: user_id, symbol and position (opening net shares). The three are unioned and
    shuffled by user once; no join is needed to bring a user's opening state to its requests.
    ``busy`` names the days of users whose requests are to be spread over tasks (see ``busy_days``);
    the decisions are the same without it.
    """
    spark = requests.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    typed = {f.name: f.dataType for f in DECISION_SCHEMA.fields}
    typed.update({"cash": T.DecimalType(18, 4), "position": T.LongType(), "stretch": T.LongType()})

    def shaped(df: DataFrame, kind: int) -> DataFrame:
        rows = df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(typed[c]).alias(c)
                           for c in INPUT_COLUMNS if c != "kind"], F.lit(kind).alias("kind"))
        missing = reduce(add, [F.when(F.col(c).isNull(), mark).otherwise(0) for c, mark in MISSING.items()])
        numbers = {c: units(c) if c in ("price", "cash") else F.col(c) for c in ("request_id", "shares", "price", "cash", "position")}
        return rows.withColumns({"missing": missing} | {c: F.coalesce(n, F.lit(0).cast("bigint")) for c, n in numbers.items()})

    def arranged(rows: DataFrame, *order: str) -> DataFrame:
        return rows.repartition(n, "user_id", "stretch").sortWithinPartitions("user_id", "stretch", *order, "ts", "request_id")

    accounts = accounts.select("user_id", "cash", F.lit(0).alias("stretch"))
    holdings = holdings.select("user_id", "symbol", "position", F.lit(0).alias("stretch"))
    requests = requests.withColumn("stretch", F.lit(0))
    busy = None if busy is None else store(busy, "busy-days")
    if busy is not None and not busy.isEmpty():
        requests = (requests.drop("stretch").withColumn("day", F.to_date("ts")).join(busy, ["user_id", "day"], "left")
                    .withColumn("stretch", F.coalesce("stretch", F.lit(0))))
        users = busy.select("user_id").distinct()
        opening = accounts.select("user_id", F.lit(CASH).alias("name"), F.col("cash").cast("decimal(38,4)").alias("value")).unionByName(
            holdings.select("user_id", F.col("symbol").alias("name"), F.col("position").cast("decimal(38,4)").alias("value")))
        entries = entry_balances(requests.join(users, "user_id", "left_semi"), opening.join(users, "user_id", "left_semi"), arranged)
        accounts = accounts.join(users, "user_id", "left_anti").unionByName(
            entries.where(F.col("name") == CASH).select("user_id", F.col("value").cast("decimal(18,4)").alias("cash"), "stretch"))
        holdings = holdings.join(users, "user_id", "left_anti").unionByName(
            entries.where(F.col("name") != CASH).select("user_id", F.col("name").alias("symbol"), F.col("value").cast("bigint").alias("position"), "stretch"))
    rows = shaped(accounts, ACCOUNT).unionByName(shaped(holdings, HOLDING)).unionByName(shaped(requests, REQUEST))
    settled = arranged(rows, "kind").mapInPandas(settle_sorted, SETTLED)
    given = {c: F.when(F.col("missing").bitwiseAND(MISSING[c]) == 0, n) for c, n in (("shares", F.col("shares")), ("price", amount("price")))}
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return settled.withColumns(given | {"cash_after": amount("cash_after"), "status": status}).select(*DECISION_SCHEMA.names)
