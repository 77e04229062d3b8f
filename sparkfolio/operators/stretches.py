"""Splitting one user's sequential settlement into stretches that run at the same time.

A stretch of requests is first decided from a guessed balance. Its decisions depend on the guess only
through comparisons with it, so they hold for a whole range of balances, which is noted with what the
stretch adds to each balance. Chaining these small notes gives every stretch its entry balance. Where
that lies outside the range, the stretch is decided again from there, until all fit. The first misfit of
a user always starts from a true balance, so each round settles at least one more stretch of every
busy user, and usually almost all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.session import store

#: The name of the cash balance; every other balance has its symbol's name.
CASH = ""
#: One task decides this many requests in less time than many rounds over shorter stretches would take.
STRETCH_ROWS = 5_000_000
_KEY = ["user_id", "stretch"]
_TRACE = "user_id bigint, stretch bigint, name string, change decimal(38,4), low decimal(38,4), high decimal(38,4)"
_ENTRY = "user_id bigint, stretch bigint, name string, value decimal(38,4), again boolean"


def busy_days(requests: DataFrame, rows: int = STRETCH_ROWS) -> DataFrame:
    """``user_id``, ``day`` and ``stretch`` of users with more than ``rows`` requests.

    A stretch is a run of whole days with about ``rows`` requests.
    """
    daily = requests.groupBy("user_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    user = Window.partitionBy("user_id")
    before = F.coalesce(F.sum("n").over(user.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (daily.withColumn("total", F.sum("n").over(user)).withColumn("stretch", F.floor(before / rows))
            .where(F.col("total") > rows).select("user_id", "day", "stretch"))


def _given(value):
    return None if value is None or value != value else value


def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide stretches from their guessed balances: what changes, and for which balances that holds.

    Rows are sorted by user and stretch; each starts with its balances (``name`` and ``value``), then its requests.
    """
    rows = (r for batch in batches for r in batch.itertuples(index=False))
    for (user, stretch), own in groupby(rows, key=lambda r: (r.user_id, r.stretch)):
        guess: dict[str, Decimal | None] = {}
        change, low, high, last = defaultdict(Decimal, {CASH: Decimal(0)}), {}, {}, None
        for r in own:
            if r.request_id != r.request_id or r.request_id is None:
                guess[r.name] = _given(r.value)
                continue
            if r.request_id == last:
                continue
            last, symbol, shares, price = r.request_id, _given(r.symbol), _given(r.shares), _given(r.price)
            if symbol:
                change[symbol] += 0
            if guess.get(CASH) is None or r.side not in ("buy", "sell") or not symbol or price is None or shares is None or shares <= 0:
                continue
            name, needed, sign = (CASH, shares * price, 1) if r.side == "buy" else (symbol, shares, -1)
            least = needed - change[name]
            if guess.get(name, 0) >= least:
                low[name] = max(low.get(name, least), least)
                change[CASH] -= sign * shares * price
                change[symbol] += sign * shares
            else:
                high[name] = min(high.get(name, least), least)
        yield pd.DataFrame([(user, stretch, name, n, low.get(name), high.get(name)) for name, n in change.items()],
                           columns=["user_id", "stretch", "name", "change", "low", "high"])


def chain(notes: pd.DataFrame) -> pd.DataFrame:
    """One user's entry balances of each stretch, and whether they lie outside what its decisions hold for.

    Opening balances are notes of stretch -1.
    """
    state: dict[str, Decimal | None] = {}
    out = []
    for stretch, own in notes.sort_values("stretch").groupby("stretch"):
        names, changes = own["name"].tolist(), own["change"].tolist()
        if stretch >= 0:
            values = [state.get(n, None if n == CASH else Decimal(0)) for n in names]
            again = any(v is not None and ((_given(a) is not None and v < a) or (_given(b) is not None and v >= b))
                        for v, a, b in zip(values, own["low"], own["high"], strict=True))
            out += [(own["user_id"].iat[0], stretch, n, v, again) for n, v in zip(names, values, strict=True)]
        for name, n in zip(names, changes, strict=True):
            if stretch < 0 or state.get(name, 0) is not None and (name in state or name != CASH):
                state[name] = state.get(name, Decimal(0)) + n
    return pd.DataFrame(out, columns=["user_id", "stretch", "name", "value", "again"])


def entry_balances(requests: DataFrame, opening: DataFrame, arrange: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``user_id``, ``stretch``, ``name`` and ``value``: the true balances at the start of every stretch.

    ``requests`` are those of busy users with their ``stretch``; ``opening`` has their first balances.
    ``arrange`` deals rows to tasks by user and stretch and sorts them.
    """
    columns = ["request_id", "ts", "side", "symbol", "shares", "price"]
    requests = store(requests.select(*_KEY, *columns).withColumn("shares", F.col("shares").cast("decimal(19,0)")), "busy-requests")

    def traced(balances: DataFrame, wanted: DataFrame) -> DataFrame:
        rows = requests.join(wanted, _KEY, "left_semi").unionByName(balances.select(*_KEY, "name", "value"), allowMissingColumns=True)
        return arrange(rows).mapInPandas(trace, _TRACE)

    every = requests.select(*_KEY).distinct()
    notes = store(traced(opening.join(every, "user_id"), every), "stretch-notes")
    first = opening.select("user_id", F.lit(-1).cast("bigint").alias("stretch"), "name", F.col("value").alias("change"))
    while True:
        entries = store(notes.unionByName(first, allowMissingColumns=True).groupBy("user_id").applyInPandas(chain, _ENTRY), "stretch-entries")
        again = entries.where("again").select(*_KEY).distinct()
        if again.isEmpty():
            return entries.drop("again")
        redone = traced(entries.where("again"), again)
        notes = store(notes.join(again, _KEY, "left_anti").unionByName(redone), "stretch-notes")
