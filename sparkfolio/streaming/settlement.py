"""Trade settlement as requests arrive, with each user's cash and holdings carried in state.

Requests are priced on arrival by a stream-static join with quote validity intervals: each quote
is valid from its fetch time until the next quote of its symbol, split by calendar day so the
join matches on (symbol, day) and never pairs a request with every quote of a busy symbol; the
newest quote of each symbol is open-ended and joined separately. Requests are then grouped by
user in a stateful processor, which keeps users in a fixed number of groups. Opening cash and holdings
are its initial state: they are loaded once, with the first micro-batch, and never joined again. The
state holds each user's cash, shares by symbol, latest request id and latest request time, so it grows
with users and holdings, not with events; it is read and written once per group of users and
micro-batch. Requests enter and decisions leave the processor as packed Arrow tables, because it takes
and returns single rows slowly and holds those of a whole group. A repeated request id is dropped; a
request older than one that arrived before it is rejected as ``late``; every other request is
decided as in the batch settlement. Decisions, ledger rows and rejected requests are written per
micro-batch, replacing their own batch on a replay.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sparkfolio.functions import normalize_symbol, whole_number
from sparkfolio.operators.sequence import dense_ids
from sparkfolio.operators.settlement import DECISION_FIELDS, DECISION_SCHEMA, amount, decide, units
from sparkfolio.plans.brokerage import BUY_LABEL, SELL_LABEL, holdings
from sparkfolio.session import checkpoint_root, new_output_dir, ship_package
from sparkfolio.sources.payloads import quotes
from sparkfolio.sources.tables import read_table
from sparkfolio.streaming.common import read_batches, run_to_end, start_with, stream_table, write_batch

#: Keeps large state on disk and is what stateful processors need.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
#: Request ids to a stretch. The requests of one stretch and group of users are unpacked and sorted in memory.
HELD_ROWS = 1_000_000
#: Requests that a task collects before it packs them.
PACKED_ROWS = 200_000
#: Groups of users in the state. A checkpoint is bound to this number.
USER_GROUPS = 128
PACKED = "users int, stretch bigint, requests binary"
DECIDED = ("request_id bigint, user_id bigint, ts timestamp_ntz, side string, symbol string, shares bigint, price bigint, "
           "company_name string, reason string, cash_after bigint, position_after bigint")


def quote_intervals(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bounded validity intervals of quotes split by day, and each symbol's open-ended newest quote."""
    q = quotes(payloads).select("symbol", "fetched_at", "fetch_id", "price", "name")
    w = Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id")
    iv = q.withColumn("valid_to", F.lead("fetched_at").over(w))
    bounded = (iv.where(F.col("valid_to").isNotNull() & (F.col("valid_to") > F.col("fetched_at")))
               .withColumn("day", F.explode(F.sequence(F.to_date("fetched_at"), F.to_date("valid_to")))))
    newest = iv.where(F.col("valid_to").isNull()).drop("valid_to")
    return bounded, newest


def priced_request_stream(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Requests with the quote valid at their time.

    The quote intervals are derived once and checkpointed, so micro-batches join a stored table
    instead of parsing responses again.
    """
    checkpoint_root(payloads.sparkSession)
    bounded, newest = (t.checkpoint() for t in quote_intervals(payloads))
    r = requests.select("request_id", "user_id", "ts", "side", normalize_symbol("symbol").alias("symbol"),
                        whole_number("shares").alias("shares"), F.to_date("ts").alias("day"))
    b = bounded.select(*[F.col(c).alias(f"b_{c}") for c in bounded.columns])
    n = newest.select(*[F.col(c).alias(f"n_{c}") for c in newest.columns])
    joined = (r.join(b, (r.symbol == b.b_symbol) & (r.day == b.b_day) & (b.b_fetched_at <= r.ts)
                     & (r.ts < b.b_valid_to), "left")
              .join(n, (F.col("symbol") == n.n_symbol) & (n.n_fetched_at <= F.col("ts")), "left"))
    return joined.select("request_id", "user_id", "ts", "side", "symbol", "shares",
                         F.coalesce("b_price", "n_price").alias("price"), F.coalesce("b_name", "n_name").alias("company_name"))


def user_group() -> Column:
    """The group of users that a user's state is kept in."""
    return F.pmod(F.hash("user_id"), F.lit(USER_GROUPS)).alias("users")


def opening_state(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per group of users: each user's ``cash`` and ``held``, the shares of each symbol. Users may lack an account."""
    held = (holdings(trades).groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("symbol", F.col("shares").cast("bigint")))).alias("held")))
    users = accounts.select("user_id", units("cash").alias("cash")).join(held, "user_id", "full")
    return users.groupBy(user_group()).agg(F.collect_list(F.struct("user_id", "cash", "held")).alias("opening"))


def packed(table: pa.Table) -> bytes:
    """The table as an Arrow stream, compressed if that is worth its fixed cost."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd" if table.nbytes > 200_000 else None)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def pack_requests(batches: Iterator[pa.RecordBatch], stretch_ids: int) -> Iterator[pa.RecordBatch]:
    """Requests packed by group of users and stretch of ``stretch_ids`` request ids."""
    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        users, stretch = table["users"].to_numpy(), table["request_id"].to_numpy() // stretch_ids
        order = np.lexsort((stretch, users))
        users, stretch = users[order], stretch[order]
        starts = np.flatnonzero(np.r_[True, (users[1:] != users[:-1]) | (stretch[1:] != stretch[:-1])])
        table = table.drop_columns("users").take(order).combine_chunks()
        parts = [packed(table.slice(a, b - a)) for a, b in zip(starts, np.r_[starts[1:], len(order)], strict=True)]
        return pa.record_batch([pa.array(users[starts], pa.int32()), pa.array(stretch[starts], pa.int64()), pa.array(parts, pa.binary())],
                               ["users", "stretch", "requests"])

    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= PACKED_ROWS:
            yield pack(held)
            held, n = [], 0
    if held:
        yield pack(held)


def unpack_decisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            yield from unpacked(data.as_py()).to_batches(max_chunksize=10_000)


class UserSettlement(StatefulProcessor):
    """Decides the new requests of a group of users in arrival order, one stretch of request ids after another."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "users binary")

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.state.update((pickle.dumps({u["user_id"]: [u["cash"], None, None, dict(u["held"] or ())] for u in initialState["opening"]}),))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored = self.state.get()
        users = pickle.loads(stored[0]) if stored else {}
        stretches = defaultdict(list)
        for row in rows:
            stretches[row["stretch"]].append(row["requests"])
        for stretch in sorted(stretches):
            requests = pa.concat_tables([unpacked(data) for data in stretches.pop(stretch)])
            yield Row(decisions=packed(decide_arrivals(requests.sort_by("request_id"), users)))
        self.state.update((pickle.dumps(users),))

    def close(self) -> None:
        pass


def decide_arrivals(requests: pa.Table, users: dict[int, list]) -> pa.Table:
    """Decide requests sorted by id, and bring ``users`` up to date.

    ``users`` has each user's cash, latest request id, latest request time and shares by symbol.
    """
    columns = [requests[c].cast(pa.int64()) if c == "ts" else requests[c] for c in ("request_id", "user_id", "ts", "side", "symbol", "shares", "price")]
    new, late, reasons, cashes, positions = [], [], [], [], []
    for i, (request_id, user_id, ts, side, symbol, shares, price) in enumerate(
            zip(*(c.to_pandas(integer_object_nulls=True).tolist() for c in columns), strict=True)):
        user = users.get(user_id)
        if user is None:
            user = users[user_id] = [None, None, None, {}]
        cash, last_id, last_ts, held = user
        if last_id is not None and request_id <= last_id:
            continue
        user[1] = request_id
        position = held.get(symbol, 0) if symbol else None
        is_late = last_ts is not None and ts < last_ts
        if is_late:
            reason = "late"
        else:
            user[2] = ts
            reason, cash, after = decide(side, symbol, shares, price, cash, position or 0)
            if reason is None:
                user[0] = cash
                held[symbol] = position = after
        new.append(i)
        late.append(is_late)
        reasons.append(reason)
        cashes.append(cash)
        positions.append(position)
    decided, late = requests.take(pa.array(new, pa.int64())), pa.array(late, pa.bool_())
    for name in ("price", "company_name"):
        values = pc.if_else(late, pa.scalar(None, decided[name].type), decided[name])
        decided = decided.set_column(decided.column_names.index(name), name, values)
    return (decided.append_column("reason", pa.array(reasons, pa.string())).append_column("cash_after", pa.array(cashes, pa.int64()))
            .append_column("position_after", pa.array(positions, pa.int64())))


def _handle(trades: DataFrame, output: str):
    ledger_top = trades.agg(F.max("txn_id")).first()[0] or 0

    def handle(decisions: DataFrame, batch_id: int) -> None:
        spark = decisions.sparkSession
        write_batch(decisions, f"{output}/decisions", batch_id)
        stored = spark.read.parquet(f"{output}/decisions").where(F.col("batch_id") == batch_id)
        write_batch(stored.where(F.col("status") == "rejected").drop("batch_id"), f"{output}/rejected", batch_id)
        earlier = read_batches(spark, f"{output}/ledger")
        top = ledger_top
        if earlier is not None:
            top = max(top, earlier.where(F.col("batch_id") < batch_id).agg(F.max("txn_id")).first()[0] or 0)
        accepted = stored.where(F.col("status") == "accepted")
        signed = F.when(F.col("side") == "buy", F.col("shares")).otherwise(-F.col("shares"))
        rows = accepted.select(
            "user_id", "company_name", "symbol", signed.alias("shares"), "price",
            F.when(F.col("side") == "buy", F.lit(BUY_LABEL)).otherwise(F.lit(SELL_LABEL)).alias("transaction_type"),
            F.col("ts").alias("transaction_date"), "request_id")
        ledger = dense_ids(rows, [F.col("transaction_date"), F.col("request_id")], top + 1, "txn_id")
        write_batch(ledger.select(*trades.columns), f"{output}/ledger", batch_id)
    return handle


def start_stream_settlement(requests: DataFrame, accounts: DataFrame, trades: DataFrame, payloads: DataFrame,
                            output: str, checkpoint: str, held_rows: int = HELD_ROWS):
    """Start the query; ``accounts`` and ``trades`` give the opening state and are read with the first batch only.

    ``held_rows`` request ids make a stretch, the part of a backlog that is sorted in memory.
    """
    spark = payloads.sparkSession
    ship_package(spark)
    priced = priced_request_stream(requests, payloads).withColumn("price", units("price")).select("*", user_group())
    packs = priced.mapInArrow(lambda batches: pack_requests(batches, held_rows), PACKED)
    decided = packs.groupBy("users").transformWithState(
        UserSettlement(), "decisions binary", "append", "None", initialState=opening_state(accounts, trades).groupBy("users"))
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    decisions = (decided.mapInArrow(unpack_decisions, DECIDED).withColumn("status", status)
                 .withColumns({c: amount(c) for c in ("price", "cash_after")}).select(*DECISION_SCHEMA.names))
    writer = (decisions.writeStream.outputMode("append").foreachBatch(_handle(trades, output))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return start_with(spark, writer, *STATE_STORE)


def read_stream_decisions(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/decisions").select(*[f.name for f in DECISION_FIELDS])


def stream_settlement_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or new_output_dir(spark, "stream_settlement")
    query = start_stream_settlement(stream_table(spark, folder, "trade_requests"), read_table(spark, folder, "accounts"),
                                    read_table(spark, folder, "trades"), read_table(spark, folder, "api_payloads"),
                                    out, f"{out}/_checkpoint")
    run_to_end(query)
    return read_stream_decisions(spark, out)
