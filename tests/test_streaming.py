"""Streaming jobs: after all rows arrive, in several batches and across a restart, each result
equals its batch form (or a sequential brute-force version)."""

from __future__ import annotations

import json
import os
import tempfile
import time
from collections import defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkfolio.plans import blog, brokerage, covid
from sparkfolio.streaming import alerts, coverage, positions, posts, quarantine, settlement
from sparkfolio.streaming.common import run_to_end, stream_files
from tests.conftest import data_dir
from tests.test_brokerage import WHOLE, _usable_quotes


def split_into_files(spark, df, order: str, parts: int):
    """Write ``df`` in ``order`` as ``parts`` files with increasing modification times."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = df.orderBy(order).toArrow()
    step = max(1, -(-table.num_rows // parts))
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(folder, f"chunk-{i:04d}.parquet.part")
        pq.write_table(chunk, path)
        files.append(path)
    return folder, files


def release(files, upto):
    """Make the first ``upto`` files visible to the stream, oldest first."""
    now = time.time()
    for i, path in enumerate(files[:upto]):
        if path.endswith(".part"):
            final = path[:-5]
            os.rename(path, final)
            os.utime(final, (now - 1000 + i, now - 1000 + i))
            files[i] = final


def run_in_two_parts(spark, df, order, start, parts=4):
    """Stream ``df`` file by file: first half, stop, then the rest from the same checkpoint."""
    src, files = split_into_files(spark, df, order, parts)
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = os.path.join(out, "_checkpoint")
    for upto in (parts // 2, parts):
        release(files, upto)
        run_to_end(start(stream_files(spark, src, df.schema, "*.parquet", 1), out, ckpt))
    return out


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def read(spark, request):
    folder = data_dir(request.param)
    return lambda t: spark.read.parquet(f"{folder}/{t}.parquet")


def test_positions_equal_batch(spark, read):
    out = run_in_two_parts(spark, read("trades"), "txn_id", positions.start_stream_positions)
    got = positions.read_stream_positions(spark, out)
    want = brokerage.net_positions(read("trades"))
    assert rows(got, ["user_id", "symbol", "shares", "trades"]) == rows(want, ["user_id", "symbol", "shares", "trades"])


def test_quarantine_equals_batch_without_duplicates(spark, read):
    out = run_in_two_parts(spark, read("trade_requests"), "request_id", quarantine.start_stream_request_quarantine)
    got = quarantine.read_request_checks(spark, out)
    want = brokerage.request_failures(read("trade_requests"))
    cols = ["request_id", "user_id", "ts", "failures", "valid"]
    assert rows(got, cols) == rows(want, cols)
    assert spark.read.parquet(quarantine.quarantine_path(out)).count() == want.where("NOT valid").count()


def test_coverage_equals_batch(spark, read):
    start = lambda s, out, ck: coverage.start_stream_vaccination_coverage(s, read("covid_cases"), out, ck)
    out = run_in_two_parts(spark, read("covid_vaccinations"), "loaded_at", start)
    got = coverage.read_stream_coverage(spark, out)
    want = covid.vaccination_coverage(read("covid_cases"), read("covid_vaccinations"))
    cols = ["location", "date", "new_vaccinations", "rolling_num_vac"]
    assert rows(got, cols) == rows(want, cols)


def test_posts_equal_batch(spark, read):
    start = lambda s, out, ck: posts.start_stream_post_changes(s, read("blog_posts"), read("accounts"), out, ck, 16)
    out = run_in_two_parts(spark, read("post_changes"), "change_id", start)
    got = posts.read_stream_posts(spark, out, read("blog_posts"), 16)
    want = blog.apply_post_changes(read("post_changes"), read("accounts"), read("blog_posts"))
    assert rows(got, want.columns) == rows(want, want.columns)


def test_posts_touch_few_spans_and_may_all_go(spark, tmp_path):
    """Made-up posts: one edit rewrites one span, a late create moves the ids after it, then all posts go."""
    stored = spark.createDataFrame([(k, "ann", "T", "S", "https://a.example/i.png", "B", "01 May, 2020") for k in range(1, 41)],
                                   "id bigint, user_name string, title string, subtitle string, img_url string, body string, timestamp string")
    accounts = spark.createDataFrame([(1, "ann")], "user_id bigint, username string")
    text = ("new", "S", "https://a.example/i.png", "B")
    none = (None,) * 4
    files = [[(1, datetime(2024, 1, 5), "edit", 12, 1, *text)],
             [(2, datetime(2024, 1, 6), "create", None, 1, "second", *text[1:])],
             [(3, datetime(2024, 1, 4), "create", None, 1, "first", *text[1:]), (2, datetime(2024, 1, 6), "create", None, 1, "second", *text[1:])],
             [(10 + k, datetime(2024, 2, 1), "delete", k, 1, *none) for k in range(1, 43)]]
    schema = "change_id bigint, ts timestamp_ntz, action string, post_id bigint, user_id bigint, title string, subtitle string, img_url string, body string"
    out, seen = str(tmp_path / "out"), []
    for changes in files:
        spark.createDataFrame(changes, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = stream_files(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema)
        run_to_end(posts.start_stream_post_changes(stream, stored, accounts, out, f"{out}/_checkpoint", 10))
        spans = sorted(r.span for r in spark.read.parquet(f"{out}/spans").where(f"batch_id = {len(seen)}").collect())
        seen.append((spans, {r.id: r.title for r in posts.read_stream_posts(spark, out, stored, 10).collect()}))
    assert seen[0][0] == [1] and seen[0][1][12] == "new" and len(seen[0][1]) == 40
    assert seen[1][0] == [4] and seen[1][1][41] == "second"
    assert seen[2][0] == [4] and (seen[2][1][41], seen[2][1][42]) == ("first", "second")
    assert seen[3][1] == {}


def streamed_settlement(requests, accounts, trades, payloads):
    """Arrival-order loop with the late rule, for comparison."""
    quotes = _usable_quotes(payloads)
    cash = {a.user_id: a.cash for a in accounts}
    hold = defaultdict(int)
    for t in trades:
        hold[(t.user_id, t.symbol.strip(" ").upper())] += t.shares
    seen, latest, state, result = set(), {}, {}, {}
    for r in sorted(requests, key=lambda r: r.request_id):
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        c = state.get(r.user_id, cash.get(r.user_id))
        sym = None if r.symbol is None else r.symbol.strip(" ").upper()
        m = WHOLE.match(r.shares) if r.shares is not None else None
        n = int(m.group(1)) if m else None
        if r.user_id in latest and r.ts < latest[r.user_id]:
            result[r.request_id] = ("late", c, hold[(r.user_id, sym)] if sym else None)
            continue
        latest[r.user_id] = r.ts
        cands = [q for q in quotes.get(sym, []) if q[0] <= r.ts] if sym else []
        price = max(cands)[2] if cands else None
        pos = hold[(r.user_id, sym)] if sym else None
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
            reason = "not_positive" if n <= 0 else "insufficient_cash" if n * price > c else None
            if reason is None:
                c -= n * price
                hold[(r.user_id, sym)] += n
        else:
            reason = ("no_position" if pos <= 0 else "not_positive" if n <= 0
                      else "insufficient_shares" if n > pos else None)
            if reason is None:
                c += n * price
                hold[(r.user_id, sym)] -= n
        state[r.user_id] = c
        result[r.request_id] = (reason, c, hold[(r.user_id, sym)] if sym else None)
    return result


@pytest.mark.parametrize("held_rows", [settlement.HELD_ROWS, 5])
def test_settlement_stream_matches_arrival_order(spark, read, held_rows):
    """With five rows in memory, every longer backlog is sorted through the state."""
    start = lambda s, out, ck: settlement.start_stream_settlement(s, read("accounts"), read("trades"),
                                                                  read("api_payloads"), out, ck, held_rows)
    out = run_in_two_parts(spark, read("trade_requests"), "request_id", start)
    got = settlement.read_stream_decisions(spark, out).collect()
    want = streamed_settlement(read("trade_requests").collect(), read("accounts").collect(),
                               read("trades").collect(), read("api_payloads").collect())
    assert len(got) == len(want) == len({g.request_id for g in got})
    for g in got:
        assert (g.reason, g.cash_after, g.position_after) == want[g.request_id], g
    ledger = spark.read.parquet(f"{out}/ledger")
    ids = [r.txn_id for r in ledger.orderBy("txn_id").collect()]
    start_id = read("trades").agg(F.max("txn_id")).first()[0] + 1
    assert ids == list(range(start_id, start_id + len(ids)))
    assert len(ids) == sum(1 for g in got if g.status == "accepted")


def test_alert_stream_messages(spark, read):
    out = run_in_two_parts(spark, read("api_payloads"), "fetch_id", alerts.start_stream_price_alerts)
    got = alerts.read_alert_outbox(spark, out).collect()
    assert len(got) == len({(g.symbol, g.day, g.pos) for g in got})
    for g in got:
        assert g.pos < 3 and g.message.startswith(f"{g.symbol}: ") and "\nHeadline: " in g.message


def test_alerts_do_not_depend_on_batches(spark, tmp_path):
    """Made-up responses: the middle day's close arrives last, and changes the move after it. Of three news
    responses, the one that was the latest when that close was fetched arrives after it."""
    body = lambda day, close: json.dumps({"Time Series (Daily)": {day: {"4. close": str(close)}}})
    news = lambda title: json.dumps({"articles": [{"title": title, "description": "D &amp; E"}]})
    rows = [(1, "A", "news", news("old")), (2, "A", "daily", body("2024-01-01", 100)), (3, "A", "daily", body("2024-01-03", 150)),
            (5, "A", "daily", body("2024-01-02", 149)), (6, "A", "news", news("too new")), (4, "A", "news", news("right"))]
    payloads = spark.createDataFrame([(i, s, e, 200, datetime(2024, 1, 4, i), p) for i, s, e, p in rows],
                                     "fetch_id bigint, symbol string, endpoint string, status int, fetched_at timestamp_ntz, payload string")
    for i, *_ in rows:
        payloads.where(F.col("fetch_id") == i).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    for files in (None, 1):
        out = str(tmp_path / f"out-{files}")
        stream = stream_files(spark, str(tmp_path / "in"), payloads.schema, max_files_per_trigger=files)
        run_to_end(alerts.start_stream_price_alerts(stream, out, f"{out}/_checkpoint"))
        got = alerts.read_alert_outbox(spark, out).collect()
        assert [r.message.split("\n")[1:] for r in got] == [["Headline: right. ", "Brief: D & E"]], files
        assert [(r.symbol, r.day.day, r.pos) for r in got] == [("A", 2, 0)], files


def test_busy_users_requests_travel_in_few_packs():
    """Made-up requests of one busy user, the later half first: one pack for each stretch of ids, decided in order."""
    n = 10_000
    ids = [*range(n // 2, n), *range(n // 2)]
    requests = pa.table({"request_id": ids, "user_id": [1] * n, "ts": pa.array(ids, pa.timestamp("us")), "side": ["buy"] * n, "symbol": ["A"] * n,
                         "shares": [1] * n, "price": [10_000] * n, "company_name": ["A Co"] * n, "users": pa.array([7] * n, pa.int32())})
    packs = pa.Table.from_batches(settlement.pack_requests(iter(requests.to_batches(max_chunksize=100)), n // 2)).sort_by("stretch")
    assert packs.select(["users", "stretch"]).to_pylist() == [{"users": 7, "stretch": 0}, {"users": 7, "stretch": 1}]
    users = {1: [n // 2 * 10_000 + 9_999, None, None, {}]}
    decided = pa.concat_tables([settlement.decide_arrivals(settlement.unpacked(p.as_py()).sort_by("request_id"), users) for p in packs["requests"]])
    assert decided["request_id"].to_pylist() == list(range(n))
    assert decided["reason"].to_pylist() == [None] * (n // 2) + ["insufficient_cash"] * (n // 2)
    assert users == {1: [9_999, n - 1, n - 1, {"A": n // 2}]}
