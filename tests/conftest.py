"""Shared fixtures: one local Spark session, the test-table folders and a SQL comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
import time
from decimal import Decimal

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["covid_cases", "covid_vaccinations", "housing_sales", "major_salaries", "tag_posts",
          "accounts", "trade_requests", "trades", "api_payloads", "blog_posts", "post_changes",
          "signups", "contact_messages"]


def data_dir(name: str) -> str:
    """Folder of one copy of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from sparkfolio.session import build_session
    session = build_session("local[8]", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="wh-"),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(df, folder: str, sql: str):
    """The DataFrame holds exactly the rows of ``sql`` run by DuckDB over the tables in ``folder``."""
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (g, w)
            else:
                assert a == b, (g, w)
