"""Properties: reruns, partition counts and generated inputs do not change results."""

from __future__ import annotations

import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkfolio.functions import decimal_number, whole_number
from sparkfolio.operators.settlement import settle
from sparkfolio.plans import brokerage

WHOLE = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
DECIMAL = re.compile(r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\s*$")


def test_settlement_independent_of_partitions(spark, small):
    read = lambda t: spark.read.parquet(f"{small}/{t}.parquet")
    priced = brokerage.priced_requests(read("trade_requests"), read("api_payloads"))
    opening = brokerage.holdings(read("trades")).select("user_id", "symbol", F.col("shares").alias("position"))
    one = settle(priced, read("accounts"), opening, partitions=1).collect()
    many = settle(priced.repartition(5), read("accounts"), opening, partitions=13).collect()
    assert sorted(one) == sorted(many)


text = st.text(alphabet=st.sampled_from(list(" \t+-.0123456789eE,x２")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(text, min_size=1, max_size=30))
def test_number_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(whole_number("s").alias("w"), decimal_number("s").alias("d")).collect()
    for v, r in zip(values, got):
        m = WHOLE.match(v)
        want = int(m.group(1)) if m and -2**63 <= int(m.group(1)) < 2**63 else None
        assert r.w == want, v
        m = DECIMAL.match(v)
        assert r.d == (float(m.group(1)) if m else None), v


def test_dense_id_jobs_independent_of_shuffle_partitions(spark, odd):
    from sparkfolio.plans import accounts, blog
    read = lambda t: spark.read.parquet(f"{odd}/{t}.parquet")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            reg = sorted(tuple(r) for r in accounts.register_accounts(read("signups"), read("accounts")).collect())
            posts = sorted(tuple(r) for r in blog.apply_post_changes(read("post_changes"), read("accounts"),
                                                                     read("blog_posts")).collect())
            results.append((reg, posts))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
