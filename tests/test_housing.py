"""Property-sales jobs against their SQL statements, plus laws and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkfolio.functions import part_from_right, split_first
from sparkfolio.plans import housing
from tests.conftest import assert_same_rows

SQL_CHECKED = [
    (housing.fill_property_address_job, housing.FILL_PROPERTY_ADDRESS_SQL),
    (housing.address_donor_pairs_job, housing.ADDRESS_DONOR_PAIRS_SQL),
    (housing.split_property_address_job, housing.SPLIT_PROPERTY_ADDRESS_SQL),
    (housing.split_owner_address_job, housing.SPLIT_OWNER_ADDRESS_SQL),
    (housing.vacant_flag_counts_job, housing.VACANT_FLAG_COUNTS_SQL),
    (housing.clean_housing_job, housing.CLEAN_HOUSING_SQL),
    (housing.housing_duplicates_job, housing.HOUSING_DUPLICATES_SQL),
    (housing.repeat_sales_job, housing.REPEAT_SALES_SQL),
    (housing.city_month_sales_job, housing.CITY_MONTH_SALES_SQL),
    (housing.parcel_sale_groups_job, housing.PARCEL_SALE_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("copy", ["small", "odd"])
def test_matches_sql(spark, job, sql, copy, request):
    folder = request.getfixturevalue(copy)
    assert_same_rows(job(spark, folder), folder, sql)


def test_split_examples(spark):
    df = spark.createDataFrame([("1 A ST, X, Y",), ("1 A ST",), ("1 ST. JO RD, X, TN",), ("X, TN",),
                                (None,), ("a,,b",)], "a string")
    street, city = split_first("a")
    got = df.select(street.alias("s"), city.alias("c"), part_from_right("a", 3).alias("p3"),
                    part_from_right("a", 2).alias("p2"), part_from_right("a", 1).alias("p1")).collect()
    assert [tuple(r) for r in got] == [
        ("1 A ST", " X, Y", "1 A ST", " X", " Y"),
        ("1 A ST", None, None, None, "1 A ST"),
        ("1 ST. JO RD", " X, TN", "1 ST. JO RD", " X", " TN"),
        ("X", " TN", None, "X", " TN"),
        (None, None, None, None, None),
        ("a", ",b", "a", None, "b"),
    ]


def test_fill_hand_case_and_idempotence(spark):
    rows = [(1, "P", None), (2, "P", None), (3, "P", "B"), (4, "P", "A"), (5, "Q", None), (6, None, None)]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string")
    once = housing.fill_property_address(df)
    got = {r.unique_id: r.property_address for r in once.collect()}
    assert got == {1: "B", 2: "B", 3: "B", 4: "A", 5: None, 6: None}
    twice = housing.fill_property_address(once)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_components_match_union_find(spark, odd):
    sales = spark.read.parquet(f"{odd}/housing_sales.parquet")
    got = {r.parcel_id: (r.group_id, r.group_size, r.reference_count)
           for r in housing.parcel_sale_groups(sales).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ref = {}
    for r in sales.select("parcel_id", "legal_reference").collect():
        find(r.parcel_id)
        by_ref.setdefault(r.legal_reference, []).append(r.parcel_id)
    for members in by_ref.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), set()).add(p)
    assert set(got) == set(parent)
    for root, members in groups.items():
        refs = {ref for ref, ps in by_ref.items() if set(ps) & members}
        for m in members:
            assert got[m] == (min(members), len(members), len(refs))


def test_chain_of_references_is_one_group(spark):
    # P0-P1 share R0, P1-P2 share R1, ... so P0 to P9 form one chain.
    rows = [(2 * i + j, f"P{i + j}", f"R{i}") for i in range(9) for j in (0, 1)] + [(99, "Z", "R9")]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, legal_reference string")
    got = {r.parcel_id: r for r in housing.parcel_sale_groups(df).collect()}
    assert got["P5"].group_id == "P0" and got["P5"].group_size == 10
    assert got["Z"].group_id == "Z" and got["Z"].group_size == 1 and got["Z"].reference_count == 1


def test_repeat_sales_chunked_matches_unchunked(spark):
    rows = [(i, "P", dt.datetime(2013 + i % 6, 1 + i % 12, 1), float(100 + i), f"L{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, sale_date timestamp_ntz, "
                                     "sale_price double, legal_reference string")
    got = housing.repeat_sales(df).orderBy("sale_date", "unique_id").collect()
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    assert [(r.unique_id, r.prev_unique_id) for r in got] == [
        (b[0], a[0]) for a, b in zip(ordered, ordered[1:])]


def test_price_quantiles_are_values(spark, odd):
    sales = spark.read.parquet(f"{odd}/housing_sales.parquet")
    got = housing.approx_price_quantiles_by_city(sales).collect()
    prices = sales.where("sale_price IS NOT NULL").withColumn("city", F.trim(split_first("property_address")[1]))
    by_city = {}
    for r in prices.select("city", "sale_price").collect():
        by_city.setdefault(r.city, []).append(r.sale_price)
    assert {r.city for r in got} == set(by_city)
    for r in got:
        vals = sorted(by_city[r.city])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = max(1, int(q * n - 0.01 * n)), min(n, int(q * n + 0.01 * n + 1))
            assert v in vals[lo - 1:hi]


def test_suspect_prices(spark):
    rows = [(1, "P1", "1 A, X", 100000.0), (2, "P2", "2 A, X", 120000.0), (3, "P3", "3 A, X", 0.0),
            (4, "P4", "4 A, X", None), (5, "P5", "5 A, X", 5000000.0), (6, "P6", None, 1.0), (7, "P7", "7 A, Y", 100.0)]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string, sale_price double") \
        .withColumn("sale_date", F.lit(None).cast("timestamp_ntz"))
    got = {r.unique_id: r.reason for r in housing.suspect_sale_prices(df).collect()}
    assert got == {3: "placeholder", 4: "missing", 5: "extreme", 6: "placeholder", 7: "placeholder"}


def test_suspect_prices_on_table(spark, odd):
    sales = spark.read.parquet(f"{odd}/housing_sales.parquet")
    got = housing.suspect_sale_prices(sales)
    flagged = {r.unique_id for r in got.collect()}
    assert {r.unique_id for r in sales.where("sale_price IS NULL OR sale_price <= 100").collect()} <= flagged
