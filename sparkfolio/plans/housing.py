"""Property-sales jobs: the cleaning job and its steps, duplicates, resales, city statistics and
groups of parcels sold together.

``housing_sales`` holds one row per recorded sale. Parcels resell, so ``parcel_id`` repeats; some
sales are recorded twice under a later ``unique_id``; addresses are sometimes missing and can be
filled from another sale of the same parcel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions import part_from_right, percent, recode_yes_no, split_first
from sparkfolio.operators.cleaning import (
    duplicates_with_kept,
    fill_from_siblings,
    keep_first_of_duplicates,
    sibling_pairs,
)
from sparkfolio.operators.graph import connected_components, star_edges
from sparkfolio.operators.windows import previous_in_order
from sparkfolio.session import new_output_dir
from sparkfolio.sources.sinks import write_snapshot
from sparkfolio.sources.tables import read_table

# Columns that identify one recorded sale; a second row equal in all of them is a duplicate.
SALE_KEYS = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
# Columns that identify one sale regardless of address.
SALE_IDENTITY = ["parcel_id", "sale_date", "sale_price", "legal_reference"]
# Prices up to this one stand for transfers without a sale.
PLACEHOLDER_PRICE = 100
# Raw columns the cleaning job replaces with cleaned ones.
RAW_COLUMNS = ["owner_address", "tax_district", "property_address", "sale_date"]

_FILL_SQL = r"""
  SELECT h.* REPLACE (coalesce(h.property_address, d.donor) AS property_address)
  FROM housing_sales h LEFT JOIN (
    SELECT parcel_id, arg_min(property_address, unique_id) AS donor
    FROM housing_sales WHERE property_address IS NOT NULL GROUP BY parcel_id) d
  ON h.parcel_id = d.parcel_id
"""


def _city(address: str = "property_address"):
    return F.trim(split_first(address)[1])


def fill_property_address(sales: DataFrame) -> DataFrame:
    """Fill each missing property address from the lowest-id other sale of the parcel."""
    return fill_from_siblings(sales, "parcel_id", "unique_id", "property_address")


FILL_PROPERTY_ADDRESS_SQL = r"""
SELECT unique_id, parcel_id, property_address FROM (""" + _FILL_SQL + r""") t
"""


def address_donor_pairs(sales: DataFrame) -> DataFrame:
    """Preview of filling: every sale lacking an address with each other sale of its parcel."""
    pairs = sibling_pairs(sales, "parcel_id", "unique_id", "property_address")
    return pairs.select(F.col("a_id").alias("a_unique_id"), "parcel_id",
                        F.col("b_id").alias("b_unique_id"),
                        F.col("b_value").alias("b_property_address"),
                        F.col("b_value").alias("filled_address"))


ADDRESS_DONOR_PAIRS_SQL = r"""
SELECT a.unique_id AS a_unique_id, a.parcel_id, b.unique_id AS b_unique_id,
       b.property_address AS b_property_address, coalesce(a.property_address, b.property_address) AS filled_address
FROM housing_sales a JOIN housing_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""


def split_property_address(sales: DataFrame) -> DataFrame:
    """Street and city of each raw property address, split at the first comma."""
    street, city = split_first("property_address")
    return sales.select("unique_id", "property_address", street.alias("property_split_address"),
                        city.alias("property_split_city"))


_SPLIT_FIRST_SQL = r"""CASE WHEN instr({0}, ',') > 0 THEN substr({0}, 1, instr({0}, ',') - 1) ELSE {0} END"""
_AFTER_FIRST_SQL = r"""CASE WHEN instr({0}, ',') > 0 THEN substr({0}, instr({0}, ',') + 1) END"""
_FROM_RIGHT_SQL = r"""nullif(list_extract(string_split({0}, ','), -{1}), '')"""

SPLIT_PROPERTY_ADDRESS_SQL = r"""
SELECT unique_id, property_address,
       """ + _SPLIT_FIRST_SQL.format("property_address") + r""" AS property_split_address,
       """ + _AFTER_FIRST_SQL.format("property_address") + r""" AS property_split_city
FROM housing_sales
"""


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Street, city and state of each owner address, counting comma-separated parts from the right."""
    return sales.select("unique_id", "owner_address",
                        part_from_right("owner_address", 3).alias("owner_split_address"),
                        part_from_right("owner_address", 2).alias("owner_split_city"),
                        part_from_right("owner_address", 1).alias("owner_split_state"))


SPLIT_OWNER_ADDRESS_SQL = r"""
SELECT unique_id, owner_address,
       """ + _FROM_RIGHT_SQL.format("owner_address", 3) + r""" AS owner_split_address,
       """ + _FROM_RIGHT_SQL.format("owner_address", 2) + r""" AS owner_split_city,
       """ + _FROM_RIGHT_SQL.format("owner_address", 1) + r""" AS owner_split_state
FROM housing_sales
"""


def vacant_flag_counts(sales: DataFrame) -> DataFrame:
    """Rows per raw sold-as-vacant value, compared exactly."""
    return sales.groupBy("sold_as_vacant").agg(F.count(F.lit(1)).alias("n"))


VACANT_FLAG_COUNTS_SQL = r"""
SELECT sold_as_vacant, COUNT(*) AS n FROM housing_sales GROUP BY sold_as_vacant
"""


def clean_housing(sales: DataFrame) -> DataFrame:
    """The whole cleaning job, in order: sale date, filled address, split addresses, recoded
    vacancy flag, duplicates removed (lowest id kept), raw columns dropped."""
    dated = sales.withColumn("sale_date_converted", F.to_date("sale_date"))
    filled = fill_property_address(dated)
    street, city = split_first("property_address")
    split = filled.withColumns({
        "property_split_address": street,
        "property_split_city": city,
        "owner_split_address": part_from_right("owner_address", 3),
        "owner_split_city": part_from_right("owner_address", 2),
        "owner_split_state": part_from_right("owner_address", 1),
        "sold_as_vacant": recode_yes_no("sold_as_vacant"),
    })
    deduped = keep_first_of_duplicates(split, SALE_KEYS, "unique_id")
    return deduped.drop(*RAW_COLUMNS)


def clean_housing_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cleaned snapshot to a new location, never over the input."""
    cleaned = clean_housing(read_table(spark, folder, "housing_sales"))
    return write_snapshot(cleaned, output or new_output_dir(spark, "housing_clean"))


CLEAN_HOUSING_SQL = r"""
WITH f AS (""" + _FILL_SQL + r"""),
k AS (
  SELECT min(unique_id) AS unique_id FROM f
  GROUP BY parcel_id, property_address, sale_price, sale_date, legal_reference
)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
       CASE WHEN upper(rtrim(sold_as_vacant)) = 'Y' THEN 'Yes'
            WHEN upper(rtrim(sold_as_vacant)) = 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
       CAST(sale_date AS DATE) AS sale_date_converted,
       """ + _SPLIT_FIRST_SQL.format("property_address") + r""" AS property_split_address,
       """ + _AFTER_FIRST_SQL.format("property_address") + r""" AS property_split_city,
       """ + _FROM_RIGHT_SQL.format("owner_address", 3) + r""" AS owner_split_address,
       """ + _FROM_RIGHT_SQL.format("owner_address", 2) + r""" AS owner_split_city,
       """ + _FROM_RIGHT_SQL.format("owner_address", 1) + r""" AS owner_split_state
FROM f WHERE unique_id IN (SELECT unique_id FROM k)
"""


def housing_duplicates(sales: DataFrame) -> DataFrame:
    """Rows the cleaning job removes as duplicates, with the row each one repeats."""
    filled = fill_property_address(sales)
    dups = duplicates_with_kept(filled, SALE_KEYS, "unique_id")
    return dups.select("unique_id", F.col("kept_unique_id"), "group_size")


HOUSING_DUPLICATES_SQL = r"""
WITH f AS (""" + _FILL_SQL + r"""),
g AS (
  SELECT unique_id, min(unique_id) OVER w AS kept_unique_id, COUNT(*) OVER w AS group_size FROM f
  WINDOW w AS (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference)
)
SELECT unique_id, kept_unique_id, group_size FROM g WHERE unique_id <> kept_unique_id
"""


def _distinct_sales(sales: DataFrame, cols: list[str]) -> DataFrame:
    """One row per sale (equal identity columns, NULL equal to NULL): the lowest id's row."""
    return (sales.groupBy(*SALE_IDENTITY)
            .agg(F.min_by(F.struct(*cols), "unique_id").alias("__row"))
            .select(*SALE_IDENTITY, *[F.col(f"__row.{c}").alias(c) for c in cols if c not in SALE_IDENTITY]))


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Each resale of a parcel with the previous sale's date and price and the change.

    The previous-sale lookup is chunked by year, so a parcel with very many sales is spread
    over several tasks.
    """
    one = _distinct_sales(sales, ["unique_id"])
    prev = previous_in_order(one, ["parcel_id"], ["sale_date", "unique_id"],
                             {"prev_unique_id": "unique_id", "prev_sale_date": "sale_date",
                              "prev_sale_price": "sale_price"},
                             chunk=F.year("sale_date"))
    resales = prev.where(F.col("prev_unique_id").isNotNull())
    return resales.select(
        "unique_id", "parcel_id", F.to_date("sale_date").alias("sale_date"), "sale_price",
        "prev_unique_id", F.to_date("prev_sale_date").alias("prev_sale_date"), "prev_sale_price",
        F.datediff(F.to_date("sale_date"), F.to_date("prev_sale_date")).alias("days_between"),
        percent(F.col("sale_price") - F.col("prev_sale_price"), "prev_sale_price").alias("price_change_pct"))


REPEAT_SALES_SQL = r"""
WITH s AS (
  SELECT parcel_id, sale_date, sale_price, min(unique_id) AS unique_id FROM housing_sales
  GROUP BY parcel_id, sale_date, sale_price, legal_reference
), p AS (
  SELECT *, lag(unique_id) OVER w AS prev_unique_id, lag(sale_date) OVER w AS prev_sale_date,
         lag(sale_price) OVER w AS prev_sale_price
  FROM s WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, unique_id)
)
SELECT unique_id, parcel_id, CAST(sale_date AS DATE) AS sale_date, sale_price, prev_unique_id,
       CAST(prev_sale_date AS DATE) AS prev_sale_date, prev_sale_price,
       CAST(date_diff('day', CAST(prev_sale_date AS DATE), CAST(sale_date AS DATE)) AS INTEGER) AS days_between,
       (sale_price - prev_sale_price) / NULLIF(prev_sale_price, 0) * 100 AS price_change_pct
FROM p WHERE prev_unique_id IS NOT NULL
"""


def housing_price_index(sales: DataFrame) -> DataFrame:
    """Quarterly price index from resales of the same parcel; the earliest quarter has 100.

    The levels fit the log price change of all resales by least squares. Resales are summed per
    pair of quarters first, so what is solved grows with the calendar and not with the sales.
    Quarters that no chain of resales links to the earliest one have no index.
    """
    quarter = lambda c: F.trunc(c, "quarter")
    real = " and ".join(f"{c} > {PLACEHOLDER_PRICE} and not isnan({c})" for c in ("sale_price", "prev_sale_price"))
    pairs = (repeat_sales(sales).where(real)
             .groupBy(quarter("prev_sale_date").alias("a"), quarter("sale_date").alias("b"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("sale_price") / F.col("prev_sale_price"))).alias("growth"))
             .where("a <> b").collect())
    days = sorted({d for p in pairs for d in (p.a, p.b)})
    at = {d: i for i, d in enumerate(days)}
    weights, change = np.zeros((len(days), len(days))), np.zeros(len(days))
    for p in pairs:
        a, b = at[p.a], at[p.b]
        weights[a, b] += p.n
        weights[b, a] += p.n
        change[a] -= p.growth
        change[b] += p.growth
    linked = np.arange(len(days)) == 0
    while (wider := linked | (weights[linked].sum(axis=0) > 0)).sum() > linked.sum():
        linked = wider
    level = np.full(len(days), np.nan)
    level[:1] = 0
    free = np.flatnonzero(linked)[1:]
    normal = np.diag(weights.sum(axis=1)) - weights
    level[free] = np.linalg.solve(normal[np.ix_(free, free)], change[free])
    rows = [(d, int(weights[i].sum()), None if np.isnan(level[i]) else float(100 * np.exp(level[i]))) for d, i in at.items()]
    return sales.sparkSession.createDataFrame(rows, "quarter date, pairs bigint, price_index double")


def housing_price_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return housing_price_index(_sales(spark, folder))


def city_month_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales, priced sales, total and average price per city; each sale counts once
    (its lowest-id record gives the address)."""
    one = _distinct_sales(sales, ["unique_id", "property_address"])
    return (one.groupBy(_city().alias("city"), F.trunc("sale_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count("sale_price").alias("priced_sales"),
                 F.sum("sale_price").alias("total_price"), F.avg("sale_price").alias("avg_price")))


CITY_MONTH_SALES_SQL = r"""
WITH s AS (
  SELECT * FROM (
    SELECT sale_date, sale_price, property_address, row_number() OVER (
      PARTITION BY parcel_id, sale_date, sale_price, legal_reference ORDER BY unique_id) AS rn
    FROM housing_sales) t WHERE rn = 1
)
SELECT trim(""" + _AFTER_FIRST_SQL.format("property_address") + r""") AS city,
       CAST(date_trunc('month', sale_date) AS DATE) AS month,
       COUNT(*) AS sales, COUNT(sale_price) AS priced_sales, SUM(sale_price) AS total_price,
       AVG(sale_price) AS avg_price
FROM s GROUP BY 1, 2
"""


def parcel_sale_groups(sales: DataFrame) -> DataFrame:
    """Parcels linked through shared deed references, transitively, as connected components."""
    links = sales.select("parcel_id", "legal_reference").where(F.col("legal_reference").isNotNull()).distinct()
    vertices = sales.select(F.col("parcel_id").alias("id")).distinct()
    labels = connected_components(vertices, star_edges(links, "parcel_id", "legal_reference"))
    labelled = labels.select(F.col("id").alias("parcel_id"), F.col("label").alias("group_id"))
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    refs = (links.join(labelled, "parcel_id").groupBy("group_id")
            .agg(F.count_distinct("legal_reference").alias("reference_count")))
    return (labelled.join(sizes, "group_id").join(refs, "group_id", "left")
            .select("parcel_id", "group_id", "group_size",
                    F.coalesce("reference_count", F.lit(0)).alias("reference_count")))


PARCEL_SALE_GROUPS_SQL = r"""
WITH RECURSIVE pr AS (SELECT DISTINCT parcel_id, legal_reference FROM housing_sales),
e AS (SELECT DISTINCT a.parcel_id AS u, b.parcel_id AS v FROM pr a JOIN pr b ON a.legal_reference = b.legal_reference),
walk(p, g) AS (
  SELECT DISTINCT parcel_id, parcel_id FROM pr
  UNION SELECT e.v, walk.g FROM walk JOIN e ON e.u = walk.p
),
lab AS (SELECT p AS parcel_id, min(g) AS group_id FROM walk GROUP BY p)
SELECT lab.parcel_id, lab.group_id,
       COUNT(*) OVER (PARTITION BY lab.group_id) AS group_size,
       (SELECT COUNT(DISTINCT pr.legal_reference) FROM pr JOIN lab l2 ON pr.parcel_id = l2.parcel_id
        WHERE l2.group_id = lab.group_id) AS reference_count
FROM lab
"""


def approx_price_quantiles_by_city(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of sale price per city (one mergeable sketch per city)."""
    priced = sales.where(F.col("sale_price").isNotNull()).withColumn("city", _city())
    agg = priced.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sale_price", [0.5, 0.9], accuracy).alias("__q"))
    return agg.select("city", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


# Prices at or below this are placeholders rather than sale prices.
PLACEHOLDER_PRICE = 100.0
# A price above this multiple of its city's median is flagged as extreme.
EXTREME_MULTIPLE = 10.0


def suspect_sale_prices(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sales whose price should not enter price statistics, with the reason: ``missing`` (NULL),
    ``placeholder`` (at most 100, such as 0, 1 or 100), or ``extreme`` (more than ten times the
    approximate median price of its city, with placeholders left out of the median).

    City medians come from one partial aggregation (a mergeable quantile sketch per city) joined
    back; adaptive execution broadcasts that table when it is small.
    """
    with_city = sales.withColumn("city", _city())
    real = with_city.where(F.col("sale_price") > PLACEHOLDER_PRICE)
    medians = real.groupBy("city").agg(F.percentile_approx("sale_price", 0.5, accuracy).alias("city_median"))
    joined = with_city.join(medians, with_city["city"].eqNullSafe(medians["city"]), "left").drop(medians["city"])
    reason = (F.when(F.col("sale_price").isNull(), F.lit("missing"))
              .when(F.col("sale_price") <= PLACEHOLDER_PRICE, F.lit("placeholder"))
              .when(F.col("sale_price") > F.col("city_median") * EXTREME_MULTIPLE, F.lit("extreme")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("unique_id", "parcel_id", "city", "sale_date", "sale_price", "city_median", "reason"))


def suspect_sale_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return suspect_sale_prices(_sales(spark, folder))


# --- folder entry points ----------------------------------------------------------------------

def _sales(spark, folder):
    return read_table(spark, folder, "housing_sales")


def fill_property_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_property_address(_sales(spark, folder)).select("unique_id", "parcel_id", "property_address")


def address_donor_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return address_donor_pairs(_sales(spark, folder))


def split_property_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_property_address(_sales(spark, folder))


def split_owner_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_owner_address(_sales(spark, folder))


def vacant_flag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return vacant_flag_counts(_sales(spark, folder))


def housing_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return housing_duplicates(_sales(spark, folder))


def repeat_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_sales(_sales(spark, folder))


def city_month_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_month_sales(_sales(spark, folder))


def parcel_sale_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return parcel_sale_groups(_sales(spark, folder))


def approx_price_quantiles_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_by_city(_sales(spark, folder))
