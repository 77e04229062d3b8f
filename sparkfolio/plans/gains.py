"""Profit of the trades ledger: what sold shares cost, oldest purchases first.

The shares a user ever bought of a symbol lie on one line, oldest first, and sales take them from
its start. How far the sales have got after each trade has a closed form over running sums, and
the cost of the shares up to any point is read off the purchase in which the point lies. So the
report needs windows only: no loop over trades, and no pairing of sales with purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions import normalize_symbol
from sparkfolio.sources.tables import read_table

_MONEY = "decimal(38,4)"


def realised_gains(trades: DataFrame) -> DataFrame:
    """One row per sale: the shares sold, those covered by earlier purchases, and the covered
    shares' cost, proceeds and gain.

    Shares sold beyond all earlier purchases have no cost and take nothing from later ones.
    """
    key = ["user_id", "symbol"]
    by_time = Window.partitionBy(*key).orderBy("transaction_date", "txn_id")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    moves = trades.where("shares <> 0").select(
        "txn_id", "user_id", normalize_symbol("symbol").alias("symbol"), "transaction_date", "price",
        F.greatest("shares", F.lit(0)).alias("bought"), F.greatest(-F.col("shares"), F.lit(0)).alias("sold"))
    cost = (F.col("bought").cast("decimal(19,0)") * F.col("price")).cast(_MONEY)
    sums = moves.select("*", F.sum("bought").over(so_far).alias("all_bought"), F.sum("sold").over(so_far).alias("all_sold"),
                        (F.sum(cost).over(so_far) - cost).cast(_MONEY).alias("earlier_cost"))
    # Each shortfall of purchases against sales is lost for good, so the deepest one so far counts.
    short = F.min(F.col("all_bought") - F.col("all_sold")).over(so_far)
    taken = sums.withColumn("taken", F.col("all_sold") + F.least(short, F.lit(0)))
    covered = taken.withColumn("covered", F.col("taken") - F.lag("taken", 1, 0).over(by_time))

    purchase = F.when(F.col("bought") > 0, F.struct((F.col("all_bought") - F.col("bought")).alias("start"), "earlier_cost", "price"))
    point = F.when(F.col("bought") > 0, F.col("all_bought") - F.col("bought")).otherwise(F.col("taken"))
    along = Window.partitionBy(*key).orderBy("point", F.col("sold") > 0, "transaction_date", "txn_id")
    placed = covered.withColumn("point", point).withColumn("lot", F.last(purchase, ignorenulls=True).over(
        along.rowsBetween(Window.unboundedPreceding, 0)))
    within = ((F.col("taken") - F.col("lot.start")).cast("decimal(19,0)") * F.col("lot.price")).cast(_MONEY)
    sales = placed.where("sold > 0").withColumn("cost_so_far", F.coalesce((F.col("lot.earlier_cost") + within).cast(_MONEY), F.lit(0).cast(_MONEY)))
    nothing = F.lit(0).cast(_MONEY)
    priced = sales.select(
        "txn_id", "user_id", "symbol", "sold", "covered",
        (F.col("cost_so_far") - F.coalesce(F.lag("cost_so_far").over(along), nothing)).cast(_MONEY).alias("cost"),
        F.when(F.col("covered") > 0, (F.col("covered").cast("decimal(19,0)") * F.col("price")).cast(_MONEY)).otherwise(nothing).alias("proceeds"))
    return priced.withColumn("gain", (F.col("proceeds") - F.col("cost")).cast(_MONEY))


def realised_gains_job(spark: SparkSession, folder: str) -> DataFrame:
    return realised_gains(read_table(spark, folder, "trades"))
