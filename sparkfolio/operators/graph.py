"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import store


def star_edges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    This keeps the groups' connectivity with one edge per membership instead of all pairs.
    """
    hub = memberships.groupBy(group).agg(F.min(member).alias("__hub"))
    return (memberships.join(hub, group).select(F.col(member).alias("src"), F.col("__hub").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` of the same type. Every
    round first ties each vertex's larger neighbours to its smallest neighbour, then ties its
    smaller neighbours together the same way; long chains shrink by a factor each time, so the
    number of rounds follows the logarithm of their length and has no cap. The links left at the
    end join each vertex straight to its component's smallest one. Each round is a stored table
    in the shared folder, and busy vertices are only ever aggregated or joined, never gathered.
    """
    usable = edges.where("src <> dst")
    links = store(usable.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
                  .distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.select(F.col("high").alias("at"), F.col("low").alias("near")).unionAll(
            links.select(F.col("low").alias("at"), F.col("high").alias("near")))
        smallest = both.groupBy("at").agg(F.min("near").alias("m")).select("at", F.least("at", "m").alias("low"))
        larger = (both.where("near > at").join(smallest, "at")
                  .select(F.col("near").alias("high"), "low").distinct())
        root = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        links = store(smaller.unionAll(root.select("high", F.col("root").alias("low"))).distinct(), "links")
    ids = vertices.select("id").distinct()
    return (ids.join(links, ids.id == links.high, "left")
            .select("id", F.coalesce("low", "id").alias("label")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
