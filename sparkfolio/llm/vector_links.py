"""Near-duplicate vectors by tiled comparison in the order of principal components.

Equal vectors are first merged into one weighted vector. The others are compared inside their
label, tile against tile. A tile pair adds up the products of the strongest components first; what
the remaining ones can still add is bounded by the lengths of the remaining parts, so a comparison
ends as soon as no pair can reach the threshold. Only links that hold a tile pair together leave a
task, with the number of links of each vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators.graph import connected_components
from sparkfolio.session import ship_package, store
from sparkfolio.sources.tables import read_table

TILE = 1024
_STEP = 8


def matching(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` (unit vectors) have a cosine of at least ``threshold``.

    ``axes`` has the principal directions as columns, strongest first.
    """
    a, b = left @ axes, right @ axes
    rest_a = np.sqrt(np.cumsum(a[:, ::-1] ** 2, axis=1)[:, ::-1])
    rest_b = np.sqrt(np.cumsum(b[:, ::-1] ** 2, axis=1)[:, ::-1])
    rows, columns = np.arange(len(a)), np.arange(len(b))
    sums = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], _STEP):
        sums += a[rows, k:k + _STEP] @ b[columns, k:k + _STEP].T
        if k + _STEP < a.shape[1]:
            open_ = sums + rest_a[rows, k + _STEP][:, None] * rest_b[columns, k + _STEP] >= threshold - 1e-9
            some, any_ = open_.any(axis=1), open_.any(axis=0)
            rows, columns, sums = rows[some], columns[any_], sums[np.ix_(some, any_)]
            if not len(rows):
                break
    found = np.zeros((len(a), len(b)), dtype=bool)
    i, j = np.nonzero(sums >= threshold - 1e-9)
    i, j = rows[i], columns[j]
    for at in range(0, len(i), 100_000):
        p, q = i[at:at + 100_000], j[at:at + 100_000]
        found[p, q] = np.einsum("ij,ij->i", left[p], right[q]) >= threshold
    return found


def holding_links(found: np.ndarray) -> list[tuple[int, int]]:
    """Row and column of enough matches to hold together what all matches hold together."""
    links, new_rows, new_columns = [], np.ones(found.shape[0], dtype=bool), np.ones(found.shape[1], dtype=bool)
    for start in np.flatnonzero(found.any(axis=1)):
        waiting = [int(start)] if new_rows[start] else []
        new_rows[start] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(found[row] & new_columns):
                new_columns[column] = False
                links.append((row, int(column)))
                for other in np.flatnonzero(found[:, column] & new_rows):
                    new_rows[other] = False
                    links.append((int(other), int(column)))
                    waiting.append(int(other))
    return links


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the principal directions of all ``unit`` vectors, strongest first."""
    def products(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in _by_length(batch.column("unit")):
                sums[size] = sums.get(size, 0) + part.T @ part
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, size)), pa.array(np.arange(size * size)),
                                              pa.array(total.ravel())], names=["size", "cell", "total"])

    rows = (vectors.select("unit").mapInArrow(products, "size bigint, cell bigint, total double")
            .groupBy("size", "cell").agg(F.sum("total").alias("total")).toPandas().sort_values("cell"))
    return {int(size): np.linalg.eigh(own["total"].to_numpy().reshape(size, size))[1][:, ::-1].copy()
            for size, own in rows.groupby("size")}


def _by_length(vectors: pa.Array):
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.split(vectors.flatten().to_numpy(), np.cumsum(sizes)[:-1]) if len(sizes) else []
    for size in np.unique(sizes):
        yield int(size), np.stack([v for v, n in zip(values, sizes, strict=True) if n == size])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``. Vectors link if their
    labels and lengths are equal and their cosine in double precision is at least ``threshold``.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row that has
    it. A row with a null id or label, or a null, empty, zero or partly null or non-finite vector
    links with nothing and is kept. Rows repeating an id count as vectors of their own for
    ``n_links`` and as one for the components.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    good = rows.where(usable).withColumn("class", F.xxhash64("label", "vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    classes = store(good.groupBy("class", "label", "vector").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("first"))
                    .withColumn("length", length)
                    .select("class", "label", "n", "first", F.transform("vector", lambda x: x / F.col("length")).alias("unit")),
                    "vector-classes")
    axes = principal_axes(classes)
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6

    def place(units: pa.Array) -> pa.Array:
        return pa.array([int(np.floor(v @ axes[len(v)][:, 0] / reach)) for v in
                         (x.values.to_numpy() for x in units)], pa.int32())

    placed = classes.select("class", "label", "n", "first", "unit", F.size("unit").alias("size"),
                            F.arrow_udf(place, "int")("unit").alias("cell"))
    tiles = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    near = (tiles.join(tiles.select("label", "size", (F.col("cell") + 1).alias("cell"), F.col("tiles").alias("lower")),
                       ["label", "size", "cell"], "left")
            .join(tiles.select("label", "size", (F.col("cell") - 1).alias("cell"), F.col("tiles").alias("upper")),
                  ["label", "size", "cell"], "left").na.fill(0, ["lower", "upper"]))
    own = F.pmod(F.hash("class"), F.col("tiles"))

    def numbers(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def pair(cell_a: Column, tile_a: Column, cell_b: Column, tile_b: Column, side: Column) -> Column:
        return F.struct(cell_a.alias("cell_a"), tile_a.alias("tile_a"), cell_b.alias("cell_b"), tile_b.alias("tile_b"), side.alias("side"))

    here, tile = F.col("cell"), F.col("tile")
    pairs = F.concat(
        F.transform(numbers(F.col("tiles")), lambda t: pair(here, F.least(t, tile), here, F.greatest(t, tile), (t < tile).cast("int"))),
        F.transform(numbers(F.col("upper")), lambda t: pair(here, tile, here + 1, t, F.lit(0))),
        F.transform(numbers(F.col("lower")), lambda t: pair(here - 1, t, here, tile, F.lit(1))))
    dealt = (placed.join(near, ["label", "size", "cell"]).withColumn("tile", own)
             .select("label", "size", "class", "n", "first", "unit", F.inline(pairs)))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        side = pdf["side"].to_numpy()
        same = pdf["cell_a"].iat[0] == pdf["cell_b"].iat[0] and pdf["tile_a"].iat[0] == pdf["tile_b"].iat[0]
        a = pdf[side == 0]
        b = a if same else pdf[side == 1]
        if not len(a) or not len(b):
            return pd.DataFrame({"class": [], "n": [], "src": [], "dst": []})
        x, y = np.stack(a["unit"].to_numpy()), np.stack(b["unit"].to_numpy())
        found = matching(x, y, axes[x.shape[1]], threshold)
        if same:
            found |= found.T
            np.fill_diagonal(found, False)
        links = np.array(holding_links(found), dtype=np.int64).reshape(-1, 2)
        left = pd.DataFrame({"class": a["class"].to_numpy(), "n": found @ b["n"].to_numpy()}, dtype="Int64")
        right = pd.DataFrame({"class": b["class"].to_numpy(), "n": found.T @ a["n"].to_numpy()}, dtype="Int64")
        ends = pd.DataFrame({"src": a["first"].to_numpy()[links[:, 0]], "dst": b["first"].to_numpy()[links[:, 1]]}, dtype="Int64")
        out = pd.concat([left, *([] if same else [right]), ends])
        return out[(out["n"] > 0) | out["src"].notna()]

    found = store(dealt.groupBy("label", "size", "cell_a", "tile_a", "cell_b", "tile_b")
                  .applyInPandas(compare, "class bigint, n bigint, src bigint, dst bigint"), "vector-links")
    counts = found.where("class is not null").groupBy("class").agg(F.sum("n").alias("others"))
    parts = connected_components(classes.select(F.col("first").alias("id")), found.where("src is not null").select("src", "dst"))
    known = (classes.select("class", "n", "first").join(counts, "class", "left")
             .join(parts.withColumnRenamed("id", "first"), "first")
             .select("class", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.col("label").alias("component_id")))
    linked = good.select("vec_id", "class").join(known, "class").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over every vector of ``embeddings``."""
    return link_vectors(read_table(spark, folder, "embeddings"))
