"""Jaccard self-join of documents on word shingles, by token unions of groups of similar documents.

Documents with the same shingles are merged first. Similar ones then meet in groups that share a
smallest hash, where each is tied to those it matches. What is tied so far becomes a
group with the union of its shingles; a document outside is laid against that union, and only if
enough of its shingles occur there is it compared with the group's members. A pair at the
threshold must share several of each side's rarest shingles, and short sketches of both sets tell
how many shingles they differ in at least, so documents just below the threshold seldom meet.
Long sets are cut by hash into pieces that a sketch can tell apart: two similar sets have at least
one pair of pieces that is as similar.
No link between different groups is missed, and none inside a group needs to be listed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.textbytes import mix, text_slices, word_hashes, word_spans
from sparkfolio.operators.graph import connected_components
from sparkfolio.session import ship_package, store
from sparkfolio.sources.tables import read_table

GROUP = 64
#: Rare shingles that two similar documents must share, unless they are too short for so many.
SHARED = 8
#: 64-bit words of a sketch; sets that differ in many more shingles than it has bits look closer than they are.
SKETCH = 8
#: Shingles of a piece on average, at most.
PIECE = 1024
_RARITY_BITS = 18
_CELL_BITS = 22
_SLICE = 1 << 18
_SALTS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], dtype=np.uint64)


def shingle_sets(data: np.ndarray, rows: np.ndarray, words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; a text of fewer words has its whole sequence as one."""
    starts, ends, first = word_spans(data, rows)
    hashed = word_hashes(data, starts, ends)
    joined = hashed[:max(len(hashed) - words + 1, 0)]
    for k in range(1, words):
        joined = mix(joined + hashed[k:k + len(joined)] * np.uint64(2 * k + 1))
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(joined[a:b - words + 1]))
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                whole = mix(whole + hashed[k:k + 1] * np.uint64(3))
            out.append(whole)
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def shingle_rarity(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts' shingles fall on each of 2**18 hash cells, over the whole column ``text``."""
    def count(batches):
        cells = np.zeros(1 << _RARITY_BITS, dtype=np.int64)
        for batch in batches:
            for _a, _b, data, rows in text_slices(batch.column("text"), _SLICE):
                found = np.concatenate(shingle_sets(data, rows, words)) >> np.uint64(64 - _RARITY_BITS)
                cells += np.bincount(found.astype(np.int64), minlength=len(cells))
        used = np.flatnonzero(cells)
        for i in range(0, len(used), 50_000):
            part = used[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(cells[part])], names=["cell", "n"])

    rows = texts.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << _RARITY_BITS, dtype=np.int64)
    out[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return out


def set_pieces(own: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """``own`` (sorted) cut by leading bits into pieces, each with the number of bits.

    A smaller similar set may be cut by fewer bits, so a set is cut in each way that such a set can be.
    """
    def bits(n: int) -> int:
        return ((n - 1) // PIECE).bit_length()

    out = []
    for k in range(bits(-(-len(own) * percent // 100)), bits(len(own)) + 1) if len(own) else ():
        edges = [i << (64 - k) for i in range(1, 1 << k)]
        out += [(k, piece) for piece in np.split(own, np.searchsorted(own, np.array(edges, dtype=np.uint64))) if len(piece)]
    return out


def document_sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` (exact set size), ``key`` (equal for equal sets), ``anchors`` and ``pieces``.

    ``prefix`` of a piece holds its rarest shingles, just so many that two pieces at the
    threshold must share ``SHARED`` of them, or what ``_least_shared`` gives for short ones.
    """
    rarity = shingle_rarity(docs, words)

    def run(batches):
        for batch in batches:
            for a, b, data, rows in text_slices(batch.column("text"), _SLICE):
                sets = shingle_sets(data, rows, words)
                keys, counts, ids, sizes, prefixes, sketches = [_key(own) for own in sets], [], [], [], [], []
                for key, own in zip(keys, sets, strict=True):
                    pieces = set_pieces(own, percent)
                    counts.append(len(pieces))
                    ids.append(mix(np.arange(len(pieces), dtype=np.uint64) + np.array([key]).view(np.uint64)).view(np.int64))
                    for bits, piece in pieces:
                        alike = -(-len(piece) * percent // 100)
                        order = np.lexsort((piece, rarity[(piece >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)]))
                        prefixes.append((piece[order[:len(piece) - alike + min(SHARED, alike)]] ^ np.uint64(bits)).view(np.int64))
                        sketches.append(parity_sketch(piece))
                        sizes.append(len(piece))
                anchors = [[int(mix(own ^ salt).min().view(np.int64)) for salt in _SALTS] if len(own) else [] for own in sets]
                pieces = pa.StructArray.from_arrays([pa.array(np.concatenate(ids)), pa.array(sizes, pa.int32()), _lists(sketches), _lists(prefixes)],
                                                    names=["piece", "size", "sketch", "prefix"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array([len(s) for s in sets], pa.int32()), pa.array(keys, pa.int64()),
                     pa.array(anchors, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pieces)],
                    names=["doc_id", "n", "key", "anchors", "pieces"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n int, key bigint, anchors array<bigint>, "
             "pieces array<struct<piece: bigint, size: int, sketch: array<bigint>, prefix: array<bigint>>>")


def id_cells(ids: DataFrame) -> np.ndarray:
    """Which of 2**22 hash cells hold a ``doc_id`` of the table."""
    cells = np.zeros(1 << _CELL_BITS, dtype=bool)
    cells[ids.select(_cell().alias("cell")).distinct().toArrow()["cell"].to_numpy()] = True
    return np.packbits(cells)


def _cell() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(1 << _CELL_BITS)).cast("int")


def document_tokens(docs: DataFrame, words: int, cells: np.ndarray) -> DataFrame:
    """``key``, ``n`` and ``tokens`` (all shingles of each text as 32-bit hashes).

    Texts whose id falls on none of the ``cells`` are left out where they are read, so no text is shuffled.
    In a pair of documents two different shingles look equal with a chance of about a millionth
    for each hundred shingles.
    """
    def run(batches):
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            texts = batch.column("text").filter(pa.array((cells[cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)))
            for _a, _b, data, rows in text_slices(texts, _SLICE):
                sets = shingle_sets(data, rows, words)
                yield pa.RecordBatch.from_arrays([pa.array(map(_key, sets), pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
                                                  _lists([_short(s) for s in sets])], names=["key", "n", "tokens"])

    return docs.select(_cell().alias("cell"), "text").mapInArrow(run, "key bigint, n int, tokens array<int>")


def parity_sketch(own: np.ndarray) -> np.ndarray:
    """One bit for each of ``64 * SKETCH`` hash cells: whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    cells = np.bincount((own % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _key(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.md5(own.tobytes()).digest()[:8], "little", signed=True)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()),
                                    pa.array(np.concatenate(parts) if parts else [], None if parts else pa.int64()))


def _least_shared(n: Column, percent: int) -> Column:
    """How many ``prefix`` shingles a piece of ``n`` shingles shares with any similar one, at least.

    The smallest similar piece has ``percent`` of ``n`` shingles, and of these ``percent`` match.
    """
    return F.least(F.lit(SHARED), F.ceil(F.ceil(n * percent / 100) * percent / 100))


def _similar(percent: int, n_a: Column, n_b: Column, both: Column) -> Column:
    return 100 * both >= percent * (n_a + n_b - both)


def _anchor_links(anchors: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``src`` and ``dst`` keys tied inside groups with an equal anchor, just enough to join all that match there."""
    members = anchors.select("key", F.posexplode("anchors").alias("anchor", "value")).distinct()
    groups = (members.groupBy("anchor", "value").agg(F.count(F.lit(1)).alias("size"), F.min("key").alias("hub"))
              .where("size > 1").withColumn("parts", F.ceil(F.col("size") / (4 * GROUP)).cast("int")))
    part = F.pmod(F.hash("key"), F.col("parts"))
    placed = members.join(groups, ["anchor", "value"]).where("key <> hub").select("key", "anchor", "value", part.alias("part"))
    hubs = groups.select(F.col("hub").alias("key"), "anchor", "value", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    loaded = placed.withColumn("hub", F.lit(False)).unionAll(hubs.withColumn("hub", F.lit(True))).join(sets.select("key", "tokens"), "key")

    def tie(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hub", "descending"), ("key", "ascending")])
        keys = table["key"].to_numpy()
        sets = [np.sort(tokens.values.to_numpy()) for tokens in table["tokens"].combine_chunks()]
        sizes = np.array([len(own) for own in sets])
        sketches = np.array([parity_sketch(own.view(np.uint32)) for own in sets])
        tied, links = np.arange(len(keys)), []
        for i, own in enumerate(sets):
            apart = np.bitwise_count((sketches[:i] ^ sketches[i]).view(np.uint64)).sum(axis=1, dtype=np.int64)
            for j in np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes[:i] + sizes[i])):
                if tied[i] == tied[j]:
                    continue
                other = sets[j]
                both = int((other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own).sum())
                if 100 * both >= percent * (len(own) + len(other) - both):
                    links.append((keys[i], keys[j]))
                    tied[tied == tied[i]] = tied[j]
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return loaded.select("anchor", "value", "part", "key", "hub", "tokens").groupBy("anchor", "value", "part").applyInArrow(
        tie, "src bigint, dst bigint")


def _near_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``other`` of different groups with pieces that may be similar by their rare shingles, sizes and sketches.

    Similar sets of ``n`` shingles together differ in ``(100 - percent) / (100 + percent)`` of ``n`` at most.
    """
    a, b = entries.alias("a"), entries.alias("b")
    apart = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH))
    close = ((F.col("a.group") > F.col("b.group")) & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
             & ((100 + percent) * apart <= (100 - percent) * (F.col("a.n") + F.col("b.n"))))
    return (a.join(b, (F.col("a.token") == F.col("b.token")) & close)
            .groupBy(F.col("a.key").alias("key"), F.col("a.n").alias("n"), F.col("b.key").alias("other")).agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= _least_shared(F.col("n"), percent)).select("key", "other").distinct())


def _crossing_links(entries: DataFrame, pieces: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between different groups: ``entries`` has the rare shingles that several ``pieces`` share,
    and ``groups`` gives each ``key`` its ``group``."""
    placed = pieces.join(groups, "key")
    rare = entries.join(placed.select("piece", "group"), "piece")
    shared = rare.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    entries = store(rare.join(shared.select("token"), "token").select("piece", "token"), "crossing-shingles")
    near = _near_pairs(entries.join(placed.select("piece", "key", "group", F.col("size").cast("bigint").alias("n"), "sketch"), "piece"), percent)
    part = F.pmod(F.hash("key"), F.lit(1 << 20))
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("parts"))
    chunks = store(groups.join(sizes, "group").select("key", "group", F.pmod(part, F.col("parts")).alias("part")), "token-groups")
    candidates = store(near.join(chunks.withColumnRenamed("key", "other"), "other"), "group-candidates")
    wanted = candidates.select("group", "part").distinct()
    unions = (chunks.join(wanted, ["group", "part"]).join(sets.select("key", "tokens"), "key")
              .groupBy("group", "part").agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("union")))
    opened = (candidates.join(sets.select("key", "n", "tokens"), "key").join(unions, ["group", "part"])
              .where(100 * F.size(F.array_intersect("tokens", "union")) >= percent * F.col("n")).select("key", "n", "tokens", "other"))
    both = F.size(F.array_intersect("tokens", "other_tokens"))
    return (opened.join(sets.select(F.col("key").alias("other"), F.col("n").alias("other_n"), F.col("tokens").alias("other_tokens")), "other")
            .where(_similar(percent, F.col("n"), F.col("other_n"), both))
            .select(F.col("key").alias("src"), F.col("other").alias("dst")))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    Documents link if the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``percent`` in a hundred; ``component_id`` is the smallest id reachable by links. A text of
    fewer words has one shingle, all its words; a null text or one without words has none and
    links with nothing, nor does a row with a null id.
    """
    ship_package(docs.sparkSession)
    usable = docs.select("doc_id", "text")
    every = store(document_sketches(usable, words, percent), "sketches")
    full = every.where("n > 0 and doc_id is not null")
    firsts = store(full.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n")), "distinct-sets")
    chosen = full.join(firsts.select("key", "doc_id"), ["key", "doc_id"]).select("key", "doc_id", "anchors", "pieces")
    pieces = chosen.select("key", "doc_id", F.inline("pieces"))
    tokens = pieces.select("piece", F.explode("prefix").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("token")
    shared = store(tokens.join(common, "token").distinct(), "shared-shingles")
    near = store(shared.groupBy("piece").agg(F.count(F.lit(1)).alias("shared")).join(pieces.drop("prefix"), "piece")
                 .where(F.col("shared") >= _least_shared(F.col("size"), percent)).drop("shared").dropDuplicates(["piece"]), "candidates")
    wanted = near.select("key", "doc_id").distinct()
    sets = store(document_tokens(usable, words, id_cells(wanted))
                 .join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"]), "candidate-sets")
    anchors = chosen.select("key", "anchors").join(wanted.select("key"), "key", "left_semi")
    ties = store(_anchor_links(anchors, sets, percent), "anchor-links")
    groups = store(connected_components(sets.select(F.col("key").alias("id")), ties)
                   .select(F.col("id").alias("key"), F.col("label").alias("group")), "groups")
    crossing = store(_crossing_links(shared, near, sets, groups, percent), "crossing-links")
    ties = (crossing.join(groups.select(F.col("key").alias("src"), F.col("group").alias("a")), "src")
            .join(groups.select(F.col("key").alias("dst"), F.col("group").alias("b")), "dst"))
    merged = connected_components(groups.select(F.col("group").alias("id")), ties.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = (groups.join(merged, groups["group"] == merged["id"]).select("key", F.col("label").alias("whole"))
             .join(firsts.select("key", "doc_id"), "key"))
    names = named.groupBy("whole").agg(F.min("doc_id").alias("name"))
    of_key = firsts.join(named.select("key", "whole").join(names, "whole").select("key", "name"), "key", "left") \
        .select("key", F.coalesce("name", "doc_id").alias("component_id"))
    linked = full.select("doc_id", "n", "key").join(of_key, "key").select("doc_id", "n", "component_id")
    alone = every.where("n = 0 or doc_id is null").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.unionAll(alone).select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), "component_id")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over every document: four-word shingles, similarity 85 in a hundred."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)
