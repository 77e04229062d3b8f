"""Text scoring by a probabilistic suffix tree over the letters of words.

A text reads as its words' bytes, a space after each word and one end sign. The tree keeps a
context of up to five signs if it is frequent and what follows it differs enough from what follows
its shorter form. Every sign of a text is scored by the longest kept context before it, with
counts smoothed towards the shorter contexts, so the scores are probabilities of whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.textbytes import IS_SPACE, LOWER, text_slices, word_hashes, word_spans
from sparkfolio.session import ship_package, store
from sparkfolio.sources.tables import read_table

DEPTH = 5
SPACE, END = 32, 10


def signs(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as signs, each after ``DEPTH`` end signs, and where each text's own signs start."""
    texts = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    size = ends - starts + 1
    before = np.concatenate([[0], np.cumsum(size)])
    out = np.full(int(before[-1]) + (len(rows) - 1) * (DEPTH + 1), END, dtype=np.uint8)
    at = before[:-1] + texts * (DEPTH + 1) + DEPTH
    place = np.arange(int((size - 1).sum())) - np.repeat(np.cumsum(size - 1) - (size - 1), size - 1)
    out[np.repeat(at, size - 1) + place] = LOWER[data[~IS_SPACE[data]]]
    out[at + size - 1] = SPACE
    return out, before[first[:-1]] + np.arange(len(rows) - 1) * (DEPTH + 1) + DEPTH


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, inverse = np.unique(np.concatenate(codes), return_inverse=True)
    return values, np.bincount(inverse, weights=np.concatenate(counts), minlength=len(values)).astype(np.int64)


class Tally:
    """Counts of 64-bit codes, merged whenever many have piled up."""

    def __init__(self):
        self.codes, self.counts, self.held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

    def add(self, codes: np.ndarray) -> None:
        values, counts = np.unique(codes, return_counts=True)
        self.codes.append(values)
        self.counts.append(counts)
        self.held += len(values)
        if self.held > 4 * len(self.codes[0]) + 1_000_000:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        codes, counts = _merged(self.codes, self.counts)
        self.codes, self.counts, self.held = [codes], [counts], 0
        return codes, counts


def count_corpus(texts: DataFrame) -> DataFrame:
    """``kind``, ``code`` and ``n`` over the column ``text``: every run of six signs (kind 0, packed
    into one number), every word by its hash (kind 1), and the number of texts (kind 2)."""
    def count(batches):
        runs, words, n = Tally(), Tally(), 0
        for batch in batches:
            n += batch.num_rows
            for _first, _last, data, rows in text_slices(batch.column("text")):
                starts, ends, first = word_spans(data, rows)
                words.add(word_hashes(data, starts, ends).view(np.int64))
                line, begin = signs(data, rows, starts, ends, first)
                own = np.ones(len(line), dtype=bool)
                own[(begin[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
                at = np.flatnonzero(own)
                code = np.zeros(len(at), dtype=np.int64)
                for back in range(DEPTH, -1, -1):
                    code = (code << 8) | line[at - back]
                runs.add(code)
        for kind, (codes, counts) in enumerate((runs.merge(), words.merge(), (np.zeros(1, np.int64), np.array([n])))):
            for i in range(0, len(codes), 100_000):
                part = codes[i:i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part),
                                                  pa.array(counts[i:i + 100_000])], names=["kind", "code", "n"])

    counted = texts.select("text").mapInArrow(count, "kind int, code bigint, n bigint")
    return counted.groupBy("kind", "code").agg(F.sum("n").alias("n"))


def _shorter(key: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Keys of the contexts without their first sign."""
    top = np.int64(1) << 8 * (np.maximum(depth, 1) - 1)
    return key & (top - 1) | top


class SuffixTree:
    """The most frequent contexts as a walk table, and the log10 probability of each next sign in each.

    Node 1 is the empty context; node 0 stands for a context that is not kept, and the node after
    the last for one that only the table ``contexts`` holds. Signs never seen in training share the
    last column.
    """

    def __init__(self, contexts: DataFrame, memory: int):
        self.contexts = contexts
        rows = contexts.orderBy(F.desc("n"), "depth", "key").limit(memory).toArrow()
        order = np.argsort(rows["key"].to_numpy())
        key, depth, rest = (rows[c].to_numpy()[order] for c in ("key", "depth", "rest"))
        signs_of, chances_of = (rows[c].combine_chunks().take(pa.array(order)) for c in ("signs", "chances"))
        sign, chance = signs_of.flatten().to_numpy(), chances_of.flatten().to_numpy()
        node = np.repeat(np.arange(1, len(key) + 1), signs_of.value_lengths().to_numpy())
        used = np.sort(sign[node == 1])
        self.column = np.full(256, len(used), dtype=np.int16)
        self.column[used] = np.arange(len(used))
        parent = np.where(depth > 0, np.searchsorted(key, _shorter(key, depth)) + 1, 0)
        self.chance = np.zeros((len(key) + 1, len(used) + 1), dtype=np.float32)
        for d in range(DEPTH + 1):
            at, seen = np.flatnonzero(depth == d), depth[node - 1] == d
            self.chance[at + 1] = self.chance[parent[at]] + rest[at, None]
            self.chance[node[seen], self.column[sign[seen]]] = chance[seen]
        self.next = np.zeros((len(key) + 2, len(used) + 1), dtype=np.int32)
        self.next[-1] = len(key) + 1
        if len(key) == memory:
            held = contexts.sparkSession.createDataFrame(pa.table({"shorter": key}))
            top = F.expr("1L << (8 * (depth - 1))")
            longer = (contexts.where("depth > 0").select("key", "depth", F.col("key").bitwiseAND(top - 1).bitwiseOR(top).alias("shorter"))
                      .join(F.broadcast(held), "shorter", "left_semi").select("key", "depth").toArrow())
            self._link(key, longer["key"].to_numpy(), longer["depth"].to_numpy(), len(key) + 1)
        self._link(key, key[1:], depth[1:], np.arange(2, len(key) + 1))

    def _link(self, held: np.ndarray, key: np.ndarray, depth: np.ndarray, node) -> None:
        first = key >> 8 * (depth.astype(np.int64) - 1) & 255
        self.next[np.searchsorted(held, _shorter(key, depth)) + 1, self.column[first]] = node

    def __getstate__(self) -> dict:
        """The table stays where the tasks are planned."""
        return {k: v for k, v in self.__dict__.items() if k != "contexts"}

    def score(self, line: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Log10 probability of each text in ``signs`` form, less that of the returned runs of six
        signs, whose contexts only the table holds."""
        column = self.column[line]
        node = best = np.ones(len(line) - DEPTH, dtype=np.int32)
        for back in range(1, DEPTH + 1):
            node = self.next[node, column[DEPTH - back:len(line) - back]]
            best = np.maximum(best, node)
        away = np.concatenate([np.zeros(DEPTH, dtype=bool), best == len(self.chance)])
        best[away[DEPTH:]] = 0
        each = np.concatenate([np.zeros(DEPTH), self.chance[best, column[DEPTH:]].astype(np.float64)])
        between = (begin[:, None] - np.arange(1, DEPTH + 1)).ravel()
        each[between], away[between] = 0, False
        at = np.flatnonzero(away)
        code = np.zeros(len(at), dtype=np.int64)
        for back in range(DEPTH, -1, -1):
            code = (code << 8) | line[at - back]
        cuts = np.searchsorted(at, np.append(begin, len(line)))
        return np.add.reduceat(each, begin), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(code))


def kept_contexts(counts: DataFrame, min_count: int, min_divergence: float) -> DataFrame:
    """Every kept context of ``count_corpus``: ``key`` (its signs, the last one lowest, below a one),
    ``depth``, ``n``, the ``signs`` seen after it, their log10 ``chances``, and ``rest``, which is added
    to the shorter context's value for any other sign (and is the value itself in the empty context)."""
    here = Window.partitionBy("depth", "context")
    nexts = (counts.where("kind = 0").select("code", "n", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth"))
             .select("depth", F.expr("(code >> 8) & ((1L << (8 * depth)) - 1)").alias("context"),
                     F.expr("cast(code & 255 as int)").alias("sign"), "n")
             .groupBy("depth", "context", "sign").agg(F.sum("n").alias("n"))
             .withColumn("total", F.sum("n").over(here)).withColumn("kinds", F.count("n").over(here)))
    nexts = store(nexts.where((F.col("total") >= min_count) | (F.col("depth") == 0)), "contexts")
    columns = ["depth", "context", "sign", "total", "rest", "chance", "above"]
    level = (nexts.where("depth = 0").withColumn("rest", F.expr("0.5D / (total + 0.5D * (kinds + 1))"))
             .withColumn("chance", F.expr("(n + 0.5D) * 2 * rest")).withColumn("above", F.col("chance")).select(columns))
    levels = level
    for depth in range(1, DEPTH + 1):
        above = level.select(F.col("context").alias("shorter"), "sign", F.col("chance").alias("above"))
        level = store(nexts.where(F.col("depth") == depth)
                      .withColumn("shorter", F.col("context").bitwiseAND(F.lit((1 << 8 * (depth - 1)) - 1).cast("bigint")))
                      .join(above, ["shorter", "sign"]).withColumn("rest", F.expr("kinds / cast(total + kinds as double)"))
                      .withColumn("chance", F.expr("(n + kinds * above) / (total + kinds)")).select(columns), "context-chances")
        levels = levels.unionByName(level)
    entries = F.collect_list(F.struct("sign", F.log10("chance").alias("chance")))
    rows = (levels.groupBy("depth", "context")
            .agg(F.max("total").alias("n"), F.log10(F.max("rest")).alias("rest"), entries.alias("entries"),
                 F.expr("sum(chance * ln(chance / above)) + max(rest) * (1 - sum(above)) * ln(max(rest))").alias("divergence"))
             .select(F.expr("context | (1L << (8 * depth))").alias("key"), "depth", "n", "rest", F.col("entries.sign").alias("signs"),
                     F.col("entries.chance").alias("chances"), "divergence"))
    rows = store(rows, "context-rows")
    ends = (rows.where((F.col("divergence") >= min_divergence) | (F.col("depth") == 0))
            .select("key", F.explode(F.sequence(F.lit(0), "depth")).alias("depth"))
            .select(F.expr("(key & ((1L << (8 * depth)) - 1)) | (1L << (8 * depth))").alias("key")).distinct())
    return store(rows.drop("divergence").join(ends, "key", "left_semi"), "tree")


def grow_tree(counts: DataFrame, min_count: int = 8, min_divergence: float = 0.01, memory: int = 131072) -> SuffixTree:
    """Build the tree from ``count_corpus``; without any text, every sign is equally likely.

    A context is a candidate if it occurs ``min_count`` times, so the tree grows with the corpus; it
    stays if what follows it diverges from the shorter context by ``min_divergence`` nats, or if a
    longer one that ends in it does. The ``memory`` most frequent contexts are held where texts are
    read; the others stay in a table.
    """
    if counts.where("kind = 0").isEmpty():
        counts = counts.sparkSession.createDataFrame([(0, END, 0)], counts.schema)
    return SuffixTree(kept_contexts(counts, min_count, min_divergence), memory)


def run_chances(codes: DataFrame, contexts: DataFrame) -> DataFrame:
    """``code`` and ``gain``: the log10 probability of the last sign of each different run of six."""
    steps = (codes.select("code").distinct().select("code", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("step"))
             .withColumn("key", F.expr("((code >> 8) & ((1L << (8 * step)) - 1)) | (1L << (8 * step))")).join(contexts, "key"))
    place = F.array_position("signs", F.expr("cast(code & 255 as int)"))
    found = F.when(place > 0, F.try_element_at("chances", place.cast("int")))
    path = F.array_sort(F.collect_list(F.struct("depth", found.alias("found"), "rest")))
    return steps.groupBy("code").agg(path.alias("path")).select(
        "code", F.aggregate("path", F.lit(0.0), lambda so_far, x: F.coalesce(x["found"], so_far + x["rest"])).alias("gain"))


def score_texts(docs: DataFrame, training: DataFrame, frequent_words: int = 65536,
                frequent_contexts: int = 131072) -> DataFrame:
    """Score every whole text of ``docs`` by a tree and by word frequencies learned from ``training``.

    Adds to the columns of ``docs``, less ``text``: ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (word frequencies with half a count added) and ``score``. A null
    text is empty. The ``frequent_words`` commonest words and the ``frequent_contexts`` commonest contexts
    are looked up where texts are read; the others are joined with their counts. Words are told apart by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    counts = store(count_corpus(training), "corpus-counts")
    tree = grow_tree(counts, memory=frequent_contexts)
    n_texts = counts.where("kind = 2").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = counts.where("kind = 1")
    n_words, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, kinds = n_words + n_texts, n_kinds + (n_texts > 0)
    common = words.orderBy(F.desc("n"), "code").limit(frequent_words).select("code", "n").toArrow().sort_by("code")
    codes, logs = common["code"].to_numpy(), np.log10(common["n"].to_numpy() + 0.5)
    end = np.log10(n_texts + 0.5)
    names = [c for c in docs.columns if c != "text"]
    kept = docs.select(F.struct(*names).alias("row"), "text").withColumn("number", F.monotonically_increasing_id())

    def run(batches):
        for batch in batches:
            for a, b, data, rows in text_slices(batch.column("text")):
                starts, ends, first = word_spans(data, rows)
                line, begin = signs(data, rows, starts, ends, first)
                found = word_hashes(data, starts, ends).view(np.int64)
                at = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
                known = codes[at] == found if len(codes) else np.zeros(len(found), dtype=bool)
                sums = np.concatenate([[0], np.cumsum(np.where(known, logs[at] if len(codes) else 0, 0))])
                seen = np.concatenate([[0], np.cumsum(known)])
                rare = pa.ListArray.from_arrays(pa.array(first - seen[first], pa.int32()), pa.array(found[~known]))
                part = batch.slice(a, b - a)
                score, runs = tree.score(line, begin)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("number"), pa.array(np.diff(first) + 1), pa.array(np.diff(seen[first]) + int(n_texts > 0)),
                     pa.array(np.diff(sums[first]) + (end if n_texts else 0.0)), pa.array(score), rare, runs],
                    names=["row", "number", "n_tokens", "common", "logs", "score", "rare", "runs"])

    schema = (f"row {kept.schema['row'].dataType.simpleString()}, number bigint, n_tokens bigint, common bigint, "
              "logs double, score double, rare array<bigint>, runs array<bigint>")
    scored = store(kept.mapInArrow(run, schema), "scored")
    gain = F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))
    rare = (scored.select("number", F.explode("rare").alias("code")).join(words.select("code", "n"), "code")
            .select("number", F.lit(1).alias("found"), gain.alias("gain"), F.lit(0.0).alias("more")))
    runs = scored.select("number", F.explode("runs").alias("code"))
    runs = (runs.join(run_chances(runs, tree.contexts), "code")
            .select("number", F.lit(0).alias("found"), F.lit(0.0).alias("gain"), F.col("gain").alias("more")))
    joined = rare.unionByName(runs).groupBy("number").agg(*(F.sum(c).alias(c) for c in ("found", "gain", "more")))
    unknown = (F.col("n_tokens") - F.col("common")) * float(np.log10(0.5))
    base = F.col("logs") + unknown + F.coalesce("gain", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + 0.5 * (kinds + 1)))
    return scored.drop("rare", "runs").join(joined, "number", "left").select(
        "row.*", "n_tokens", (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of the four fifths of ids that are not held out.

    Returns ``doc_id``, ``held_out`` and the columns of ``score_texts``. A null id is not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, docs.where(~F.col("held_out")))
