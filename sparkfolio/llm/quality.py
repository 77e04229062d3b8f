"""Document quality from line labels: a two-state linear-chain conditional random field.

Every line gets numbers about its bytes and words, together with those of the lines before and
after it. The chain weighs them with the tendency of neighbouring lines to agree, and a document
scores by the share of its bytes that lie in good lines, using exact line probabilities.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.textbytes import text_slices, word_hashes, word_spans
from sparkfolio.session import ship_package
from sparkfolio.sources.tables import read_table

_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 4
_KINDS[[44, 46]], _KINDS[[33, 63]], _KINDS[[124, 35, 36, 37, 38, 42, 60, 62, 64, 94, 95, 123, 125]] = 5, 6, 7
_N_KINDS = 8


def line_features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and each text's first line (and the end).

    Lines end at line feeds; every text has at least one, if empty. Shares of kinds of bytes,
    word length, repeated neighbours among the words, and size are followed by the same numbers
    of the previous and the next line of that text (zero at its ends).
    """
    breaks = np.flatnonzero(data == 10)
    begins = np.concatenate([rows[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(rows) - 1), np.searchsorted(rows, breaks, side="right") - 1])
    order = np.lexsort((begins, owner))
    begins, owner = begins[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(rows)))
    ends = np.append(begins[1:] - 1, len(data))
    ends[first[1:] - 1] = rows[1:]
    size = ends - begins

    def total(values: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[to] - sums[at]

    kinds = _KINDS[data]
    starts, stops, _ = word_spans(data, rows)
    words = word_hashes(data, starts, stops)
    at, to = np.searchsorted(starts, begins), np.searchsorted(starts, ends)
    n = to - at
    same = np.zeros(len(words), dtype=bool)
    same[1:] = words[1:] == words[:-1]
    same[at[n > 0]] = False
    some, count = np.maximum(size, 1), np.maximum(n, 1)
    own = np.stack([*(total(kinds == k, begins, ends) / some for k in range(1, _N_KINDS)),
                    total(same, at, to) / count, np.minimum(size / count, 40) / 10,
                    np.log1p(size) / 5, np.log1p(n) / 5, (n == 0).astype(float)], axis=1).astype(np.float32)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), dtype=np.float32)]), size, first


def chain_marginals(good: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a good line by forward and backward passes, and expected pairs of states.

    ``good``: log-odds of each line by itself; ``change``: log-weights of (before, after) states.
    Chains advance together, longest first, so a step costs one vector operation.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    unary = np.stack([np.zeros(len(good)), good], axis=1)
    alpha, beta = np.zeros_like(unary), np.zeros_like(unary)
    longest = int(lengths.max(initial=0))
    running = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(longest + 1)]
    alpha[begin] = unary[begin]
    for t in range(1, longest):
        i = begin[:running[t]] + t
        i = i[lengths[:running[t]] > t]
        a = alpha[i - 1]
        alpha[i] = np.logaddexp(a[:, :1] + change[0], a[:, 1:] + change[1]) + unary[i]
        alpha[i] -= alpha[i].max(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        k = lengths > t + 1
        i = begin[k] + t
        b = beta[i + 1] + unary[i + 1]
        beta[i] = np.logaddexp(b[:, :1] + change[:, 0], b[:, 1:] + change[:, 1])
        beta[i] -= beta[i].max(axis=1, keepdims=True)
    log_odds = (alpha + beta)[:, 1] - (alpha + beta)[:, 0]
    inner = np.ones(len(good), dtype=bool)
    inner[first[:-1]] = False
    i = np.flatnonzero(inner)
    pairs = alpha[i - 1][:, :, None] + change + (unary[i] + beta[i])[:, None, :]
    pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500))), pairs.sum(axis=0)


def fit_chain(x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and state-change weights that make the labels likely (Adam steps, small ridge).

    Every line of a document carries the document's label; the ridge on state changes keeps the
    chain from deciding a document by one line.
    """
    line_labels = np.repeat(labels, np.diff(first)).astype(float)
    weight = np.repeat(1 / np.diff(first), np.diff(first))
    seen = np.zeros((2, 2))
    inner = np.diff(first) - 1
    seen[0, 0], seen[1, 1] = inner[labels == 0].sum(), inner[labels == 1].sum()
    theta = np.zeros(x.shape[1] + 4)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, pairs = chain_marginals(x @ theta[:-4], first, theta[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (weight * (line_labels - good)) / len(labels) - 1e-4 * theta[:-4],
                                ((seen - pairs) / max(len(x), 1)).ravel() - 0.05 * theta[-4:]])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta += 0.2 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def fit_curve(share: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slope and offset of the logistic curve from a share of good bytes to the chance of label 1."""
    x = np.stack([share, np.ones(len(share))], axis=1)
    curve = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ curve))
        bend = x.T @ (x * (p * (1 - p))[:, None]) / len(x) + 1e-4 * np.eye(2)
        curve += np.linalg.solve(bend, x.T @ (labels - p) / len(x) - 1e-4 * curve)
    return curve


def good_share(texts, weights: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Share of every whole text's bytes in good lines, each line counted by its probability."""
    out = np.zeros(len(texts))
    for a, b, data, starts in text_slices(texts):
        x, size, first = line_features(data, starts)
        good, _ = chain_marginals(x @ weights, first, change)
        out[a:b] = np.add.reduceat(good * (size + 1), first[:-1]) / np.add.reduceat(size + 1.0, first[:-1])
    return out


def train_quality(labelled: DataFrame, sample: int = 3000) -> Callable:
    """Learn from ``text`` and ``quality`` (0 or 1); returns a function from a text array to scores.

    The fit uses at most ``sample`` labelled texts of each class, those whose text hashes lowest.
    Without any, every text scores 0.5. Rows with another or no label teach nothing; null texts
    count as empty.
    """
    picked = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("int").alias("quality"))
    rows = [r for label in (0, 1) for r in picked.where(F.col("quality") == label)
            .select(F.xxhash64("text").alias("turn"), "text", "quality").orderBy("turn", "text").limit(sample)
            .toArrow().to_pylist()]
    if not rows:
        return lambda some: np.full(len(some), 0.5)
    texts = pa.array([r["text"] for r in rows], pa.large_string())
    labels = np.array([r["quality"] for r in rows])
    x, first = [], [np.zeros(1, dtype=np.int64)]
    for _a, _b, data, starts in text_slices(texts):
        part, _size, at = line_features(data, starts)
        x.append(part)
        first.append(at[1:] + first[-1][-1])
    weights, change = fit_chain(np.vstack(x), np.concatenate(first), labels)
    slope, offset = fit_curve(good_share(texts, weights, change), labels)
    return lambda some: 1 / (1 + np.exp(-slope * good_share(some, weights, change) - offset))


def document_quality_job(spark: SparkSession, folder: str, threshold: float = 0.3, sample: int = 3000) -> DataFrame:
    """Quality of every document, learned from ``labels`` of the four fifths not held out.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better; empty and null texts
    too) and ``predicted`` (1 from ``threshold`` on). A null id is not held out. Of each class, the
    ``sample`` labelled ids that hash lowest are picked before any text is read.
    """
    ship_package(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    zero, one = (labels.where(~held_out & (F.col("quality") == k)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
                 for k in (0, 1))
    score = train_quality(docs.join(F.broadcast(zero.unionAll(one)), "doc_id"), sample)
    scored = docs.withColumn("score", F.arrow_udf(lambda texts: pa.array(score(texts), pa.float64()), "double")("text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
