"""Language identification in two steps: the language family first, then the language in it.

Texts become log-scaled counts of hashed letter triples. Linear support vector machines, one for
each pair of families, vote for the family; those for each pair of its languages then vote for
the language. Close relatives are thus told apart by weights that only they were trained on.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.textbytes import as_array, text_slices
from sparkfolio.session import ship_package
from sparkfolio.sources.tables import read_table

#: Families of common languages by ISO code; a language not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sk": "slavic",
}
UNDETERMINED = "und"
PREDICTION = "lang string, score double"
_DIMENSIONS = 4096
#: Texts whose features are held at a time: 4 MB of them.
_TEXTS = 256


def letter_features(texts) -> np.ndarray:
    """One unit-length row per text: log-scaled counts of hashed letter triples of the whole text.

    Case, digits and ASCII punctuation are ignored. A text without letters gives a zero row.
    """
    letters = np.arange(256, dtype=np.int64)
    letters[:97] = letters[123:128] = 32
    lowered = pc.utf8_lower(as_array(texts))
    rows = np.zeros((len(lowered), _DIMENSIONS), dtype=np.float32)
    for first, _last, data, starts in text_slices(lowered):
        codes = letters[data]
        triples = np.zeros(len(codes), dtype=np.int64)
        triples[1:-1] = (codes[:-2] * 7919 + codes[1:-1] * 104729 + codes[2:] * 1299709) >> 3
        triples[1:-1][codes[1:-1] == 32] = -1
        for k, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            seen = triples[a + 1:b - 1]
            rows[first + k] = np.log1p(np.bincount(seen[seen >= 0] % _DIMENSIONS, minlength=_DIMENSIONS))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def has_letter(texts) -> np.ndarray:
    return pc.match_substring_regex(as_array(texts), r"\p{L}").to_numpy(zero_copy_only=False)


def fit_machine(rows: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine with squared hinge loss.

    Accelerated gradient steps; both sides weigh the same however many rows they have.
    """
    x = np.hstack([rows, np.ones((len(rows), 1), dtype=np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (share * y * short))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def fit_pairs(rows: np.ndarray, names: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    """One machine for each pair of names; positive margins mean the first."""
    return {(a, b): fit_machine(rows[(names == a) | (names == b)], names[(names == a) | (names == b)] == a)
            for a, b in combinations(sorted(set(names)), 2)}


def vote(rows: np.ndarray, names: list[str], machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """The name with most pairwise wins (then the larger total of margins) and its weakest confidence."""
    names = sorted(names)
    wins, weakest = np.zeros((len(names), len(rows))), np.ones((len(names), len(rows)))
    for (a, b), w in machines.items():
        if a in names and b in names:
            i, j, margin = names.index(a), names.index(b), rows @ w[:-1] + w[-1]
            sure = 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
            wins[i] += (margin >= 0) + 1e-3 * sure
            wins[j] += (margin < 0) + 1e-3 * (1 - sure)
            weakest[i], weakest[j] = np.minimum(weakest[i], sure), np.minimum(weakest[j], 1 - sure)
    best = wins.argmax(axis=0)
    return np.array(names, dtype=object)[best], weakest[best, np.arange(len(rows))]


def train_identifier(labelled: DataFrame, per_language: int = 400,
                     families: dict[str, str] | None = None) -> Callable:
    """Learn from ``text`` and ``lang``; returns a function from a text array to names and scores.

    Rows without a text, a language or a letter teach nothing. The fit uses at most
    ``per_language`` different whole texts of each language, those whose text hashes lowest; the table of these
    hashes has one row per language and is broadcast, so only chosen texts move. Without any, every
    text is undetermined.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.select("text", "lang", F.xxhash64("text").alias("turn")).where("lang is not null and text rlike '\\\\p{L}'")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn"))
    last = (usable.select("lang", "turn").distinct().withColumn("place", place).where(F.col("place") <= per_language)
            .groupBy("lang").agg(F.max("turn").alias("last")))
    chosen = usable.join(F.broadcast(last), "lang").where("turn <= last").select("text", "lang").distinct()

    def features(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS):
                batch = whole.slice(at, _TEXTS)
                x = letter_features(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([r.tobytes() for r in x], pa.binary())],
                                                 names=["lang", "features"])

    rows = chosen.mapInArrow(features, "lang string, features binary").toArrow()
    if not rows.num_rows:
        return lambda texts: (np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts)))
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), dtype=np.float32).reshape(rows.num_rows, -1)
    langs = np.array(rows["lang"].to_pylist(), dtype=object)
    order = np.lexsort((x @ np.arange(x.shape[1], dtype=np.float32), langs.astype(str)))
    x, langs = x[order], langs[order]
    known = FAMILIES if families is None else families
    kin = np.array([known.get(v, v) for v in langs], dtype=object)
    members = {k: sorted(set(langs[kin == k])) for k in sorted(set(kin))}
    family_machines = fit_pairs(x, kin)
    machines = {k: fit_pairs(x[kin == k], langs[kin == k]) for k in members}

    def identify(texts):
        seen = letter_features(texts)
        family, sure = vote(seen, list(members), family_machines)
        names = np.full(len(seen), UNDETERMINED, dtype=object)
        for k, own in members.items():
            at = np.flatnonzero(family == k)
            if len(at):
                names[at], inner = vote(seen[at], own, machines[k])
                sure[at] = np.minimum(sure[at], inner)
        names[~has_letter(texts)] = UNDETERMINED
        return names, np.where(names == UNDETERMINED, 0.0, sure)

    return identify


def with_language(docs: DataFrame, identify: Callable, name: str) -> DataFrame:
    """Add a column ``name`` holding the predicted ``lang`` and its ``score``, from ``text`` alone."""
    ship_package(docs.sparkSession)

    def predict(texts: pa.Array) -> pa.Array:
        found = [identify(texts.slice(at, _TEXTS)) for at in range(0, max(len(texts), 1), _TEXTS)]
        names, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    # Marked as nondeterministic, so that a filter on the result does not run it a second time in workers of its own.
    return docs.withColumn(name, F.arrow_udf(predict, PREDICTION).asNondeterministic()("text"))


def predicted_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds of ids that are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row of ``documents``;
    ``und`` with score 0 where the text is null or has no letter. A null id is not held out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    identify = train_identifier(docs.where(~held_out))
    return (with_language(docs.select("doc_id", "text"), identify, "found")
            .select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"))
