"""Removal of recurring lines by a fixed-depth tree of log templates.

A line's way through the tree is its number of words, then its first words, then the rest. Words
holding a digit are variable and read alike. At the last level a line of enough words matches one
template as it stands and one for each fifth of its remaining words left open, so lines that
differ in one such field share a template whichever field it is. Every template is a 64-bit
number, so counting and matching are plain aggregations and joins, whatever a template's share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.textbytes import mix, text_slices, word_hashes, word_spans
from sparkfolio.session import ship_package
from sparkfolio.sources.tables import read_table

LEADING = 3
FIELDS = 5
#: Bytes of text and number of texts that a task works on at a time.
_SLICE, _TEXTS = 1 << 18, 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def line_templates(data: np.ndarray, rows: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, line number (from 0) and template of every line of at least ``min_words`` words."""
    starts, ends, _ = word_spans(data, rows)
    words = word_hashes(data, starts, ends)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    words[digits[ends] > digits[starts]] = 1
    breaks = np.flatnonzero(data == 10)
    begins = np.concatenate([rows[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(rows) - 1), np.searchsorted(rows, breaks, side="right") - 1])
    order = np.lexsort((begins, text))
    begins, text = begins[order], text[order]
    line = np.arange(len(text)) - np.searchsorted(text, text)
    first = np.searchsorted(starts, begins)
    count = np.append(first[1:], len(starts)) - first
    kept = count >= min_words
    first, count, text, line = first[kept], count[kept], text[kept], line[kept]
    begin = np.zeros(len(words), dtype=np.int64)
    begin[first] = first
    place = np.arange(len(words)) - np.maximum.accumulate(begin)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + _STEP * place.astype(np.uint64)))])
    whole = sums[first + count] - sums[first] + _STEP * count.astype(np.uint64)
    found = [(text, line, mix(whole))]
    long = np.flatnonzero(count >= LEADING + FIELDS)
    for k in range(FIELDS):
        rest = count[long] - LEADING
        a, b = first[long] + LEADING + rest * k // FIELDS, first[long] + LEADING + rest * (k + 1) // FIELDS
        found.append((text[long], line[long], mix(whole[long] - (sums[b] - sums[a]) + np.uint64(k + 1))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _row_key(docs: DataFrame):
    """Tells rows of equal ids with different texts apart."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def recurring_lines(docs: DataFrame, min_docs: int = 3, min_words: int = 3) -> DataFrame:
    """``row_key`` and ``lines``: the line numbers to drop from each document that loses any.

    A template recurs when lines of at least ``min_docs`` documents match it. The document with
    the smallest id keeps its matching lines (a null id comes first), so no template vanishes
    from the whole corpus. Lines of fewer than ``min_words`` words always stay.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for first, _last, data, rows in text_slices(batch.column("text"), _SLICE):
                text, line, template = line_templates(data, rows, min_words)
                new = np.zeros(len(text), dtype=np.int32)
                new[np.unique(mix(template + text.astype(np.uint64)), return_index=True)[1]] = 1
                at = first + text
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at]), batch.column("doc_id").take(pa.array(at)), pa.array(line, pa.int32()),
                     pa.array(template.view(np.int64)), pa.array(new)],
                    names=["row_key", "doc_id", "line", "template", "new"])

    lines = (docs.select(_row_key(docs).alias("row_key"), docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"])
             .mapInArrow(run, "row_key bigint, doc_id bigint, line int, template bigint, new int"))
    recurring = (lines.groupBy("template")
                 .agg(F.sum("new").alias("n"), F.min(F.struct("doc_id", "row_key")).alias("keeper"))
                 .where(F.col("n") >= min_docs).select("template", F.col("keeper.row_key").alias("keeper")))
    return (lines.select("template", "row_key", "line").join(recurring, "template").where("row_key <> keeper")
            .groupBy("row_key").agg(F.collect_set("line").alias("lines")))


def without_lines(texts: pa.Array, lines: pa.Array) -> pa.Array:
    """Each text without the numbered lines; a text that loses none is returned unchanged."""
    parts = []
    for at in range(0, len(texts), _TEXTS):
        out = []
        for text, gone in zip(texts.slice(at, _TEXTS).to_pylist(), lines.slice(at, _TEXTS).to_pylist(), strict=True):
            if text is not None and gone:
                gone = {*gone}
                text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
            out.append(text)
        parts.append(pa.array(out, pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, min_words: int = 3) -> DataFrame:
    """``docs`` without recurring lines; its columns stay, and ``dropped_lines`` counts the lost lines.

    Needs ``doc_id`` and ``text``. Null and empty texts stay as they are. Rows repeating both id
    and text count as one document when a template's keeper is chosen, so all of them keep it.
    """
    gone = recurring_lines(docs, min_docs, min_words).select(F.col("row_key").alias("__row_key"), F.col("lines").alias("__lines"))
    # Marked as nondeterministic, so that a filter on the remaining text does not cut it a second time in workers of its own.
    kept = F.arrow_udf(without_lines, "string").asNondeterministic()("text", "__lines")
    return (docs.withColumn("__row_key", _row_key(docs)).join(gone, "__row_key", "left")
            .withColumn("text", kept)
            .withColumn("dropped_lines", F.coalesce(F.size("__lines"), F.lit(0))).drop("__row_key", "__lines"))


def documents_without_recurring_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ``doc_id``, remaining ``text`` and number of ``dropped_lines``."""
    return drop_recurring_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
