"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

Ids are replaced by their rank (0 is the most frequent), so that common tokens take one byte.
Each rank takes one to four bytes; the lengths minus one, two bits each, lie apart in control
bytes of four ids. A reader turns control bytes into lengths by one table lookup and then gathers
all values at once.

A folder holds ``ids``, Parquet files of one row per document with ``shard``, ``doc_id``,
``n_tokens``, ``control`` and ``data``, and ``ranks``, the table of ids and their ranks. Shards
follow one another in ascending document order, and so do the rows inside each.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.textbytes import as_array
from sparkfolio.session import new_output_dir, ship_package, store
from sparkfolio.sources.tables import read_table

END_ID = 2
ENCODED = "doc_id bigint, n_tokens bigint, control binary, data binary"
#: Documents that are coded or decoded together.
ROWS = 100
#: Value lengths of the four ids that each control byte describes.
LENGTHS = np.array([[(c >> (2 * k) & 3) + 1 for k in range(4)] for c in range(256)], dtype=np.uint8)


def pack_rows(ranks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of joined rows of ranks below 2**32, ``counts`` of them in each row.

    Each is followed by its number of bytes in every row.
    """
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    controls = -(-counts // 4)
    codes = np.zeros(4 * int(controls.sum()), dtype=np.uint8)
    codes[_places(counts)] = size - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) < size[:, None]]
    ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])[np.cumsum(counts)]
    return control, controls, data, np.diff(ends, prepend=0)


def unpack_rows(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The joined ranks that ``pack_rows`` was given."""
    size = LENGTHS[control].ravel()[_places(counts)]
    out = np.zeros((len(size), 4), dtype=np.uint8)
    out[np.arange(4, dtype=np.uint8) < size[:, None]] = data
    return out.view("<u4").ravel()


def _places(counts: np.ndarray) -> np.ndarray:
    """Where each value stands if every row begins at a multiple of four."""
    gaps = -counts % 4
    return np.arange(int(counts.sum())) + np.repeat(np.cumsum(gaps) - gaps, counts)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of one array of ranks below 2**32."""
    control, _, data, _ = pack_rows(ranks, np.array([len(ranks)]))
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` was given."""
    return unpack_rows(np.frombuffer(control, dtype=np.uint8), np.frombuffer(data, dtype=np.uint8), np.array([n]))


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and the number of bytes in each row."""
    column = column.cast(pa.large_binary())
    starts = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[starts[0]:starts[-1]], np.diff(starts)


def _binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The binary column that ``_joined`` takes apart."""
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(starts), pa.py_buffer(data)]).cast(pa.binary())


#: Signs that may end a word without being part of a special token or a contraction.
CLOSING = b".,!?;:%$*#&()-+=/@~^_"


class WordEncoder:
    """Encodes texts with a lower-casing, byte-level ``tokenizers`` definition that splits letters
    from other signs and drops white space.

    A text then encodes to the joined ids of its words, so each distinct word is encoded once and
    remembered, up to ``memory`` words; the memory only saves time.
    """

    def __init__(self, definition: str, memory: int = 200_000):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, self.memory, self.known = Tokenizer.from_str(definition), memory, {}
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0x80, 0x180))}

    def word(self, word: bytes) -> bytes:
        """Ids of one word; one of Latin letters alone goes straight to the model."""
        stem = word.rstrip(CLOSING)
        if stem != word and stem[-1:].isalpha():
            for part in (stem, word[len(stem):]):
                if part not in self.known:
                    self.known[part] = self.word(part)
            return self.known[stem] + self.known[word[len(stem):]]
        if word.isalpha():
            return array("I", [t.id for t in self.model.tokenize(word.lower().decode())]).tobytes()
        text = word.decode()
        if text.isalpha() and max(text) < "\u0130":
            ids = [t.id for t in self.model.tokenize(text.lower().translate(self.shown))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """All ids of a text as little-endian 32-bit integers."""
        words = text.split()
        if len(self.known) > self.memory:
            self.known.clear()
        for new in {*words}:
            if new not in self.known:
                self.known[new] = self.word(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, kept between its tasks."""
    return WordEncoder(definition)


def default_tokenizer() -> str:
    """The definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids``: all token ids of the whole text and the end id, as 32-bit integers.

    A null text counts as empty and holds the end id alone. The tokenizer file is read here and
    travels to the tasks by value.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        encoder = word_encoder(definition)
        for batch in batches:
            texts = as_array(batch.column("text")).cast(pa.large_binary())
            for at in range(0, len(texts), 500):
                ids = [encoder.encode(x.as_buffer().to_pybytes()) + end for x in texts[at:at + 500]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[at:at + 500], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def id_ranks(encoded: DataFrame) -> DataFrame:
    """``id``, ``n`` and ``rank`` of every id that occurs, over all documents.

    Tasks sum their own counts first; the table has at most one row per vocabulary entry.
    """
    def count(batches):
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                more = np.bincount(np.frombuffer(b"".join(batch.column("ids")[at:at + 500].to_pylist()), dtype="<u4"))
                if len(more) > len(seen):
                    seen = np.concatenate([seen, np.zeros(len(more) - len(seen), dtype=np.int64)])
                seen[:len(more)] += more
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, docs_per_shard: int = 4096) -> None:
    """Encode every document of ``docs`` (``doc_id``, ``text``) into a new folder ``path``."""
    encoded = store(encode_texts(docs, tokenizer_file), "token-ids")
    spark = docs.sparkSession
    id_ranks(encoded).coalesce(1).write.parquet(f"{path}/ranks")
    order = rank_table(spark, path)
    shards = max(1, -(-encoded.count() // docs_per_shard))
    ends = encoded.approxQuantile("doc_id", [k / shards for k in range(1, shards)], 0.1 / shards) if shards > 1 else []
    ends = sorted({int(x) for x in ends})
    ranks = np.zeros(int(order.max(initial=0)) + 1, dtype=np.uint32)
    ranks[order] = np.arange(len(order))

    def code(batches):
        for whole in batches:
            for batch in (whole[at:at + ROWS] for at in range(0, whole.num_rows, ROWS)):
                ids, sizes = _joined(batch.column("ids"))
                control, controls, data, lengths = pack_rows(ranks[ids.view("<u4")], sizes // 4)
                place = np.searchsorted(ends, batch.column("doc_id").fill_null(-(1 << 62)).to_numpy(), side="left")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place, pa.int32()), batch.column("doc_id"), pa.array(sizes // 4, pa.int64()),
                     _binaries(control, controls), _binaries(data, lengths)],
                    names=["shard", "doc_id", "n_tokens", "control", "data"])

    coded = encoded.mapInArrow(code, f"shard int, {ENCODED}")
    (coded.repartitionById(len(ends) + 1, "shard").sortWithinPartitions("doc_id", "n_tokens", "control", "data")
     .write.parquet(f"{path}/ids"))


def rank_table(spark: SparkSession, path: str) -> np.ndarray:
    """Token ids in rank order; its length is bounded by the vocabulary."""
    return spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").toArrow()["id"].to_numpy()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: ``shard``, ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    ship_package(spark)
    order = rank_table(spark, path).astype("<u4")

    def decode(batches):
        for whole in batches:
            for batch in (whole[at:at + ROWS] for at in range(0, whole.num_rows, ROWS)):
                counts = batch.column("n_tokens").to_numpy()
                ids = order[unpack_rows(_joined(batch.column("control"))[0], _joined(batch.column("data"))[0], counts)]
                yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("doc_id"), batch.column("n_tokens"),
                                                  _binaries(ids, 4 * counts)], names=["shard", "doc_id", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/ids").mapInArrow(decode, "shard int, doc_id bigint, n_tokens bigint, ids binary")


def token_file_digests_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode ``documents`` into token files and describe each document as read back from them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id)
    and ``ids_crc32`` over its ids as little-endian 32-bit integers. A null id comes first.
    """
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents").select("doc_id", "text"), path,
                      tokenizer_file or default_tokenizer())

    read = read_token_files(spark, path).select("shard", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    totals = spark.read.parquet(f"{path}/ids").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (read.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(offsets, "shard")
            .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
