"""Conversations as training text: a finite-state machine over roles and a declarative template.

The state of the machine is the role that spoke last; the template says which roles may follow, how
a turn is marked, and whose words are learned. Every turn becomes text segments with a loss flag.
Marks inside a text are escaped, so nobody can fake a turn and every text can be read back.

A conversation is stored as one row, a long one as several rows of whole turns. Turns are dealt to
tasks by conversation and thousands of turn numbers, and each such stretch is told the role before
it, so the longest conversation spreads over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.session import new_output_dir, ship_package

STRETCH = 4096
BLOCK_CHARS = 1 << 20
START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, who may speak after whom, and whose words are learned.

    ``before`` names the speaker with ``{role}`` and a line break after it. Both marks begin with ``opening``,
    which occurs in no escaped text: a backslash is put between its two characters there.
    """

    before: str = "<|im_start|>{role}\n"
    after: str = "<|im_end|>\n"
    opening: str = "<|"
    learned: tuple[str, ...] = ("assistant",)
    followers: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant",)})

    def __post_init__(self):
        if len(self.opening) != 2 or not (self.before.startswith(self.opening) and self.after.startswith(self.opening)):
            raise ValueError("both marks must begin with the two characters of the opening")
        if not self.before.endswith("{role}\n"):
            raise ValueError("the mark before a turn must end in {role} and a line break")

    def escape(self, text: str) -> str:
        a, b = map(re.escape, self.opening)
        return re.sub(rf"({a})(\\*{b})", r"\1\\\2", text) if self.opening[1] in text else text

    def unescape(self, text: str) -> str:
        a, b = map(re.escape, self.opening)
        return re.sub(rf"({a})\\(\\*{b})", r"\1\2", text) if self.opening[1] in text else text

    def head(self, role: str) -> str:
        return self.before.replace("{role}", self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")))

    def turns(self, text: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn of a formatted text."""
        at, mark = 0, self.before[:-len("{role}\n")]
        while at < len(text):
            line = text.index("\n", at)
            end = text.index(self.opening, line)
            if not text.startswith(mark, at) or not text.startswith(self.after, end):
                raise ValueError(f"no turn at character {at}")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(text[at + len(mark):line]))
            yield role, self.unescape(text[line + 1:end])
            at = end + len(self.after)


def _records(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield from batch.slice(at, rows).to_pylist()


def _batches(records: Iterator[dict], schema: pa.Schema, rows: int = 256) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += record.get("chars", 0)
        if len(held) == rows or size > BLOCK_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_chats(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Blocks of formatted turns: ``segments`` of ``text`` and ``loss``, in the order of ``stretch`` and ``part``.

    Needs ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, those
    without one last, equal ones by role, then text; repeated rows are turns of their own. A null role or
    text is an empty one, and rows without a ``conv_id`` form one conversation. Only the words of
    learned roles carry loss. ``problem`` names the first turn of a block that the machine does not allow
    there; the turns are kept. ``alone`` marks blocks that hold their whole conversation.
    """
    template = template or ChatTemplate()
    ship_package(conversations.sparkSession)
    turns = conversations.select("conv_id", F.coalesce(F.expr(f"turn div {STRETCH}"), F.lit(2**62)).alias("stretch"), "turn",
                                 F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    of_conversation = Window.partitionBy("conv_id")
    ends = (turns.groupBy("conv_id", "stretch").agg(F.max(F.struct("turn", "role"))["role"].alias("last"))
            .withColumn("role", F.lag("last", 1, START).over(of_conversation.orderBy("stretch")))
            .withColumn("stretches", F.count(F.lit(1)).over(of_conversation)).where("stretches > 1"))
    rows = (turns.withColumn("leads", F.lit(False))
            .unionByName(ends.select("conv_id", "stretch", "role", F.lit(True).alias("leads")), allowMissingColumns=True)
            .repartition("conv_id", "stretch")
            .sortWithinPartitions("conv_id", "stretch", F.desc("leads"), F.asc_nulls_last("turn"), "role", "text")
            .select("conv_id", "stretch", "leads", "role", "text"))
    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("part", pa.int32()), ("alone", pa.bool_()),
                        ("problem", pa.string()), ("chars", pa.int64()), ("segments", pa.list_(segment))])

    def blocks(records):
        for (conv_id, stretch), own in groupby(records, lambda r: (r["conv_id"], r["stretch"])):
            state, part, alone = START, 0, True
            block = {"segments": [], "chars": 0, "problem": None}
            for r in own:
                role = r["role"]
                if r["leads"]:
                    state, alone = role, False
                    continue
                if block["chars"] > BLOCK_CHARS:
                    yield block | {"conv_id": conv_id, "stretch": stretch, "part": part, "alone": False}
                    part, alone, block = part + 1, False, {"segments": [], "chars": 0, "problem": None}
                if role not in template.followers.get(state, ()):
                    block["problem"] = block["problem"] or f"{role or 'nobody'} after {state}"
                state = role
                text, segments = template.escape(r["text"]), block["segments"]
                head = template.head(role)
                block["chars"] += len(head) + len(text) + len(template.after)
                if segments:
                    segments[-1]["text"] += head
                else:
                    segments.append({"text": head, "loss": False})
                if role in template.learned:
                    segments += [{"text": text, "loss": True}, {"text": template.after, "loss": False}]
                else:
                    segments[-1]["text"] += text + template.after
            if block["segments"]:
                yield block | {"conv_id": conv_id, "stretch": stretch, "part": part, "alone": alone}

    return rows.mapInArrow(lambda batches: _batches(blocks(_records(batches)), schema),
                           "conv_id bigint, stretch bigint, part int, alone boolean, problem string, chars bigint, "
                           "segments array<struct<text:string,loss:boolean>>")


def chat_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read the turns back from formatted blocks: one row per conversation with counts and SHA-256 digests.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the unescaped text that carries
    loss. A digest needs its text in order: blocks that hold a whole conversation are read where they
    lie, the others stream through one task for each conversation, a block at a time.
    """
    template = template or ChatTemplate()
    ship_package(formatted.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])

    def digests(records):
        for conv_id, blocks in groupby(records, lambda r: r["conv_id"]):
            turns, loss, n, learned, chars, in_order = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, True
            for block in blocks:
                in_order &= block["problem"] is None
                text = "".join(s["text"] for s in block["segments"])
                chars += len(text)
                for role, said in template.turns(text):
                    n += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for s in block["segments"]:
                    if s["loss"]:
                        said = template.unescape(s["text"])
                        learned += len(said)
                        loss.update(said.encode())
            yield {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": chars, "in_order": in_order}

    def read(blocks):
        return blocks.select("conv_id", "problem", "segments").mapInArrow(
            lambda batches: _batches(digests(_records(batches)), schema),
            "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, in_order boolean")

    pieces = formatted.where("not alone").repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "part")
    return read(formatted.where("alone")).unionAll(read(pieces))


def stored_chat_digests(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format all conversations into a new table of the shared folder and read it back as ``chat_digests``."""
    spark = conversations.sparkSession
    path = new_output_dir(spark, "chats")
    format_chats(conversations, template).write.option("compression", "zstd").parquet(path)
    return chat_digests(spark.read.parquet(path), template)
