"""Formatting of made-up conversations: exact round trips, loss flags and the order of speakers."""

from __future__ import annotations

import hashlib

import pytest

from sparkfolio.llm import chats

SCHEMA = "conv_id bigint, turn bigint, role string, text string, stretch string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|im_end|>", "a<", "|>b", "<\\\\|<|<\\|", "\\", "<<||>>", "é\n\n"])
def test_escaped_text_holds_no_mark_and_reads_back(text):
    template = chats.ChatTemplate()
    assert "<|" not in template.escape(text) and template.unescape(template.escape(text)) == text
    whole = "".join(template.head(role) + template.escape(text) + template.after for role in ("user", text))
    assert list(template.turns(whole)) == [("user", text), (text, text)]


def test_segments_and_order(spark):
    rows = [(1, 1, "assistant", "A<|im_end|>", "x"), (1, 0, "user", "Q", "x"), (2, 0, "user", "a", None), (2, 1, "user", "b", None)]
    out = {r["conv_id"]: r for r in chats.format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [tuple(s) for s in out[1]["segments"]] == [
        ("<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\n", False), ("A<\\|im_end|>", True), ("<|im_end|>\n", False)]
    assert out[1]["problem"] is None and out[2]["problem"] == "user after user" and out[1]["alone"]


def test_long_and_odd_conversations_read_back(spark, monkeypatch):
    monkeypatch.setattr(chats, "STRETCH", 10)
    monkeypatch.setattr(chats, "BLOCK_CHARS", 300)
    speakers = ["user", "assistant"]
    rows = [(1, k, speakers[k % 2], f"<|{k}|> " * (k % 7), "x") for k in range(95)]
    rows += [(2, 0, "user", None, "x"), (2, None, "assistant", "last", "x"), (2, 1, None, "a\nb", "x"), (2, 0, "user", None, "x"),
             (None, 0, "assistant", "nobody's", "x"), (3, 0, "user", "x" * 5000, "x"), (3, 1, "assistant", "y" * 5000, "x")]
    got = {r["conv_id"]: r for r in chats.stored_chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 4 and got[1]["n_turns"] == 95 and got[1]["in_order"] and not got[2]["in_order"]
    assert got[1]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for _, _, r, t, _ in rows[:95]))
    assert got[1]["loss_sha256"] == digest("".join(t for _, _, r, t, _ in rows[:95] if r == "assistant"))
    assert got[2]["turns_sha256"] == digest("user\n\nuser\n\n\na\nb\nassistant\nlast\n")
    assert (got[3]["loss_chars"], got[3]["loss_sha256"]) == (5000, digest("y" * 5000))
    assert got[None]["n_turns"] == 1


def test_no_conversations(spark):
    assert chats.stored_chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_marks_must_begin_with_the_opening():
    with pytest.raises(ValueError):
        chats.ChatTemplate(after="</turn>")
