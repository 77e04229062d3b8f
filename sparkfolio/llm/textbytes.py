"""Vectorised reading of text columns as UTF-8 bytes inside Arrow tasks.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. No byte of a multi-byte character is below 128, so cutting
bytes cuts characters correctly. Null texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: All of ASCII but digits and letters.
IS_SIGN = np.arange(256) < 128
IS_SIGN[48:58] = IS_SIGN[65:91] = IS_SIGN[97:123] = False
_PRIME = np.uint64(0x100000001B3)


def as_array(column) -> pa.Array:
    """One contiguous string array without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_slices(column, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields the first row, the row after the last, the rows' joined bytes, and where each row
    starts in them (one more entry than rows). A longer text makes a run of its own.
    """
    array = as_array(column)
    if not len(array):
        return
    starts = np.frombuffer(array.buffers()[1], dtype=np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(array):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1)
        last = min(last, len(array))
        yield first, last, data[starts[first]:starts[last]], starts[first:last + 1] - starts[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit changes about half of the output bits."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v = v ^ (v >> np.uint64(27))
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def word_spans(data: np.ndarray, rows: np.ndarray, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of the first word of each row (and the end).

    ``apart`` tells for each byte whether it separates words.
    """
    inside = ~apart[data]
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    cuts = rows[:-1][rows[:-1] < len(data)]
    new[cuts] = inside[cuts]
    starts = np.flatnonzero(new)
    closing = inside.copy()
    closing[:-1] &= ~inside[1:]
    cuts = rows[1:][rows[1:] > 0] - 1
    closing[cuts] = inside[cuts]
    return starts, np.flatnonzero(closing) + 1, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, apart: np.ndarray = IS_SPACE) -> np.ndarray:
    """A 64-bit hash of every lower-cased word; ``apart`` as for ``word_spans``."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    letters = LOWER[data[~apart[data]]].astype(np.uint64) + np.uint64(1)
    powers = np.full(int(lengths.max()), _PRIME)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(letters * powers[place], first) + lengths.astype(np.uint64))
