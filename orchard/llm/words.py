"""Vectorised word scanning over Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All functions work on the UTF-8 bytes of many texts
at once, so no Python object is made per word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orchard._shipping import ship_by_value

SLICE_BYTES = 2 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Texts:
    """Neighbouring rows of a batch: their bytes and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte spans of words, the text each belongs to, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    This bounds the arrays made per run; a longer text makes up a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), n)
        low = offsets[row]
        yield Texts(row, data[low : offsets[stop]], offsets[row : stop + 1] - low)
        row = stop


def find_words(texts: Texts, separators: np.ndarray = WHITE) -> Words:
    """Runs of bytes for which ``separators`` is false, within their texts."""
    inside = ~separators[texts.data]
    n = len(inside)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, texts.offsets)
    return Words(start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over all bytes."""
    powers = np.full(len(data) + 1, _STEP, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=running[1:])
    back = np.full(len(data) + 1, _BACK, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mix((running[end] - running[start]) * back[start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


ship_by_value(__name__)
