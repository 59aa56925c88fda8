"""Vectorised splitting and hashing of the words of many texts at once.

A block holds a few texts as one byte array. Words are maximal runs of bytes that are not
separators, never cross from one text to the next, and get a 64-bit hash that does not depend
on the process, the block or the letter case of A-Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def byte_class(separators: bytes) -> np.ndarray:
    """A table that is True at every separator byte."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


#: Space, tab, newline, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_class(b" \t\n\x0b\x0c\r")
#: Every ASCII byte that is not a letter; bytes of other characters count as letters.
NON_LETTERS = byte_class(bytes(b for b in range(128) if not chr(b).isalpha()))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@cache
def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, the same for both cases of a letter."""
    values = np.random.default_rng(20240229).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
    values[65:91] = values[97:123]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def release() -> None:
    """Give freed memory back to the system: that of numpy and Python, and that of Arrow's own batches."""
    pa.system_memory_pool().release_unused()
    pa.default_memory_pool().release_unused()


def released(work: Callable) -> Callable:
    """work on one table or column; what it freed goes back to the system, as Python workers outlive their tasks."""

    def run(content):
        result = work(content)
        release()
        return result

    return run


@dataclass
class WordBlock:
    """The words of rows first_row .. first_row + rows of a batch."""

    first_row: int
    rows: int
    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # where each text begins, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    row: np.ndarray  # text of each word, from 0
    _sums: np.ndarray

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans."""
        _, down = _powers(_capacity(len(self.data)))
        return mix((self._sums[end] - self._sums[start]) * down[start])

    @property
    def hash(self) -> np.ndarray:
        return self.span_hash(self.start, self.end)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.row, minlength=self.rows)


def _capacity(size: int) -> int:
    return max(BLOCK_BYTES, 1 << int(size).bit_length())


def word_blocks(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Split the texts of a batch into blocks of about block_bytes; a longer text is a block alone.

    NULL counts as the empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield _words(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], separators)
        first = last


def _words(first: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> WordBlock:
    size = len(data)
    inside = ~separators[data]
    begins = np.zeros(size + 1, bool)
    begins[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if size else inside
    after = np.concatenate((inside[1:], [False])) if size else inside
    start = np.flatnonzero(inside & (~before | begins[:-1]))
    end = np.flatnonzero(inside & (~after | begins[1:])) + 1
    up, _ = _powers(_capacity(size))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:size], out=sums[1:])
    row = np.searchsorted(offsets, start, "right") - 1
    return WordBlock(first, len(offsets) - 1, data, offsets, start, end, row, sums)
