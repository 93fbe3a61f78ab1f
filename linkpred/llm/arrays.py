"""Words and shingles of whole text columns as flat numpy arrays.

Inside a task, an Arrow string column is one run of UTF-8 bytes plus offsets.
Working on that run directly splits millions of words without creating a
Python string for each.  Words are runs of anything but ASCII white space,
with A-Z lower-cased; a word stands for itself by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once, so that the arrays made from them stay small.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes that words consist of: anything but white space, or letters only (of any script).
NOT_SPACE = ~_SPACE
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n`` at least."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span, from one running sum."""
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n + 1)[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every pair of start and length, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """0 and the running total of ``lengths``."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and where each text starts; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``, or one longer text each.

    After each batch, memory that Arrow holds in reserve goes back to the
    system: Spark keeps Python processes for later tasks, reserves included.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, first = offsets_of(sizes), 0
        while first < len(sizes):
            last = max(first + 1, int(np.searchsorted(total, total[first] + limit, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last
        pa.default_memory_pool().release_unused()


class Words:
    """Every word of a text column: hashes, byte spans, and the words of each text.

    ``at[i]:at[i + 1]`` are the words of text ``i``.  ``inside`` has the bytes
    that words consist of, and ``stem`` bytes of a word at most count.
    """

    def __init__(self, column: pa.Array, inside: np.ndarray = NOT_SPACE, stem: int | None = None):
        data, texts = text_bytes(column)
        self.text_starts = texts[:-1]
        self.data = _LOWER[data]
        inside = inside[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[texts] = True
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.at = np.searchsorted(self.starts, texts)
        ends = self.ends if stem is None else np.minimum(self.ends, self.starts + stem)
        self.hashes = span_hashes(self.data, self.starts, ends)

    def text_index(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's begin.

    A text with fewer words has its whole sequence as its one shingle, and a
    text without words has none.
    """
    counts = np.diff(words.at)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = offsets_of(per_text)
    first = ranges(words.at[:-1], per_text)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    # The words that a short text lacks count as zero rather than as the next text's.
    left = np.repeat(words.at[1:], per_text) - first
    short = bool((counts < size).any())
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        word = padded[first + k]
        if short and k:
            word = np.where(left > k, word, np.uint64(0))
        out = out * np.uint64(_BASE) + word
    return mix(out), at
