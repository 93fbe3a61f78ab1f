"""Benchmark items inside documents, found by SimHash fingerprints of item-sized windows.

A document is read in windows as long as an item.  A window's 64-bit
fingerprint is compared with those of the items of that length through an
index of eight blocks: fingerprints within ``RADIUS`` bits differ in at most
``RADIUS // 8`` bits in some block, so looking up each block with its near
values misses none.  Candidates are then verified exactly, by the Jaccard
similarity of their word shingles weighted by number of occurrences.

Similar texts share shingles, so windows are only formed where enough of the
document's shingles occur in the benchmark at all; this leaves out no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpred.llm.arrays import Words, offsets_of, shingles, slices

SHINGLE, LEAST = 5, 0.8
#: Bits by which fingerprints of similar passages differ at most.  Of passages
#: at 0.8 similarity, ten bits differ on average and over 24 in under one of a million.
RADIUS = 24
#: Words of benchmark text that are compared with the documents in one pass.
#: The index of so many stays below about 100 MB.
PASS_WORDS = 1_000_000

_BLOCKS = 8
#: For each byte, the bytes within the radius of a block.
_NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= RADIUS // _BLOCKS


def _bits(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 times 1 or -1 for each hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def fingerprints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the shingles of each window, as eight bytes."""
    total = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(_bits(hashes), axis=0, out=total[1:])
    return np.packbits(total[starts + length] > total[starts], axis=1)


@dataclass
class Group:
    """Items with the same number of shingles."""

    length: int
    items: list[int] = field(default_factory=list)
    members: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    prints: np.ndarray | None = None

    def near(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a fingerprint and an item within the radius."""
        for first in range(0, len(prints), 64):
            some = prints[first : first + 64]
            found = np.zeros((len(some), len(self.items)), dtype=bool)
            for block in range(_BLOCKS):
                found |= _NEAR[some[:, block]][:, self.prints[:, block]]
            window, item = np.nonzero(found)
            apart = np.bitwise_count(some[window] ^ self.prints[item]).sum(axis=1)
            for w, i in zip(window[apart <= RADIUS], item[apart <= RADIUS]):
                yield first + int(w), int(i)


class Index:
    """Benchmark items by number of shingles, and all their shingles.

    Items of fewer than ``SHINGLE`` words consist of one shorter shingle.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.sizes: dict[int, dict[int, Group]] = {}
        known: dict[int, list[np.ndarray]] = {}
        words = Words(pa.array([t for _, t in items], pa.string()))
        counts = np.diff(words.at)
        for size in sorted({min(int(n), SHINGLE) for n in counts} - {0}):
            found, at = shingles(words, size)
            groups: dict[int, Group] = {}
            for k in np.flatnonzero(np.minimum(counts, SHINGLE) == size):
                own = found[at[k] : at[k + 1]]
                group = groups.setdefault(len(own), Group(len(own)))
                group.items.append(items[k][0])
                group.members.append(np.unique(own, return_counts=True))
                row = fingerprints(own, np.array([0]), len(own))
                group.prints = row if group.prints is None else np.concatenate([group.prints, row])
                known.setdefault(size, []).append(own)
            self.sizes[size] = groups
        self.known = {size: np.unique(np.concatenate(all_)) for size, all_ in known.items()}

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """``(text, item, similarity, first word, words)`` for the best window of each item found in a text."""
        words = Words(column)
        for size, groups in self.sizes.items():
            found, at = shingles(words, size)
            if not len(found):
                continue
            known = self.known[size]
            hit = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found
            total = offsets_of(hit)
            for text in np.flatnonzero(total[at[1:]] > total[at[:-1]]):
                a, b = at[text], at[text + 1]
                yield from self._in_text(int(text), found[a:b], total[a : b + 1] - total[a], size, groups)

    def _in_text(self, text: int, own: np.ndarray, hits: np.ndarray, size: int, groups: dict[int, Group]):
        for length, group in groups.items():
            window = min(length, len(own))
            # Of two passages with so many shingles, so many must be shared.
            least = LEAST / (1 + LEAST) * (window + length) - 1e-9
            starts = np.flatnonzero(hits[window:] - hits[: len(own) - window + 1] >= least)
            if not len(starts):
                continue
            first, last = starts[0], starts[-1] + window
            best: dict[int, tuple[float, int]] = {}
            for w, i in group.near(fingerprints(own[first:last], starts - first, window)):
                shingle, count = np.unique(own[starts[w] : starts[w] + window], return_counts=True)
                _, x, y = np.intersect1d(shingle, group.members[i][0], assume_unique=True, return_indices=True)
                both = int(np.minimum(count[x], group.members[i][1][y]).sum())
                similarity = both / (window + length - both)
                if similarity >= LEAST and similarity > best.get(i, (0.0, 0))[0]:
                    best[i] = (similarity, int(starts[w]))
            for i, (similarity, start) in best.items():
                yield text, group.items[i], similarity, start, window + size - 1


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in parts of about ``PASS_WORDS`` words, one part at a time."""
    part: list[tuple[int, str]] = []
    size = 0
    for item, text in benchmark.toLocalIterator():
        part.append((item, text))
        size += text.count(" ") + 1
        if size >= PASS_WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_benchmark_items(
    docs: DataFrame, id_column: str, text_column: str, benchmark: DataFrame, item_column: str, item_text_column: str
) -> DataFrame:
    """``(id, item, similarity, first_word, n_words)`` for each benchmark item in a document.

    The place is that of the most similar window, the first of equals.  Nulls
    and texts without words neither hold nor are items.  Rows that repeat an id
    are searched each, items with the same text are all reported, and other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("bigint"), F.col(item_text_column).alias("text")).where(
        F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    schema = "id bigint, item bigint, similarity double, first_word bigint, n_words bigint"

    def matches(part: list[tuple[int, str]]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(Index(part))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = list(index.value.search(batch.column("text")))
                text, *rest = zip(*found) if found else [()] * 5
                kinds = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text, pa.int64())), *(pa.array(v, t) for v, t in zip(rest, kinds))],
                    ["id", "item", "similarity", "first_word", "n_words"],
                )

        return rows.mapInArrow(run, schema)

    found = [matches(part) for part in _passes(items)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
