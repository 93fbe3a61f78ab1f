"""Exact Jaccard self-join of documents on word n-grams, reported as link components.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets
of distinct word shingles.  Every link is found:

1. Documents with equal sets are one class; only its smallest id goes on.
2. Sets that link differ in few shingles.  Cutting the hash range into more
   parts than that makes them agree on some whole parts, so documents of similar
   size are brought together by (size band, part, content of the part).  Each
   leaves out its smallest parts, on which texts might agree by chance.
3. A hashed bitmap of each set bounds the overlap from above by bit counts.
   Where it rules a link out, two documents of such a group stay apart.
4. Documents that are still connected are compared in tiles of bounded size,
   again by bit counts first, and then by intersecting their sorted arrays.
   Tiles return a spanning forest of their links, never all pairs.

Nulls and texts without words have an empty set and link with nothing.  Rows
that repeat an id are taken as copies of one document: the first by text
counts.  Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpred.llm.arrays import Words, mix, offsets_of, shingles, slices
from linkpred.llm.sizes import small_side
from linkpred.operators.structure import connected_components
from linkpred.plans.storage import materialize

#: Groups of candidates are cut into blocks of about TILE documents, or into at
#: most BLOCKS blocks while these stay under WIDEST documents.
TILE, BLOCKS, WIDEST = 128, 32, 16_384
#: Larger groups that agree on a part go to the tiles as they are.
COUNTED = 8_192

_SET_SCHEMA = "id bigint, n_shingles bigint, digest binary, keys array<bigint>, bits binary"


class Bands:
    """Size bands so wide that linked sets lie in the same or in neighboring ones."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("percent must be between 50 and 100")
        self.percent = percent
        self.upper = [1]

    def differences(self, largest: int) -> int:
        """In how many shingles two linked sets of at most ``largest`` can differ."""
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    def of(self, size: int) -> int:
        while self.upper[-1] < size:
            last = self.upper[-1]
            self.upper.append(max(last + 1, last * 5 // 4, last * 100 // self.percent))
        return int(np.searchsorted(self.upper, size))

    def of_partners(self, size: int) -> list[int]:
        """The set's own band and, if a linked set can be in it, the next."""
        own = self.of(size)
        self.of(self.upper[own] + 1)
        return [own, own + 1] if 100 * size >= self.percent * (self.upper[own] + 1) else [own]


def part_keys(members: np.ndarray, bands: Bands) -> np.ndarray:
    """Keys of which any linked but different set of similar size has one too.

    ``members`` are sorted distinct hashes.  There are ``spare`` more parts than
    it takes for two linked sets to agree on one, so they agree on ``spare + 1``
    at least.  Each set leaves out its ``spare`` smallest parts.  Of the agreed
    parts the largest is never left out by either set: before it, all others
    would have to go.
    """
    out = []
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members), dtype=np.uint64)])
    for band in bands.of_partners(len(members)):
        most = bands.differences(bands.upper[band])
        if not most:
            continue
        spare = 1 + most // 4
        parts = most + 1 + spare
        cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        at = np.concatenate([[0], np.searchsorted(members, cuts), [len(members)]])
        content = running[at[1:]] - running[at[:-1]]
        key = mix(content ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        out.append(key[np.argsort(np.diff(at), kind="stable")[spare:]])
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def bitmap(members: np.ndarray, width: int) -> np.ndarray:
    """For each of ``width`` hash values, whether an odd number of members has it, as packed bits."""
    return np.packbits(np.bincount((members & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1)


def bitmap_width(size: int) -> int:
    return 1 << int(np.clip(2 * size, 256, 65_536) - 1).bit_length()


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """A bitmap brought to a smaller width."""
    while len(bits) * 8 > width:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in slices(batches, "text"):
        found, at = shingles(Words(batch.column("text")), size)
        yield batch.column("id"), [np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:])]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(
        pa.array(offsets_of(np.array([len(a) for a in arrays], dtype=np.int64)).astype(np.int32)),
        pa.array(values.view(np.int64)),
    )


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per ``(id, text)`` row: set size, a digest of the set, its part keys and its bitmap."""

    def run(batches):
        bands = Bands(percent)
        for ids, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    _lists([part_keys(s, bands) for s in sets]),
                    pa.array([bitmap(s, bitmap_width(len(s))).tobytes() for s in sets], pa.binary()),
                ],
                ["id", "n_shingles", "digest", "keys", "bits"],
            )

    return docs.mapInArrow(run, _SET_SCHEMA)


def connected(sizes: np.ndarray, bits: np.ndarray, percent: int, linked=None) -> np.ndarray:
    """For each set, the smallest position that it reaches by links; sets are ordered by size.

    Bit counts rule out pairs; ``linked(i, others)`` tells which of the rest
    are links, and without it all are taken for possible ones.
    """
    root, bits = np.arange(len(sizes)), bits.view(np.uint64)
    for i in range(len(sizes) - 1):
        # Partners are at most 100 / percent times as large.
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        near = np.arange(i + 1, end)
        near = near[root[near] != root[i]]
        if not len(near):
            continue
        together = sizes[i] + sizes[near]
        unlike = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
        # Each differing bit needs a shingle that only one set has.
        near = near[(100 + percent) * (together - unlike) >= 2 * percent * together]
        for first in range(0, len(near), 64):
            some = near[first : first + 64]
            some = some[root[some] != root[i]]
            for j in some if linked is None or not len(some) else linked(i, some):
                a, b = root[i], root[j]
                if a != b:
                    root[root == max(a, b)] = min(a, b)
    return root


def tile_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """``connected`` for sets given as sorted distinct hashes, exactly."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    width = bitmap_width(int(sizes.max()))

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        joined = np.concatenate([sets[j] for j in others])
        place = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
        both = np.add.reduceat((sets[i][place] == joined).astype(np.int64), offsets_of(sizes[others])[:-1])
        return others[(100 + percent) * both >= percent * (sizes[i] + sizes[others])]

    return connected(sizes, np.stack([bitmap(s, width) for s in sets]), percent, linked)


def _possible_links(percent: int):
    """Per group of ``(key, id, n_shingles, bits)`` rows in order of key and size, pairs that span what bit counts leave."""

    def pairs(table: pa.Table) -> pa.RecordBatch:
        keys, ids, sizes = (table[c].to_numpy() for c in ("key", "id", "n_shingles"))
        bits = [np.frombuffer(b, np.uint8) for b in table["bits"].to_pylist()]
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        a, b = [], []
        for start, end in zip(cuts, cuts[1:]):
            width = 8 * min(len(x) for x in bits[start:end])
            root = connected(sizes[start:end], np.stack([folded(x, width) for x in bits[start:end]]), percent)
            tied = np.flatnonzero(root != np.arange(end - start))
            a.append(ids[start + root[tied]])
            b.append(ids[start + tied])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            # The last group may go on in the next batch.
            keys = table["key"].to_numpy()
            end = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if len(keys) and keys[0] != keys[-1] else 0
            if end:
                yield pairs(table.slice(0, end))
            rest = table.slice(end)
        if rest is not None and rest.num_rows:
            yield pairs(rest)

    return run


def _verified(candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` among ``(id, text, group, members)`` rows that span each group's components."""

    def with_sets(batches):
        for batch in slices(batches, "text"):
            found, at = shingles(Words(batch.column("text")), size)
            sets = _lists([np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:])])
            kept = [batch.column(c) for c in ("id", "group", "members")]
            yield pa.RecordBatch.from_arrays([*kept, sets], ["id", "group", "members", "shingles"])

    def links(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        values, at = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy()
        at = at - at[0]
        order = np.lexsort([ids, np.diff(at)])
        root = tile_links([values[at[i] : at[i + 1]] for i in order], percent)
        ids = ids[order]
        linked = np.flatnonzero(root != np.arange(len(ids)))
        a, b = ids[root[linked]], ids[linked]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    sets = candidates.mapInArrow(with_sets, "id bigint, group bigint, members bigint, shingles array<bigint>")
    widest = F.least(F.greatest(F.col("members") / BLOCKS, F.lit(TILE)), F.lit(WIDEST))
    n = F.ceil(F.col("members") / widest).cast("int")
    sets = sets.withColumn("n", n).withColumn("own", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other")
    tiles = sets.select("id", "shingles", "group", "own", other).select(
        "id", "shingles", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )
    return tiles.groupBy("group", "i", "j").applyInArrow(links, "a bigint, b bigint")


def link_components(
    docs: DataFrame, id_column: str, text_column: str, *, size: int = 3, percent: int = 90
) -> DataFrame:
    """Per document: ``(id, n_shingles, component)``, the smallest id reachable by links."""
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sets = materialize(shingle_sets(docs, size, percent)).where(F.col("id").isNotNull())
    filled = sets.where(F.col("n_shingles") > 0)
    classes = filled.groupBy("digest").agg(F.min("id").alias("first"))
    copies = materialize(
        filled.select("id", "digest").join(classes, "digest").where(F.col("id") != F.col("first")).select("id", "first")
    )
    # Documents that agree on a part, with the first of them and their number.
    parts = filled.join(small_side(copies), "id", "left_anti").select("id", F.explode("keys").alias("key"))
    same = Window.partitionBy("key")
    agreed = parts.select("id", "key", F.min("id").over(same).alias("first"), F.count(F.lit(1)).over(same).alias("n"))
    agreed = materialize(agreed.where(F.col("n") > 1))
    counted = agreed.where(F.col("n") <= COUNTED).select("id", "key").join(sets.select("id", "n_shingles", "bits"), "id")
    ordered = counted.repartition("key").sortWithinPartitions("key", "n_shingles", "id")
    possible = ordered.select("key", "id", "n_shingles", "bits").mapInArrow(_possible_links(percent), "a bigint, b bigint")
    larger = agreed.where((F.col("n") > COUNTED) & (F.col("id") != F.col("first")))
    near = materialize(possible.unionByName(larger.select(F.col("first").alias("a"), F.col("id").alias("b"))).distinct())
    groups = materialize(
        connected_components(near).select(F.col("node").alias("id"), F.col("component").alias("group"))
    )
    members = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    groups = materialize(groups.join(members, "group"))
    links = _verified(docs.join(small_side(groups), "id"), size, percent)
    pairs = links.unionByName(copies.select(F.col("first").alias("a"), F.col("id").alias("b")))
    components = connected_components(materialize(pairs.distinct()))
    return sets.select("id", "n_shingles").join(
        components.select(F.col("node").alias("id"), "component"), "id", "left"
    ).select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
