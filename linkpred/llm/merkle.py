"""Merkle manifests: one digest for a whole table, and a short proof for each of its records.

A record's digest is a leaf.  Within each group (a language, a source) the
leaves stand in order of their ids, and every two neighbors become one node
until a single one is left, the group's subroot.  The subroots, in order of the
groups, become the root in the same way.  Whoever knows the root can check a
record with the few digests that its proof holds, without the other records.

A leaf's place is looked up instead of sorted for.  The ids of each group form a
bitmap of 64-bit words without the empty ones, merged from all tasks, with
directories of how many ids lie before each word.  Leaves then go to arrays of
``SLOTS`` places, and one task takes such an array up ten levels at once.  So a
group with a third of all records is spread over as many tasks as any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpred.llm.sizes import small_side
from linkpred.plans.storage import materialize

#: Levels of the tree that one task climbs at once, and the places below them.
LEVELS = 10
SLOTS = 1 << LEVELS
#: Directory entries that one window counts up are at most 2 ** this.
_DIRECTORY_BITS = 12
#: From a node to the one above: the digests that stand left and right of it.
_WAY = "array<struct<left:string,right:string>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record as lower-case hex.

    Each value counts as the number of its UTF-8 bytes, a colon and the value,
    and a null as ``-``, so that no two records have the same spelling.
    """

    def spelled(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, columns)), 256)


def fold(leaf: Column, way: Column) -> Column:
    """The root that follows from a leaf and its way up."""
    return F.aggregate(way, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(way: Column) -> Column:
    """SHA-256 of all digests on a way up, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(way, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _before(entries: DataFrame, span: int) -> DataFrame:
    """Add ``before``, the sum of ``n`` over all smaller ``word`` of the same part.

    ``word`` lies between 0 and ``span``.  Long directories get directories of
    their own, so a window holds a bounded number of entries.
    """
    block = F.shiftright("word", _DIRECTORY_BITS)
    earlier = (
        Window.partitionBy("part", block).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    )
    out = entries.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if span >> _DIRECTORY_BITS == 0:
        return out
    blocks = entries.groupBy("part", block.alias("word")).agg(F.sum("n").alias("n"))
    above = _before(blocks, span >> _DIRECTORY_BITS).select("part", F.col("word").alias("block"), F.col("before").alias("base"))
    return (
        out.withColumn("block", block)
        .join(above, ["part", "block"])
        .withColumn("before", F.col("before") + F.col("base"))
        .drop("block", "base")
    )


class PlaceIndex:
    """The ids of every part as merged bitmaps: tells an id's place among them without sorting.

    ``ids`` has the columns ``part`` and ``id``; equal ids share a place.
    ``sizes`` has each part's number of distinct ids.
    """

    def __init__(self, ids: DataFrame):
        words = materialize(
            ids.groupBy("part", F.shiftright("id", 6).alias("word")).agg(
                F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits")
            )
        )
        least, most = words.agg(F.min("word"), F.max("word")).first()
        self.first_word = least or 0
        n = F.bit_count("bits").cast("bigint")
        counted = words.select("part", (F.col("word") - self.first_word).alias("word"), "bits", n.alias("n"))
        self.directory = _before(counted, (most or 0) - self.first_word).drop("n")
        self.sizes = materialize(counted.groupBy("part").agg(F.sum("n").alias("size")))

    def places(self, rows: DataFrame) -> DataFrame:
        """Add to ``rows`` the ``place`` of their ``id`` in their ``part``, from 0, and the part's ``size``."""
        # With its own bit shifted to the top, an id's word holds the bits up to that id.
        up_to = F.expr("bit_count(shiftleft(bits, 63 - cast(id & 63 as int)))")
        return (
            rows.withColumn("word", F.shiftright("id", 6) - self.first_word)
            .join(self.directory, ["part", "word"])
            .withColumn("place", F.col("before") + up_to - 1)
            .drop("word", "bits", "before")
            .join(small_side(self.sizes), "part")
        )


def _climb(nodes: list[str], alone: bool) -> list[list[str]]:
    """The levels over up to ``SLOTS`` neighboring nodes, themselves included.

    There are ``LEVELS`` more, since the nodes above have neighbors of their own, or if
    these nodes are ``alone`` in their part, as many as lead to a single one.
    """
    levels = [nodes]
    while len(levels) <= LEVELS and not (alone and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _slots(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray, np.ndarray, list[str], bool]]:
    """Each array of a batch: its row, its leaves, their places in it, their digests, and whether it is alone."""
    for i in range(batch.num_rows):
        leaves = batch.column("slots")[i].values
        _, place = np.unique(leaves.field("place").to_numpy(), return_inverse=True)
        yield i, leaves, place, leaves.field("node").to_pylist(), batch.column("size")[i].as_py() <= SLOTS


def _merge_copies(place: np.ndarray, digests: list[str]) -> tuple[list[str], list[list[dict]]]:
    """The node of each place, and the first step of each leaf: copies of an id become one node, by digest."""
    if len(place) == 0 or place[-1] == len(place) - 1:
        return digests, [[] for _ in digests]
    nodes, steps, cuts = [], [], np.flatnonzero(np.diff(place, prepend=-1)).tolist() + [len(place)]
    for a, b in zip(cuts, cuts[1:]):
        same = digests[a:b]
        nodes.append(same[0] if b == a + 1 else sha256("".join(same).encode()).hexdigest())
        steps += [
            [{"left": "".join(same[:k]), "right": "".join(same[k + 1 :])}] if b > a + 1 else [] for k in range(b - a)
        ]
    return nodes, steps


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [_climb(_merge_copies(place, digests)[0], alone)[-1][0] for _, _, place, digests, alone in _slots(batch)]
        above = pa.array(-(-batch.column("size").to_numpy() // SLOTS))
        columns = [batch.column("part"), above, batch.column("block"), pa.array(tops, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "size", "place", "node"])


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    for batch in batches:
        for i, leaves, place, digests, alone in _slots(batch):
            nodes, ways = _merge_copies(place, digests)
            levels = _climb(nodes, alone)[:-1]
            for at, way in zip(place.tolist(), ways):
                for nodes in levels:
                    beside = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
                    way.append({"left": beside, "right": ""} if at & 1 else {"left": "", "right": beside})
                    at >>= 1
            same = [pa.repeat(batch.column(c)[i], len(leaves)) for c in ("part", "block")]
            columns = [*same, *(leaves.field(c) for c in ("place", "node", "row")), pa.array(ways, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "block", "place", "node", "row", "way"])


def _grow(nodes: DataFrame, largest: int) -> DataFrame:
    """``(part, place, node, row, way, top)`` for nodes ``(part, size, place, node, row)``: their ways to the part's top.

    ``largest`` is the largest ``size``, the number of places in a part.
    """
    row = nodes.schema["row"].dataType.simpleString()
    slots = F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("slots")
    arrays = materialize(nodes.groupBy("part", "size", F.shiftright("place", LEVELS).alias("block")).agg(slots))
    above = arrays.mapInArrow(_tops, "part bigint, size bigint, place bigint, node string")
    if largest > SLOTS:
        above = _grow(above.withColumn("row", F.lit(None).cast("int")), -(-largest // SLOTS))
    else:
        above = above.select("part", "place", F.lit(None).cast(_WAY).alias("way"), F.col("node").alias("top"))
    above = above.select("part", F.col("place").alias("block"), F.col("way").alias("rest"), "top")
    ways = arrays.mapInArrow(_ways, f"part bigint, block bigint, place bigint, node string, row {row}, way {_WAY}")
    way = F.when(F.col("rest").isNull(), F.col("way")).otherwise(F.concat("way", "rest"))
    return ways.join(small_side(materialize(above)), ["part", "block"]).select(
        "part", "place", "node", "row", way.alias("way"), "top"
    )


def build_manifest(
    records: DataFrame, id_column: str, group_column: str, leaf: Column, extra: Column | None = None
) -> DataFrame:
    """``(id, group, leaf, subroot, root, way, extra)`` for each record.

    ``leaf`` is the record's digest, as ``record_digest`` gives it, and ``way``
    has the digests beside its way to the root, which ``fold`` takes.  ``extra``
    is any other column to return with it.

    Groups are ordered by name in UTF-8, with the null group first.  Records
    without an id are left out.  Records that share an id in a group are first
    made one node, in order of their digests, so each can still be proven.  An
    empty table gives an empty result.
    """
    named = records.where(F.col(id_column).isNotNull()).select(
        F.col(group_column).cast("string").alias("group"),
        F.col(id_column).cast("bigint").alias("id"),
        leaf.alias("node"),
        F.struct((F.lit(None).cast("string") if extra is None else extra).alias("extra")).alias("row"),
    )
    names = named.select("group").distinct().orderBy(F.asc_nulls_first("group"))
    names = materialize(names.select("group", F.monotonically_increasing_id().alias("id"), F.lit(0).cast("bigint").alias("part")))
    groups = materialize(PlaceIndex(names).places(names).select("group", F.col("place").alias("part")))
    number = small_side(groups.withColumnRenamed("group", "name"))

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(number, rows["group"].eqNullSafe(number["name"])).drop("name", "group")

    index = PlaceIndex(numbered(named.select("group", "id")))
    largest, n_groups = index.sizes.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    placed = index.places(numbered(named.withColumn("row", F.struct("id", "row.extra"))))
    leaves = _grow(placed.select("part", "size", "place", "node", "row"), largest)

    subroots = materialize(leaves.where(F.col("place") == 0).select("part", F.col("top").alias("subroot")).distinct())
    parts = subroots.select(
        F.lit(0).cast("bigint").alias("part"),
        F.lit(n_groups).cast("bigint").alias("size"),
        F.col("part").alias("place"),
        F.col("subroot").alias("node"),
        F.lit(None).cast("int").alias("row"),
    )
    upper = _grow(parts, n_groups).select(
        F.col("place").alias("part"), F.col("node").alias("subroot"), F.col("way").alias("rest"), F.col("top").alias("root")
    )
    upper = materialize(upper.join(groups, "part"))
    return leaves.join(small_side(upper), "part").select(
        "row.id", "group", F.col("node").alias("leaf"), "subroot", "root", F.concat("way", "rest").alias("way"), "row.extra"
    )
