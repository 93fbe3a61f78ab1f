"""Link scores that look at what the authors have in common besides co-authors.

An attribute is a list of values per node, such as research fields.  Each value
gets a bit, so a node's values are a bitmap of a few whole numbers.  An
adjacency row ``(via, x)`` carries the values that both of its ends have.  Along
a path ``u - via - v``, a bit that both rows carry is a value of all three, so
no join is needed for the paths, of which there are far more than edges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpred.operators.graph import DEFAULT_BLOCK, adjacency_from_canonical, two_hop_pairs
from linkpred.plans.storage import materialize

_BITS = 64


def value_bitmaps(values: DataFrame, node: str, listed: str) -> tuple[DataFrame, list[str]]:
    """``(node, bits_0, bits_1, ...)`` for nodes with a non-null value in the array column ``listed``, and the bit columns.

    Repeated values count once.  A column holds 64 different values, so this
    suits attributes with up to some hundreds of values.
    """
    each = values.select(F.col(node).cast("bigint").alias("node"), F.explode(listed).alias("value")).where(
        F.col("node").isNotNull() & F.col("value").isNotNull()
    )
    # One row per different value meets in the window.
    numbered = materialize(
        each.select("value").distinct().withColumn("number", F.row_number().over(Window.orderBy("value")) - 1)
    )
    columns = [f"bits_{i}" for i in range(max(1, -(-numbered.count() // _BITS)))]
    bit = f"shiftleft(1L, number % {_BITS})"
    maps = [F.expr(f"bit_or(if(number div {_BITS} = {i}, {bit}, 0L))").alias(c) for i, c in enumerate(columns)]
    return each.join(numbered, "value").groupBy("node").agg(*maps), columns


def _shared(rows: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda x, y: x | y, (a.bitwiseAND(b) != 0 for a, b in rows))


def attribute_candidates(
    canonical: DataFrame, values: DataFrame, node: str, listed: str, *, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """``(u, v, common, same)`` for every unlinked pair ``u < v`` that shares a neighbor.

    ``same`` counts those of the ``common`` shared neighbors that have a value
    of the array column ``listed`` which ``u`` and ``v`` have too.  Nodes that
    ``values`` lacks, and null and empty lists, have no values.
    """
    bitmaps, columns = value_bitmaps(values, node, listed)
    bitmaps = materialize(bitmaps)

    def of(end: str) -> DataFrame:
        return bitmaps.select(F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns])

    adjacency = adjacency_from_canonical(canonical).join(of("src"), "src", "left").join(of("dst"), "dst", "left")
    both = [
        F.coalesce(F.col(f"src_{c}").bitwiseAND(F.col(f"dst_{c}")), F.lit(0).cast("bigint")).alias(c) for c in columns
    ]
    paths = two_hop_pairs(materialize(adjacency.select("src", "dst", *both)), block=block, carry=columns)
    same = _shared([(F.col(f"u_{c}"), F.col(f"v_{c}")) for c in columns])
    counted = paths.select("u", "v", F.lit(1).alias("hop"), same.cast("int").alias("same"), F.lit(0).alias("linked"))
    links = canonical.where(F.col("a") < F.col("b")).select(
        F.col("a").alias("u"), F.col("b").alias("v"), F.lit(0).alias("hop"), F.lit(0).alias("same"), F.lit(1).alias("linked")
    )
    pairs = counted.unionByName(links).groupBy("u", "v").agg(
        F.sum("hop").alias("common"), F.sum("same").alias("same"), F.max("linked").alias("linked")
    )
    return pairs.where(F.col("linked") == 0).drop("linked")
