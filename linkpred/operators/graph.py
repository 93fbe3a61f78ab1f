"""Graph building blocks: clean edges, adjacency, degrees and two-hop paths.

All operators take and return DataFrames and are lazy.  The graph is
undirected and unweighted; a self-link ``x - x`` puts ``x`` in its own
neighbor set once.  Edges may arrive in either direction and any number of
times; none of that changes a result.

Scale notes
-----------
* Duplicates are removed on the canonical pair ``(least, greatest)`` before
  the reverse direction is added, so the de-duplicating shuffle carries each
  undirected edge once and map-side partial aggregation folds repeats (a hot
  author's repeated links) before they leave the task.
* The two-hop step is quadratic in degree: a node of degree ``d`` is the
  shared neighbor of ``d*(d-1)/2`` pairs.  ``two_hop_pairs`` routes nodes by
  degree.  A node with at most ``block`` neighbors is paired up by a plain
  equi-join on the shared neighbor (at most ``block**2`` rows per key, inside
  generated code).  A node above ``block`` is split into a ``b x b`` grid of
  join cells (``b = ceil(d / block)``): each neighbor row is hashed to one
  grid row on the left and one grid column on the right and replicated
  across the other axis, so a cell emits at most about ``block**2`` rows
  whatever the hub's degree.  The replication overhead is ``2*d*b`` rows
  against ``d**2/2`` output rows, and no task ever pairs more than ``block``
  neighbors of one node with each other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest degree of a node whose neighbor list is paired up in one row
# group; above it, a node's neighbors are spread over a grid of join cells.
DEFAULT_BLOCK = 2048

#: Links whose ends a task joins or sorts, on average.
TASK_LINKS = 250_000


def _ids(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(
        F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each undirected edge once as ``(a, b)`` with ``a <= b``; loops as ``(x, x)``.

    Rows with a null end are dropped before de-duplication.
    """
    e = _ids(edges, src, dst)
    return e.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def adjacency_from_canonical(canonical: DataFrame) -> DataFrame:
    """Both directions of every canonical edge; a loop gives one entry."""
    forward = F.struct(F.col("a").alias("src"), F.col("b").alias("dst"))
    backward = F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))
    both = F.when(F.col("a") == F.col("b"), F.array(forward)).otherwise(
        F.array(forward, backward)
    )
    return canonical.select(F.inline(both))


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Symmetric, duplicate-free adjacency ``(src, dst)`` of an edge list.

    ``(a, b)`` is present exactly when ``(b, a)`` is; a self-link ``x - x``
    gives the single entry ``(x, x)``; rows with a null end are dropped.
    """
    return adjacency_from_canonical(canonical_edges(edges, src, dst))


def link_tasks(spark: SparkSession, links: int) -> int:
    """Tasks for a step over ``links`` links, enough to keep the memory of each the same on larger graphs."""
    return max(spark.sparkContext.defaultParallelism, links // TASK_LINKS + 1)


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """``(node, degree)``: the number of distinct neighbors, a loop counting once."""
    return adjacency.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("degree")
    )


def with_degrees(adjacency: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Adjacency rows with ``src_degree`` and ``dst_degree`` attached.

    Degrees are joined at the edge level (two joins of the adjacency with the
    per-node table) rather than at the level of candidate pairs, which are
    far more numerous.
    """
    deg = node_degrees(adjacency) if degrees is None else degrees
    src_deg = deg.select(F.col("node").alias("src"), F.col("degree").alias("src_degree"))
    dst_deg = deg.select(F.col("node").alias("dst"), F.col("degree").alias("dst_degree"))
    return adjacency.join(dst_deg, "dst").join(src_deg, "src")


def _light_pairs(light: DataFrame, carried: dict[str, str], has_via_deg: bool) -> DataFrame:
    """Two-hop rows of nodes with at most ``block`` neighbors.

    A plain equi-join on the shared neighbor: every key holds at most
    ``block`` rows per side, so no task pairs more than ``block**2`` rows
    for one node, and the join stays inside whole-stage generated code.
    """
    extra_l = [F.col(c).alias(f"u_{name}") for c, name in carried.items()]
    extra_r = [F.col(c).alias(f"v_{name}") for c, name in carried.items()]
    via_deg = [F.col("src_degree").alias("via_degree")] if has_via_deg else []
    left = light.select(F.col("src").alias("via"), F.col("dst").alias("u"), *via_deg, *extra_l)
    right = light.select(F.col("src").alias("via"), F.col("dst").alias("v"), *extra_r)
    joined = left.join(right, "via").where(F.col("u") < F.col("v"))
    cols = ["u", "v", "via"] + (["via_degree"] if has_via_deg else [])
    cols += [f"{end}_{name}" for name in carried.values() for end in "uv"]
    return joined.select(*cols)


def _grid_sides(adj: DataFrame, block: int, carried: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Left and right inputs of the salted two-hop self-join of heavy nodes.

    ``adj`` has ``src`` (the shared neighbor), ``dst``, ``src_degree`` and the
    ``carried`` columns.  Both sides are keyed by ``(via, cell)``.
    """
    cells = F.ceil(F.col("src_degree") / F.lit(block)).cast("int")
    slot = F.pmod(F.xxhash64("dst"), cells.cast("bigint")).cast("int")

    def side(name: str, hashed_is_row: bool) -> DataFrame:
        keep = ["via", "via_degree", name] + [f"{name}_{c}" for c in carried.values()]
        extra = [F.col(c).alias(f"{name}_{own}") for c, own in carried.items()]
        base = adj.select(
            F.col("src").alias("via"),
            F.col("src_degree").alias("via_degree"),
            F.col("dst").alias(name),
            *extra,
            cells.alias("_cells"),
            slot.alias("_slot"),
        )
        spread = base.select(
            *keep, "_cells", "_slot", F.explode(F.sequence(F.lit(0), F.col("_cells") - 1)).alias("_k")
        )
        # cell = grid row * cells + grid column; the hashed slot fixes the
        # row on the left side and the column on the right side.
        row, column = (F.col("_slot"), F.col("_k")) if hashed_is_row else (F.col("_k"), F.col("_slot"))
        return spread.select(*keep, (row * F.col("_cells") + column).alias("cell"))

    return side("u", True), side("v", False)


def _heavy_pairs(heavy: DataFrame, block: int, carried: dict[str, str], has_via_deg: bool) -> DataFrame:
    """Two-hop rows of nodes with more than ``block`` neighbors, via the grid join."""
    left, right = _grid_sides(heavy, block, carried)
    joined = left.join(right.drop("via_degree"), ["via", "cell"]).where(F.col("u") < F.col("v"))
    cols = ["u", "v", "via"] + (["via_degree"] if has_via_deg else [])
    cols += [f"{end}_{name}" for name in carried.values() for end in "uv"]
    return joined.select(*cols)


def two_hop_pairs(
    adjacency: DataFrame,
    *,
    block: int = DEFAULT_BLOCK,
    neighbor_degrees: bool = False,
    via_degree: bool = False,
    carry: Iterable[str] = (),
) -> DataFrame:
    """Every path ``u - via - v`` with ``u < v``: one row per shared neighbor.

    Returns ``(u, v, via)``, plus ``via_degree`` when ``via_degree`` is set
    and ``u_degree``/``v_degree`` when ``neighbor_degrees`` is set.  Each column
    ``c`` of the adjacency named in ``carry`` comes as ``u_c`` and ``v_c``, its
    values in the rows ``(via, u)`` and ``(via, v)``.  Linked
    pairs are included.  The number of rows for a pair equals
    ``|N(u) & N(v)|``.

    Nodes are routed by degree.  Without ``via_degree`` only the table of
    heavy nodes (degree above ``block``: at most ``2E / block`` rows, in
    practice a handful) is joined to the adjacency, with a plain join that
    adaptive execution turns into a broadcast when its measured size is
    small and a shuffle join otherwise.  With ``via_degree`` every node's
    degree is joined at the edge level.
    """
    if block < 1:
        raise ValueError("block must be positive")
    deg = node_degrees(adjacency)
    adj = adjacency
    carried = ({"dst_degree": "degree"} if neighbor_degrees else {}) | {c: c for c in carry}
    if neighbor_degrees:
        adj = adj.join(
            deg.select(F.col("node").alias("dst"), F.col("degree").alias("dst_degree")), "dst"
        )
    heavy_nodes = deg.where(F.col("degree") > block).select(
        F.col("node").alias("src"), F.col("degree").alias("src_degree")
    )
    # The heavy rows come from an inner join with the heavy-node table, so
    # when that table turns out empty adaptive execution drops the whole
    # grid branch without reading the adjacency for it.
    heavy = adj.join(heavy_nodes, "src")
    if via_degree:
        light = adj.join(
            deg.select(F.col("node").alias("src"), F.col("degree").alias("src_degree")), "src"
        ).where(F.col("src_degree") <= block)
    else:
        light = adj.join(heavy_nodes, "src", "left_anti")
    return _light_pairs(light, carried, via_degree).unionByName(
        _heavy_pairs(heavy, block, carried, via_degree)
    )
