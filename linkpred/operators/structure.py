"""Whole-graph structure: triangles, clustering, connected components, k-cores.

Triangles use the standard degree ordering: each simple edge is oriented
from the endpoint of lower ``(degree, id)`` to the higher one, so every node
has at most ``sqrt(2E)`` out-neighbors, and every triangle is found exactly
once, from its lowest-ranked corner.  The out-neighbor pairs are produced by
the same degree-routed two-hop operator as the link scores, so even a hub's
wedges are spread over bounded join cells.

Components and core numbers are iterative.  Each round is one distributed
job; the loop on the driver only reads one convergence flag per round.  Every round's result
is checkpointed to the session's shared checkpoint folder, which cuts the
lineage (plans stay small) and lets a lost executor be replaced without
recomputing earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpred.operators.graph import DEFAULT_BLOCK, adjacency_from_canonical, two_hop_pairs
from linkpred.plans.storage import write_and_read


def simple_edges(canonical: DataFrame) -> DataFrame:
    """Canonical edges without self-loops: ``(a, b)`` with ``a < b``."""
    return canonical.where(F.col("a") < F.col("b"))


def simple_degrees(simple: DataFrame) -> DataFrame:
    ends = simple.select(F.explode(F.array("a", "b")).alias("node"))
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def _oriented(simple: DataFrame, degrees: DataFrame) -> DataFrame:
    """Each simple edge as ``(src, dst)`` from lower to higher ``(degree, id)``."""
    da = degrees.select(F.col("node").alias("a"), F.col("degree").alias("da"))
    db = degrees.select(F.col("node").alias("b"), F.col("degree").alias("db"))
    e = simple.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return e.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("dst"),
    )


def closed_wedges(canonical: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every triangle once, as ``(via, u, v)`` with ``u < v`` and ``via`` its lowest-ranked corner."""
    simple = simple_edges(canonical)
    wedges = two_hop_pairs(_oriented(simple, simple_degrees(simple)), block=block)
    closing = simple.select(F.col("a").alias("u"), F.col("b").alias("v"))
    return wedges.join(closing, ["u", "v"], "left_semi").select("via", "u", "v")


def triangle_summary(canonical: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row: ``triangles``, ``wedges`` (sum of ``d*(d-1)/2``) and ``transitivity``."""
    tri = closed_wedges(canonical, block=block).agg(F.count(F.lit(1)).cast("bigint"))
    deg = simple_degrees(simple_edges(canonical))
    d = F.col("degree")
    wedges = deg.agg(F.coalesce(F.sum(d * (d - 1) / 2), F.lit(0)).cast("bigint").alias("wedges"))
    return wedges.select(
        tri.scalar().alias("triangles"),
        "wedges",
        F.when(F.col("wedges") > 0, F.lit(3.0) * tri.scalar() / F.col("wedges")).alias("transitivity"),
    )


def node_clustering(canonical: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per node of the simple graph: ``degree``, ``triangles`` and local ``clustering``."""
    corners = closed_wedges(canonical, block=block).select(
        F.explode(F.array("via", "u", "v")).alias("node")
    )
    tri = corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    deg = simple_degrees(simple_edges(canonical))
    d = F.col("degree")
    out = deg.join(tri, "node", "left").fillna(0, ["triangles"])
    return out.select(
        "node",
        "degree",
        F.col("triangles").cast("bigint").alias("triangles"),
        F.when(d >= 2, F.lit(2.0) * F.col("triangles") / (d * (d - 1))).alias("clustering"),
    )


# --- connected components ----------------------------------------------------


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every neighbor larger than a node to the node's smallest neighbor-or-self."""
    sym = e.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        e.select(F.col("b").alias("x"), F.col("a").alias("y"))
    )
    m = sym.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    out = sym.where(F.col("y") > F.col("x")).join(m, "x")
    return _normalise(out.select(F.col("y").alias("p"), F.col("m").alias("q")))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbors to the smallest of them."""
    down = e.select(F.col("b").alias("x"), F.col("a").alias("y"))  # b > a: y is the smaller end
    m = down.groupBy("x").agg(F.min("y").alias("m"))
    joined = down.join(m, "x")
    to_min = joined.select(F.col("y").alias("p"), F.col("m").alias("q"))
    centre = m.select(F.col("x").alias("p"), F.col("m").alias("q"))
    return _normalise(to_min.unionByName(centre))


def _normalise(pq: DataFrame) -> DataFrame:
    return (
        pq.where(F.col("p") != F.col("q"))
        .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
        .distinct()
    )


def _is_stars(e: DataFrame) -> bool:
    """True when every component is a star around its smallest id.

    That holds when no node is both a smaller end and a larger end of some
    edges, and every larger end has exactly one edge: one aggregation by
    node instead of comparing whole edge sets between rounds.
    """
    ends = e.select(F.col("a").alias("node"), F.lit(1).alias("low"), F.lit(0).alias("high")).unionByName(
        e.select(F.col("b").alias("node"), F.lit(0).alias("low"), F.lit(1).alias("high"))
    )
    per_node = ends.groupBy("node").agg(F.max("low").alias("low"), F.sum("high").alias("high"))
    bad = per_node.where(((F.col("low") == 1) & (F.col("high") > 0)) | (F.col("high") > 1))
    return bad.limit(1).count() == 0


def connected_components(canonical: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest id connected to the node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    shrink every component into a star around its smallest id in
    ``O(log^2 n)`` rounds.  Every round's edges are checkpointed; the loop
    stops as soon as every component is such a star.
    """
    nodes = canonical.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    e = simple_edges(canonical).checkpoint()
    while True:
        if _is_stars(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    # Converged: every edge joins a node to its component's smallest id.
    pointers = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(pointers, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def component_sizes(canonical: DataFrame, components: DataFrame) -> DataFrame:
    """Per component: number of nodes and of distinct edges (self-loops included)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    links = (
        canonical.join(components.select(F.col("node").alias("a"), "component"), "a")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return sizes.join(links, "component", "left").select(
        "component", "nodes", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")
    )


# --- core numbers --------------------------------------------------------------


def core_numbers(canonical: DataFrame) -> DataFrame:
    """``(node, core)``: the largest ``k`` whose k-core holds the node.

    Distributed h-index iteration (Montresor et al., 2013): every node starts
    from its degree and repeatedly lowers its estimate to the h-index of its
    neighbors' estimates (capped by its own) until nothing changes; the fixed
    point is the core number.  A node's neighbor estimates are first
    collapsed into a histogram of distinct values, so the per-node window
    that finds the h-index holds at most one row per distinct estimate.
    """
    sym = write_and_read(adjacency_from_canonical(simple_edges(canonical)).toDF("x", "y"), "core-links")
    est = write_and_read(sym.groupBy("x").agg(F.count(F.lit(1)).alias("core")), "core-numbers")
    while True:
        nbr = sym.join(est.select(F.col("x").alias("y"), F.col("core").alias("c")), "y")
        capped = nbr.join(est.withColumnRenamed("core", "old"), "x").select("x", "old", F.least("c", "old").alias("value"))
        hist = capped.groupBy("x", "old", "value").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("x").orderBy(F.col("value").desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        h = (
            hist.withColumn("at_least", F.sum("n").over(w))
            .groupBy("x", "old")
            .agg(F.max(F.least("value", "at_least")).alias("core"))
        )
        # The estimate before stays beside the new one, so that comparing them takes no join.
        est = write_and_read(h, "core-numbers")
        changed = not est.where(F.col("core") != F.col("old")).isEmpty()
        est = est.select("x", "core")
        if not changed:
            break
    return est.select(F.col("x").alias("node"), "core")
