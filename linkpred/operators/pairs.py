"""Pair-level operators: shared-neighbor counts, candidates and their scores.

A *candidate* is a pair ``u < v`` that is not an edge and has at least one
shared neighbor.  Every score here is computed from one aggregation over the
paths between its ends:

* Pairs are counted in the task where their paths are joined (see
  ``meetings``), and "is this pair already linked" is a join in the same
  task, so no row of a pair is shuffled.
* Neighbor degrees needed by Jaccard and the other normalised scores travel
  with the neighbors (they were attached to the adjacency, an edge-level
  join), so no further join at the candidate level is needed.

Node degrees are computed at once, since the number of tasks follows from them.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpred.operators.graph import DEFAULT_BLOCK, adjacency_from_canonical, link_tasks, node_degrees, two_hop_pairs
from linkpred.operators.meetings import Meetings
from linkpred.plans.storage import materialize

# Per-pair sums over shared neighbors that candidate_scores can add.  Each
# term is rounded to 15 decimals and summed as a DECIMAL: the sum is exact
# and independent of the order in which tasks meet the terms, so two pairs
# whose shared neighbors have the same degrees get bit-identical scores and
# rank ties break by id, not by floating-point summation order.
_TERM = "decimal(18,15)"
NEIGHBOR_WEIGHTS = {
    "adamic_adar": lambda deg: (F.lit(1.0) / F.log(deg.cast("double"))).cast(_TERM),
    "resource_allocation": lambda deg: (F.lit(1.0) / deg.cast("double")).cast(_TERM),
}


#: Nodes of most neighbors whose pairs ``pair_totals`` counts without listing them.
HUBS = 8


def _pairs(
    canonical: DataFrame,
    links: str | None,
    *,
    weights: Iterable[str] = (),
    neighbor_degrees: bool = False,
    block: int = DEFAULT_BLOCK,
    known: DataFrame | None = None,
) -> DataFrame:
    """The pair table; ``links`` says whether linked pairs are kept like others (None), marked (mark) or left out (drop).

    Columns of ``known``, which has at most one row per pair ``(u, v)``, are added to the pairs, null where it has none.
    """
    weights = list(weights)
    unknown = set(weights) - set(NEIGHBOR_WEIGHTS)
    if unknown:
        raise ValueError(f"unknown neighbor weights: {sorted(unknown)}")
    adj = adjacency_from_canonical(canonical)
    degrees = materialize(node_degrees(adj))
    rows = adj
    tasks = link_tasks(adj.sparkSession, canonical.count()) if neighbor_degrees or weights else 0
    if neighbor_degrees:
        rows = rows.repartition(tasks, "dst").join(degrees.withColumnsRenamed({"node": "dst"}), "dst")
    if weights:
        rows = rows.repartition(tasks, "src").join(degrees.withColumnsRenamed({"node": "src", "degree": "via_degree"}), "src")
    meetings = Meetings(rows, degrees, block)
    paths = meetings.paths(["via_degree"] if weights else [], ["degree"] if neighbor_degrees else [])
    aggs = [F.count(F.lit(1)).alias("common")]
    aggs += [F.sum(NEIGHBOR_WEIGHTS[w](F.col("via_degree"))).cast("double").alias(w) for w in weights]
    if neighbor_degrees:
        aggs += [F.max("u_degree").alias("deg_u"), F.max("v_degree").alias("deg_v")]
    table = paths.groupBy("task", "u", "v").agg(*aggs)
    if known is not None:
        table = table.join(meetings.with_task(known).hint("shuffle_hash"), ["task", "u", "v"], "left")
    if links is None:
        return table.drop("task")
    edges = canonical.where(F.col("a") < F.col("b")).select(F.col("a").alias("u"), F.col("b").alias("v"))
    edges = meetings.with_task(edges).hint("shuffle_hash")
    if links == "drop":
        return table.join(edges, ["task", "u", "v"], "left_anti").drop("task")
    marked = table.join(edges.withColumn("linked", F.lit(1)), ["task", "u", "v"], "full")
    return marked.drop("task").fillna(0, ["common", "linked"])


def pair_table(
    canonical: DataFrame,
    *,
    with_links: bool,
    weights: Iterable[str] = (),
    neighbor_degrees: bool = False,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """One row per pair ``(u, v)`` with a shared neighbor.

    Columns: ``u, v, common``; ``linked`` (0/1) when ``with_links`` is set,
    in which case linked pairs without a shared neighbor also appear with
    ``common = 0``; one column per name in ``weights``; ``deg_u`` and
    ``deg_v`` when ``neighbor_degrees`` is set.
    """
    links = "mark" if with_links else None
    return _pairs(canonical, links, weights=weights, neighbor_degrees=neighbor_degrees, block=block)


def pair_totals(canonical: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row ``(pairs, candidates)``: how many pairs share a neighbor, and how many of these are not linked.

    A node linked to a fixed part of the graph is shared by a number of pairs
    that grows with the square of the graph.  So for the ``HUBS`` nodes of most
    neighbors, nodes are only grouped by which of them they are linked to:
    the sizes of these groups give the number of pairs that share one.  The
    paths over all other nodes are listed, and pairs that share a hub left out.
    """
    adj = adjacency_from_canonical(canonical)
    degrees = materialize(node_degrees(adj))
    hubs = [row.node for row in degrees.orderBy(F.desc("degree"), "node").limit(HUBS).collect()]
    bit = sum((F.when(F.col("src") == hub, 1 << i).otherwise(0) for i, hub in enumerate(hubs)), F.lit(0))
    near = materialize(adj.where(F.col("src").isin(hubs)).groupBy(F.col("dst").alias("node")).agg(F.sum(bit).alias("hubs")))
    groups = [(row.hubs, row["count"]) for row in near.groupBy("hubs").count().collect()]
    over_hubs = sum(n * (n - 1) // 2 for _, n in groups) + sum(n * m for (a, n), (b, m) in combinations(groups, 2) if a & b)

    edges = canonical.where(F.col("a") < F.col("b")).select(F.col("a").alias("u"), F.col("b").alias("v"))
    share_hub = F.col("u_hubs").bitwiseAND(F.col("v_hubs")) != 0
    linked_over_hubs = edges.join(near.toDF("u", "u_hubs"), "u").join(near.toDF("v", "v_hubs"), "v").where(share_hub).count()

    others = adj.where(~F.col("src").isin(hubs)).join(near.withColumnRenamed("node", "dst"), "dst", "left").fillna(0, ["hubs"])
    meetings = Meetings(others, degrees.where(~F.col("node").isin(hubs)), block)
    found = meetings.paths([], ["hubs"]).where(~share_hub).select("task", "u", "v").distinct()
    edges = meetings.with_task(edges).withColumn("linked", F.lit(1)).hint("shuffle_hash")
    counts = found.join(edges, ["task", "u", "v"], "left").agg(F.count(F.lit(1)).alias("n"), F.count("linked").alias("linked"))
    return counts.select(
        (F.col("n") + over_hubs).alias("pairs"), (F.col("n") - F.col("linked") + (over_hubs - linked_over_hubs)).alias("candidates")
    )


def _pair_stats(canonical: DataFrame, *, unlinked_only: bool, **kw) -> DataFrame:
    return _pairs(canonical, "drop" if unlinked_only else None, **kw)


def as_canonical(graph_edges: DataFrame) -> DataFrame:
    """Canonical edges ``(a, b)`` from either canonical edges or a symmetric adjacency.

    An adjacency ``(src, dst)`` as built by ``undirected_edges`` holds every
    edge in both directions, so keeping ``src <= dst`` gives each edge once.
    """
    if {"a", "b"} <= set(graph_edges.columns):
        return graph_edges
    if {"src", "dst"} <= set(graph_edges.columns):
        return graph_edges.where(F.col("src") <= F.col("dst")).select(
            F.col("src").alias("a"), F.col("dst").alias("b")
        )
    raise ValueError("expected canonical edges (a, b) or an adjacency (src, dst)")


def common_neighbor_counts(graph_edges: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``(u, v, common)`` for every pair ``u < v`` with a shared neighbor, linked or not.

    Takes canonical edges or the symmetric adjacency.
    """
    return _pair_stats(as_canonical(graph_edges), unlinked_only=False, block=block)


def unlinked_candidates(graph_edges: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``(u, v, common)`` for every pair that shares a neighbor but is not an edge.

    Takes canonical edges or the symmetric adjacency.
    """
    return _pair_stats(as_canonical(graph_edges), unlinked_only=True, block=block)


def candidate_scores(
    canonical: DataFrame,
    *,
    weights: Iterable[str] = (),
    degrees: bool = True,
    block: int = DEFAULT_BLOCK,
    known: DataFrame | None = None,
) -> DataFrame:
    """Candidates with ``common``, optionally ``deg_u``/``deg_v`` and weighted sums.

    ``weights`` picks sums over shared neighbors ``z``: ``adamic_adar`` adds
    ``1/ln|N(z)|`` and ``resource_allocation`` adds ``1/|N(z)|``.  ``known`` is a
    table with at most one row per pair ``u < v``; its other columns are added to
    the candidates, null where it has no row, without a shuffle of candidates.
    """
    return _pair_stats(
        as_canonical(canonical), unlinked_only=True, weights=weights, neighbor_degrees=degrees, block=block, known=known
    )


def drop_existing_links(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Keep the ``(u, v)`` rows of ``pairs`` that are not edges of ``adjacency``."""
    links = adjacency.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return pairs.join(links, ["u", "v"], "left_anti")


def neighborhood_union_sizes(scored: DataFrame, adjacency: DataFrame | None = None) -> DataFrame:
    """Add ``union_size = deg_u + deg_v - common`` (exact, loops included).

    Uses the ``deg_u``/``deg_v`` columns that ``candidate_scores`` carries.
    Given an ``adjacency`` instead, the degrees are joined to the pairs from
    it; that costs two joins at the pair level, so the pipeline functions
    use the carried degrees.
    """
    if adjacency is not None:
        deg = node_degrees(adjacency)
        scored = (
            scored.drop("deg_u", "deg_v")
            .join(deg.select(F.col("node").alias("u"), F.col("degree").alias("deg_u")), "u")
            .join(deg.select(F.col("node").alias("v"), F.col("degree").alias("deg_v")), "v")
        )
    return scored.withColumn(
        "union_size", (F.col("deg_u") + F.col("deg_v") - F.col("common")).cast("bigint")
    )


def jaccard_scores(sized: DataFrame) -> DataFrame:
    """Add ``jaccard = common / union_size`` as an unrounded double."""
    return sized.withColumn(
        "jaccard", F.col("common").cast("double") / F.col("union_size").cast("double")
    )


def with_similarity_scores(scored: DataFrame) -> DataFrame:
    """Add every degree-normalised score of a candidate that has ``deg_u``/``deg_v``."""
    c = F.col("common").cast("double")
    du = F.col("deg_u").cast("double")
    dv = F.col("deg_v").cast("double")
    out = jaccard_scores(neighborhood_union_sizes(scored))
    return (
        out.withColumn("cosine", c / F.sqrt(du * dv))
        .withColumn("sorensen", F.lit(2.0) * c / (du + dv))
        .withColumn("hub_promoted", c / F.least(du, dv))
        .withColumn("preferential_attachment", (F.col("deg_u") * F.col("deg_v")).cast("bigint"))
    )


def _restricted_candidates(canonical: DataFrame, degrees: DataFrame, min_degree: int, block: int) -> DataFrame:
    """Candidates among nodes of degree ``>= min_degree``, with exact counts.

    Only adjacency entries ``(via, x)`` whose end ``x`` has that degree are
    kept; every entry of such a pair survives, so its shared-neighbor count
    is exact, while pairs with a low-degree end are never generated.
    """
    adj = adjacency_from_canonical(canonical)
    strong = degrees.where(F.col("degree") >= min_degree).select(F.col("node").alias("dst"))
    kept = adj.join(strong, "dst", "left_semi")
    hops = two_hop_pairs(kept, block=block).select("u", "v", F.lit(1).alias("hop"), F.lit(0).alias("linked"))
    marks = canonical.where(F.col("a") < F.col("b")).select(
        F.col("a").alias("u"), F.col("b").alias("v"), F.lit(0).alias("hop"), F.lit(1).alias("linked")
    )
    grouped = hops.unionByName(marks).groupBy("u", "v").agg(
        F.sum("hop").cast("bigint").alias("common"), F.max("linked").alias("linked")
    )
    return grouped.where((F.col("linked") == 0) & (F.col("common") > 0)).drop("linked")


def top_candidates_by_common(
    canonical: DataFrame, limit: int, *, probe_nodes: int = 1024, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """The exact ``limit`` best candidates by shared-neighbor count, with pruning.

    A pair can share at most ``min(deg u, deg v)`` neighbors.  A probe ranks
    the candidates among the ``probe_nodes`` highest-degree nodes; its
    ``limit``-th count ``L`` is a lower bound on the true ``limit``-th count,
    so every pair of the true answer has both degrees ``>= L``, and the final
    ranking only generates pairs between such nodes.  On skewed graphs, where
    the best pairs sit among the hubs, that drops the bulk of the two-hop
    rows; when the probe finds fewer than ``limit`` candidates nothing is
    pruned.  Two small driver-side values (a degree and a count) steer it.
    """
    from linkpred.operators.ranking import top_links

    if limit == 0:
        return top_links(unlinked_candidates(canonical, block=block), "common", 0)
    adj = adjacency_from_canonical(canonical)
    degrees = node_degrees(adj)
    top_degrees = degrees.orderBy(F.col("degree").desc()).limit(probe_nodes)
    probe_degree = top_degrees.agg(F.min("degree")).first()[0]
    if probe_degree is None:
        return top_links(unlinked_candidates(canonical, block=block), "common", limit)
    probe = top_links(_restricted_candidates(canonical, degrees, probe_degree, block), "common", limit)
    found = probe.agg(F.count(F.lit(1)), F.min("common")).first()
    bound = found[1] if found[0] >= limit else 1
    if bound <= 1:
        return top_links(unlinked_candidates(canonical, block=block), "common", limit)
    return top_links(_restricted_candidates(canonical, degrees, bound, block), "common", limit)
