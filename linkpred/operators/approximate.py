"""Estimates that trade exactness for bounded work on very large or skewed graphs.

* Graph size: HyperLogLog++ sketches (``approx_count_distinct``), merged
  from partial sketches, so one pass and no shuffle of the data.
* Triangles: wedge sampling.  Every neighbor entry is kept with probability
  ``sqrt(q)``, so every wedge (two neighbors of one node) survives with
  probability ``q``; the surviving wedges are paired with the same
  degree-routed operator as the exact jobs and checked for closure.  Each
  triangle closes three wedges, so ``closed / (3 q)`` estimates the count.
  ``q`` is chosen from the exact wedge total so that about ``sample`` wedges
  are examined, whatever the graph's size.
* Similar pairs: MinHash signatures over neighbor sets with LSH banding;
  the members of each band bucket are paired with the degree-routed two-hop
  operator (a bucket is a "node" whose neighbors are its members), so a
  huge bucket never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpred.operators.graph import adjacency_from_canonical, node_degrees, two_hop_pairs
from linkpred.operators.structure import simple_edges
from linkpred.plans.storage import materialize

# Relative standard deviation asked of the HyperLogLog++ sketches.
SKETCH_RSD = 0.005

#: Neighbors from which a task computes MinHash signatures, on average.
SIGNATURE_ROWS = 1_000_000


def graph_size_estimate(edges: DataFrame) -> DataFrame:
    """One row: ``nodes_estimate`` and ``edges_estimate`` of an edge list."""
    valid = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    pair = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"))
    ends = valid.select(F.explode(F.array("src", "dst")).alias("node"), pair.alias("pair"))
    return ends.agg(
        F.approx_count_distinct("node", SKETCH_RSD).cast("double").alias("nodes_estimate"),
        F.approx_count_distinct("pair", SKETCH_RSD).cast("double").alias("edges_estimate"),
    )


def triangle_estimate(canonical: DataFrame, *, sample: int = 200_000, seed: int = 7) -> DataFrame:
    """One row: ``triangles_estimate`` from about ``sample`` sampled wedges."""
    simple = simple_edges(canonical)
    adj = adjacency_from_canonical(simple)
    d = F.col("degree")
    wedges = node_degrees(adj).agg(F.sum(d * (d - 1) / 2).alias("w"))
    q = F.coalesce(F.least(F.lit(1.0), F.try_divide(F.lit(float(sample)), wedges.scalar())), F.lit(1.0))
    # Keep each neighbor entry (node, neighbor) with probability sqrt(q),
    # decided by a seeded hash so reruns with a seed are repeatable.
    unit = (F.abs(F.xxhash64("src", "dst", F.lit(seed))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    kept = adj.where(unit < F.sqrt(q))
    sampled = two_hop_pairs(kept).select("u", "v")
    closing = simple.select(F.col("a").alias("u"), F.col("b").alias("v"))
    closed = sampled.join(closing, ["u", "v"], "left_semi").agg(F.count(F.lit(1)).alias("closed"))
    return closed.select((F.col("closed") / (F.lit(3.0) * q)).alias("triangles_estimate"))


def minhash_signatures(adjacency: DataFrame, hashes: int) -> DataFrame:
    """``(node, degree, sig)``: ``hashes`` MinHash values of each node's neighbor set, cut to 31 bits.

    A node's values are far wider than its neighbors, so the neighbors are
    brought together first and no unfinished values are shuffled.  The number
    of tasks follows the number of neighbors, which bounds the memory of each.
    """
    cores = adjacency.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, adjacency.count() // SIGNATURE_ROWS + 1)
    mins = [
        F.min(F.xxhash64(F.col("dst"), F.lit(i))).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias(f"h{i}")
        for i in range(hashes)
    ]
    together = adjacency.select(F.col("src").alias("node"), "dst").repartition(tasks, "node")
    sig = together.groupBy("node").agg(F.count(F.lit(1)).alias("degree"), *mins)
    return sig.select("node", "degree", F.array(*[f"h{i}" for i in range(hashes)]).alias("sig"))


def similar_pairs(
    canonical: DataFrame,
    *,
    threshold: float = 0.5,
    verify_at: float = 0.4,
    bands: int = 32,
    rows_per_band: int = 4,
) -> DataFrame:
    """Unlinked pairs whose MinHash Jaccard estimate is at least ``threshold``.

    Returns ``(u, v, jaccard_estimate)``.  Pairs found through a shared band
    bucket are verified against their exact Jaccard (a join of the found
    pairs with both neighbor lists, not an all-pairs comparison) and those
    below ``verify_at`` are dropped.  Sets whose sizes alone rule out
    ``verify_at`` are dropped before their signatures are compared.
    """
    hashes = bands * rows_per_band
    adj = adjacency_from_canonical(canonical)
    sig = materialize(minhash_signatures(adj, hashes))
    band_cols = [
        F.struct(
            F.lit(b).alias("band"),
            F.xxhash64(*[F.col("sig")[b * rows_per_band + r] for r in range(rows_per_band)], F.lit(b)).alias("bucket"),
        )
        for b in range(bands)
    ]
    buckets = sig.select("node", "degree", F.explode(F.array(*band_cols)).alias("bb")).select(
        F.xxhash64("bb.band", "bb.bucket").alias("src"), F.col("node").alias("dst"), F.col("degree").alias("size")
    )
    # No Jaccard coefficient is above the ratio of the sizes.
    ratio = F.least("u_size", "v_size") / F.greatest("u_size", "v_size")
    found = two_hop_pairs(buckets, carry=["size"]).where(ratio >= verify_at).select("u", "v").distinct()
    links = simple_edges(canonical).select(F.col("a").alias("u"), F.col("b").alias("v"))
    found = found.join(links, ["u", "v"], "left_anti")
    su = sig.select(F.col("node").alias("u"), F.col("sig").alias("su"))
    sv = sig.select(F.col("node").alias("v"), F.col("sig").alias("sv"))
    same = F.aggregate(
        F.zip_with("su", "sv", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, x: acc + x
    )
    est = found.join(su, "u").join(sv, "v").select(
        "u", "v", (same / F.lit(float(hashes))).alias("jaccard_estimate")
    ).where(F.col("jaccard_estimate") >= threshold)
    exact = _exact_jaccard(est.select("u", "v"), adj)
    return est.join(exact.where(F.col("jaccard") >= verify_at), ["u", "v"]).select("u", "v", "jaccard_estimate")


def _exact_jaccard(found: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Exact Jaccard of the given pairs from their two neighbor lists."""
    deg = node_degrees(adjacency)
    u_side = found.join(adjacency.select(F.col("src").alias("u"), F.col("dst").alias("z")), "u")
    v_side = found.join(adjacency.select(F.col("src").alias("v"), F.col("dst").alias("z")), "v")
    common = u_side.join(v_side, ["u", "v", "z"]).groupBy("u", "v").agg(F.count(F.lit(1)).alias("common"))
    du = deg.select(F.col("node").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("node").alias("v"), F.col("degree").alias("dv"))
    return common.join(du, "u").join(dv, "v").select(
        "u", "v", (F.col("common") / (F.col("du") + F.col("dv") - F.col("common"))).alias("jaccard")
    )


def auc_of_common(candidates: DataFrame, positives: DataFrame) -> DataFrame:
    """One row: ``positives``, ``negatives`` and the AUC of ``common`` for them.

    The AUC is computed exactly from the two histograms of ``common`` (one
    row per distinct count), ties counting one half, so no pairs of pairs
    are formed or sampled.
    """
    marked = candidates.join(positives.withColumn("pos", F.lit(1)), ["u", "v"], "left")
    hist = marked.groupBy("common").agg(
        F.count("pos").alias("p"), (F.count(F.lit(1)) - F.count("pos")).alias("n")
    )
    from pyspark.sql import Window

    below = Window.orderBy("common").rowsBetween(Window.unboundedPreceding, -1)
    scored = hist.withColumn("n_below", F.coalesce(F.sum("n").over(below), F.lit(0)))
    return scored.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("negatives"),
        F.try_divide(
            F.sum(F.col("p") * (F.col("n_below") + F.col("n") / 2.0)),
            F.sum("p").cast("double") * F.sum("n").cast("double"),
        ).alias("auc_estimate"),
    )
