"""Size and skew profiles of a graph, computed before or beside the pair jobs.

These tell an operator how much work the quadratic two-hop step will do
(``two_hop`` is ``sum d*(d-1)/2`` and needs no pair generation) and which
nodes generate it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpred.operators.graph import adjacency_from_canonical, node_degrees
from linkpred.operators.pairs import pair_totals


def _endpoints(edges: DataFrame) -> DataFrame:
    """``(node, nbr)`` per end of every row, a self-link row giving one entry."""
    one = F.struct(F.col("src").alias("node"), F.col("dst").alias("nbr"))
    other = F.struct(F.col("dst").alias("node"), F.col("src").alias("nbr"))
    both = F.when(F.col("src") == F.col("dst"), F.array(one)).otherwise(F.array(one, other))
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(F.inline(both))


def node_degree_profile(edges: DataFrame) -> DataFrame:
    """``(node, degree, has_self_link, rows)`` from raw ``(src, dst)`` rows.

    ``rows`` counts the input rows (copies included) that mention the node,
    a self-link row once; ``degree`` counts distinct neighbors.  Spark plans
    the distinct count as two partial aggregations, so a node that appears
    in a large share of rows is never gathered into one task.
    """
    return _endpoints(edges).groupBy("node").agg(
        F.count_distinct("nbr").alias("degree"),
        F.max(F.col("node") == F.col("nbr")).alias("has_self_link"),
        F.count(F.lit(1)).alias("rows"),
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``(degree, nodes)``: how many nodes have each degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


def fanout(degrees: DataFrame) -> DataFrame:
    """Add ``fanout = d*(d-1)/2``: the two-hop rows whose shared neighbor is the node."""
    d = F.col("degree")
    return degrees.withColumn("fanout", (d * (d - 1) / 2).cast("bigint"))


def graph_summary(edges: DataFrame, canonical: DataFrame, *, rows_name: str = "input_rows") -> DataFrame:
    """One-row size profile of a graph and of its link-prediction workload."""
    adj = adjacency_from_canonical(canonical)
    deg = node_degrees(adj)
    one_row = [
        edges.agg(F.count(F.lit(1)).alias(rows_name)),
        fanout(deg).agg(
            F.count(F.lit(1)).alias("nodes"),
            F.max("degree").alias("max_degree"),
            F.sum("degree").alias("adjacency"),
            F.sum("fanout").alias("two_hop"),
        ),
        canonical.agg(F.count(F.lit(1)).alias("edges"), F.count_if(F.col("a") == F.col("b")).alias("self_loops")),
        pair_totals(canonical),
    ]
    names = [rows_name, "nodes", "edges", "self_loops", "max_degree", "adjacency", "two_hop", "pairs", "candidates"]
    # Each part is an aggregate of one row, and so is their combination.
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), one_row)
    return stacked.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names])
