"""Explanations of suggested pairs: who the shared neighbors are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_neighbors(ranked: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add ``shared``: the sorted ids in ``N(u) & N(v)`` for each ranked pair.

    ``ranked`` is a bounded top-k result.  Its end points are matched against
    the adjacency with an equi-join on the node id (a broadcast of the few
    ranked rows), so only the neighbor lists of the ranked pairs are read and
    no two-hop rows are generated again.
    """
    ends = ranked.select(
        "u", "v", F.explode(F.array(F.col("u"), F.col("v"))).alias("src")
    )
    reached = adjacency.join(F.broadcast(ends), "src").select("u", "v", "src", "dst")
    both = (
        reached.groupBy("u", "v", "dst")
        .agg(F.count_distinct("src").alias("ends"))
        .where(F.col("ends") == 2)
    )
    lists = both.groupBy("u", "v").agg(F.sort_array(F.collect_list("dst")).alias("shared"))
    return ranked.join(lists, ["u", "v"], "left").withColumn(
        "shared", F.coalesce(F.col("shared"), F.array().cast("array<bigint>"))
    )
