"""Communities: groups of nodes that mostly link with each other.

The division seeks a high modularity, the share of links inside communities
less the share that chance would put there.  All nodes look at their neighbors'
communities at once, and those whose turn it is join the one that gains most.
A quarter of the nodes, chosen anew by a hash, sits out each round, since
neighbors that moved at the same time could swap places forever.  When rounds
stop helping, each community becomes one node, and the same is done with the
much smaller graph of communities.

Moves can leave a community in pieces that no longer touch each other.  At the
end each piece becomes a community of its own, which never lowers modularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpred.operators.graph import adjacency_from_canonical
from linkpred.operators.structure import connected_components, simple_edges
from linkpred.plans.storage import write_and_read

#: A round of moves that adds less modularity than this is the last before a contraction.
ROUND_GAIN = 0.01
#: A contraction that adds less than this is the last one.
LEAST_GAIN = 0.001


def _stored(df: DataFrame) -> DataFrame:
    return write_and_read(df, "communities")


def _round(links: DataFrame, nodes: DataFrame, total: int, turn: int) -> DataFrame:
    """The nodes after one round of moves.

    ``inside`` and ``size`` tell of the community each had before: the weight of
    the node's links in it, and the sum of its members' degrees.
    """
    beside = links.join(nodes.select(F.col("node").alias("dst"), "community"), "dst")
    options = (
        beside.select(F.col("src").alias("node"), F.col("community").alias("option"), "weight")
        .unionByName(nodes.select("node", F.col("community").alias("option"), F.lit(0).cast("bigint").alias("weight")))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("toward"))
    )
    sizes = nodes.groupBy(F.col("community").alias("option")).agg(F.sum("degree").alias("size"))
    stays = F.col("option") == F.col("community")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("toward") * F.lit(float(total)) - F.col("degree") * others.cast("double")
    weighed = options.join(sizes, "option").join(nodes.select("node", "degree", "community"), "node")
    best = weighed.groupBy("node", "degree", "community").agg(
        F.max(F.struct(gain.alias("gain"), (-F.col("option")).alias("negative"))).alias("best"),
        F.max(F.when(stays, gain)).alias("stay"),
        F.max(F.when(stays, F.col("toward"))).alias("inside"),
        F.max(F.when(stays, F.col("size"))).alias("size"),
    )
    moves = (F.col("best.gain") > F.col("stay")) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(4)) > 0)
    community = F.when(moves, -F.col("best.negative")).otherwise(F.col("community"))
    return _stored(best.select("node", "degree", community.alias("community"), "inside", "size"))


def _divide(links: DataFrame, nodes: DataFrame, total: int) -> tuple[DataFrame, float]:
    """The best division that moves of single nodes lead to, and its modularity."""
    between = links.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    best, score, turn = nodes, float("-inf"), 0
    while True:
        after = _round(links, nodes, total, turn)
        share = F.col("degree") / float(total) * F.col("size") / float(total)
        inside, by_chance = after.agg(F.sum("inside"), F.sum(share)).first()
        now = (inside + total - between) / total - by_chance
        if now > score:
            best, gained, score = nodes, now - score, now
        else:
            gained = 0.0
        if gained < ROUND_GAIN and turn > 1:
            return best, score
        nodes, turn = after, turn + 1


def find_communities(canonical: DataFrame) -> DataFrame:
    """``(node, community)`` for every node with a link to another; ``community`` is its smallest member.

    The links of a community connect all of its members.
    """
    edges = _stored(simple_edges(canonical))
    links = _stored(adjacency_from_canonical(edges).withColumn("weight", F.lit(1).cast("bigint")))
    nodes = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    nodes = _stored(nodes.withColumn("community", F.col("node")))
    total, reached = links.count(), float("-inf")
    if total == 0:
        return nodes.select("node", "community")
    member = nodes.select("node", "community")
    while True:
        divided, score = _divide(links, nodes, total)
        if score - reached < LEAST_GAIN:
            break
        reached = score
        label = divided.select("node", "community")
        member = _stored(
            member.select(F.col("node").alias("member"), F.col("community").alias("node")).join(label, "node").select(F.col("member").alias("node"), "community")
        )
        ends = [label.select(F.col("node").alias(end), F.col("community").alias(f"{end}_label")) for end in ("src", "dst")]
        links = _stored(
            links.join(ends[0], "src").join(ends[1], "dst")
            .where(F.col("src_label") != F.col("dst_label"))
            .groupBy(F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
            .agg(F.sum("weight").alias("weight"))
        )
        nodes = divided.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"))
        nodes = _stored(nodes.withColumn("community", F.col("node")))
    a, b = (member.select(F.col("node").alias(end), F.col("community").alias(f"{end}_label")) for end in "ab")
    inside = edges.join(a, "a").join(b, "b").where(F.col("a_label") == F.col("b_label")).select("a", "b")
    alone = member.select(F.col("node").alias("a"), F.col("node").alias("b"))
    return connected_components(_stored(inside.unionByName(alone))).select("node", F.col("component").alias("community"))


def modularity(canonical: DataFrame, communities: DataFrame) -> float:
    """The modularity of a division ``(node, community)`` of the graph without self-links; 0 without links."""
    a, b = (communities.select(F.col("node").alias(end), F.col("community").alias(f"{end}_label")) for end in "ab")
    ends = simple_edges(canonical).join(a, "a").join(b, "b")
    m, inside = ends.agg(F.count(F.lit(1)), F.sum((F.col("a_label") == F.col("b_label")).cast("int"))).first()
    sizes = ends.select(F.explode(F.array("a_label", "b_label")).alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return inside / m - sizes.agg(F.sum(F.pow(F.col("n") / (2.0 * m), F.lit(2)))).first()[0] if m else 0.0
