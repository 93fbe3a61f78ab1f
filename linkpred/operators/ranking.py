"""Ranking operators: global top-k, top-k extended with ties, per-node top-k.

Orders are always ``score desc, u asc, v asc`` (or ``suggestion asc`` per
node), which makes every result repeatable.

* ``top_links`` is ``orderBy(...).limit(k)``, which Spark plans as
  ``TakeOrderedAndProject``: each task keeps its own best ``k`` rows and only
  those reach the final merge, so no full sort of the candidates happens.
* ``top_with_ties`` finds the score of the k-th row the same way and filters
  on it through a scalar subquery, so the tie set is never collected.
* ``per_node_top`` uses ``row_number() <= k`` over a window per node, which
  Spark rewrites into a partial ``WindowGroupLimit`` before the shuffle: a
  hub with millions of suggestions ships at most ``k`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _check_limit(limit: int) -> None:
    if not isinstance(limit, int) or isinstance(limit, bool) or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")


def rank_order(score: str) -> list:
    """The ordering used by every ranked output."""
    return [F.col(score).desc(), F.col("u").asc(), F.col("v").asc()]


def top_links(scored: DataFrame, score: str, limit: int) -> DataFrame:
    """The ``limit`` best rows of ``scored`` by ``score desc, u, v``, in that order."""
    _check_limit(limit)
    return scored.orderBy(*rank_order(score)).limit(limit)


def with_rank(top: DataFrame, score: str) -> DataFrame:
    """Add a 1-based ``rank`` column to an already limited result.

    The window has no partition key, so it must only see a bounded input such
    as the output of ``top_links``.
    """
    w = Window.orderBy(*rank_order(score))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_with_ties(scored: DataFrame, score: str, limit: int, exact_ratio: tuple[str, str] | None = None) -> DataFrame:
    """Every row scoring at least the ``limit``-th best score.

    If fewer than ``limit`` rows exist, the threshold is the smallest score,
    so all rows are returned.  With ``exact_ratio=(numerator, denominator)``
    the comparison is done on the exact fraction by cross-multiplying the
    integer columns, not on the rounded double.
    """
    _check_limit(limit)
    if limit == 0:
        return scored.limit(0)
    kth = top_links(scored, score, limit)
    if exact_ratio is None:
        threshold = kth.agg(F.min(score)).scalar()
        return scored.where(F.col(score) >= threshold)
    num, den = exact_ratio
    last = kth.orderBy(F.col(score).asc(), F.col("u").desc(), F.col("v").desc()).limit(1)
    t_num = last.select(F.col(num).cast("bigint")).scalar()
    t_den = last.select(F.col(den).cast("bigint")).scalar()
    # num/den >= t_num/t_den  <=>  num * t_den >= t_num * den  (positive dens)
    return scored.where(F.col(num) * t_den >= t_num * F.col(den))


def dense_rank_of(selected: DataFrame, score: str) -> DataFrame:
    """Add ``dense_rank`` of ``score`` (1 = highest value present).

    Ranks are computed on the distinct score values only and joined back, so
    the window never holds the (possibly large) tie set itself.
    """
    values = selected.select(score).distinct()
    ranked = values.withColumn(
        "dense_rank", F.row_number().over(Window.orderBy(F.col(score).desc())).cast("int")
    )
    return selected.join(ranked, score)


def suggestions_by_node(scored: DataFrame, score: str) -> DataFrame:
    """Each candidate ``{u, v}`` as a suggestion for both ends: ``(node, suggestion, score)``."""
    both = F.array(
        F.struct(F.col("u").alias("node"), F.col("v").alias("suggestion")),
        F.struct(F.col("v").alias("node"), F.col("u").alias("suggestion")),
    )
    return scored.select(F.inline(both), F.col(score))


def per_node_top(scored: DataFrame, score: str, limit: int) -> DataFrame:
    """For every node, its ``limit`` best suggestions: ``(node, rank, suggestion, score)``."""
    _check_limit(limit)
    w = Window.partitionBy("node").orderBy(F.col(score).desc(), F.col("suggestion").asc())
    return (
        suggestions_by_node(scored, score)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= limit)
        .select("node", "rank", "suggestion", score)
    )
