"""Whole link-prediction jobs: edges in, ranked unlinked pairs out.

Each job first writes the de-duplicated edge set to the shared checkpoint
folder (one scan of the source, lineage cut there) and then returns a lazy
plan over it.  Nothing is collected: the caller decides whether to show,
write or further transform the ranked DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpred.functions.text import ranked_line, score_text
from linkpred.operators.graph import DEFAULT_BLOCK, canonical_edges
from linkpred.operators.leading import leading_candidates
from linkpred.operators.pairs import (
    candidate_scores,
    jaccard_scores,
    neighborhood_union_sizes,
    unlinked_candidates,
)
from linkpred.operators.ranking import top_links, with_rank
from linkpred.plans.storage import materialize

# How each ranked job's score is spelled in result lines.
SCORE_KINDS = {"common": "count", "jaccard": "ratio"}


def jaccard_candidates(canonical: DataFrame, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """All candidates with ``common``, ``union_size`` and ``jaccard``."""
    return _with_jaccard(candidate_scores(canonical, block=block))


def leading_by_jaccard(canonical: DataFrame, limit: int, *, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The same columns for the ``limit`` best candidates, all tied with the last, and some others."""
    return _with_jaccard(leading_candidates(canonical, limit, block=block))


def _with_jaccard(scored: DataFrame) -> DataFrame:
    return jaccard_scores(neighborhood_union_sizes(scored)).select(
        "u", "v", "common", "union_size", "jaccard"
    )


def predict_by_common_neighbors(
    edges: DataFrame, limit: int, *, src: str = "src", dst: str = "dst", block: int = DEFAULT_BLOCK
) -> DataFrame:
    """The ``limit`` unlinked pairs with most shared neighbors: ``(u, v, common)``."""
    candidates = unlinked_candidates(materialize(canonical_edges(edges, src, dst)), block=block)
    return top_links(candidates, "common", limit)


def predict_by_jaccard(
    edges: DataFrame, limit: int, *, src: str = "src", dst: str = "dst", block: int = DEFAULT_BLOCK
) -> DataFrame:
    """The ``limit`` unlinked pairs with the highest Jaccard coefficient: ``(u, v, jaccard)``."""
    scored = leading_by_jaccard(materialize(canonical_edges(edges, src, dst)), limit, block=block)
    return top_links(scored, "jaccard", limit).select("u", "v", "jaccard")


def ranked_lines(ranked: DataFrame, score: str) -> DataFrame:
    """``(rank, value)`` result lines ``(score, (u, v))`` of a top-k result."""
    kind = SCORE_KINDS.get(score)
    if kind is None:
        raise ValueError(f"no line format for score {score!r}")
    return with_rank(ranked, score).select(
        "rank", ranked_line(score_text(score, kind), "u", "v").alias("value")
    )


def write_ranked_links(ranked: DataFrame, path: str, score: str) -> None:
    """Write a top-k result as one text file of ``(score, (u, v))`` lines in rank order.

    ``ranked`` must be bounded (a ``top_links`` result).  The lines are moved
    into a single partition, sorted by rank and written with the default
    error-if-exists mode, so an existing ``path`` makes the write fail.
    """
    lines = ranked_lines(ranked, score)
    (
        lines.repartition(1)
        .sortWithinPartitions("rank")
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )


def read_ranked_lines(spark, path: str) -> DataFrame:
    """Read written result lines back with their 1-based position as ``rank``.

    The folder holds one small part file, read as one partition, so the id
    from ``monotonically_increasing_id`` follows the line order.  The window
    has no partition key and only ever sees the bounded result lines.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    order = Window.orderBy("_file", "_pos")
    return df.select(F.row_number().over(order).cast("int").alias("rank"), "value")
