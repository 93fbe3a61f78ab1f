"""Joins with a side that is usually small but may grow with the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpred.plans.storage import materialize

#: Rows of a few numbers each that are sent to every executor at most.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark an already written table for broadcast if it is small enough; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= rows else df


def even_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """All of ``df``, or about ``rows`` of it: those whose hashed ``key`` falls in a part of the range.

    The same rows come out at each run, and nothing is sorted or moved.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def without(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id isn't in the one-column table ``ids``, which is written first."""
    gone = materialize(ids.toDF(id_column).distinct())
    return docs.join(small_side(gone), id_column, "left_anti").select(docs.columns)
