"""Validation of user-uploaded edge lists: good edges kept, bad lines quarantined.

Unlike the strict reader, validation never fails on a bad line: every line
gets a reason (or none), good lines become a typed edge table and bad lines
go to a quarantine table with their text, so an upload can be fixed and
re-sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpred.functions.ids import REJECT_REASONS
from linkpred.sources.edge_lines import classify_edge_lines


def validate_uploads(lines: DataFrame, edges_path: str, quarantine_path: str) -> None:
    """Write good lines as ``(file, line_no, src, dst)`` and bad ones with ``value`` and ``reason``.

    The classified lines are written to the edge table and the quarantine in
    one pass over the input each; both paths must not exist yet.
    """
    checked = classify_edge_lines(lines)
    checked.where("valid").select("file", "line_no", "src", "dst").write.mode(
        "errorifexists"
    ).parquet(edges_path)
    checked.where("NOT valid").select("file", "line_no", "value", "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine_path)


def read_validated(spark: SparkSession, edges_path: str, quarantine_path: str) -> DataFrame:
    """Both written tables as one ``(file, line_no, valid, src, dst, reason)`` view."""
    good = spark.read.parquet(edges_path).select(
        "file", "line_no", F.lit(True).alias("valid"), "src", "dst", F.lit(None).cast("string").alias("reason")
    )
    bad = spark.read.parquet(quarantine_path).select(
        "file",
        "line_no",
        F.lit(False).alias("valid"),
        F.lit(None).cast("bigint").alias("src"),
        F.lit(None).cast("bigint").alias("dst"),
        "reason",
    )
    return good.unionByName(bad)


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Per upload file: lines, good lines and one count per reject reason."""
    checked = classify_edge_lines(lines)
    counts = [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS]
    return checked.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good"),
        *counts,
    )
