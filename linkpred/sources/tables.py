"""Readers for the Parquet tables a link-prediction job starts from.

``folder`` is any Spark-readable directory holding one ``<name>.parquet`` per
table.  Readers select only the columns a job needs, so the Parquet scan
reads nothing else (``ReadSchema`` in the plan), and filters on them are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The co-authorship link feed as delivered.
LINK_FEED_SCHEMA = T.StructType(
    [
        T.StructField("link_id", T.LongType(), False),
        T.StructField("src", T.LongType(), True),
        T.StructField("dst", T.LongType(), True),
        T.StructField("paper_id", T.LongType(), True),
        T.StructField("linked_at", T.TimestampType(), True),
        T.StructField("loaded_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), False),
    ]
)

# Lines of edge-list files as a text reader returns them.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def link_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The ``coauthor_links`` feed, all columns."""
    return read_table(spark, folder, "coauthor_links")


def coauthor_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst)`` of every feed row with both ends resolved."""
    return (
        link_feed(spark, folder)
        .select("src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The exported edge-list lines ``(file, line_no, value)``."""
    return read_table(spark, folder, "edge_lines").select("file", "line_no", "value")


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The user-uploaded edge-list lines ``(file, line_no, value)``."""
    return read_table(spark, folder, "upload_lines").select("file", "line_no", "value")


def authors(spark: SparkSession, folder: str) -> DataFrame:
    """The author profiles ``(author_id, affiliation, fields)``."""
    return read_table(spark, folder, "authors").select("author_id", "affiliation", "fields")
