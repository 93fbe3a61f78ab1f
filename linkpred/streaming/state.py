"""Stateful streams over the link feed: degrees, first-seen pairs, daily counts.

What a stream has to remember is in Spark's state store (checkpointed with the
query) or in its own earlier output, so a restarted query resumes from the last
committed micro-batch without recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkpred.functions.utc import utc_day
from linkpred.streaming.feed import earlier_batches, read_batches, write_batch


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _resolved(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


# --- degrees -------------------------------------------------------------------

DEGREE_DELTA_SCHEMA = T.StructType(
    [T.StructField("node", T.LongType()), T.StructField("added", T.LongType())]
)


def start_degree_stream(stream: DataFrame, deltas_path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Maintain distinct co-authors per author.

    The state store keeps each distinct ``(node, neighbor)`` entry once; a
    micro-batch emits only entries never seen before, and the sink appends
    their per-node counts as that batch's degree increments.  Copies and
    repeats never reach the sink, so increments only ever add new neighbors.
    """
    one = F.struct(F.col("src").alias("node"), F.col("dst").alias("nbr"))
    other = F.struct(F.col("dst").alias("node"), F.col("src").alias("nbr"))
    ends = _resolved(stream).select(
        F.inline(F.when(F.col("src") == F.col("dst"), F.array(one)).otherwise(F.array(one, other)))
    )
    fresh = ends.dropDuplicates(["node", "nbr"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("node").agg(F.count(F.lit(1)).alias("added")), deltas_path, batch_id)

    writer = fresh.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def current_degrees(spark: SparkSession, deltas_path: str) -> DataFrame:
    """``(node, degree)``: the sum of all committed increments."""
    deltas = read_batches(spark, deltas_path, DEGREE_DELTA_SCHEMA)
    return deltas.groupBy("node").agg(F.sum("added").cast("bigint").alias("degree"))


# --- first-seen pairs --------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()),
        T.StructField("link_id", T.LongType()),
        T.StructField("paper_id", T.LongType()),
        T.StructField("linked_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def _earliest(rows: DataFrame) -> DataFrame:
    """Per pair, its first row by load time, then ``link_id``."""
    best = F.min(F.struct("loaded_at", "link_id", "paper_id", "linked_at")).alias("f")
    return rows.groupBy("a", "b").agg(best).select("a", "b", "f.link_id", "f.paper_id", "f.linked_at", "f.loaded_at")


def start_first_seen_stream(stream: DataFrame, store: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Alert once per undirected pair, the first time that it is seen.

    ``store/alerts`` gets one row per pair, from the first micro-batch that has
    the pair.  If an earlier row of the pair arrives later, it goes to
    ``store/corrections`` and raises no second alert.
    """
    keyed = _resolved(stream).select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        "link_id",
        "paper_id",
        "linked_at",
        "loaded_at",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = _earliest(batch)
        alerts, corrections = (
            earlier_batches(spark, f"{store}/{part}", ALERT_SCHEMA, batch_id) for part in ("alerts", "corrections")
        )
        # Of all pairs seen so far, only those of this batch are needed.
        seen = alerts.unionByName(corrections).join(first.select("a", "b"), ["a", "b"], "left_semi")
        mark = F.struct("loaded_at", "link_id")
        known = seen.groupBy("a", "b").agg(F.min(mark).alias("known"))
        compared = first.join(known, ["a", "b"], "left")
        columns = ALERT_SCHEMA.fieldNames()
        write_batch(compared.where(F.col("known").isNull()).select(*columns), f"{store}/alerts", batch_id)
        write_batch(compared.where(mark < F.col("known")).select(*columns), f"{store}/corrections", batch_id)

    writer = keyed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def first_seen(spark: SparkSession, store: str) -> DataFrame:
    """The first row of every pair, corrections included."""
    alerts, corrections = (read_batches(spark, f"{store}/{part}", ALERT_SCHEMA) for part in ("alerts", "corrections"))
    return _earliest(alerts.unionByName(corrections))


# --- event-time daily counts -------------------------------------------------------

# Rows whose paper date is more than this far behind the newest paper date of
# earlier micro-batches are too late to count.
EVENT_LATENESS = "30 days"

DAILY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("links", T.LongType())]
)


def start_daily_link_counts(stream: DataFrame, counts_path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Count distinct links per paper day (UTC) in event time.

    A watermark on ``linked_at`` bounds the state, which holds the links of the
    last days to recognise redelivered copies; rows behind it are dropped as
    too late.  Each micro-batch adds its new links to their days at once, so
    the newest days are published too, with what has arrived so far.
    """
    dated = _resolved(stream).where(F.col("linked_at").isNotNull()).select("link_id", "linked_at")
    unique = dated.withWatermark("linked_at", EVENT_LATENESS).dropDuplicatesWithinWatermark(["link_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(utc_day("linked_at").alias("day")).agg(F.count(F.lit(1)).alias("links"))
        write_batch(added, counts_path, batch_id)

    writer = unique.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def daily_link_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """``(day, links)``: the sum of what all micro-batches have added."""
    return read_batches(spark, counts_path, DAILY_SCHEMA).groupBy("day").agg(F.sum("links").alias("links"))
