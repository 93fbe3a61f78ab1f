"""A per-pair collaboration table maintained by daily upserts from the feed.

A store (see ``linkpred.streaming.buckets``) has these parts::

    pairs       (a, b, links, papers, ...): one row per pair as it stands, by a
    papers      distinct (a, b, paper_id), by a
    links       link_id and load time of every row applied, by its UTC load day

A call applies the rows whose ``link_id`` isn't stored: copies and repeated calls
change nothing, and a row that lands late on a day applied before still counts.
It reads and rewrites only the buckets of its days and pairs.  Papers are counted
once per pair, also when one reaches it on several days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpred.plans.storage import materialize
from linkpred.streaming.buckets import Change, Store
from linkpred.streaming.candidates import BATCH, day_number, last_batch
from linkpred.streaming.feed import without_known

_TIMES = ["first_linked_at", "last_linked_at", "first_loaded_at"]
PAIR_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("a", "b", "links", "papers")]
    + [T.StructField(c, T.TimestampType()) for c in _TIMES]
)
PAPER_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("a", "b", "paper_id")])
LINK_SCHEMA = T.StructType([T.StructField("link_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())])


def last_applied_day(spark: SparkSession, store: str) -> int | None:
    """The last load day applied (``yyyymmdd``), or ``None`` for an empty store."""
    return last_batch(spark, store)


def apply_days(spark: SparkSession, store: str, feed: DataFrame, *, through_day: int | None = None) -> int | None:
    """Upsert every row not applied yet, up to the load day ``through_day`` if given.

    Returns the last applied day (``yyyymmdd``).
    """
    day = day_number(F.col("loaded_at"))
    rows = feed.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).withColumn(BATCH, day)
    if through_day is not None:
        rows = rows.where(F.col(BATCH) <= F.lit(through_day))
    keyed = rows.select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        "link_id",
        "paper_id",
        "linked_at",
        "loaded_at",
        BATCH,
    )
    before = Store(spark, store)
    days = before.touched(keyed, BATCH)
    keyed = materialize(without_known(keyed, before.read("links", LINK_SCHEMA, days)))
    last, count = keyed.agg(F.max(BATCH), F.count(F.lit(1))).first()
    if last is None:
        return last_applied_day(spark, store)

    change = Change(before, last, count)
    applied = before.read("links", LINK_SCHEMA, before.touched(keyed, BATCH))
    change.rewrite("links", applied.unionByName(keyed.select("link_id", "loaded_at")), day)

    pairs = before.touched(keyed, "a")
    papers = before.read("papers", PAPER_SCHEMA, pairs)
    named = keyed.where(F.col("paper_id").isNotNull()).select("a", "b", "paper_id").distinct()
    new_papers = materialize(named.join(papers, ["a", "b", "paper_id"], "left_anti"))
    change.rewrite("papers", papers.unionByName(new_papers), "a")

    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    no_time = [F.lit(None).cast("timestamp").alias(c) for c in _TIMES]
    added = keyed.select(
        "a", "b", one.alias("links"), none.alias("papers"), F.col("linked_at").alias("first_linked_at"),
        F.col("linked_at").alias("last_linked_at"), F.col("loaded_at").alias("first_loaded_at"),
    )
    counted = new_papers.select("a", "b", none.alias("links"), one.alias("papers"), *no_time)
    merged = before.read("pairs", PAIR_SCHEMA, pairs).unionByName(added).unionByName(counted).groupBy("a", "b").agg(
        F.sum("links").alias("links"),
        F.sum("papers").alias("papers"),
        F.min("first_linked_at").alias("first_linked_at"),
        F.max("last_linked_at").alias("last_linked_at"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    change.rewrite("pairs", merged, "a")
    change.commit()
    return last_applied_day(spark, store)


def pair_table(spark: SparkSession, store: str) -> DataFrame:
    """The per-pair table over all applied days."""
    return Store(spark, store).read("pairs", PAIR_SCHEMA)
