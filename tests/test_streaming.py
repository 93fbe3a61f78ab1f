"""Streams and incremental stores: restarts, replays and copies change nothing.

The feed rows here are made up for the tests: small author ids, invented
paper ids and timestamps.
"""

from __future__ import annotations

import datetime as dt
import os

from linkpred.operators import pairs
from linkpred.sources.tables import LINK_FEED_SCHEMA
from linkpred.streaming import pair_history, state


def _row(link_id, src, dst, day, paper=None, hour=0):
    loaded = dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)
    return (link_id, src, dst, paper, loaded - dt.timedelta(hours=5), loaded, "journal_feed")


BATCHES = [
    [_row(1, 1, 2, 0, 10), _row(2, 2, 3, 0, 10), _row(3, 3, 3, 0, 11), _row(4, None, 3, 0)],
    [_row(5, 3, 4, 1, 12), _row(1, 1, 2, 0, 10), _row(6, 4, 1, 1, 12), _row(7, 2, 4, 1, None)],
    [_row(8, 5, 1, 2, 13), _row(9, 2, 1, 2, 14), _row(5, 3, 4, 1, 12), _row(10, 5, 3, 2, 13)],
]


def _feed(spark, rows):
    return spark.createDataFrame(rows, LINK_FEED_SCHEMA)


def _deliver(spark, folder, batch):
    _feed(spark, batch).coalesce(1).write.mode("append").parquet(folder)


def _all_rows():
    return [r for b in BATCHES for r in b]


def test_pair_history_takes_late_rows_of_an_applied_day(spark, scratch):
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    feed = _feed(spark, _all_rows())
    pair_history.apply_days(spark, whole, feed)
    pair_history.apply_days(spark, parts, feed.where("link_id not in (2, 6)"))
    pair_history.apply_days(spark, parts, feed)
    want, got = (sorted(map(tuple, pair_history.pair_table(spark, s).collect())) for s in (whole, parts))
    assert got == want


def test_pair_history_upserts(spark, scratch):
    store = os.path.join(scratch, "hist")
    feed = _feed(spark, _all_rows())
    pair_history.apply_days(spark, store, feed, through_day=20240101)
    pair_history.apply_days(spark, store, feed)
    pair_history.apply_days(spark, store, feed)  # nothing left: changes nothing
    got = {(r.a, r.b): (r.links, r.papers) for r in pair_history.pair_table(spark, store).collect()}
    assert got == {
        (1, 2): (2, 2),
        (2, 3): (1, 1),
        (3, 3): (1, 1),
        (3, 4): (1, 1),
        (1, 4): (1, 1),
        (2, 4): (1, 0),
        (1, 5): (1, 1),
        (3, 5): (1, 1),
    }
