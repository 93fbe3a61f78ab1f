"""Graphs too small for some measure, long chains, other time zones, and stopped or late store updates."""

from __future__ import annotations

import datetime as dt

import pytest

from linkpred.operators import approximate, graph, structure
from linkpred.streaming import pair_history

FEED = "link_id bigint, src bigint, dst bigint, paper_id bigint, linked_at timestamp, loaded_at timestamp, source string"


def at(day: int, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, 1, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    """Links made up for the tests: ``(src, dst, paper date, load date)``."""
    return spark.createDataFrame([(i, a, b, i, p, q, "manual") for i, (a, b, p, q) in enumerate(rows)], FEED)


def test_graph_without_wedges(spark, edges):
    canonical = graph.canonical_edges(edges([(1, 2), (3, 4)]))
    assert approximate.triangle_estimate(canonical).first()[0] in (0, None, 0.0)


def test_core_numbers_of_a_chain(spark, edges):
    canonical = graph.canonical_edges(edges([(i, i + 1) for i in range(30)]))
    assert {r.core for r in structure.core_numbers(canonical).collect()} == {1}


def test_pair_history_after_a_stop_between_writes(spark, scratch, monkeypatch):
    store, links = f"{scratch}/pairs", feed(spark, [(1, 2, at(1), at(1)), (2, 1, at(2), at(2))])

    def stopped(change):
        raise RuntimeError("stopped")

    # All parts are written, but not that they are complete.
    with monkeypatch.context() as patch:
        patch.setattr(pair_history.Change, "commit", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            pair_history.apply_days(spark, store, links)
    assert pair_history.last_applied_day(spark, store) is None
    pair_history.apply_days(spark, store, links)
    row = pair_history.pair_table(spark, store).first()
    assert (row.links, row.papers) == (2, 2)
