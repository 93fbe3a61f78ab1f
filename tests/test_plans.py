"""Physical plans: pushed-down scans, bounded top-k, no Python and no cross products."""

from __future__ import annotations

import pytest

from linkpred import catalog
from linkpred.operators import graph, pairs, ranking
from linkpred.sources import tables

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["predict_by_common_neighbors", "predict_by_jaccard", "adamic_adar_top", "unlinked_candidates", "triangle_count"],
)
def test_no_python_and_no_cross_products(spark, tiny, name):
    plan = _plan(getattr(catalog, name)(spark, tiny))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_top_k_is_take_ordered(spark, tiny):
    assert "TakeOrderedAndProject" in _plan(catalog.predict_by_common_neighbors(spark, tiny))


def test_per_node_top_limits_before_the_shuffle(spark, tiny):
    scored = pairs.unlinked_candidates(graph.canonical_edges(tables.coauthor_edges(spark, tiny)))
    df = ranking.per_node_top(scored, "common", 10)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in (
        df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_feed_scan_reads_two_columns_with_pushed_filters(spark, tiny):
    plan = _plan(tables.coauthor_edges(spark, tiny))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "IsNotNull(src)" in plan and "IsNotNull(dst)" in plan


def test_signatures_are_complete_before_they_leave_a_task(spark, tiny):
    from linkpred.operators.approximate import minhash_signatures

    adjacency = graph.undirected_edges(tables.coauthor_edges(spark, tiny))
    above_shuffles = _plan(minhash_signatures(adjacency, 8)).split("Exchange")[0]
    assert above_shuffles.count("HashAggregate") == 2
