"""Pairs are counted where their paths are joined, in tasks that don't grow with the graph."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from linkpred.operators import graph, pairs
from linkpred.operators.meetings import Meetings


@pytest.fixture(scope="module")
def links():
    """A made-up graph with a hub, loops and negative ids."""
    draw = random.Random(5)
    return {(0, n) for n in range(-20, 40)} | {(draw.randint(-20, 39), draw.randint(-20, 39)) for _ in range(150)}


@pytest.mark.parametrize("block", [1, 12, 2048])
def test_every_path_comes_once_in_the_task_of_its_pair(spark, edges, links, block):
    adj = graph.undirected_edges(edges(sorted(links)))
    meetings = Meetings(adj, graph.node_degrees(adj), block, task_rows=40)
    paths = meetings.paths([], []).collect()
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    assert Counter((r.u, r.v) for r in paths) == Counter(p for n in near.values() for p in combinations(sorted(n), 2))
    met = {(r.u, r.v): r.task for r in paths}
    placed = meetings.with_task(spark.createDataFrame(list(met), "u bigint, v bigint")).collect()
    assert {(r.u, r.v): r.task for r in placed} == met


def test_tasks_follow_the_number_of_paths(edges, links):
    adj = graph.undirected_edges(edges(sorted(links)))
    degrees = graph.node_degrees(adj)
    few, many = (Meetings(adj, degrees, 2048, task_rows=n).tasks for n in (40, 4))
    assert many > 9 * few


def test_no_pair_is_shuffled(edges, links):
    found = pairs.unlinked_candidates(graph.canonical_edges(edges(sorted(links))))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(u" not in plan and "hashpartitioning(task" not in plan


def test_tasks_that_add_degrees_follow_the_links(edges, monkeypatch):
    seen = []
    monkeypatch.setattr(graph, "TASK_LINKS", 5)
    monkeypatch.setattr(pairs, "Meetings", lambda rows, *rest: seen.append(rows) or Meetings(rows, *rest))
    canonical = graph.canonical_edges(edges([(x, y) for x in range(15) for y in range(x % 3, x)]))
    found = pairs.candidate_scores(canonical)
    assert found.where("common > least(deg_u, deg_v)").isEmpty()
    assert seen[0].rdd.getNumPartitions() == canonical.count() // 5 + 1 > 8


def test_what_is_known_of_pairs_is_added_without_a_shuffle_of_pairs(spark, edges, links):
    canonical = graph.canonical_edges(edges(sorted(links)))
    plain = {(r.u, r.v): r.common for r in pairs.candidate_scores(canonical).collect()}
    some = {pair: i for i, pair in enumerate(sorted(plain)[::3])}
    known = spark.createDataFrame([(*pair, i) for pair, i in some.items()] + [(900, 901, -1)], "u bigint, v bigint, label int")
    found = pairs.candidate_scores(canonical, known=known)
    rows = found.collect()
    assert len(rows) == len(plain)
    assert {(r.u, r.v): (r.common, r.label) for r in rows} == {pair: (n, some.get(pair)) for pair, n in plain.items()}
    assert "hashpartitioning(u" not in found._jdf.queryExecution().executedPlan().toString()
