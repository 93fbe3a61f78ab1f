"""Estimates checked against the exact values they approximate."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from linkpred import catalog
from linkpred.operators import approximate, graph, structure
from linkpred.sources import tables


@pytest.fixture(scope="module")
def canonical(spark, small):
    return graph.canonical_edges(tables.coauthor_edges(spark, small)).cache()


def test_graph_size_within_two_percent(spark, small, canonical):
    est = catalog.approximate_graph_size(spark, small).first()
    nodes = canonical.select(F.explode(F.array("a", "b"))).distinct().count()
    edges = canonical.count()
    assert abs(est.nodes_estimate - nodes) / nodes < 0.02
    assert abs(est.edges_estimate - edges) / edges < 0.02


def test_triangle_estimate_across_seeds(spark, canonical):
    exact = structure.triangle_summary(canonical).first().triangles
    errors = [
        abs(approximate.triangle_estimate(canonical, sample=30_000, seed=s).first()[0] - exact) / exact
        for s in range(5)
    ]
    assert max(errors) < 0.05


def test_minhash_pairs_meet_the_tolerances(spark, small, canonical):
    from linkpred.plans.predict import jaccard_candidates

    exact = {(r.u, r.v): r.jaccard for r in jaccard_candidates(canonical).collect()}
    got = {(r.u, r.v): r.jaccard_estimate for r in catalog.minhash_similar_pairs(spark, small).collect()}
    assert all(exact.get(p, 0.0) >= 0.4 for p in got)
    strong = [p for p, j in exact.items() if j >= 0.6]
    assert sum(p in got for p in strong) >= 0.95 * len(strong)
    close = sum(abs(e - exact[p]) <= 0.1 for p, e in got.items())
    assert close >= 0.95 * len(got)


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank(method="average")
    p = int(labels.sum())
    n = len(labels) - p
    return (ranks[labels == 1].sum() - p * (p + 1) / 2) / (p * n)
