"""Hand-checkable graphs: every candidate as (u, v, common, union_size)."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linkpred.operators import graph, pairs, profile
from linkpred.plans import predict

GRAPHS = {
    "basic": (
        [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (5, 6)],
        [(1, 4, 2, 3), (2, 5, 1, 4), (3, 5, 1, 4), (4, 6, 1, 3)],
    ),
    "path": ([(1, 2), (2, 3)], [(1, 3, 1, 1)]),
    "repeats": ([(1, 2), (2, 1), (1, 2), (3, 2)], [(1, 3, 1, 1)]),
    "loop": ([(1, 1), (1, 2), (2, 3)], [(1, 3, 1, 2)]),
    "loop_via": ([(1, 2), (2, 2), (2, 3)], [(1, 3, 1, 1)]),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], [(1, 3, 2, 2), (2, 4, 2, 2)]),
    "star": (
        [(0, -1), (0, 2), (0, 10), (0, 3000000000)],
        [
            (-1, 2, 1, 1),
            (-1, 10, 1, 1),
            (-1, 3000000000, 1, 1),
            (2, 10, 1, 1),
            (2, 3000000000, 1, 1),
            (10, 3000000000, 1, 1),
        ],
    ),
    "none": ([(1, 2), (2, 3), (1, 3), (7, 8), (9, 9)], []),
    "empty": ([], []),
    "nulls": ([(1, 2), (2, 3), (1, None)], [(1, 3, 1, 1)]),
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_candidates_and_union_sizes(spark, edges, name):
    rows, expected = GRAPHS[name]
    canonical = graph.canonical_edges(edges(rows))
    got = predict.jaccard_candidates(canonical).collect()
    assert sorted((r.u, r.v, r.common, r.union_size) for r in got) == sorted(expected)
    for r in got:
        assert r.jaccard == r.common / r.union_size


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_small_blocks_give_the_same_pairs(spark, edges, name):
    """Splitting every node into a grid of join cells changes nothing."""
    rows, expected = GRAPHS[name]
    canonical = graph.canonical_edges(edges(rows))
    got = pairs.unlinked_candidates(canonical, block=1).collect()
    assert sorted((r.u, r.v, r.common) for r in got) == sorted((u, v, c) for u, v, c, _ in expected)


def test_loop_gives_half(spark, edges):
    top = predict.predict_by_jaccard(edges(GRAPHS["loop"][0]), 5).collect()
    assert [(r.u, r.v, r.jaccard) for r in top] == [(1, 3, 0.5)]


def test_limit_is_global_and_cuts_ties(spark, edges):
    basic = edges(GRAPHS["basic"][0])
    cn = predict.predict_by_common_neighbors(basic, 2).collect()
    assert [(r.u, r.v) for r in cn] == [(1, 4), (2, 5)]
    jc = predict.predict_by_jaccard(basic, 2).collect()
    assert [(r.u, r.v) for r in jc] == [(1, 4), (4, 6)]
    assert predict.predict_by_common_neighbors(basic, 0).collect() == []
    assert len(predict.predict_by_jaccard(basic, 100).collect()) == 4


def test_negative_limit_is_rejected(spark, edges):
    with pytest.raises(ValueError):
        predict.predict_by_common_neighbors(edges(GRAPHS["basic"][0]), -1)


def test_adjacency_is_symmetric_and_keeps_loops(spark, edges):
    adj = graph.undirected_edges(edges([(1, 2), (2, 1), (3, 3), (4, None)])).collect()
    assert sorted((r.src, r.dst) for r in adj) == [(1, 2), (2, 1), (3, 3)]


def test_two_hop_rows_per_pair_equal_common(spark, edges):
    adj = graph.undirected_edges(edges(GRAPHS["square"][0]))
    hops = graph.two_hop_pairs(adj).collect()
    assert sorted((r.u, r.v, r.via) for r in hops) == [(1, 3, 2), (1, 3, 4), (2, 4, 1), (2, 4, 3)]


def test_weighted_scores(spark, edges):
    # basic: pair (1, 4) shares 2 (degree 3) and 3 (degree 3).
    canonical = graph.canonical_edges(edges(GRAPHS["basic"][0]))
    got = {
        (r.u, r.v): r
        for r in pairs.candidate_scores(canonical, weights=["adamic_adar", "resource_allocation"]).collect()
    }
    import math

    assert got[(1, 4)].adamic_adar == pytest.approx(2 / math.log(3), rel=1e-12)
    assert got[(1, 4)].resource_allocation == pytest.approx(2 / 3, rel=1e-12)
    assert (got[(1, 4)].deg_u, got[(1, 4)].deg_v) == (2, 3)


def test_exact_ratio_threshold(spark, edges):
    """Ties at the k-th Jaccard are compared as fractions."""
    from linkpred.operators.ranking import top_with_ties

    canonical = graph.canonical_edges(edges(GRAPHS["star"][0]))
    scored = predict.jaccard_candidates(canonical)
    got = top_with_ties(scored, "jaccard", 2, exact_ratio=("common", "union_size")).collect()
    assert len(got) == 6
    assert all(Fraction(r.common, r.union_size) == 1 for r in got)


def test_operators_chain_from_the_adjacency(spark, edges):
    """The step-by-step operators compose into the same Jaccard scores."""
    rows, expected = GRAPHS["basic"]
    adj = graph.undirected_edges(edges(rows))
    counts = pairs.common_neighbor_counts(adj)
    cands = pairs.drop_existing_links(counts, adj)
    sized = pairs.neighborhood_union_sizes(cands, adj)
    scored = pairs.jaccard_scores(sized)
    got = sorted((r.u, r.v, r.common, r.union_size) for r in scored.collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("name", sorted(GRAPHS))
@pytest.mark.parametrize("limit", [0, 1, 2, 20])
def test_pruned_top_equals_full_top(spark, edges, name, limit):
    """The degree-bound pruning returns exactly the unpruned ranking."""
    from linkpred.operators.ranking import top_links

    canonical = graph.canonical_edges(edges(GRAPHS[name][0]))
    full = top_links(pairs.unlinked_candidates(canonical), "common", limit).collect()
    pruned = pairs.top_candidates_by_common(canonical, limit, probe_nodes=3).collect()
    assert [tuple(r) for r in pruned] == [tuple(r) for r in full]


def test_pairs_of_hubs_are_counted_without_their_paths(edges, monkeypatch):
    """Made-up graph: two hubs with loops share some neighbors, which are partly linked."""
    links = {(0, n) for n in range(0, 60)} | {(1, n) for n in range(1, 90, 2)} | {(n, n + 3) for n in range(2, 95)}
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    met = {p for n in near.values() for p in combinations(sorted(n), 2)}
    listed = []

    class Spy(pairs.Meetings):
        def __init__(self, adjacency, degrees, block):
            listed.append(degrees.agg(F.max("degree")).first()[0])
            super().__init__(adjacency, degrees, block)

    monkeypatch.setattr(pairs, "Meetings", Spy)
    canonical = graph.canonical_edges(edges(sorted(links)))
    row = profile.graph_summary(edges(sorted(links)), canonical).first()
    assert (row.pairs, row.candidates) == (len(met), len(met - links))
    assert max(listed) < 10
