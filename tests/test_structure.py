"""Triangles, clustering, components and core numbers against brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from linkpred.operators import graph, structure


def random_graph(seed: int, nodes: int, edges: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(edges):
        a, b = rnd.randrange(nodes), rnd.randrange(nodes)
        rows.append((a * 7 - 50, b * 7 - 50))  # spread and negative ids
    rows += rows[: edges // 5]  # repeats
    rows += [(b, a) for a, b in rows[:5]]  # reversed copies
    return rows


def adjacency_sets(rows):
    nbrs = {}
    for a, b in rows:
        if a is None or b is None or a == b:
            nbrs.setdefault(a, set())
            continue
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    return nbrs


def brute_triangles(nbrs):
    out = []
    for x, y, z in itertools.combinations(sorted(nbrs), 3):
        if y in nbrs[x] and z in nbrs[x] and z in nbrs[y]:
            out.append((x, y, z))
    return out


def brute_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def brute_cores(nbrs):
    live = {x: set(n) for x, n in nbrs.items() if n}
    core = {}
    k = 0
    while live:
        k += 1
        while True:
            low = [x for x, n in live.items() if len(n) < k]
            if not low:
                break
            for x in low:
                core[x] = k - 1
                for y in live.pop(x):
                    if y in live:
                        live[y].discard(x)
    return core


SEEDS = [(1, 12, 30), (2, 30, 90), (3, 40, 60), (4, 8, 28)]


@pytest.mark.parametrize("seed,n,m", SEEDS)
def test_structure_matches_brute_force(spark, edges, seed, n, m):
    rows = random_graph(seed, n, m) + [(9999, 9999)]
    canonical = graph.canonical_edges(edges(rows))
    nbrs = adjacency_sets(rows)
    tris = brute_triangles(nbrs)

    summary = structure.triangle_summary(canonical, block=3).first()
    wedges = sum(len(s) * (len(s) - 1) // 2 for s in nbrs.values())
    assert summary.triangles == len(tris)
    assert summary.wedges == wedges
    if wedges:
        assert summary.transitivity == pytest.approx(3 * len(tris) / wedges)

    per_node = {r.node: r for r in structure.node_clustering(canonical, block=3).collect()}
    assert set(per_node) == {x for x, s in nbrs.items() if s}
    for x, r in per_node.items():
        t = sum(1 for tri in tris if x in tri)
        d = len(nbrs[x])
        assert (r.degree, r.triangles) == (d, t)
        assert r.clustering == (pytest.approx(2 * t / (d * (d - 1))) if d >= 2 else None)

    comps = {r.node: r.component for r in structure.connected_components(canonical).collect()}
    assert comps == brute_components(rows)

    cores = {r.node: r.core for r in structure.core_numbers(canonical).collect()}
    assert cores == brute_cores(nbrs)


def test_component_sizes_count_loops(spark, edges):
    rows = [(1, 2), (2, 3), (3, 3), (10, 11), (12, 12)]
    canonical = graph.canonical_edges(edges(rows))
    comps = structure.connected_components(canonical)
    got = sorted(tuple(r) for r in structure.component_sizes(canonical, comps).collect())
    assert got == [(1, 3, 3), (10, 2, 1), (12, 1, 1)]
