"""Referees, field-aware scores and communities against plain Python on small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from linkpred.operators import attributes, communities, graph


def neighbors(rows):
    out = defaultdict(set)
    for a, b in rows:
        out[a].add(b)
        out[b].add(a)
    return out


def hub_graph(rnd, nodes=60, links=150):
    """Random links, self-links too, and a node that is linked to half of all."""
    rows = [(rnd.randrange(nodes), rnd.randrange(nodes)) for _ in range(links)]
    return rows + [(-7, x) for x in range(0, nodes, 2)]


@pytest.mark.parametrize("values,block", [(5, 2048), (200, 3)])
def test_field_aware_counts(spark, edges, values, block):
    rnd = random.Random(values)
    rows = hub_graph(rnd)
    near = neighbors(rows)
    fields = {x: [rnd.choice([None, *map(str, range(values))]) for _ in range(rnd.randint(0, values // 2))] for x in [-7, *range(50)]}
    own = defaultdict(set, {x: set(f) - {None} for x, f in fields.items()})
    want = []
    for u in near:
        for v in near:
            if u < v and v not in near[u] and (shared := near[u] & near[v]):
                want.append((u, v, len(shared), sum(bool(own[u] & own[v] & own[z]) for z in shared)))
    listed = spark.createDataFrame([*fields.items(), (55, None), (None, ["1"])], "id long, fields array<string>")
    found = attributes.attribute_candidates(graph.canonical_edges(edges(rows)), listed, "id", "fields", block=block)
    assert sorted(map(tuple, found.select("u", "v", "common", "same").collect())) == sorted(want)


def test_planted_communities(spark, edges):
    rnd = random.Random(4)
    groups = [range(k * 100, k * 100 + 20) for k in range(8)]
    rows = [tuple(rnd.sample(g, 2)) for g in groups for _ in range(120)]
    rows += [(rnd.choice(groups[rnd.randrange(8)]), rnd.choice(groups[rnd.randrange(8)])) for _ in range(60)]
    rows += [(5, 5), (2000, 2000), (3000, 3001)]
    canonical = graph.canonical_edges(edges(rows))
    found = communities.find_communities(canonical)
    label = dict(map(tuple, found.collect()))
    linked = {x for a, b in rows if a != b for x in (a, b)}
    assert set(label) == linked
    planted = spark.createDataFrame([(x, x // 100) for x in linked], "node long, community long")
    assert communities.modularity(canonical, found) > communities.modularity(canonical, planted) - 0.05
    inside = neighbors((a, b) for a, b in rows if a != b and label[a] == label[b])
    for name, size in Counter(label.values()).items():
        reached, ahead = {name}, [name]
        while ahead:
            ahead = [y for x in ahead for y in inside[x] if y not in reached and not reached.add(y)]
        assert len(reached) == size and min(reached) == name


def test_no_links(edges):
    assert communities.find_communities(graph.canonical_edges(edges([(1, 1)]))).collect() == []
