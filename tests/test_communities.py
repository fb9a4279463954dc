"""Communities, friend suggestions and sampled betweenness against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from quarry.operators import communities, graph


def _edges(spark, pairs):
    rows = sorted({(min(p), max(p)) for p in pairs if p[0] != p[1]})
    return rows, spark.createDataFrame(rows, "u string, v string")


def joined_by_gain(edges):
    """The same rule with every community as a plain set of people."""
    members = {p: {p} for e in edges for p in e}
    degree = Counter(p for e in edges for p in e)
    while True:
        best = {}
        for a, b in itertools.permutations(members, 2):
            between = sum((u in members[a]) != (v in members[a]) and {u, v} <= members[a] | members[b] for u, v in edges)
            gain = 2 * len(edges) * between - sum(map(degree.get, members[a])) * sum(map(degree.get, members[b]))
            if gain > 0:
                best[a] = min(best.get(a, (1, "")), (-gain, b))
        pairs = {(a, b) for a, (_, b) in best.items() if a < b and best[b][1] == a}
        if not pairs:
            return sorted((p, label, len(own)) for label, own in members.items() for p in own)
        for a, b in pairs:
            members[a] |= members.pop(b)


@pytest.mark.parametrize("seed", range(3))
def test_communities_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    people = [f"{'abc'[i % 3]}{i}" for i in range(18)]
    pairs = [rng.sample(people[rng.randrange(3)::3], 2) for _ in range(30)]
    rows, edges = _edges(spark, pairs + [rng.sample(people, 2) for _ in range(6)])
    assert sorted(map(tuple, communities.communities(edges).collect())) == joined_by_gain(rows)


def test_two_triangles_are_two_communities(spark):
    rows, edges = _edges(spark, ["ab", "bc", "ca", "cd", "de", "ef", "fd"])
    assert sorted(map(tuple, communities.communities(edges).collect())) == [
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 3), ("e", "d", 3), ("f", "d", 3)]
    assert communities.communities(edges.limit(0)).count() == 0


def test_suggestions_of_a_hub(spark):
    _, edges = _edges(spark, ["ab", "ac", "bd", "cd", "de"])
    assert sorted(map(tuple, communities.suggested_neighbours(edges, 1).collect())) == [
        ("a", 1, "d", 2), ("b", 1, "c", 2), ("c", 1, "b", 2), ("d", 1, "a", 2), ("e", 1, "b", 1)]
    _, star = _edges(spark, [("hub", f"p{i:04}") for i in range(300)])
    found = communities.suggested_neighbours(star, 2).collect()
    assert len(found) == 600 and {r.common for r in found} == {1}


def test_sampled_betweenness_searches_inside_tasks(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "u string, v string")
    found = graph.sampled_edge_betweenness(edges)
    assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.u, r.v): r.betweenness for r in found.collect()} == {("a", "b"): 2, ("b", "c"): 2, ("x", "y"): 1}


def test_sampled_betweenness_error(spark):
    rng = random.Random(1)
    _, edges = _edges(spark, [(f"p{i:03}", f"p{rng.randrange(max(0, i - 30), i):03}")
                              for i in range(1, 300) for _ in range(3)] + ["xy"])
    exact = {(r.u, r.v): r.betweenness for r in graph.edge_betweenness(edges).collect()}
    found = {(r.u, r.v): r for r in graph.sampled_edge_betweenness(edges, 100).collect()}
    assert found.keys() == exact.keys() and found["x", "y"].n_sources == 2
    assert found["x", "y"].betweenness == exact["x", "y"] == 1
    assert sum(abs(found[e].betweenness - b) for e, b in exact.items()) < 0.3 * sum(exact.values())
