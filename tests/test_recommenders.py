"""Held-out errors, ranked unrated movies, exact similar users and closed itemsets against brute force."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import lsh
from quarry.plans import movies


def _rated_sets(spark, data_dir):
    sets = defaultdict(set)
    for r in movies._rated_sets(spark, data_dir).collect():
        sets[r.user_id].add(r.movie_id)
    return sets


@pytest.mark.parametrize("threshold", [12.5, 30, 100])
def test_similar_users_equal_comparing_all(spark, data_root, threshold):
    data_dir = f"{data_root}/odd"
    sets = _rated_sets(spark, data_dir)
    want = {(a, b): 100 * len(x & y) / len(x | y) for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2)
            if 100 * len(x & y) >= threshold * len(x | y)}
    found = movies.exact_similar_users(spark, data_dir, threshold).collect()
    assert {(r.user_a, r.user_b): r.jaccard for r in found} == pytest.approx(want) and len(found) == len(want)
    fixed = {(r.user_a, r.user_b) for r in movies.candidate_user_pairs(spark, data_dir).collect()}
    assert all(r.in_fixed == ((r.user_a, r.user_b) in fixed) for r in found)


def test_equal_sets_and_hot_items(spark):
    rows = [(u, i) for u in range(60) for i in (0, 1, 100 + u // 2)]
    found = lsh.similar_sets(spark.createDataFrame(rows, "id long, item long"), "id", "item", 60, "a", "b")
    assert sorted((r.a, r.b, r.jaccard) for r in found.collect()) == [(u, u + 1, 100.0) for u in range(0, 60, 2)]


def test_held_out_errors(spark, sf001):
    current = defaultdict(dict)
    for r in movies.latest_valid_ratings(movies._ratings(spark, sf001)).collect():
        current[r.user_id][r.movie_id] = (r.rated_at, r.rating)
    test = {u: max(own, key=lambda m, own=own: (own[m][0], m)) for u, own in current.items() if len(own) > 1}
    train = [(u, m, r) for u, own in current.items() for m, (_, r) in own.items() if test.get(u) != m]
    ratings = {(u, m): r for u, m, r in train}
    mean = sum(r for _, _, r in train) / len(train)
    near = lsh.nearest_sets(spark.createDataFrame([t[:2] for t in train], "user_id long, movie_id long"), "user_id", "movie_id")
    theirs = defaultdict(list)
    for r in near.collect():
        if (r.neighbor_id, test.get(r.user_id)) in ratings:
            theirs[r.user_id].append(ratings[r.neighbor_id, test[r.user_id]])

    def rmse(predicted):
        return math.sqrt(sum((p - current[u][test[u]][1]) ** 2 for u, p in predicted.items()) / len(predicted))

    found = {r.method: r for r in movies.recommender_holdout_errors(spark, sf001).collect()}
    assert {r.n_test for r in found.values()} == {len(test)} and len(found) == 3
    assert found["mean"].rmse == pytest.approx(rmse(dict.fromkeys(test, mean)))
    assert found["neighbors"].n_predicted == len(theirs)
    assert found["neighbors"].rmse == pytest.approx(rmse({u: sum(r) / len(r) for u, r in theirs.items()}))
    assert found["als"].n_predicted <= len(test) and found["als"].rmse < found["mean"].rmse


def _alike(ratings, k):
    """(movie, rank, other, similarity, users) by comparing all movies."""
    own = defaultdict(dict)
    for u, m, r in ratings:
        own[u][m] = r
    d = defaultdict(dict)
    for u, rated in own.items():
        for m, r in rated.items():
            d[m][u] = r - sum(rated.values()) / len(rated)
    norm = {m: math.sqrt(sum(x * x for x in by.values())) for m, by in d.items()}
    rows = []
    for a in sorted(m for m in d if norm[m] > 1e-9):
        near = []
        for b in d:
            both = d[a].keys() & d[b].keys()
            if b != a and both and norm[b] > 1e-9:
                value = sum(d[a][u] * d[b][u] for u in both) / norm[a] / norm[b]
                if round(value, 6) > 0:
                    near.append((-round(value, 6), b, value, len(both)))
        rows += [(a, i + 1, b, pytest.approx(value), n) for i, (_, b, value, n) in enumerate(sorted(near)[:k])]
    return rows
