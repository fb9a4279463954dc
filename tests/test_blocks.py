"""Sets compared in blocks: small blocks find what joined pairs give, and pairs are not shuffled."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import lsh
from quarry.plans import movies
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def taste(spark):
    """Made-up users whose sets share a few frequent items and many rare ones, with their buckets."""
    rng = np.random.default_rng(3)
    bases = [rng.random(4 + 2 * g) ** 3 * 400 for g in range(15)]
    rows = {(u, int(i)) for u in range(90) for i in bases[u // 6]} | {(u, 400 + u) for u in range(0, 90, 2)}
    members = spark.createDataFrame(sorted(rows), "id long, item long").checkpoint()
    return members, lsh.band_buckets(lsh.minhash_signatures(members, "id", "item"), "id", 10, 5).checkpoint()


def _joined(members, buckets):
    pairs = lsh.candidate_pairs(buckets, "id", "a", "b").checkpoint()
    return pairs.join(lsh.pair_jaccard(pairs, members, "a", "b", "id", "item"), ["a", "b"])


def _shuffled_pairs(result) -> bool:
    """Whether an exchange follows the step in which pairs arise."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan[:min(plan.find(step) for step in ("Join", "InArrow") if step in plan)]


@pytest.mark.parametrize("cell_rows", [7, 4000])
def test_scored_candidates_equal_joined_pairs(taste, cell_rows):
    members, buckets = taste
    found = lsh.scored_candidates(buckets, members, "id", "item", "a", "b", cell_rows)
    assert rows_of(found) == rows_of(_joined(members, buckets)) and found.count() > 50


def test_scored_candidates_stay_in_their_tasks(spark, sf0001):
    assert not _shuffled_pairs(movies.candidate_pair_jaccard(spark, sf0001))


def test_universal_pairs_stay_in_their_tasks(spark, sf0001):
    assert not _shuffled_pairs(movies.universal_candidate_user_pairs(spark, sf0001))


@pytest.mark.parametrize("cell_rows", [7, 4000])
def test_nearest_candidates_equal_ranked_pairs(taste, cell_rows):
    members, buckets = taste
    found = lsh.nearest_candidates(buckets, members, "id", "item", 3, cell_rows)
    assert rows_of(found) == rows_of(lsh.top_neighbors(_joined(members, buckets), "a", "b", 3))


def test_candidate_pairs_are_counted_where_they_meet(spark, sf0001):
    assert not _shuffled_pairs(movies.candidate_user_pairs(spark, sf0001))


def test_similar_sets_in_small_blocks(spark, taste, sf0001):
    members, _ = taste
    found = rows_of(lsh.similar_sets(members, "id", "item", 20, "a", "b", cell_rows=9))
    assert found and found == rows_of(lsh.similar_sets(members, "id", "item", 20, "a", "b"))
    assert not _shuffled_pairs(movies.exact_similar_users(spark, sf0001))
