"""Movie-rating jobs against result SQL, brute-force Python and small exact cases."""

from __future__ import annotations

import glob
import itertools
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quarry.operators import lsh
from quarry.plans import movies as q
from tests.oracle import duck, normalize, read_report, rows_of

TABLES = ["ratings", "movies"]
CASES = [
    (q.movie_genre_rating_profile, q.MOVIE_GENRE_RATING_PROFILE_SQL),
    (q.top_movies_by_raters, q.TOP_MOVIES_BY_RATERS_SQL),
    (q.user_movie_baskets, q.USER_MOVIE_BASKETS_SQL),
    (q.frequent_single_movies, q.FREQUENT_SINGLE_MOVIES_SQL),
    (q.user_minhash_signatures, q.USER_MINHASH_SIGNATURES_SQL),
    (q.universal_minhash_signatures, q.UNIVERSAL_MINHASH_SIGNATURES_SQL),
    (q.candidate_user_pairs, q.CANDIDATE_USER_PAIRS_SQL),
    (q.candidate_pair_jaccard, q.CANDIDATE_PAIR_JACCARD_SQL),
    (q.top_user_neighbors, q.TOP_USER_NEIGHBORS_SQL),
    (q.neighbor_recommendations, q.NEIGHBOR_RECOMMENDATIONS_SQL),
    (q.dense_id_index, q.DENSE_ID_INDEX_SQL),
    (q.scaled_ratings, q.SCALED_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(job(spark, data_dir)) == normalize(duck(data_dir, sql, TABLES))


def _baskets(data_dir, key="user_id", item="movie_id"):
    t = pq.read_table(f"{data_dir}/ratings.parquet", columns=[key, item]).to_pylist()
    b = defaultdict(set)
    for r in t:
        b[r[key]].add(r[item])
    return b


def _brute_itemsets(baskets, support):
    out = {}
    level = {(i,): c for i, c in Counter(i for b in baskets for i in b).items() if c >= support}
    while level:
        out.update(level)
        items = sorted({i for s in level for i in s})
        cand = Counter()
        keys = set(level)
        for b in baskets:
            for s in level:
                if set(s) <= b:
                    for i in b:
                        if i > s[-1]:
                            cand[s + (i,)] += 1
        level = {s: c for s, c in cand.items() if c >= support
                 and all(t in keys for t in itertools.combinations(s, len(s) - 1))}
        _ = items
    return out


def test_movie_itemsets_match_brute_force(spark, sf001, scratch):
    baskets = list(_baskets(sf001).values())
    truth = _brute_itemsets(baskets, 200)
    got = {tuple(r.items): r.freq for r in q.frequent_movie_itemsets(spark, sf001, out=f"{scratch}/i").collect()}
    assert got == truth
    lines = read_report(f"{scratch}/i")
    assert lines[0] == "Frequent itemset"
    assert [tuple(map(int, ln.split(","))) for ln in lines[1:]] == sorted(truth)

    rules = q.movie_association_rules(spark, sf001, out=f"{scratch}/r").collect()
    expected = {}
    for s, c in truth.items():
        if len(s) >= 2:
            for j in s:
                ante = tuple(x for x in s if x != j)
                conf = c / truth[ante]
                if conf >= 0.5:
                    expected[(ante, j)] = conf
    assert {(tuple(r.antecedent), r.consequent): round(r.confidence, 9) for r in rules} == {
        k: round(v, 9) for k, v in expected.items()}
    lines = read_report(f"{scratch}/r")
    assert lines[0] == "Confidence" and len(lines) == len(expected) + 1


def test_son_passes(spark, sf001):
    truth = _brute_itemsets(list(_baskets(sf001).values()), 200)
    cands = {tuple(r.items): r.n_chunks for r in q.son_candidates(spark, sf001).collect()}
    assert set(truth) <= set(cands) and all(1 <= v <= 4 for v in cands.values())
    b = _baskets(sf001)
    chunk_truth = defaultdict(int)
    for c in range(4):
        part = [s for u, s in b.items() if u % 4 == c]
        for s in _brute_itemsets(part, 200 * 0.98 / 4):
            chunk_truth[s] += 1
    assert cands == dict(chunk_truth)
    counts = {tuple(r.items): r.freq for r in q.son_itemset_counts(spark, sf001).collect()}
    assert set(counts) == set(cands)
    assert {k: v for k, v in counts.items() if v >= 200} == truth
    some = list(counts.items())[:50]
    for s, c in some:
        assert c == sum(1 for bb in b.values() if set(s) <= bb)


def test_user_itemsets(spark, sf001):
    truth = _brute_itemsets(list(_baskets(sf001, "movie_id", "user_id").values()), 200)
    got = {tuple(r.items): r.freq for r in q.frequent_user_itemsets(spark, sf001).collect()}
    assert got == truth


def test_neighbours_small(spark):
    sets = {1: [1, 2, 3], 2: [1, 2, 3, 104], 3: [101, 102, 103], 4: [50], 5: [1, 2, 3, 4]}
    rows = [(u, m, float(u)) for u, ms in sets.items() for m in ms]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    sigs = {r.user_id: list(r.signature) for r in lsh.minhash_signatures(
        ratings, "user_id", "movie_id").collect()}
    assert sigs[1][:5] == [15, 26, 37, 48, 59] and sigs[4][:5] == [62, 73, 84, 95, 6]
    pairs = lsh.candidate_pairs(lsh.band_buckets(
        lsh.minhash_signatures(ratings, "user_id", "movie_id"), "user_id", 10, 5),
        "user_id", "user_a", "user_b")
    got = {(r.user_a, r.user_b): r.shared_bands for r in pairs.collect()}
    assert got[(1, 3)] == 10 and got[(2, 5)] == 10
    assert all(got[p] == 9 for p in [(1, 2), (1, 5), (2, 3), (3, 5)])
    assert not any(4 in p for p in got)
    scored = lsh.pair_jaccard(pairs, ratings.select("user_id", "movie_id").distinct(),
                              "user_a", "user_b", "user_id", "movie_id")
    top = lsh.top_neighbors(scored, "user_a", "user_b", 3)
    n1 = [(r.neighbor_id, r.jaccard) for r in top.filter("user_id = 1").orderBy("rank").collect()]
    assert n1 == [(5, 75.0), (2, 75.0), (3, 0.0)]
    preds = {r.movie_id: r.rating for r in lsh.neighbor_predictions(
        ratings, top).filter("user_id = 1").collect()}
    assert preds == {4: 5.0, 101: 3.0, 102: 3.0, 103: 3.0, 104: 2.0}


def test_approx_distinct(spark, sf001):
    exact = {r.movie_id: r.n for r in spark.read.parquet(f"{sf001}/ratings.parquet")
             .groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.movie_id: r.approx_users for r in q.approx_distinct_raters(spark, sf001).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[m] - n) / n for m, n in exact.items()]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs) and max(errs) <= 0.15


def test_als_refit_matches_numpy(spark, sf001):
    t = pq.read_table(f"{sf001}/ratings.parquet").to_pandas()
    t = t[t.rating.notna()]
    cells = t.groupby(["user_id", "movie_id"]).rating.mean().reset_index()
    cells["v"] = (cells.rating - 0.49) / 4.61
    got = {r.user_id: list(r.features) for r in q.als_user_refit(spark, sf001).collect()}
    for uid, g in list(cells.groupby("user_id"))[:40]:
        y = np.array([[(((m % 97) * (k + 1)) % 11 + 1) / 11 for k in range(5)] for m in g.movie_id])
        x = np.linalg.solve(y.T @ y + 0.01 * len(g) * np.eye(5), y.T @ g.v.to_numpy())
        assert np.allclose(got[uid], x, atol=1e-9)
    assert set(got) == set(cells.user_id)


@pytest.mark.parametrize("chunks", [1, 2, 4])
def test_partitioned_itemsets_equal_one_pass(spark, sf001, scratch, chunks):
    found = q.son_frequent_itemsets(spark, sf001, 250, chunks, out=f"{scratch}/son")
    assert rows_of(found) == rows_of(q.frequent_movie_itemsets(spark, sf001, 250, out=f"{scratch}/fp"))


def test_universal_pairs_match_brute_force(spark, sf0001):
    rated = defaultdict(set)
    for r in spark.read.parquet(f"{sf0001}/ratings.parquet").filter("rating is not null").collect():
        rated[r.user_id].add(r.movie_id)
    signed = {r.user_id: r.signature for r in q.universal_minhash_signatures(spark, sf0001).collect()}
    expected = []
    for a, b in itertools.combinations(sorted(signed), 2):
        shared = sum(signed[a][i:i + 5] == signed[b][i:i + 5] for i in range(0, 50, 5))
        if shared:
            expected.append((a, b, shared, 100 * len(rated[a] & rated[b]) / len(rated[a] | rated[b])))
    assert rows_of(q.universal_candidate_user_pairs(spark, sf0001)) == normalize(expected)


def test_estimates_do_not_depend_on_where_sketches_are_kept(spark, sf0001):
    few = rows_of(q.approx_distinct_raters(spark, sf0001, often_rated=1))
    assert few == rows_of(q.approx_distinct_raters(spark, sf0001, often_rated=30)) == rows_of(
        q.approx_distinct_raters(spark, sf0001))


def test_tasks_grow_in_number_and_not_in_rows(spark):
    spread = q.spread(spark.range(400), "id", rows=10)
    assert spread.rdd.getNumPartitions() == 40 and spread.count() == 400


def test_ratings_are_dealt_out_before_they_are_combined(spark, sf0001):
    for job in (q.movie_genre_rating_profile, q._cells):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" not in plan[plan.rindex("REPARTITION_BY_NUM"):]


def test_refit_sums_the_cells_of_a_user_in_one_task(spark, sf0001):
    plan = q.als_user_refit(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    sums = plan[:plan.index("Join")]
    assert "REPARTITION_BY_NUM" in sums and sums.rindex("HashAggregate") < sums.index("Exchange")
