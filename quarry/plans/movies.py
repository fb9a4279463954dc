"""Movie-rating jobs: profiles, baskets and frequent itemsets, min-hash LSH
neighbours and recommendations, dense indexes and ALS factorisation.

ratings is the largest table and is skewed (one movie holds about a tenth of
the rows, some users rate thousands of movies). Plans aggregate before they
join, rely on partial aggregation for hot keys, and never gather a hot key's
rows into one array except where the result itself is that array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import itemsets as fi
from quarry.operators import lsh
from quarry.operators import recommend as rec
from quarry.operators.partitions import spread
from quarry.plans._common import materialize, output_dir
from quarry.sources.sinks import write_csv, write_report
from quarry.sources.tables import read_table
from quarry.streaming.ratings import latest_valid_ratings

PREDICTION_HEADER = {"user_id": "userId", "movie_id": "movieId", "rating": "rating"}


def _ratings(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _read_predictions(spark, path) -> DataFrame:
    return (spark.read.schema("userId bigint, movieId bigint, rating double")
            .option("header", True).csv(path)
            .select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating"))


# ------------------------------------------------------------------ profiles

def movie_genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per genre ('(none)' for no genre).

    A user's ratings meet in one task, which combines them per genre, so that no task holds
    more groups than its own ratings give.
    """
    ratings = _ratings(spark, data_dir).filter(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    genres = read_table(spark, data_dir, "movies").select(
        "movie_id", F.when(F.size(F.coalesce("genres", F.array())) > 0, F.array_distinct("genres"))
        .otherwise(F.array(F.lit("(none)"))).alias("genres"))
    joined = spread(ratings.join(genres, "movie_id"), "user_id", rows=1_000_000, counted=ratings)
    per_user = (joined.select("user_id", "rating", F.explode("genres").alias("genre")).groupBy("user_id", "genre")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    return per_user.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"), F.count("user_id").alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"))


MOVIE_GENRE_RATING_PROFILE_SQL = """
WITH g AS (
  SELECT movie_id, unnest(CASE WHEN genres IS NULL OR len(genres) = 0 THEN ['(none)']
                               ELSE list_distinct(genres) END) AS genre FROM movies)
SELECT genre, CAST(count(*) AS BIGINT) AS n_ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       avg(rating) AS mean_rating
FROM ratings r JOIN g USING (movie_id) WHERE rating IS NOT NULL GROUP BY genre
"""


def top_movies_by_raters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k movies with most distinct raters (ties to the smaller id), with titles."""
    raters = (_ratings(spark, data_dir).select("movie_id", "user_id").distinct()
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users")))
    top = materialize(raters.orderBy(F.desc("n_users"), F.asc("movie_id")).limit(k))
    titles = read_table(spark, data_dir, "movies").select("movie_id", "title")
    # ``top`` holds at most k rows, so it is broadcast to find their titles.
    joined = top.join(titles.join(F.broadcast(top), "movie_id", "left_semi"), "movie_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("n_users"), F.asc("movie_id")))
    return joined.select(rank.cast("int").alias("rank"), "movie_id", "title", "n_users")


TOP_MOVIES_BY_RATERS_SQL = """
WITH c AS (SELECT movie_id, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, movie_id) AS INT) AS rank, c.movie_id,
       m.title, CAST(n_users AS BIGINT) AS n_users
FROM c LEFT JOIN movies m USING (movie_id) ORDER BY n_users DESC, movie_id LIMIT 10
"""


def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.015, often_rated: int = 20_000) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (relative error ~1.2%).

    A sketch takes some 7 KB, often more than a movie's ratings. So only movies with
    ``often_rated`` ratings or more have a sketch in every task; the ratings of each other
    movie go to one task, which holds the sketches of its own movies only.
    """
    ratings = _ratings(spark, data_dir).select("movie_id", "user_id")
    often = materialize(ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
                        .filter(F.col("n") >= often_rated).select("movie_id"))
    # ``often`` holds at most one movie for every ``often_rated`` ratings.
    parts = (ratings.join(F.broadcast(often), "movie_id", "left_semi"),
             spread(ratings.join(F.broadcast(often), "movie_id", "left_anti"), "movie_id", rows=1_000_000))
    first, second = (p.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users")) for p in parts)
    return first.unionByName(second)


# ------------------------------------------------------------------ itemsets

def _members(spark, data_dir, basket: str = "user_id", item: str = "movie_id") -> DataFrame:
    return fi.basket_members(_ratings(spark, data_dir), basket, item)


def user_movie_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct rated movies as a sorted array."""
    return fi.baskets(_ratings(spark, data_dir), "user_id", "movie_id", out_items="movies")


USER_MOVIE_BASKETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies FROM ratings GROUP BY user_id
"""


def frequent_single_movies(spark: SparkSession, data_dir: str, support: int = 200) -> DataFrame:
    """Movies in at least ``support`` user baskets."""
    return fi.frequent_items(_members(spark, data_dir), support).select(
        F.col("item").alias("movie_id"), "freq")


FREQUENT_SINGLE_MOVIES_SQL = """
SELECT movie_id, CAST(count(DISTINCT user_id) AS BIGINT) AS freq FROM ratings
GROUP BY movie_id HAVING count(DISTINCT user_id) >= 200
"""


def _itemset_lines(result: DataFrame, path: str) -> None:
    line = F.array_join(F.transform("items", lambda x: x.cast("string")), ",")
    write_report(result, path, line, ["items"], header="Frequent itemset")


def frequent_movie_itemsets(spark: SparkSession, data_dir: str, support: int = 200,
                            out: str | None = None) -> DataFrame:
    """Every set of movies in at least ``support`` user baskets; report in tuple order."""
    result = materialize(fi.frequent_itemsets(_members(spark, data_dir), support))
    _itemset_lines(result, output_dir(spark, "frequent_movie_itemsets", out))
    return result


def movie_association_rules(spark: SparkSession, data_dir: str, support: int = 200,
                            confidence: float = 0.5, out: str | None = None) -> DataFrame:
    """Single-consequent rules over the frequent movie sets; report '(a,b),c value'."""
    sets = materialize(fi.frequent_itemsets(_members(spark, data_dir), support))
    result = materialize(fi.association_rules(sets, confidence))
    ante = F.array_join(F.transform("antecedent", lambda x: x.cast("string")), ",")
    line = F.format_string("(%s),%d %s", ante, F.col("consequent"),
                           F.col("confidence").cast("string"))
    write_report(result, output_dir(spark, "movie_association_rules", out), line,
                 ["antecedent", "consequent"], header="Confidence")
    return result


def frequent_user_itemsets(spark: SparkSession, data_dir: str, support: int = 200) -> DataFrame:
    """Every set of users found together in at least ``support`` movie baskets."""
    return fi.frequent_itemsets(_members(spark, data_dir, "movie_id", "user_id"), support)


def son_candidates(spark: SparkSession, data_dir: str, support: int = 200, chunks: int = 4,
                   slack: float = 0.98) -> DataFrame:
    """Sets locally frequent in at least one chunk of user baskets (chunk = user mod chunks)."""
    return fi.son_candidates(_members(spark, data_dir), support, chunks, slack)


def son_itemset_counts(spark: SparkSession, data_dir: str, support: int = 200, chunks: int = 4,
                       slack: float = 0.98) -> DataFrame:
    """Exact basket counts of every first-pass candidate."""
    members = _members(spark, data_dir)
    cands = materialize(fi.son_candidates(members, support, chunks, slack))
    return fi.itemset_support(members, cands)


def son_frequent_itemsets(spark: SparkSession, data_dir: str, support: int = 200, chunks: int = 4,
                          slack: float = 0.98, out: str | None = None) -> DataFrame:
    """Frequent movie sets by two partitioned passes; the same sets as one pass over all baskets."""
    counts = son_itemset_counts(spark, data_dir, support, chunks, slack)
    result = materialize(counts.filter(F.col("freq") >= support))
    _itemset_lines(result, output_dir(spark, "son_frequent_itemsets", out))
    return result


# ------------------------------------------------------------------ min-hash LSH

def _rated_sets(spark, data_dir) -> DataFrame:
    return (_ratings(spark, data_dir).filter(F.col("rating").isNotNull())
            .select("user_id", "movie_id").distinct())


def user_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-value fixed-family min-hash of each user's rated-movie set."""
    return lsh.minhash_signatures(_rated_sets(spark, data_dir), "user_id", "movie_id", 50,
                                  "linear100")


USER_MINHASH_SIGNATURES_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL),
h AS (SELECT user_id, i, CAST(1 + min(((3 * movie_id + 11 * i) % 100 + 100) % 100) AS INT) AS v
      FROM s, range(1, 51) t(i) GROUP BY user_id, i)
SELECT user_id, list(v ORDER BY i) AS signature FROM h GROUP BY user_id
"""


def universal_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-value universal-family min-hash of each user's rated-movie set."""
    return lsh.minhash_signatures(_rated_sets(spark, data_dir), "user_id", "movie_id", 50,
                                  "universal")


UNIVERSAL_MINHASH_SIGNATURES_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL),
c AS (SELECT i, (48271 * i) % 2147483647 AS a, (16807 * i * i) % 2147483647 AS b FROM range(1, 51) t(i)),
h AS (SELECT user_id, i,
             min((CAST(a AS HUGEINT) * (((movie_id % 2147483647) + 2147483647) % 2147483647) + b) % 2147483647) AS v
      FROM s, c GROUP BY user_id, i)
SELECT user_id, list(CAST(v AS BIGINT) ORDER BY i) AS signature FROM h GROUP BY user_id
"""


def user_lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(band, band_key, user_id): 10 bands of 5 signature values per user."""
    return lsh.band_buckets(user_minhash_signatures(spark, data_dir), "user_id", 10, 5)


def candidate_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs sharing at least one LSH bucket, with the number of shared bands."""
    return lsh.candidate_pairs(user_lsh_buckets(spark, data_dir), "user_id", "user_a", "user_b")


# Shared CTEs of the LSH result SQL: rated sets, fixed-family signature
# values, band keys, candidate pairs, exact Jaccard and top-3 neighbours.
_LSH_SETS = """
s AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL),
h AS (SELECT user_id, i, 1 + min(((3 * movie_id + 11 * i) % 100 + 100) % 100) AS v
      FROM s, range(1, 51) t(i) GROUP BY user_id, i),
b AS (SELECT user_id, (i - 1) // 5 AS band, list(v ORDER BY i) AS k FROM h GROUP BY user_id, (i - 1) // 5)"""
_LSH_JACCARD = _LSH_SETS + """,
p AS (SELECT x.user_id AS user_a, y.user_id AS user_b, CAST(count(*) AS INT) AS shared_bands
      FROM b x JOIN b y ON x.band = y.band AND x.k = y.k AND x.user_id < y.user_id
      GROUP BY x.user_id, y.user_id),
n AS (SELECT user_id, count(*) AS n FROM s GROUP BY user_id),
i AS (SELECT p.user_a, p.user_b, count(*) AS i FROM p JOIN s sa ON sa.user_id = p.user_a
      JOIN s sb ON sb.user_id = p.user_b AND sb.movie_id = sa.movie_id GROUP BY 1, 2),
j AS (SELECT p.user_a, p.user_b, 100.0 * COALESCE(i.i, 0) / (na.n + nb.n - COALESCE(i.i, 0)) AS jaccard
      FROM p LEFT JOIN i USING (user_a, user_b) JOIN n na ON na.user_id = p.user_a
      JOIN n nb ON nb.user_id = p.user_b)"""
_LSH_NEIGHBORS = _LSH_JACCARD + """,
sym AS (SELECT user_a AS user_id, user_b AS neighbor_id, jaccard FROM j
         UNION ALL SELECT user_b, user_a, jaccard FROM j),
nb AS (SELECT user_id, CAST(rank AS INT) AS rank, neighbor_id, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY jaccard DESC, neighbor_id DESC) AS rank
  FROM sym) WHERE rank <= 3)"""

CANDIDATE_USER_PAIRS_SQL = "WITH" + _LSH_JACCARD + "\nSELECT user_a, user_b, shared_bands FROM p"

def candidate_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Jaccard x 100 of each candidate pair's rated-movie sets."""
    return lsh.scored_candidates(user_lsh_buckets(spark, data_dir), _rated_sets(spark, data_dir),
                                 "user_id", "movie_id", "user_a", "user_b").drop("shared_bands")


CANDIDATE_PAIR_JACCARD_SQL = "WITH" + _LSH_JACCARD + "\nSELECT user_a, user_b, jaccard FROM j"

def universal_candidate_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs sharing a band of the universal-family signatures, with their Jaccard x 100."""
    buckets = lsh.band_buckets(universal_minhash_signatures(spark, data_dir), "user_id", 10, 5)
    return lsh.scored_candidates(buckets, _rated_sets(spark, data_dir), "user_id", "movie_id", "user_a", "user_b")


def _neighbors(spark, data_dir, k: int) -> DataFrame:
    return lsh.nearest_candidates(user_lsh_buckets(spark, data_dir), _rated_sets(spark, data_dir),
                                  "user_id", "movie_id", k)


def top_user_neighbors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's k most similar candidates (Jaccard desc, then neighbour id desc)."""
    return _neighbors(spark, data_dir, k)


TOP_USER_NEIGHBORS_SQL = "WITH" + _LSH_NEIGHBORS + "\nSELECT * FROM nb"

def neighbor_recommendations(spark: SparkSession, data_dir: str, k: int = 3,
                             out: str | None = None) -> DataFrame:
    """Predicted ratings for unrated movies from the k nearest neighbours; sorted CSV."""
    ratings = _ratings(spark, data_dir).filter(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating")
    neighbors = materialize(_neighbors(spark, data_dir, k))
    preds = lsh.neighbor_predictions(ratings, neighbors)
    path = output_dir(spark, "neighbor_recommendations", out)
    write_csv(preds, path, order_by=["user_id", "movie_id"], header_names=PREDICTION_HEADER)
    return _read_predictions(spark, path)


NEIGHBOR_RECOMMENDATIONS_SQL = "WITH" + _LSH_NEIGHBORS + """
SELECT nb.user_id, r.movie_id, avg(r.rating) AS rating
FROM nb JOIN ratings r ON r.user_id = nb.neighbor_id AND r.rating IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM ratings o WHERE o.user_id = nb.user_id AND o.movie_id = r.movie_id
                  AND o.rating IS NOT NULL)
GROUP BY nb.user_id, r.movie_id
"""

# ------------------------------------------------------------------ factorisation

def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based dense indexes of users and of movies, in ascending id order."""
    r = _ratings(spark, data_dir)
    users = rec.dense_index(r, "user_id").select(F.lit("user").alias("kind"), "id", "idx")
    movies = rec.dense_index(r, "movie_id").select(F.lit("movie").alias("kind"), "id", "idx")
    return users.unionByName(movies)


DENSE_ID_INDEX_SQL = """
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT user_id FROM ratings)
UNION ALL
SELECT 'movie', movie_id, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS BIGINT)
FROM (SELECT DISTINCT movie_id FROM ratings)
"""


def scaled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null rating mapped into the factorisation range, (r - 0.49) / 4.61."""
    return (_ratings(spark, data_dir).filter(F.col("rating").isNotNull())
            .select("user_id", "movie_id", rec.scale_rating("rating").alias("scaled")))


SCALED_RATINGS_SQL = """
SELECT user_id, movie_id, (rating - 0.49) / 4.61 AS scaled FROM ratings WHERE rating IS NOT NULL
"""


def _cells(spark, data_dir) -> DataFrame:
    return rec.training_cells(_ratings(spark, data_dir))


def als_user_refit(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """One ALS half step: user factors fitted against deterministic stand-in movie factors."""
    rated = _ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    movies = rec.standin_factors(rated.select("movie_id").distinct(), "movie_id", 5)
    users = rec.refit(rec.training_cells(rated), movies, "user_id", "movie_id", 5, reg, gather=rated)
    return rec.features(users, "user_id").withColumnRenamed("id", "user_id")


def als_factors(spark: SparkSession, data_dir: str, rank: int = 5, iters: int = 20,
                reg: float = 0.01) -> DataFrame:
    """Rank-5 user and movie factors after 20 alternating refits."""
    users, movies = rec.fit_factors(_cells(spark, data_dir), rank, iters, reg)
    return (rec.features(users, "user_id", rank).select(F.lit("user").alias("kind"), "id", "features")
            .unionByName(rec.features(movies, "movie_id", rank)
                         .select(F.lit("movie").alias("kind"), "id", "features")))


def als_training_rmse(spark: SparkSession, data_dir: str, rank: int = 5, iters: int = 20,
                      reg: float = 0.01) -> DataFrame:
    """Training RMSE after each ALS iteration."""
    history = rec.als_trace(_cells(spark, data_dir), rank, iters, reg)
    return spark.createDataFrame(history, "iteration int, rmse double")


def als_unrated_predictions(spark: SparkSession, data_dir: str, rank: int = 5, iters: int = 20,
                            reg: float = 0.01, out: str | None = None) -> DataFrame:
    """Rescaled factor predictions for every unrated user x movie pair; sorted CSV."""
    cells = materialize(_cells(spark, data_dir))
    users, movies = rec.fit_factors(cells, rank, iters, reg)
    preds = rec.unrated_predictions(cells, users, movies, rank)
    path = output_dir(spark, "als_unrated_predictions", out)
    write_csv(preds, path, header_names=PREDICTION_HEADER)
    return _read_predictions(spark, path)


def top_movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 5, iters: int = 20,
                              reg: float = 0.01) -> DataFrame:
    """The k unrated movies that the fitted factors score highest for each user."""
    cells = materialize(_cells(spark, data_dir))
    users, movies = rec.fit_factors(cells, rank, iters, reg)
    return rec.top_unrated(cells, users, movies, k, rank)


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each movie the k movies that the same users rated most alike, by current ratings."""
    return rec.similar_items(latest_valid_ratings(_ratings(spark, data_dir)).select("user_id", "movie_id", "rating"), k)


# ------------------------------------------------------------------ comparisons

def recommender_holdout_errors(spark: SparkSession, data_dir: str, k: int = 3, rank: int = 5, iters: int = 20,
                               reg: float = 0.01) -> DataFrame:
    """Errors of the neighbours, the factors and the plain mean on each user's last rating.

    Each user's latest current rating is held out if there is another; all three see only the rest.
    """
    cells = materialize(latest_valid_ratings(_ratings(spark, data_dir)))
    last = (cells.groupBy("user_id").agg(F.max(F.struct("rated_at", "movie_id"))["movie_id"].alias("movie_id"),
                                         F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    test = materialize(cells.join(last, ["user_id", "movie_id"]).select("user_id", "movie_id", "rating"))
    train = materialize(cells.join(test, ["user_id", "movie_id"], "left_anti").select("user_id", "movie_id", "rating"))

    near = lsh.nearest_sets(train.select("user_id", "movie_id"), "user_id", "movie_id", k)
    theirs = train.toDF("neighbor_id", "movie_id", "_theirs")
    neighbors = (test.join(near.select("user_id", "neighbor_id"), "user_id").join(theirs, ["neighbor_id", "movie_id"])
                 .groupBy("user_id", "movie_id").agg(F.avg("_theirs").alias("neighbors")))
    users, movies = rec.fit_factors(rec.training_cells(train), rank, iters, reg)
    als = (test.select("user_id", "movie_id").join(rec.features(users, "user_id", rank).toDF("user_id", "_u"), "user_id")
           .join(rec.features(movies, "movie_id", rank).toDF("movie_id", "_m"), "movie_id")
           .select("user_id", "movie_id", (rec.SCALE_SHIFT + rec.SCALE_SPAN * F.aggregate(
               F.zip_with("_u", "_m", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)).alias("als")))
    predicted = (test.join(neighbors, ["user_id", "movie_id"], "left").join(als, ["user_id", "movie_id"], "left")
                 .crossJoin(F.broadcast(train.agg(F.avg("rating").alias("mean")))))  # one row
    methods = predicted.select("rating", F.explode(F.create_map(*[
        c for m in ("mean", "neighbors", "als") for c in (F.lit(m), F.col(m))])).alias("method", "value"))
    found = methods.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_test"), F.count("value").alias("n_predicted"),
        F.sqrt(F.avg(F.pow(F.col("value") - F.col("rating"), F.lit(2)))).alias("rmse"))
    every = spark.createDataFrame([("mean",), ("neighbors",), ("als",)], "method string")
    return every.join(found, "method", "left").select(
        "method", F.coalesce("n_test", F.lit(0)).alias("n_test"), F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"), "rmse")


def exact_similar_users(spark: SparkSession, data_dir: str, threshold: float = 30) -> DataFrame:
    """All user pairs whose rated-movie sets reach a Jaccard x 100 of ``threshold``.

    ``in_fixed`` and ``in_universal`` tell which of them each min-hash family finds.
    """
    sets = materialize(_rated_sets(spark, data_dir))
    buckets = {name: lsh.band_buckets(lsh.minhash_signatures(sets, "user_id", "movie_id", 50, family), "user_id", 10, 5)
               for name, family in (("in_fixed", "linear100"), ("in_universal", "universal"))}
    return lsh.similar_sets(sets, "user_id", "movie_id", threshold, "user_a", "user_b", buckets)


def closed_movie_itemsets(spark: SparkSession, data_dir: str, support: int = 200) -> DataFrame:
    """Frequent movie sets that no larger set matches in frequency; all others follow from them."""
    return fi.closed_itemsets(materialize(fi.frequent_itemsets(_members(spark, data_dir), support)))
