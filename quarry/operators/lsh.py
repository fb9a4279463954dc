"""Min-hash signatures, LSH banding, candidate pairs, exact Jaccard and neighbours.

Banding turns similarity search into equi-joins on (band, band_key); the
skew-safe pair generator handles buckets that hold a large share of the ids
(the fixed modulo-100 family makes such buckets common).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import hashing
from quarry.operators import blocks
from quarry.operators.pairs import pairs_within_groups
from quarry.operators.recommend import dense_index, item_lists
from quarry.session import shared_dir

FAMILIES = {"linear100": hashing.linear100_terms, "universal": hashing.universal_terms}


def minhash_signatures(df: DataFrame, id_col: str, item_col: str, n: int = 50,
                       family: str = "linear100") -> DataFrame:
    """(id, signature): ``n`` min-hash values of each id's item set, one aggregate pass."""
    terms = FAMILIES[family](F.col(item_col), n)
    return df.groupBy(id_col).agg(F.array(*terms).alias("signature"))


def band_buckets(signatures: DataFrame, id_col: str, bands: int, rows: int) -> DataFrame:
    """(band 1..bands, band_key, id): slice ``rows`` consecutive values per band."""
    slices = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                         lambda b: F.slice("signature", b * rows + 1, rows))
    return signatures.select(id_col, F.posexplode(slices).alias("_b", "band_key")).select(
        (F.col("_b") + 1).cast("int").alias("band"), "band_key", id_col)


def _shared_buckets(buckets: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """(_bucket, band, id) for buckets of two or more ids, each with its own number; and the number of bands."""
    shared_dir(buckets.sparkSession)
    sizes = buckets.groupBy("band", "band_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    numbers = sizes.select("band", "band_key", F.monotonically_increasing_id().alias("_bucket")).checkpoint(eager=True)
    placed = buckets.join(numbers.hint("merge"), ["band", "band_key"]).select("_bucket", "band", id_col).checkpoint(eager=True)
    return placed, placed.agg(F.max("band")).first()[0] or 1


def _bucket_of(bands: int) -> list:
    """An id's bucket in each band, null where it is alone, as aggregates."""
    return [F.max(F.when(F.col("band") == i, F.col("_bucket"))).alias(f"_k{i}") for i in range(1, bands + 1)]


def candidate_pairs(buckets: DataFrame, id_col: str, a: str, b: str) -> DataFrame:
    """(a, b, shared_bands) for ids a < b sharing at least one bucket.

    Each id carries its buckets in all bands. So a pair is counted where it first meets and
    dropped where it meets again, and the pairs, which can far outnumber the ids, aren't shuffled.
    """
    placed, bands = _shared_buckets(buckets, id_col)
    keys = [f"_k{i}" for i in range(1, bands + 1)]
    rows = placed.join(placed.groupBy(id_col).agg(*_bucket_of(bands)).hint("merge"), id_col)
    pairs = pairs_within_groups(rows, ["_bucket", "band"], id_col, carry=keys)
    first = F.coalesce(*[F.when(F.col(f"{k}_a") == F.col(f"{k}_b"), i + 1) for i, k in enumerate(keys)])
    shared = sum((F.coalesce((F.col(f"{k}_a") == F.col(f"{k}_b")).cast("int"), F.lit(0)) for k in keys), F.lit(0))
    return pairs.filter(first == F.col("band")).select(
        F.col(f"{id_col}_a").alias(a), F.col(f"{id_col}_b").alias(b), shared.alias("shared_bands"))


def _jaccard(left: blocks.Rows, right: blocks.Rows):
    """(rows, matrix of Jaccard x 100) for stripes of ``left``."""
    for rows, common in blocks.products(left, right):
        common = common.astype(np.float64)
        yield rows, common * 100.0 / (left.sizes[rows, None] + right.sizes[None, :] - common)


def _shared(left: blocks.Rows, right: blocks.Rows, rows: slice, keys: range) -> np.ndarray:
    """In how many of the bands ``keys`` each two rows share a bucket."""
    found = np.zeros((rows.stop - rows.start, right.n), np.int32)
    for i in keys:
        found += left.keys[i, rows, None] == right.keys[i]
    return found


def _ordered(left: blocks.Rows, right: blocks.Rows, rows: slice, at: tuple[np.ndarray, np.ndarray]):
    """The smaller and the larger id of the pairs ``at`` (row, column) of a stripe."""
    x, y = left.ids[rows][at[0]], right.ids[at[1]]
    return np.minimum(x, y), np.maximum(x, y)


def _bucket_cells(buckets: DataFrame, members: DataFrame, id_col: str, item_col: str, cell_rows: int) -> tuple[DataFrame, int]:
    placed, bands = _shared_buckets(buckets, id_col)
    keys = placed.groupBy(F.col(id_col).alias("id")).agg(*_bucket_of(bands)).select(
        "id", F.array(*[f"_k{i}" for i in range(1, bands + 1)]).alias("keys"))
    rows = item_lists(members, id_col, item_col).join(keys, "id").checkpoint(eager=True)
    cells = blocks.cells_within_groups(placed.withColumnRenamed(id_col, "id"), "_bucket", "id", cell_rows)
    return cells.join(rows, "id"), bands


def scored_candidates(buckets: DataFrame, members: DataFrame, id_col: str, item_col: str, a: str, b: str,
                      cell_rows: int = 4000) -> DataFrame:
    """(a, b, shared_bands, jaccard): ``candidate_pairs`` with the exact Jaccard x 100 of their item sets.

    ``members`` holds distinct (id, item) with whole-number ids. The sets travel to the buckets and
    are compared there, so disk holds sets and never pairs.
    """
    cells, bands = _bucket_cells(buckets, members, id_col, item_col, cell_rows)

    def keep(key, left, right, same):
        band = key[1] - 1
        for rows, jaccard in _jaccard(left, right):
            new = _shared(left, right, rows, range(band)) == 0
            if same:
                new &= left.ids[rows, None] < right.ids
            at = np.nonzero(new)
            shared = 1 + _shared(left, right, rows, range(band + 1, bands))[at]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*_ordered(left, right, rows, at), shared, jaccard[at]))],
                                             [a, b, "shared_bands", "jaccard"])

    return blocks.compare(cells, ["_bucket", "band", "_s", "_t"], keep, f"{a} long, {b} long, shared_bands int, jaccard double")


def nearest_candidates(buckets: DataFrame, members: DataFrame, id_col: str, item_col: str, k: int = 3,
                       cell_rows: int = 4000) -> DataFrame:
    """(user_id, rank, neighbor_id, jaccard): ``top_neighbors`` of ``scored_candidates``.

    Each cell passes on only the best ``k`` of each of its ids.
    """
    cells, _ = _bucket_cells(buckets, members, id_col, item_col, cell_rows)

    def keep(key, left, right, same):
        for rows, jaccard in _jaccard(left, right):
            jaccard[_shared(left, right, rows, range(key[1] - 1)) > 0] = -1
            if same:
                jaccard[left.ids[rows, None] == right.ids] = -1
            sides = [(left.ids[rows], right.ids, jaccard)] + ([] if same else [(right.ids, left.ids[rows], jaccard.T)])
            for own, others, scores in sides:
                values = scores.copy()
                row, column = blocks.best(values, k)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (own[row], others[column], scores[row, column]))],
                                                 ["user_id", "neighbor_id", "jaccard"])

    found = blocks.compare(cells, ["_bucket", "band", "_s", "_t"], keep,
                           "user_id long, neighbor_id long, jaccard double", descending=True)
    return _ranked(found, k)


def pair_jaccard(pairs: DataFrame, members: DataFrame, a: str, b: str, id_col: str,
                 item_col: str) -> DataFrame:
    """Exact Jaccard x 100 of the item sets of each pair, by joins only.

    ``members`` holds distinct (id, item). Items get dense numbers, and each set is
    packed into 64-bit words, one row (id, word, bits) each. A pair joins the words of
    its smaller set with the same words of the larger one and adds up their common
    bits, so no set is gathered into one row.
    """
    shared_dir(pairs.sparkSession)
    index = dense_index(members, item_col).toDF("_own", "idx")
    bit = F.expr("shiftleft(1L, cast(idx % 64 as int))")
    words = (members.join(index, F.col(item_col) == F.col("_own")).select(
                F.col(id_col).alias("_id"), F.expr("idx div 64").alias("_word"), bit.alias("_bit"))
             .groupBy("_id", "_word").agg(F.bit_or("_bit").alias("_bits")).checkpoint(eager=True))
    sizes = words.groupBy("_id").agg(F.sum(F.bit_count("_bits")).alias("_n"))
    a_smaller = F.col("_na") <= F.col("_nb")
    # The sized pairs feed both the intersection and the final join; they hold
    # a few longs per pair, so they are computed once into the checkpoint folder.
    sized = (pairs.select(a, b).join(sizes.toDF(a, "_na"), a).join(sizes.toDF(b, "_nb"), b)
             .withColumn("_small", F.when(a_smaller, F.col(a)).otherwise(F.col(b)))
             .withColumn("_large", F.when(a_smaller, F.col(b)).otherwise(F.col(a)))
             .checkpoint(eager=True))
    common = (sized.select(a, b, "_small", "_large").join(words.toDF("_small", "_word", "_s"), "_small")
              .join(words.toDF("_large", "_word", "_l"), ["_large", "_word"])
              .groupBy(a, b).agg(F.sum(F.bit_count(F.col("_s").bitwiseAND(F.col("_l")))).alias("_i")))
    scored = sized.join(common, [a, b], "left").withColumn("_i", F.coalesce("_i", F.lit(0)))
    union = F.col("_na") + F.col("_nb") - F.col("_i")
    return scored.select(a, b, (F.col("_i") * 100.0 / union).alias("jaccard"))


def top_neighbors(scored: DataFrame, a: str, b: str, k: int = 3) -> DataFrame:
    """(user_id, rank, neighbor_id, jaccard): best ``k`` per id by similarity
    descending, then neighbour id descending. A pair makes each side a candidate."""
    both = scored.select(F.col(a).alias("user_id"), F.col(b).alias("neighbor_id"), "jaccard") \
        .unionByName(scored.select(F.col(b).alias("user_id"), F.col(a).alias("neighbor_id"),
                                   "jaccard"))
    return _ranked(both, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.desc("jaccard"), F.desc("neighbor_id"))
    return (found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "neighbor_id", "jaccard"))


def neighbor_predictions(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Mean of the neighbours' ratings for items the user has not rated.

    ``ratings`` is (user_id, movie_id, rating) with non-null ratings, repeats
    kept (each repeat enters the mean); ``neighbors`` is (user_id, neighbor_id).
    """
    nr = ratings.select(F.col("user_id").alias("neighbor_id"), "movie_id", "rating")
    cand = neighbors.select("user_id", "neighbor_id").join(nr, "neighbor_id")
    own = ratings.select("user_id", "movie_id").distinct()
    return (cand.join(own, ["user_id", "movie_id"], "left_anti")
            .groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating")))


def nearest_sets(members: DataFrame, id_col: str, item_col: str, k: int = 3) -> DataFrame:
    """(user_id, rank, neighbor_id, jaccard) of each id's best candidates, for distinct (id, item) rows.

    Candidates share one of 10 bands of 5 values of the fixed-family signature.
    """
    shared_dir(members.sparkSession)
    members = members.checkpoint(eager=True)
    buckets = band_buckets(minhash_signatures(members, id_col, item_col), id_col, 10, 5)
    return nearest_candidates(buckets, members, id_col, item_col, k)


def similar_sets(members: DataFrame, id_col: str, item_col: str, threshold: float, a: str, b: str,
                 buckets: dict[str, DataFrame] | None = None, cell_rows: int = 4000) -> DataFrame:
    """(a, b, jaccard x 100) of every pair of ids whose item sets reach ``threshold``, none missed.

    ``members`` holds distinct (id, item) with whole-number ids. For each name in ``buckets`` a
    column tells whether the pair shares one of those buckets. Sets are compared in blocks of
    like size, and blocks whose sizes alone rule out the threshold never meet.
    """
    shared_dir(members.sparkSession)
    lists = item_lists(members, id_col, item_col).checkpoint(eager=True)
    sized = lists.groupBy("id").agg(F.sum(F.size("items")).alias("_n"))
    keys, spans, at = [], {}, 0
    for name, own in (buckets or {}).items():
        placed, bands = _shared_buckets(own, id_col)
        found = placed.groupBy(F.col(id_col).alias("id")).agg(*_bucket_of(bands))
        sized = sized.join(found.toDF("id", *[f"_{name}{i}" for i in range(bands)]), "id", "left")
        keys += [f"_{name}{i}" for i in range(bands)]
        spans[name], at = slice(at, at + bands), at + bands
    sized = sized.select("id", "_n", F.array(*keys).cast("array<bigint>").alias("keys")).checkpoint(eager=True)
    blocked = (sized.repartitionByRange(max(1, -(-sized.count() // cell_rows)), "_n", "id")
               .withColumn("_block", F.spark_partition_id()).checkpoint(eager=True))
    sizes = blocked.groupBy("_block").agg(F.min("_n").alias("_least"), F.max("_n").alias("_most")).checkpoint(eager=True)
    meet = (sizes.toDF("_s", "_l", "_most").crossJoin(sizes.toDF("_t", "_least", "_m"))
            .filter((F.col("_s") <= F.col("_t")) & (F.col("_most") >= F.col("_least") * (threshold / 100 - 1e-9))))
    sides = meet.select("_s", "_t", F.col("_s").alias("_block"), F.lit(False).alias("_right")).unionByName(
        meet.filter("_s < _t").select("_s", "_t", F.col("_t").alias("_block"), F.lit(True).alias("_right")))
    # A few numbers for each two blocks.
    cells = blocked.join(lists, "id").join(F.broadcast(sides), "_block").drop("_n", "_block")
    if not keys:
        cells = cells.drop("keys")

    def keep(key, left, right, same):
        for rows, jaccard in _jaccard(left, right):
            x, y = np.nonzero(jaccard >= threshold)
            if same:
                once = left.ids[rows][x] < right.ids[y]
                x, y = x[once], y[once]
            flags = [(left.keys[own, rows][:, x] == right.keys[own][:, y]).any(axis=0) for own in spans.values()]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*_ordered(left, right, rows, (x, y)), jaccard[x, y], *flags))],
                                             [a, b, "jaccard", *spans])

    schema = f"{a} long, {b} long, jaccard double" + "".join(f", {name} boolean" for name in spans)
    return blocks.compare(cells, ["_s", "_t"], keep, schema)


# ------------------------------------------------------------ text near duplicates

# Word separators: Unicode white space plus the ASCII information separators.
WORD_SEPARATOR = r"(?U)[\s\x{1C}-\x{1F}]+"


def text_words(text_col: str):
    """The lower-cased words of a text, split on white space."""
    return F.array_remove(F.split(F.lower(F.col(text_col)), WORD_SEPARATOR), "")


def word_shingles(words_col: str, width: int = 3):
    """Distinct ``width``-word shingles of a word array (empty under ``width`` words).

    ``words_col`` must name a projected column, not the splitting expression:
    the shingles are built by a lambda per word position, and an expression in
    its place would be split again for every position.
    """
    words = F.col(words_col)
    last = F.size(words) - width + 1
    return F.when(last >= 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(words, i, width), " "))
    )).otherwise(F.array().cast("array<string>"))


def bands_for(threshold: float, hashes: int = 100, recall: float = 0.995) -> tuple[int, int]:
    """(bands, rows per band) with the most rows that still find pairs at ``threshold``.

    Two sets of Jaccard J share one of b bands of r rows with chance 1 - (1 - J^r)^b.
    """
    rows = max((r for r in range(2, hashes + 1)
                if 1 - (1 - threshold ** r) ** (hashes // r) >= recall), default=1)
    return hashes // rows, rows


def text_near_duplicates(df: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         width: int = 3, hashes: int = 100) -> DataFrame:
    """(id_a, id_b, jaccard) for texts whose shingle-set Jaccard is at least ``threshold``.

    Candidates come from universal min-hash banding over whole texts, with bands that find
    a pair at the threshold with a chance of at least 99.5%; every candidate is verified with
    the exact Jaccard of its shingle sets, so no pair below the threshold survives.
    """
    bands, rows = bands_for(threshold, hashes)
    # A text has shingles exactly when it has ``width`` words; filtering on the
    # words keeps the shingle lambda out of the pushed-down predicate.
    words = df.select(id_col, text_words(text_col).alias("_w")).filter(F.size("_w") >= width)
    # The shingle sets are written once to the checkpoint folder: they feed the
    # signatures and the exact scoring, and exploding an array that a lambda
    # builds in the same code-generated stage is far slower than reading it back.
    shared_dir(df.sparkSession)
    sh = words.select(id_col, word_shingles("_w", width).alias("_sh")).checkpoint(eager=True)
    exploded = sh.select(id_col, F.explode("_sh").alias("_s")).select(
        id_col, F.xxhash64("_s").alias("_h"))
    # Signatures are small (bands * rows ints per text) and feed both sides of
    # the bucket self-join, so they too are computed once.
    sigs = minhash_signatures(exploded, id_col, "_h", bands * rows, "universal").checkpoint(eager=True)
    cands = candidate_pairs(band_buckets(sigs, id_col, bands, rows), id_col, "_a", "_b")
    left = sh.select(F.col(id_col).alias("_a"), F.col("_sh").alias("_sa"))
    right = sh.select(F.col(id_col).alias("_b"), F.col("_sh").alias("_sb"))
    scored = cands.select("_a", "_b").join(left, "_a").join(right, "_b").select(
        "_a", "_b",
        (F.size(F.array_intersect("_sa", "_sb")).cast("double")
         / F.size(F.array_union("_sa", "_sb"))).alias("jaccard"))
    return scored.filter(F.col("jaccard") >= threshold)
