"""Name clustering and entity resolution over keyed name columns.

Keys are computed once per distinct name (never per input row), and band
signatures once per distinct key. Pairs are found between keys, then
expanded to names, so names that share a key (which share every band) do not
multiply the pair work by the number of bands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.names import code_points, rolling_signature_codes
from quarry.operators.lsh import band_buckets, candidate_pairs
from quarry.operators.pairs import pairs_within_groups
from quarry.operators.partitions import spread
from quarry.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_names(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` as ``name``."""
    return df.select(F.col(col).alias("name")).filter(F.col("name").isNotNull()).distinct()


def key_names(names: DataFrame, key: Column) -> DataFrame:
    """(name, key) for every distinct name; ``key`` is an expression over ``name``."""
    return names.select("name", key.alias("key"))


def key_groups(keyed: DataFrame) -> DataFrame:
    """(key, names sorted by code point, n_names); singletons included."""
    return keyed.groupBy("key").agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.count(F.lit(1)).alias("n_names"))


def cluster_summary(groups: DataFrame, top: int = 5) -> DataFrame:
    """One row: groups, groups with 2+ names, keys of the ``top`` largest (size desc, key)."""
    stats = groups.agg(F.count(F.lit(1)).alias("n_groups"),
                       F.count_if(F.col("n_names") >= 2).alias("n_multi"))
    largest = (groups.orderBy(F.desc("n_names"), F.asc("key")).limit(top)
               .agg(F.sort_array(F.collect_list(F.struct(-F.col("n_names"), F.col("key"))))
                    .alias("_l")))
    return stats.crossJoin(largest).select(
        "n_groups", "n_multi",
        F.coalesce(F.transform("_l", lambda s: s["key"]),
                   F.array().cast("array<string>")).alias("largest"))


def name_clusters(counts: DataFrame) -> DataFrame:
    """Clusters of spellings: input (name, n, key), one row per key with 2+ names.

    variants are (name, n) by n descending then name; canonical is the first.
    """
    grouped = counts.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("name"))))
        .alias("_v"),
        F.count(F.lit(1)).alias("n_variants"))
    variants = F.transform("_v", lambda s: F.struct(s["name"].alias("name"),
                                                    (-s["neg"]).alias("n")))
    return (grouped.filter(F.col("n_variants") >= 2)
            .select("key", F.element_at("_v", 1)["name"].alias("canonical"),
                    variants.alias("variants"), "n_variants"))


def cluster_lines(clusters: DataFrame) -> DataFrame:
    """(key, line): 'canonical:name(n),name(n)' with variants in cluster order."""
    parts = F.transform("variants", lambda v: F.format_string("%s(%d)", v["name"], v["n"]))
    return clusters.select("key", F.concat(F.col("canonical"), F.lit(":"),
                                           F.array_join(parts, ",")).alias("line"))


def key_signatures(keyed: DataFrame, n: int = 60) -> DataFrame:
    """(key, signature) for each distinct non-empty key."""
    keys = keyed.select("key").filter(F.length("key") > 0).distinct()
    codes = keys.select("key", code_points("key").alias("_codes"))
    return codes.select("key", rolling_signature_codes("_codes", n).alias("signature"))


def similar_names(keyed: DataFrame, bands: int = 20, rows: int = 3) -> DataFrame:
    """(name_a, name_b, shared_bands) for names whose key signatures agree on a band.

    ``keyed`` is (name, key) with distinct names; empty keys are left out. Signatures are
    computed once, and numbers stand for the keys until their names are needed.
    """
    keyed = _checkpoint(keyed.filter(F.length("key") > 0))
    # Signatures take long for their size, so many tasks share even a few megabytes of keys.
    signatures = _checkpoint(key_signatures(spread(keyed, "key", rows=100_000), bands * rows)
                             .withColumn("_id", F.monotonically_increasing_id()))
    key_pairs = candidate_pairs(band_buckets(signatures, "_id", bands, rows), "_id", "id_a", "id_b")
    # Names and pairs are both too many to send either to every task.
    names = _checkpoint(keyed.join(signatures.select("key", "_id").hint("merge"), "key").select("_id", "name"))
    across = (key_pairs.join(names.toDF("id_a", "n1").hint("merge"), "id_a").join(names.toDF("id_b", "n2").hint("merge"), "id_b")
              .select(F.least("n1", "n2").alias("name_a"), F.greatest("n1", "n2").alias("name_b"), "shared_bands"))
    within = pairs_within_groups(names, ["_id"], "name").select(
        "name_a", "name_b", F.lit(bands).cast("int").alias("shared_bands"))
    return across.unionByName(within)


def lone_names(keyed: DataFrame, bands: int = 20, rows: int = 3) -> DataFrame:
    """(name, lone_bands): names alone in their bucket in at least one band."""
    keyed = keyed.filter(F.length("key") > 0)
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_names"),
                                       F.min("name").alias("name"))
    buckets = band_buckets(key_signatures(keyed, bands * rows), "key", bands, rows)
    sized = buckets.join(per_key, "key")
    totals = sized.groupBy("band", "band_key").agg(F.sum("_names").alias("_size"))
    alone = sized.filter(F.col("_names") == 1).join(
        totals.filter(F.col("_size") == 1), ["band", "band_key"], "left_semi")
    return alone.groupBy("name").agg(F.count(F.lit(1)).cast("int").alias("lone_bands"))


def group_pairs(df: DataFrame, group_col: str, name_col: str) -> DataFrame:
    """Distinct (name_a, name_b), a < b, of names sharing a group value."""
    members = df.select(group_col, F.col(name_col).alias("name")).distinct()
    return (pairs_within_groups(members, [group_col], "name")
            .select("name_a", "name_b").distinct())


def pair_metrics(predicted: DataFrame, gold: DataFrame, label: str) -> DataFrame:
    """One row: predicted, gold, true_positives, precision and recall (null on 0 denominators)."""
    p = predicted.select("name_a", "name_b").distinct().withColumn("_p", F.lit(1))
    g = gold.select("name_a", "name_b").distinct().withColumn("_g", F.lit(1))
    both = p.join(g, ["name_a", "name_b"], "full")
    stats = both.agg(F.count("_p").alias("predicted"), F.count("_g").alias("gold"),
                     F.count_if(F.col("_p").isNotNull() & F.col("_g").isNotNull())
                     .alias("true_positives"))
    return stats.select(
        F.lit(label).alias("key_type"), "predicted", "gold", "true_positives",
        F.try_divide(F.col("true_positives").cast("double"), F.col("predicted")).alias("precision"),
        F.try_divide(F.col("true_positives").cast("double"), F.col("gold")).alias("recall"))
