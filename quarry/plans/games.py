"""Game catalogue jobs: name keys and groups, rolling-signature name LSH, evaluation
against the curated title grouping, and near-duplicate descriptions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.names import ngram_key_of, ngram_text, token_key
from quarry.operators import names as ops
from quarry.operators.graph import connected_components
from quarry.operators.lsh import text_near_duplicates
from quarry.plans._common import materialize, output_dir
from quarry.sources.sinks import write_csv, write_report, write_table
from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.text import import_csv, read_curated_clusters

NGRAM_WIDTHS = range(2, 7)


def _catalogue(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "game_catalogue")


def _names(spark, data_dir) -> DataFrame:
    return ops.distinct_names(_catalogue(spark, data_dir), "name")


def _token_keyed(spark, data_dir) -> DataFrame:
    return ops.key_names(_names(spark, data_dir), token_key("name"))


def _ngram_keyed(spark, data_dir, n: int = 6) -> DataFrame:
    squeezed = _names(spark, data_dir).select("name", ngram_text("name").alias("_text"))
    return ops.key_names(squeezed, ngram_key_of("_text", n))


def game_ngram_keys(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Character n-gram fingerprint key of each distinct game name."""
    return _ngram_keyed(spark, data_dir, n)


def _write_groups(groups: DataFrame, path: str) -> None:
    csv = groups.select(F.col("key").alias("fingerprint"),
                        F.array_join("names", ";").alias("names"), "n_names")
    write_csv(csv.orderBy(F.desc("n_names"), "fingerprint").drop("n_names"), path)


def game_key_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct game names grouped by token key; CSV 'fingerprint,names' by size then key."""
    result = materialize(ops.key_groups(_token_keyed(spark, data_dir)))
    _write_groups(result, output_dir(spark, "game_key_groups", out))
    return result


def game_ngram_key_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct game names grouped by n-gram key for each n from 2 to 6; a CSV folder 'n=<n>' each."""
    path = output_dir(spark, "game_ngram_key_groups", out)
    groups = [ops.key_groups(_ngram_keyed(spark, data_dir, n)).select(F.lit(n).alias("n"), "*")
              for n in NGRAM_WIDTHS]
    result = materialize(reduce(DataFrame.unionByName, groups))
    for n in NGRAM_WIDTHS:
        _write_groups(result.filter(F.col("n") == n), f"{path}/n={n}")
    return result


def key_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of key groups, groups merging 2+ names, and the five largest keys."""
    return ops.cluster_summary(ops.key_groups(_token_keyed(spark, data_dir)), top=5)


def rolling_key_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-value order-sensitive signature of each distinct non-empty game token key."""
    return ops.key_signatures(_token_keyed(spark, data_dir), 60)


def similar_game_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game name pairs whose token-key signatures agree on one of 20 bands of 3."""
    return ops.similar_names(_token_keyed(spark, data_dir))


def similar_game_names_ngram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game name pairs whose 6-gram-key signatures agree on one of 20 bands of 3."""
    return ops.similar_names(_ngram_keyed(spark, data_dir, 6))


def lone_game_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game names alone in their bucket in at least one band of the token signatures."""
    return ops.lone_names(_token_keyed(spark, data_dir))


def gold_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs that the curated title grouping (title_ref) puts together."""
    cat = _catalogue(spark, data_dir).filter(F.col("name").isNotNull())
    return ops.group_pairs(cat, "title_ref", "name")


def name_lsh_pair_metrics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Precision and recall of token and 6-gram name LSH against the title grouping.

    Report: one 'Precision=p<TAB>Recall=r' line per key type.
    """
    gold = materialize(gold_title_pairs(spark, data_dir))
    token = ops.pair_metrics(similar_game_names(spark, data_dir), gold, "token")
    ngram = ops.pair_metrics(similar_game_names_ngram(spark, data_dir), gold, "ngram6")
    result = materialize(token.unionByName(ngram))
    line = F.format_string("Precision=%s\tRecall=%s", F.col("precision").cast("string"),
                           F.col("recall").cast("string"))
    write_report(result, output_dir(spark, "name_lsh_pair_metrics", out), line, ["key_type"])
    return result


def name_lsh_pair_metrics_by_n(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Precision and recall of name LSH for the token key and n-gram keys of each width from 2 to 6.

    Report: one 'size=n<TAB>Precision=p<TAB>Recall=r' line per key type, the token key without size.
    """
    gold = materialize(gold_title_pairs(spark, data_dir))
    metrics = [ops.pair_metrics(similar_game_names(spark, data_dir), gold, "token")]
    metrics += [ops.pair_metrics(ops.similar_names(_ngram_keyed(spark, data_dir, n)), gold, f"ngram{n}")
                for n in NGRAM_WIDTHS]
    result = materialize(reduce(DataFrame.unionByName, metrics))
    size = F.regexp_extract("key_type", "([0-9]*)$", 1)
    line = F.concat(F.when(size != "", F.concat(F.lit("size="), size, F.lit("\t"))).otherwise(""),
                    F.format_string("Precision=%s\tRecall=%s", F.col("precision").cast("string"),
                                    F.col("recall").cast("string")))
    write_report(result, output_dir(spark, "name_lsh_pair_metrics_by_n", out), line, ["key_type"])
    return result


def game_about_near_duplicates(spark: SparkSession, data_dir: str,
                               threshold: float = 0.8) -> DataFrame:
    """App pairs whose descriptions' 3-word shingle sets have Jaccard >= threshold."""
    about = _catalogue(spark, data_dir).filter(F.col("about").isNotNull())
    pairs = text_near_duplicates(about, "app_id", "about", threshold)
    return pairs.select(F.col("_a").alias("app_a"), F.col("_b").alias("app_b"), "jaccard")


def game_title_resolution(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Listings grouped into titles by equal name keys and near-duplicate descriptions.

    Listings with one key, or with one description, are tied to the first of them, so a large
    group costs one link a member; only different descriptions are compared. ``canonical`` is
    the name that most of a title's listings have, ties to the smallest.
    """
    listings = materialize(_catalogue(spark, data_dir).select(
        "app_id", "name", token_key("name").alias("key"), F.sha2("about", 256).alias("text")))

    def tied(col: str) -> DataFrame:
        own = listings.select("app_id", col).filter(F.length(col) > 0)
        first = own.groupBy(col).agg(F.min("app_id").alias("first"))
        return own.join(first, col).select(F.col("first").alias("u"), F.col("app_id").alias("v"))

    texts = materialize(tied("text"))
    firsts = texts.filter("u = v").select(F.col("u").alias("app_id"))
    different = _catalogue(spark, data_dir).join(firsts, "app_id", "left_semi")
    alike = text_near_duplicates(different, "app_id", "about", threshold).select("_a", "_b")
    links = materialize(tied("key").union(texts).union(alike).filter("u != v").distinct())
    titles = connected_components(links).select(F.col("person").alias("app_id"), "component")
    found = materialize(listings.join(titles, "app_id", "left").select(
        "app_id", "name", F.coalesce("component", "app_id").alias("title_id")))
    names = (found.filter(F.col("name").isNotNull()).groupBy("title_id", "name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("title_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("canonical")))
    return found.join(names, "title_id", "left").select("app_id", "title_id", "canonical")


def import_listings(spark: SparkSession, paths: str | list[str], out: str | None = None) -> DataFrame:
    """Store listings from exported CSV files as a typed table, every text as it was."""
    path = output_dir(spark, "listings", out)
    write_table(import_csv(spark, paths, SCHEMAS["game_catalogue"]), path)
    return spark.read.parquet(path)


def curated_cluster_lines(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Curated name clusters as lines 'canonical:name(n),name(n)'; report sorted by canonical name.

    Names come by n, the largest first, then by name. Clusters without a name are dropped.
    """
    curated = read_curated_clusters(spark, path).filter(F.size("choices") > 0)
    ordered = F.array_sort(F.transform("choices", lambda c: F.struct((-c["n"]).alias("less"), c["name"].alias("name"))))
    variants = F.transform(ordered, lambda c: F.struct(c["name"].alias("name"), (-c["less"]).alias("n")))
    lines = ops.cluster_lines(curated.select(F.struct("title_ref", "canonical").alias("key"), "canonical",
                                             variants.alias("variants")))
    result = materialize(lines.select("key.title_ref", "key.canonical", "line"))
    write_report(result, output_dir(spark, "curated_clusters", out), F.col("line"), ["canonical", "title_ref"])
    return result


GOLD_TITLE_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT title_ref, name FROM game_catalogue WHERE name IS NOT NULL)
SELECT DISTINCT a.name AS name_a, b.name AS name_b
FROM m a JOIN m b ON a.title_ref = b.title_ref AND a.name < b.name
"""

