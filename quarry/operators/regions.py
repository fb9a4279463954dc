"""Strongly connected components of a directed graph and what lies before and behind the largest.

All searches move a frontier: each round joins only the vertices found last with the
edges, so the work of a search grows with the edges it crosses. The number of rounds
follows the longest shortest path, which is short in link graphs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import vertices, with_label_value
from quarry.session import shared_dir

# A search folds what it has found into one table after this many rounds.
FOLD_ROUNDS = 16


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reversed_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) with every edge turned round."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def reachable(edges: DataFrame, start: DataFrame) -> DataFrame:
    """(page): ``start`` (distinct pages) and all that its pages reach along the edges."""
    frontier = _checkpoint(start.select("page"))
    found = [frontier]
    while not frontier.isEmpty():
        step = edges.join(frontier, F.col("src") == F.col("page"), "left_semi").select(F.col("dst").alias("page")).distinct()
        frontier = _checkpoint(step.join(reduce(DataFrame.union, found), "page", "left_anti"))
        found.append(frontier)
        if len(found) > FOLD_ROUNDS:
            found = [_checkpoint(reduce(DataFrame.union, found))]
    return reduce(DataFrame.union, found)


def _cyclic(edges: DataFrame) -> DataFrame:
    """``edges`` without those at pages that no edge enters or none leaves, for as long as that removes many."""
    count = edges.count()
    while count:
        kept = (edges.join(edges.select(F.col("dst").alias("_in")), F.col("src") == F.col("_in"), "left_semi")
                .join(edges.select(F.col("src").alias("_out")), F.col("dst") == F.col("_out"), "left_semi"))
        edges = _checkpoint(kept)
        before, count = count, edges.count()
        if count > 0.9 * before:
            break
    return edges


def _strongest_origin(edges: DataFrame) -> DataFrame:
    """(page, label): the best linked page from which each page can be reached, itself included.

    Labels order by the product of in- and out-links, the largest first, then by name.
    A page hands its label on only after a round that improved it.
    """
    out_d = edges.groupBy(F.col("src").alias("page")).agg(F.count(F.lit(1)).alias("o"))
    in_d = edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("i"))
    weight = F.coalesce(-F.col("o") * F.col("i"), F.lit(0)).alias("weight")
    labels = _checkpoint(out_d.join(in_d, "page", "full").select(
        "page", F.struct(weight, F.col("page").alias("root")).alias("label")))
    moved = labels
    while not moved.isEmpty():
        offered = (edges.join(moved, F.col("src") == F.col("page")).groupBy(F.col("dst").alias("page"))
                   .agg(F.min("label").alias("_new")))
        step = _checkpoint(labels.join(offered, "page", "left").select(
            "page", F.coalesce(F.least("label", "_new"), "label").alias("label"),
            F.coalesce(F.col("_new") < F.col("label"), F.lit(False)).alias("moved")))
        labels, moved = step.drop("moved"), step.filter("moved").drop("moved")
    return labels.select("page", F.col("label.root").alias("label"))


def strong_components(edges: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """(page, component, size) of every endpoint of the distinct (src, dst) ``edges``.

    Two pages share a component if each reaches the other; ``component`` is its smallest
    page. Each round sets aside pages that start or end paths, gives every page the label of
    the best linked page that reaches it, and searches back from these pages among equal
    labels: what is found there forms their components. The best linked page of a link
    graph lies in its giant component, so one round settles most pages.
    """
    pages = _checkpoint(vertices(edges))
    left = _checkpoint(edges.filter("src != dst").select("src", "dst"))
    settled = []
    while True:
        left = _cyclic(left)
        if left.isEmpty():
            break
        labels = _strongest_origin(left)
        inner = _checkpoint(left.join(labels.toDF("src", "_a"), "src").join(labels.toDF("dst", "_b"), "dst")
                            .filter("_a = _b").select("src", "dst"))
        found = reachable(reversed_edges(inner), labels.filter("page = label"))
        found = _checkpoint(labels.join(found, "page", "left_semi"))
        settled.append(found)
        gone = found.select(F.col("page").alias("_gone"))
        left = _checkpoint(inner.join(gone, F.col("src") == F.col("_gone"), "left_anti")
                           .join(gone, F.col("dst") == F.col("_gone"), "left_anti"))
    if not settled:
        return pages.select("page", F.col("page").alias("component"), F.lit(1).cast("long").alias("size"))
    labels = _checkpoint(reduce(DataFrame.union, settled))
    values = _checkpoint(labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min("page").alias("value")))
    joined = with_label_value(labels, values, hot_rows).select("page", F.col("value").alias("component"), F.col("n").alias("size"))
    return pages.join(joined, "page", "left").select(
        "page", F.coalesce("component", "page").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))


def core_regions(edges: DataFrame) -> DataFrame:
    """(page, component, size, region): where each page lies relative to the largest component.

    ``region`` is "core" for its pages, "in" for others that reach it, "out" for others that
    it reaches and "other" for the rest. Of equally large components, the one with the
    smallest page is the core.
    """
    parts = _checkpoint(strong_components(edges))
    largest = parts.orderBy(F.desc("size"), "component").select("component").first()
    if largest is None:
        return parts.withColumn("region", F.lit("other"))
    core = parts.filter(F.col("component") == largest["component"]).select("page")
    links = _checkpoint(edges.filter("src != dst").select("src", "dst"))
    after = reachable(links, core).select("page", F.lit(True).alias("_after"))
    before = reachable(reversed_edges(links), core).select("page", F.lit(True).alias("_before"))
    region = (F.when(F.col("component") == largest["component"], "core").when(F.col("_before"), "in")
              .when(F.col("_after"), "out").otherwise("other"))
    return (parts.join(after, "page", "left").join(before, "page", "left")
            .select("page", "component", "size", region.alias("region")))
