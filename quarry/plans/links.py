"""Link-graph jobs over crawled web links: clean edge table, degrees, PageRank
in two variants and HITS.

Page ids are compared exactly as stored (strings; string order is not numeric
order). Edges are de-duplicated once and every iterative job checkpoints its
state per round.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, regions
from quarry.plans._common import materialize, output_dir
from quarry.sources.sinks import write_report, write_table
from quarry.sources.tables import read_table
from quarry.sources.text import read_edges


def _edges(spark, data_dir) -> DataFrame:
    return graph.directed_edges(read_table(spark, data_dir, "web_links"))


def clean_link_edges(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the distinct directed edges (broken and repeated links dropped)."""
    path = os.path.join(output_dir(spark, "clean_link_edges", out), "edges")
    edges = _edges(spark, data_dir).select(F.col("src").alias("src_page"),
                                           F.col("dst").alias("dst_page"))
    write_table(edges, path)
    return spark.read.schema("src_page string, dst_page string").parquet(path)


CLEAN_LINK_EDGES_SQL = """
SELECT DISTINCT src_page, dst_page FROM web_links WHERE dst_page IS NOT NULL AND src_page IS NOT NULL
"""


def link_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree and in-degree of every page that ends an edge."""
    return graph.degrees(_edges(spark, data_dir))


LINK_ADJACENCY_SQL = """
WITH e AS (SELECT DISTINCT src_page, dst_page FROM web_links WHERE dst_page IS NOT NULL),
o AS (SELECT src_page AS page, count(*) AS n FROM e GROUP BY 1),
i AS (SELECT dst_page AS page, count(*) AS n FROM e GROUP BY 1)
SELECT COALESCE(o.page, i.page) AS page, CAST(COALESCE(o.n, 0) AS BIGINT) AS out_degree,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS in_degree
FROM o FULL JOIN i ON o.page = i.page
"""


def pagerank_scores(spark: SparkSession, data_dir: str, iters: int = 10,
                    out: str | None = None) -> DataFrame:
    """PageRank where pages receiving no rank drop out; report 'page has rank: value.'."""
    result = materialize(graph.pagerank(_edges(spark, data_dir), iters))
    line = F.format_string("%s has rank: %s.", F.col("page"), F.col("rank").cast("string"))
    write_report(result, output_dir(spark, "pagerank_scores", out), line, ["page"])
    return result


def pagerank_all_vertices(spark: SparkSession, data_dir: str, iters: int = 10) -> DataFrame:
    """PageRank keeping every endpoint page, all starting at 1.0."""
    return graph.pagerank(_edges(spark, data_dir), iters, keep_all=True)


def hits_scores(spark: SparkSession, data_dir: str, iters: int = 10,
                out: str | None = None) -> DataFrame:
    """Hub and authority scores; the folders ``hubs`` and ``authorities`` hold one line each."""
    result = materialize(graph.hits(_edges(spark, data_dir), iters))
    folder = output_dir(spark, "hits_scores", out)
    for name, score in (("hubs", F.col("hub")), ("authorities", F.col("authority"))):
        text = F.when(score == 0, F.lit("0")).otherwise(F.format_string("%.2f", score))
        write_report(result, os.path.join(folder, name), text, ["page"], separator=" ")
    return result


def link_graph_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's strongly connected part and its place before, in or behind the largest one.

    Rank circulates in the core, flows into it from "in" pages and drains into "out" pages.
    """
    return regions.core_regions(_edges(spark, data_dir))


def import_edge_lists(spark: SparkSession, links: str, friends: str, out: str | None = None) -> DataFrame:
    """Load text edge lists of both graphs into one table (graph, src, dst) of distinct edges.

    Links have two ids a line with white space between them. Friendships have two handles
    with a comma between them; spaces in a handle are part of it, and an edge counts once
    whichever way it is written. Lines with fewer than two fields are dropped.
    """
    handles = F.split("value", ",")
    pairs = (spark.read.text(friends).filter(F.size(handles) > 1)
             .select(F.get(handles, 0).alias("a"), F.get(handles, 1).alias("b")))
    edges = (graph.directed_edges(read_edges(spark, links), "src", "dst").select(F.lit("links").alias("graph"), "src", "dst")
             .union(graph.undirected_edges(pairs, "a", "b").select(F.lit("friends"), "u", "v")))
    path = output_dir(spark, "edge_lists", out)
    write_table(edges, path, partition_by=["graph"])
    return spark.read.schema("src string, dst string, graph string").parquet(path).select("graph", "src", "dst")
