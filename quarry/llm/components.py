"""Connected components of large, skewed graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import checkpoint


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """(x, low): the smallest vertex among ``x`` and its neighbours ``y``."""
    return edges.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a vertex on the smallest one."""
    both = edges.union(edges.select("y", "x").toDF("x", "y"))
    return (both.join(_lowest_neighbour(both), "x").filter("y > x")
            .select(F.col("y").alias("x"), F.col("low").alias("y")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a vertex and its smaller neighbours on the smallest one."""
    low = _lowest_neighbour(edges)
    return (edges.join(low, "x").select(F.col("y").alias("x"), F.col("low").alias("y"))
            .union(low.toDF("x", "y")).filter("x != y").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of the two-column ``edges``.

    ``component`` is the smallest vertex that can be reached. Alternates the
    large-star and small-star steps until every vertex hangs on its root; no step
    gathers a vertex's neighbours into one row. Self-loops and null ends are
    ignored.
    """
    a, b = edges.columns
    edges = checkpoint(edges.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y"))
                       .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                       .distinct())
    before = None
    while True:
        now = edges.agg(F.count("x"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before, edges = now, checkpoint(_small_star(_large_star(edges)))
    return (edges.toDF("vertex", "component")
            .union(edges.select("y", "y").distinct().toDF("vertex", "component")))
