"""Structure of friendship graphs: communities of high modularity, and people who share friends.

Edges are distinct (u, v) with u < v, as ``operators.graph.undirected_edges`` gives them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import both_directions, components_in_tasks, connected_components
from quarry.operators.pairs import pairs_within_groups
from quarry.session import run_dir

# Gains are compared as exact whole numbers of up to 4 * edges**2.
_LONG_GAIN_EDGES = 1_000_000_000


def _stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into a table of the shared folder.

    A checkpoint would keep what the optimizer inferred about the columns, which doubles
    with every round of joins; a table read back starts afresh.
    """
    path = run_dir(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def communities(edges: DataFrame, task_edges: int = 1_000_000) -> DataFrame:
    """(person, community, size): communities joined as long as modularity rises.

    At first every person is a community. Joining two raises modularity when
    2 * edges * (edges between them) - degree * degree is positive. In each round every
    community chooses the neighbour with the greatest gain, ties to the smaller label,
    and two that choose each other join; a community's label is its smallest member.

    Communities never leave their component, so components travel to tasks, which run all
    rounds. Those of more than ``task_edges`` edges are joined by rounds of Spark joins.
    """
    total = edges.count()
    name = edges.schema["u"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield _grown(pa.Table.from_batches(rows), total)

    small, large = components_in_tasks(edges, task_edges)
    found = small.mapInArrow(run, f"person {name}, community {name}, size long")
    return found if large is None else found.union(_joined_communities(large, total))


def _grown(edges: pa.Table, total: int) -> pa.RecordBatch:
    """The communities of whole components with the given edges, in a graph of ``total`` edges."""
    ends = pa.chunked_array([*edges["u"].chunks, *edges["v"].chunks]).combine_chunks()
    names = ends.unique()
    names = names.take(pa.compute.sort_indices(names))
    # People are numbered in the order of their names, so the smaller number is the smaller label.
    at = pa.compute.index_in(ends, names).to_numpy().astype(np.int64)
    u, v = at[:edges.num_rows], at[edges.num_rows:]
    n, degree, label = np.ones(len(u), np.int64), np.bincount(at), np.arange(len(names))
    while True:
        gain = 2 * total * n - degree[u] * degree[v]
        good = gain > 0
        x, y = np.concatenate((u[good], v[good])), np.concatenate((v[good], u[good]))
        order = np.lexsort((y, -np.tile(gain[good], 2), x))
        first = order[np.unique(x[order], return_index=True)[1]]
        chosen = np.full(len(names), -1)
        chosen[x[first]] = y[first]
        old = x[first][(chosen[y[first]] == x[first]) & (y[first] < x[first])]
        if not len(old):
            break
        now = np.arange(len(names))
        now[old] = chosen[old]
        np.add.at(degree, now[old], degree[old])
        label, u, v = now[label], now[u], now[v]
        apart = u != v
        pairs, where = np.unique(np.minimum(u, v)[apart] * len(names) + np.maximum(u, v)[apart], return_inverse=True)
        between = np.zeros(len(pairs), np.int64)
        np.add.at(between, where, n[apart])
        u, v, n = pairs // len(names), pairs % len(names), between
    return pa.RecordBatch.from_arrays([names, names.take(pa.array(label)), pa.array(np.bincount(label)[label])],
                                      ["person", "community", "size"])


def _joined_communities(edges: DataFrame, total: int) -> DataFrame:
    """``communities`` by joins, for whole components of a graph of ``total`` edges.

    A round works on the contracted graph, one row per pair of communities with an edge
    between them, so it shrinks as communities grow. Only labels that joined are kept from
    each round; the people come in at the end, as components of these.
    """
    kind = "long" if total <= _LONG_GAIN_EDGES else "decimal(38,0)"
    between = _stored(edges.select("u", "v", F.lit(1).cast(kind).alias("n")))
    people = both_directions(edges).groupBy(F.col("x").alias("label")).agg(F.count(F.lit(1)).cast(kind).alias("degree"))
    degrees, every = _stored(people), []
    while True:
        gains = (between.join(degrees.toDF("u", "_du"), "u").join(degrees.toDF("v", "_dv"), "v")
                 .select("u", "v", (2 * total * F.col("n") - F.col("_du") * F.col("_dv")).alias("gain"))
                 .filter("gain > 0"))
        offers = gains.select(F.explode(F.array(
            F.struct(F.col("u").alias("x"), F.col("v").alias("y"), "gain"),
            F.struct(F.col("v").alias("x"), F.col("u").alias("y"), "gain"))).alias("o")).select("o.*")
        # The smallest (-gain, label) is the greatest gain of the smallest label.
        chosen = offers.groupBy("x").agg(F.min(F.struct((-F.col("gain")).alias("g"), "y"))["y"].alias("y"))
        joined = _stored(chosen.groupBy(F.greatest("x", "y").alias("old"), F.least("x", "y").alias("new"))
                         .agg(F.count(F.lit(1)).alias("votes")).filter("votes = 2").select("old", "new"))
        if joined.isEmpty():
            break
        every.append(joined)

        def now(df: DataFrame, col: str, joined: DataFrame = joined) -> DataFrame:
            return (df.join(joined.withColumnRenamed("old", col), col, "left")
                    .withColumn(col, F.coalesce("new", col)).drop("new"))

        degrees = _stored(now(degrees, "label").groupBy("label").agg(F.sum("degree").cast(kind).alias("degree")))
        moved = now(now(between, "u"), "v").filter("u != v")
        between = _stored(moved.groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                          .agg(F.sum("n").cast(kind).alias("n")))
    alone = people.select(F.col("label").alias("person"), F.col("label").alias("community"), F.lit(1).cast("long").alias("size"))
    if not every:
        return alone
    grown = connected_components(reduce(DataFrame.union, every).select(F.col("new").alias("u"), F.col("old").alias("v")))
    return grown.toDF("person", "community", "size").union(alone.join(grown, "person", "left_anti"))


def common_neighbours(edges: DataFrame) -> DataFrame:
    """(a, b, common) for people a < b without an edge who have ``common`` neighbours in common.

    Every pair of a person's neighbours is one such path; the pairs around someone with very
    many neighbours are made in many tasks.
    """
    around = both_directions(edges).select(F.col("x").alias("middle"), F.col("y").alias("person"))
    paths = pairs_within_groups(around, ["middle"], "person")
    counted = (paths.groupBy(F.col("person_a").alias("a"), F.col("person_b").alias("b"))
               .agg(F.count(F.lit(1)).alias("common")))
    return counted.join(edges.toDF("a", "b"), ["a", "b"], "left_anti")


def suggested_neighbours(edges: DataFrame, k: int = 10) -> DataFrame:
    """(person, rank, suggested, common): the ``k`` people each one shares most neighbours with and doesn't know.

    Ties go to the smaller name.
    """
    pairs = common_neighbours(edges)
    both = pairs.toDF("person", "suggested", "common").union(
        pairs.select("b", "a", "common").toDF("person", "suggested", "common"))
    order = Window.partitionBy("person").orderBy(F.desc("common"), "suggested")
    return (both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("person", "rank", "suggested", "common"))
