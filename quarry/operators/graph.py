"""Graph analytics on edge tables: adjacency, PageRank, HITS, connected
components, multi-source BFS and edge betweenness.

Searches from many vertices run inside tasks, which get whole components of bounded size.
Every other iterative algorithm is a loop of joins and aggregates over DataFrames;
state is checkpointed each round to the reliable checkpoint folder so lineage
stays short and a lost executor recomputes at most one round. Hot vertices
(a page receiving a large share of the links) only ever meet partial
aggregation (``groupBy(dst).sum``) or AQE-split joins, never a collected list.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.searches import Searches
from quarry.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ------------------------------------------------------------------ directed

def directed_edges(links: DataFrame, src: str = "src_page", dst: str = "dst_page") -> DataFrame:
    """Distinct (src, dst) with a non-null destination; self-loops kept."""
    return (links.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())


def degrees(edges: DataFrame) -> DataFrame:
    """(page, out_degree, in_degree) for every endpoint of an edge."""
    out_d = edges.groupBy(F.col("src").alias("page")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out_d.join(in_d, "page", "full").select(
        "page", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"))


def vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("page")).union(
        edges.select(F.col("dst").alias("page"))).distinct()


def _weighted(edges: DataFrame) -> DataFrame:
    out_d = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    return _checkpoint(edges.join(out_d, "src").select("src", "dst", (1.0 / F.col("_out")).alias("w")))


def pagerank(edges: DataFrame, iters: int = 10, damping: float = 0.85,
             keep_all: bool = False) -> DataFrame:
    """Unnormalised PageRank, r'(v) = (1 - d) + d * sum r(u) / out(u).

    Default (drop-out): only pages with out-links start (at 1.0) and a page
    that receives no contribution leaves the ranked set. ``keep_all`` starts
    every endpoint page at 1.0 and keeps it (at least 1 - d).
    """
    w = _weighted(edges)
    if keep_all:
        pages = _checkpoint(vertices(edges))
        ranks = pages.select("page", F.lit(1.0).alias("rank"))
    else:
        ranks = w.select(F.col("src").alias("page")).distinct().select("page", F.lit(1.0).alias("rank"))
    ranks = _checkpoint(ranks)
    for _ in range(iters):
        contrib = (ranks.join(w, ranks["page"] == w["src"])
                   .groupBy(F.col("dst").alias("page"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("_s")))
        if keep_all:
            contrib = pages.join(contrib, "page", "left")
        ranks = _checkpoint(contrib.select(
            "page", (F.lit(1 - damping) + F.lit(damping) * F.coalesce("_s", F.lit(0.0))).alias("rank")))
    return ranks


def _normalise(scores: DataFrame, col: str) -> DataFrame:
    top = scores.agg(F.max(col).alias("_max"))
    # ``top`` is a single row.
    return (scores.crossJoin(F.broadcast(top))
            .select("page", F.coalesce(F.try_divide(F.col(col), F.col("_max")), F.lit(0.0)).alias(col)))


def hits(edges: DataFrame, iters: int = 10) -> DataFrame:
    """(page, hub, authority), each normalised by its maximum after every half step.

    Hubs start at 1; authorities are computed once before the loop and then
    each iteration updates hubs, then authorities. Pages with no term get 0.
    """
    pages = _checkpoint(vertices(edges))
    e = _checkpoint(edges.select("src", "dst"))

    def authority(hub: DataFrame) -> DataFrame:
        s = (e.join(hub, e["src"] == hub["page"]).groupBy(F.col("dst").alias("page"))
             .agg(F.sum("hub").alias("authority")))
        full = pages.join(s, "page", "left").select(
            "page", F.coalesce("authority", F.lit(0.0)).alias("authority"))
        return _checkpoint(_normalise(full, "authority"))

    def hub_of(auth: DataFrame) -> DataFrame:
        s = (e.join(auth, e["dst"] == auth["page"]).groupBy(F.col("src").alias("page"))
             .agg(F.sum("authority").alias("hub")))
        full = pages.join(s, "page", "left").select(
            "page", F.coalesce("hub", F.lit(0.0)).alias("hub"))
        return _checkpoint(_normalise(full, "hub"))

    hub = pages.select("page", F.lit(1.0).alias("hub"))
    auth = authority(hub)
    for _ in range(iters):
        hub = hub_of(auth)
        auth = authority(hub)
    return hub.join(auth, "page")


# ------------------------------------------------------------------ undirected

def undirected_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (u, v), u < v in binary order, from unordered pairs; self-loops dropped."""
    return (pairs.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
            .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
            .distinct())


def both_directions(edges: DataFrame) -> DataFrame:
    """(x, y) for both orientations of every undirected edge."""
    return edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y")))


def adjacency(edges: DataFrame) -> DataFrame:
    """(person, neighbors sorted, degree) for every vertex with an edge."""
    return both_directions(edges).groupBy(F.col("x").alias("person")).agg(
        F.sort_array(F.collect_list("y")).alias("neighbors"), F.count(F.lit(1)).alias("degree"))


def with_label_value(rows: DataFrame, values: DataFrame, hot_rows: int) -> DataFrame:
    """``rows`` joined with ``values`` (label, n, value), where ``n`` counts the label's rows.

    Labels of at least ``hot_rows`` rows are broadcast, so that a giant component stays
    spread over all tasks; there are at most (number of rows / hot_rows) of them.
    """
    hot = F.broadcast(values.filter(F.col("n") >= hot_rows))
    return rows.join(hot, "label").unionByName(
        rows.join(hot.select("label"), "label", "left_anti")
        .join(values.filter(F.col("n") < hot_rows), "label"))


def connected_components(edges: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """(person, component, size): component = smallest vertex of its component.

    Min-label propagation with pointer jumping: each round every vertex takes
    the smallest label among itself and its neighbours, then the label of its
    label, which roughly halves the remaining distance. Stops when no label
    changes (one count per round). Labels that ``hot_rows`` vertices share are
    looked up by broadcast.
    """
    adj = _checkpoint(both_directions(edges))
    labels = _checkpoint(adj.groupBy(F.col("x").alias("person"))
                         .agg(F.least(F.min("y"), F.first("x")).alias("label")))
    while True:
        nbr = (adj.join(labels.withColumnRenamed("person", "y"), "y")
               .groupBy(F.col("x").alias("person")).agg(F.min("label").alias("_nl")))
        step = _checkpoint(labels.join(nbr, "person").select(
            "person", F.least("label", "_nl").alias("label")))
        used = step.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        # Every label is a vertex, so each finds its own label here.
        further = _checkpoint(used.join(
            step.select(F.col("person").alias("label"), F.col("label").alias("value")), "label"))
        new = _checkpoint(with_label_value(step, further, hot_rows).select(
            "person", F.least("label", "value").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "_old"), "person") \
            .filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = _checkpoint(labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")))
    return with_label_value(labels, sizes, hot_rows).select(
        "person", F.col("label").alias("component"), F.col("n").alias("size"))


def components_in_tasks(edges: DataFrame, task_edges: int, task_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame | None]:
    """(u, v) with each component whole in one task, and apart the edges of components of more than ``task_edges``."""
    labels = _checkpoint(connected_components(edges).select(F.col("person").alias("u"), F.col("component").alias("label")))
    rows = _checkpoint(edges.join(labels, "u").select("label", "u", "v"))
    sizes = _checkpoint(rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")))
    placed = with_label_value(rows, sizes, 1_000_000)
    tasks = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // task_rows))
    small = placed.filter(F.col("n") <= task_edges).repartition(tasks, "label").select("u", "v")
    if sizes.filter(F.col("n") > task_edges).isEmpty():
        return small, None
    return small, _checkpoint(placed.filter(F.col("n") > task_edges).select("u", "v"))


def _dealt(edges: DataFrame, sources: DataFrame | None, task_edges: int, task_steps: int = 100_000_000,
           parts: DataFrame | None = None) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """The searches from ``sources`` (all vertices if None), dealt out to tasks as (graph, u, v).

    A row without ``v`` is a source. A component goes to the tasks with its edges, once for
    every ``task_steps`` steps of its searches, but with 500 searches at least. Components of
    more than ``task_edges`` edges are returned apart, as edges and sources.
    """
    if parts is None:
        parts = connected_components(edges)
    labels = _checkpoint(parts.select("person", F.col("component").alias("label")))
    starts = (labels.select("label", F.col("person").alias("u")) if sources is None else
              sources.join(labels.withColumnRenamed("person", "source"), "source", "left")
              .select(F.coalesce("label", "source").alias("label"), F.col("source").alias("u")))
    rows = _checkpoint(edges.join(labels.withColumnRenamed("person", "u"), "u").select("label", "u", "v")
                       .unionByName(starts.withColumn("v", F.lit(None).cast(edges.schema["v"].dataType))))
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count("v").alias("e")).filter("n > e")
    steps = (F.col("n") - F.col("e")) * (2 * F.col("e") + 1)
    copies = F.greatest(F.lit(1), F.least(F.ceil(steps / task_steps), F.ceil((F.col("n") - F.col("e")) / 500))).cast("int")
    sizes = _checkpoint(counts.select("label", "n", F.struct("e", copies.alias("copies"), steps.alias("steps")).alias("value")))
    small, large = F.col("value.e") <= task_edges, F.col("value.e") > task_edges
    placed = with_label_value(rows, sizes, 1_000_000)
    total = sizes.filter(small).agg(F.sum("value.steps").alias("steps"), F.sum(F.col("value.copies") * F.col("n")).alias("rows")).first()
    tasks = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-(total["steps"] or 0) // task_steps), -(-(total["rows"] or 0) // 1_000_000))
    copy = F.when(F.col("v").isNotNull(), F.sequence(F.lit(0), F.col("value.copies") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("u"), F.col("value.copies")).cast("int")))
    dealt = (placed.filter(small).select("label", "u", "v", F.explode(copy).alias("copy"))
             .select(F.xxhash64("label", "copy").alias("graph"), "u", "v").repartition(tasks, "graph"))
    if sizes.filter(large).isEmpty():
        return dealt, None
    rest = _checkpoint(placed.filter(large).select("u", "v"))
    return dealt, (rest.filter("v is not null"), rest.filter("v is null").select(F.col("u").alias("source")))


def bfs_levels(edges: DataFrame, sources: DataFrame | None = None, task_edges: int = 1_000_000) -> DataFrame:
    """(source, person, depth, parents, paths) for every vertex reachable from a source.

    Components travel to the tasks that search them, so the levels, which far outnumber the
    edges, are neither shuffled nor stored. Those of more than ``task_edges`` edges are
    searched by joins. ``sources`` (a one-column frame ``source``) limits the sources.
    """
    dealt, rest = _dealt(edges, sources, task_edges)
    name = edges.schema["u"].dataType.simpleString()

    def run(batches):
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from Searches(pa.Table.from_batches(rows)).levels()

    found = dealt.mapInArrow(run, f"source {name}, person {name}, depth int, parents long, paths long")
    return found.unionByName(_joined_levels(*rest)) if rest else found


def _joined_levels(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``bfs_levels`` by joins, for components that are too large for a task.

    All sources advance together: each level joins the frontier with the
    adjacency, drops vertices already reached from the same source, and counts
    parents and shortest paths per (source, vertex) with one aggregate. Edges go
    both ways, so a neighbour that was reached before lies in the last two levels.
    """
    adj = _checkpoint(both_directions(edges))
    level = sources.select("source", F.col("source").alias("person"), F.lit(0).alias("depth"),
                           F.lit(0).cast("long").alias("parents"), F.lit(1).cast("long").alias("paths"))
    frontier = _checkpoint(level)
    levels = [frontier]
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        step = (frontier.select("source", F.col("person").alias("x"), "paths")
                .join(adj, "x")
                .groupBy("source", F.col("y").alias("person"))
                .agg(F.count(F.lit(1)).alias("parents"), F.sum("paths").alias("paths")))
        reached = reduce(DataFrame.unionByName, levels[-2:]).select("source", "person")
        new = step.join(reached, ["source", "person"], "left_anti")
        frontier = _checkpoint(new.select("source", "person", F.lit(depth).alias("depth"),
                                          "parents", "paths"))
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def edge_betweenness(edges: DataFrame, split: str = "equal", sources_per_batch: int = 10_000,
                     task_edges: int = 1_000_000) -> DataFrame:
    """(u, v, betweenness) summed over all sources and halved."""
    return (_credits(edges, None, split, sources_per_batch, task_edges)
            .select("u", "v", (F.col("credit") / 2.0).alias("betweenness")))


def sampled_edge_betweenness(edges: DataFrame, sources: int = 256, seed: int = 0) -> DataFrame:
    """(u, v, betweenness, n_sources): ``edge_betweenness`` estimated from a sample of each component.

    In a component of N vertices, min(sources, N) are drawn at random and searched from,
    and their credits count N / min(sources, N) times. That is exact where all vertices
    are searched from; elsewhere the expected value of each edge is its exact score. The
    work grows with the edges times the sources, not with the square of the graph.
    """
    parts = _checkpoint(connected_components(edges))
    draw = Window.partitionBy("component").orderBy(F.xxhash64("person", F.lit(seed)), "person")
    drawn = _checkpoint(parts.withColumn("_place", F.row_number().over(draw)).filter(F.col("_place") <= sources)
                        .select(F.col("person").alias("source")))
    # Each search stays in its source's component, so the sums of a component can be scaled afterwards.
    credits = _credits(edges, drawn, "equal", parts=parts)
    used = F.least("size", F.lit(sources))
    return (edges.join(parts.withColumnRenamed("person", "u"), "u").join(credits, ["u", "v"], "left")
            .select("u", "v", (F.coalesce("credit", F.lit(0.0)) * F.col("size") / used / 2.0).alias("betweenness"),
                    used.cast("int").alias("n_sources")))


def _credits(edges: DataFrame, sources: DataFrame | None, split: str, sources_per_batch: int = 10_000,
             task_edges: int = 1_000_000, parts: DataFrame | None = None) -> DataFrame:
    """(u, v, credit) that the searches from ``sources``, or from all vertices, give to each edge.

    A vertex's credit is 1 plus what its children pass up; it passes credit / parents to
    every parent with ``split="equal"``, or credit * paths(parent) / paths(vertex) with
    ``split="paths"`` (Brandes). Same-level edges carry nothing.

    Tasks search whole components and return one sum an edge. Components of more than
    ``task_edges`` edges are searched by joins, in batches of about ``sources_per_batch``
    sources, so that disk holds the search levels of one batch at a time.
    """
    if split not in ("equal", "paths"):
        raise ValueError(f"unknown split {split!r}")
    dealt, rest = _dealt(edges, sources, task_edges, parts=parts)
    name = edges.schema["u"].dataType.simpleString()

    def run(batches):
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from Searches(pa.Table.from_batches(rows)).credits(split == "paths")

    sums = [dealt.mapInArrow(run, f"u {name}, v {name}, credit double")]
    if rest:
        large, people = rest
        batches = max(1, -(-people.count() // sources_per_batch))
        sums += [_checkpoint(_joined_credits(large, people.filter(
            F.pmod(F.xxhash64("source"), F.lit(batches)) == b), split)) for b in range(batches)]
    return reduce(DataFrame.unionByName, sums).groupBy("u", "v").agg(F.sum("credit").alias("credit"))


def _joined_credits(edges: DataFrame, sources: DataFrame, split: str) -> DataFrame:
    """``_credits`` by joins. Levels are processed deepest first."""
    lv = _joined_levels(edges, sources)
    adj = both_directions(edges)
    max_depth = lv.agg(F.max("depth")).first()[0] or 0
    child = lv.select("source", F.col("person").alias("c"), F.col("depth").alias("dc"),
                      F.col("parents").alias("pc"), F.col("paths").alias("sc"))
    parent = lv.select("source", F.col("person").alias("p"), F.col("depth").alias("dp"),
                       F.col("paths").alias("sp"))
    dag = _checkpoint(
        child.join(adj.select(F.col("x").alias("c"), F.col("y").alias("p")), "c")
        .join(parent, ["source", "p"]).filter(F.col("dp") == F.col("dc") - 1)
        .select("source", "c", "p", "dc", "pc", "sc", "sp"))
    weight: Column = 1.0 / F.col("pc") if split == "equal" else F.col("sp") / F.col("sc")
    incoming = None
    carried = []
    for d in range(max_depth, 0, -1):
        at_d = dag.filter(F.col("dc") == d)
        if incoming is not None:
            at_d = at_d.join(incoming, ["source", "c"], "left")
            credit = 1.0 + F.coalesce(F.col("_in"), F.lit(0.0))
        else:
            credit = F.lit(1.0)
        flows = _checkpoint(at_d.select("source", "c", "p", (credit * weight).alias("flow")))
        carried.append(flows.select("c", "p", "flow"))
        incoming = _checkpoint(flows.groupBy("source", F.col("p").alias("c"))
                               .agg(F.sum("flow").alias("_in")))
    if not carried:
        return edges.sparkSession.createDataFrame([], "u string, v string, credit double")
    return (reduce(DataFrame.unionByName, carried)
            .groupBy(F.least("c", "p").alias("u"), F.greatest("c", "p").alias("v"))
            .agg(F.sum("flow").alias("credit")))
