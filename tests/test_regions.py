"""Strongly connected parts and their regions against searches from every page."""

from __future__ import annotations

import random
from collections import Counter

from quarry.operators import graph, regions
from quarry.plans import links


def _brute(edges):
    """(page, component, size, region) rows by searching from every page."""
    pages, after = {p for e in edges for p in e}, {}
    for page in pages:
        seen, todo = {page}, [page]
        while todo:
            x = todo.pop()
            new = {b for a, b in edges if a == x} - seen
            seen |= new
            todo += new
        after[page] = seen
    part = {p: min(q for q in after[p] if p in after[q]) for p in pages}
    size = Counter(part.values())
    core = min(size, key=lambda c: (-size[c], c)) if size else None
    return sorted((p, part[p], size[part[p]], "core" if part[p] == core else "in" if core in after[p]
                   else "out" if p in after[core] else "other") for p in pages)


def _found(spark, edges):
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    return sorted(tuple(r) for r in regions.core_regions(df).collect())


def test_small_graph(spark):
    edges = {("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("e", "d")}
    assert _found(spark, edges) == [("a", "a", 1, "in"), ("b", "b", 2, "core"), ("c", "b", 2, "core"),
                                    ("d", "d", 1, "out"), ("e", "e", 1, "other")]
    assert _found(spark, set()) == []


def test_chain_loops_and_long_rings(spark):
    # Two rings of 20 pages, longer than the number of rounds a search keeps apart, joined one way.
    rings = {(f"{r}{i:02}", f"{r}{(i + 1) % 20:02}") for r in "ab" for i in range(20)} | {("b00", "a00")}
    edges = rings | {(f"c{i}", f"c{i + 1}") for i in range(9)} | {("c5", "c5"), ("x", "x"), ("c9", "b07")}
    assert _found(spark, edges) == _brute(edges)


def test_random_graphs(spark):
    rng = random.Random(3)
    # Parts from sparse to dense, with a few links between them.
    edges = {(f"{part}-{rng.randrange(20)}", f"{part}-{rng.randrange(20)}") for part in range(8) for _ in range(16 + 3 * part)}
    edges |= {(f"{rng.randrange(8)}-{rng.randrange(20)}", f"{rng.randrange(8)}-{rng.randrange(20)}") for _ in range(6)}
    assert _found(spark, edges) == _brute(edges)


def test_crawled_links_and_their_reverse(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = sorted(tuple(r) for r in links.link_graph_regions(spark, data_dir).collect())
    edges = graph.directed_edges(spark.read.parquet(f"{data_dir}/web_links.parquet"))
    assert rows == _brute({tuple(r) for r in edges.collect()})
    swapped = {"in": "out", "out": "in"}
    back = regions.core_regions(regions.reversed_edges(edges)).collect()
    assert sorted((p, c, n, swapped.get(r, r)) for p, c, n, r in back) == rows
    # A component of many pages is looked up by broadcast, with the same result.
    split = regions.strong_components(edges, hot_rows=2).collect()
    assert sorted(tuple(r) for r in split) == [r[:3] for r in rows]
