"""Graph jobs against small exact cases, result SQL and brute-force Python."""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from quarry.operators import graph
from quarry.plans import links
from tests.oracle import duck, normalize, read_report, rows_of

SQL_CASES = [
    (links.clean_link_edges, links.CLEAN_LINK_EDGES_SQL),
    (links.link_adjacency, links.LINK_ADJACENCY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(job(spark, data_dir)) == normalize(
        duck(data_dir, sql, ["web_links", "friendships"]))


def _small(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_pagerank_small(spark):
    e = _small(spark, [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d")])
    r1 = {r.page: round(r.rank, 9) for r in graph.pagerank(e, 1).collect()}
    assert r1 == {"b": 0.575, "c": 1.425, "d": 1.0}
    r2 = {r.page: round(r.rank, 9) for r in graph.pagerank(e, 2).collect()}
    assert r2 == {"c": 0.63875, "d": 1.36125}
    assert graph.pagerank(e, 4).count() == 0
    allv = {r.page: r.rank for r in graph.pagerank(e, 3, keep_all=True).collect()}
    assert set(allv) == {"a", "b", "c", "d"} and min(allv.values()) >= 0.15 - 1e-12


def test_hits_small(spark):
    e = _small(spark, [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d")])
    h0 = {r.page: (r.hub, r.authority) for r in graph.hits(e, 0).collect()}
    assert h0 == {"a": (1, 0), "b": (1, 0.5), "c": (1, 1), "d": (1, 0.5)}
    h1 = {r.page: (round(r.hub, 9), round(r.authority, 9)) for r in graph.hits(e, 1).collect()}
    assert h1 == {"a": (1, 0), "b": (round(2 / 3, 9), 0.6), "c": (round(1 / 3, 9), 1), "d": (0, 0.2)}


def _grid(spark):
    pairs = [("a", "b"), ("b", "c"), ("d", "e"), ("e", "f"), ("a", "d"), ("b", "e"), ("c", "f")]
    return graph.undirected_edges(spark.createDataFrame(pairs, "x string, y string"), "x", "y")


def test_betweenness_small(spark):
    eq = {(r.u, r.v): round(r.betweenness, 9) for r in graph.edge_betweenness(_grid(spark)).collect()}
    assert eq == {("a", "b"): 4, ("b", "c"): 4, ("d", "e"): 4, ("e", "f"): 4,
                  ("a", "d"): 2.75, ("c", "f"): 2.75, ("b", "e"): 3.5}
    br = {(r.u, r.v): round(r.betweenness, 9)
          for r in graph.edge_betweenness(_grid(spark), "paths").collect()}
    assert br == {("a", "b"): 4, ("b", "c"): 4, ("d", "e"): 4, ("e", "f"): 4,
                  ("a", "d"): round(8 / 3, 9), ("c", "f"): round(8 / 3, 9), ("b", "e"): round(11 / 3, 9)}


def test_searches_don_t_shuffle_their_levels(spark):
    found = graph.bfs_levels(_grid(spark))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Exchange") and "Join" not in plan[:plan.index("Exchange")]
    by_joins = graph.bfs_levels(_grid(spark), task_edges=0)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, by_joins.collect()))


@pytest.mark.parametrize("split", ["equal", "paths"])
def test_betweenness_is_the_same_by_joins(spark, split):
    in_tasks, by_joins = ({(r.u, r.v): round(r.betweenness, 9) for r in
                           graph.edge_betweenness(_grid(spark), split, 2, task_edges=n).collect()} for n in (100, 0))
    assert in_tasks == by_joins


def test_betweenness_is_the_same_in_batches_of_sources(spark):
    for split in ("equal", "paths"):
        whole, parts = ({(r.u, r.v): round(r.betweenness, 9) for r in
                         graph.edge_betweenness(_grid(spark), split, size).collect()} for size in (10_000, 2))
        assert whole == parts and len(whole) == 7


def test_components_with_a_hot_label(spark):
    chain = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)] + [("x", "y"), ("y", "z")]
    edges = graph.undirected_edges(spark.createDataFrame(chain, "a string, b string"), "a", "b")
    for hot_rows in (3, 10, 1_000_000):
        found = graph.connected_components(edges, hot_rows).collect()
        assert {r.person: (r.component, r["size"]) for r in found} == {
            **{f"p{i:03d}": ("p000", 61) for i in range(61)}, **{p: ("x", 3) for p in "xyz"}}


def _py_links(data_dir):
    t = pq.read_table(f"{data_dir}/web_links.parquet", columns=["src_page", "dst_page"]).to_pylist()
    return sorted({(r["src_page"], r["dst_page"]) for r in t if r["dst_page"] is not None})


def _py_pagerank(edges, iters, keep_all=False):
    out = defaultdict(list)
    pages = set()
    for s, d in edges:
        out[s].append(d)
        pages |= {s, d}
    ranks = {p: 1.0 for p in (pages if keep_all else out)}
    for _ in range(iters):
        new = defaultdict(float)
        got = set()
        for u, r in ranks.items():
            for v in out.get(u, []):
                new[v] += r / len(out[u])
                got.add(v)
        keys = pages if keep_all else got
        ranks = {v: 0.15 + 0.85 * new.get(v, 0.0) for v in keys}
    return ranks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_scores_match_python(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    edges = _py_links(data_dir)
    got = {r.page: r.rank for r in links.pagerank_scores(spark, data_dir, out=f"{scratch}/pr").collect()}
    exp = _py_pagerank(edges, 10)
    assert set(got) == set(exp) and all(abs(got[k] - exp[k]) < 1e-9 for k in exp)
    lines = read_report(f"{scratch}/pr")
    assert len(lines) == len(exp) and lines == sorted(lines, key=lambda ln: ln.split(" has rank")[0])
    got = {r.page: r.rank for r in links.pagerank_all_vertices(spark, data_dir).collect()}
    exp = _py_pagerank(edges, 10, keep_all=True)
    assert set(got) == set(exp) and all(abs(got[k] - exp[k]) < 1e-9 for k in exp)

    pages = sorted({p for e in edges for p in e})
    hub = {p: 1.0 for p in pages}

    def auth_of(h):
        a = {p: 0.0 for p in pages}
        for s, d in edges:
            a[d] += h[s]
        m = max(a.values())
        return {p: (v / m if m else 0.0) for p, v in a.items()}

    def hub_of(a):
        h = {p: 0.0 for p in pages}
        for s, d in edges:
            h[s] += a[d]
        m = max(h.values())
        return {p: (v / m if m else 0.0) for p, v in h.items()}
    auth = auth_of(hub)
    for _ in range(10):
        hub = hub_of(auth)
        auth = auth_of(hub)
    got = {r.page: (r.hub, r.authority) for r in links.hits_scores(spark, data_dir, out=f"{scratch}/h").collect()}
    assert set(got) == set(pages)
    assert all(abs(got[p][0] - hub[p]) < 1e-9 and abs(got[p][1] - auth[p]) < 1e-9 for p in pages)
    for name, score in (("hubs", hub), ("authorities", auth)):
        [line] = read_report(f"{scratch}/h/{name}")
        written = [float(value) for value in line.split()]
        assert len(written) == len(pages)
        assert all(abs(value - score[p]) < 0.0051 for value, p in zip(written, sorted(pages)))


def _py_friends(data_dir):
    t = pq.read_table(f"{data_dir}/friendships.parquet", columns=["person_a", "person_b"]).to_pylist()
    adj = defaultdict(set)
    for r in t:
        a, b = r["person_a"], r["person_b"]
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def _py_bfs(adj, s):
    depth, paths, parents = {s: 0}, {s: 1}, {s: 0}
    q = deque([s])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in depth:
                depth[y] = depth[x] + 1
                paths[y], parents[y] = 0, 0
                q.append(y)
            if depth[y] == depth[x] + 1:
                paths[y] += paths[x]
                parents[y] += 1
    return depth, paths, parents
