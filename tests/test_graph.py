"""Graph jobs against brute-force versions computed in plain Python."""

import os
from collections import defaultdict, deque

import pytest

from clicklens.operators import graph
from clicklens.operators.flows import two_step_flows
from clicklens.plans.layers import silver_clicks


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return silver_clicks(spark, os.path.join(data_root, "sf0.001"))


def _pagerank_brute_force(edges, d=0.85, iters=2000):
    w = defaultdict(float)
    nodes = set()
    for a, b, x in edges:
        w[(a, b)] += x
        nodes.update((a, b))
    nodes = sorted(nodes)
    out = defaultdict(float)
    for (a, _), x in w.items():
        out[a] += x
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (a, b), x in w.items():
            new[b] += d * r[a] * x / out[a]
        r = new
    return r


def test_pagerank_matches_power_iteration(silver):
    edges = [(r.src, r.dst, r.w) for r in graph.weighted_edges(silver).collect()]
    expected = _pagerank_brute_force(edges)
    got = {r.page_id: r.rank for r in graph.pagerank(graph.weighted_edges(silver)).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for v, x in expected.items():
        assert got[v] == pytest.approx(x, rel=1e-6)


def _components_brute_force(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_on_data(silver):
    pairs = [(r.prev_id, r.curr_id) for r in silver.select("prev_id", "curr_id").collect()]
    links = silver.selectExpr("prev_id AS a", "curr_id AS b")
    got = {r.page_id: r.component for r in graph.connected_components(links).collect()}
    assert got == _components_brute_force(pairs)


def test_components_long_chain(spark):
    # A made-up chain 00..39 linked backwards, plus a separate pair and a self-loop.
    ids = [f"{i:02d}" for i in range(40)]
    pairs = [(ids[i + 1], ids[i]) for i in range(39)] + [("x", "y"), ("z", "z")]
    links = spark.createDataFrame(pairs, "a string, b string")
    got = {r.page_id: r.component for r in graph.connected_components(links).collect()}
    assert got == _components_brute_force(pairs)


def _bfs(pairs, start):
    adj = defaultdict(set)
    nodes = set()
    for a, b in pairs:
        adj[a].add(b)
        nodes.update((a, b))
    if start not in nodes:
        return {}
    dist = {start: 0}
    q = deque([start])
    while q:
        v = q.popleft()
        for u in adj[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                q.append(u)
    return dist


def test_hops_match_bfs(silver):
    pairs = [(r.prev_id, r.curr_id) for r in silver.select("prev_id", "curr_id").collect()]
    links = silver.selectExpr("prev_id AS a", "curr_id AS b")
    got = {r.page_id: r.hops for r in graph.hops_from(links, "7").collect()}
    assert got == _bfs(pairs, "7")


def test_hops_unknown_start_is_empty(silver):
    links = silver.selectExpr("prev_id AS a", "curr_id AS b")
    assert graph.hops_from(links, "no-such-page").count() == 0


def test_two_step_flows_on_hub(spark):
    # Made-up month: hub h with many sources and targets, ties included.
    rows = [(f"s{i}", "h", str(10 + i % 3)) for i in range(30)] + \
           [("h", f"t{i}", str(5 + i % 2)) for i in range(30)] + [("h", "h", "4"), ("s1", "t1", "9")]
    df = spark.createDataFrame([r + ("2025-01",) for r in rows], "prev_id string, curr_id string, n string, snapshot string")
    got = [tuple(r) for r in two_step_flows(df, k=7).orderBy("rank").collect()]
    w = defaultdict(int)
    for a, b, n in rows:
        w[(a, b)] += int(n)
    out = defaultdict(int)
    for (a, _), x in w.items():
        out[a] += x
    cands = [(w[(a, b)] * w[(b2, c)] / out[b], a, b, c) for (a, b) in w for (b2, c) in w
             if b2 == b and a != b and b != c]
    cands.sort(key=lambda t: (-t[0], t[1], t[2], t[3]))
    expected = [("2025-01", i + 1, a, b, c, f) for i, (f, a, b, c) in enumerate(cands[:7])]
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert [g[5] for g in got] == pytest.approx([e[5] for e in expected])
