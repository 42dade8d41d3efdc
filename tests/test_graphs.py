"""Graph algorithms and sessionization against brute-force versions on small built graphs."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import brute
from murmuration.operators import graph
from murmuration.operators.sessions import sessionize
from murmuration.session import reliable_checkpoint
from murmuration.streaming import views


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_components_long_chain_and_self_loops(spark):
    # a 300-node path in scrambled order, a self-loop node and a separate pair
    nodes = list(range(300))
    order = sorted(nodes, key=lambda n: (n * 7919) % 300)
    edges = [(order[i], order[i + 1]) for i in range(299)] + [(1000, 1000), (2000, 2001)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == _union_find(edges)


def test_pointer_jumping_with_cycle(spark):
    # 1 <- 2 <- 3 <- 4 (1 has no parent row); 10 -> 11 -> 10 is a cycle; 12 -> 10 runs into it
    links = [(2, 1), (3, 2), (4, 3), (10, 11), (11, 10), (12, 10), (20, 99)]
    df = spark.createDataFrame(links, "node BIGINT, parent BIGINT")
    got = {r.node: (r.root, r.depth) for r in graph.follow_pointers(df).collect()}
    assert got == {2: (1, 1), 3: (1, 2), 4: (1, 3), 10: (None, None), 11: (None, None),
                   12: (None, None), 20: (99, 1)}


def test_pagerank_matches_dense_solution(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 4, 2), (4, 4, 1), (5, 1, 1), (1, 6, 1)]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, weight BIGINT")
    got = {r.node: r.rank for r in graph.pagerank(df).collect()}
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[idx[u], idx[v]] += x
    out = w.sum(1)
    # solve r = 0.15/N + 0.85 (P^T r + D/N) exactly as a linear system
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    m = 0.85 * (p.T + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(np.eye(n) - m, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9


def _brute_sessions(events, gap):
    by_key = defaultdict(list)
    for k, t in events:
        by_key[k].append(t)
    out = set()
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev >= gap:
                out.add((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((k, start, prev, n))
    return out


def test_sessions_across_chunks(spark):
    # one busy key whose sessions cross chunk borders, ties, and a gap of exactly the limit
    gap = 100
    events = [("a", t) for t in (0, 50, 99, 150, 249, 349, 449, 449, 549, 700, 799, 899)]
    events += [("b", t) for t in (5, 105, 204, 205)] + [("c", 1000)]
    df = spark.createDataFrame(events, "k STRING, t BIGINT")
    got = {tuple(r) for r in sessionize(df, "k", "t", gap, chunk_ms=60).collect()}
    assert got == _brute_sessions(events, gap)


def test_stream_views_on_tables(spark, root):
    cur = list(brute.latest_by_id(brute.parse_topic(root)).values())
    sessions = _brute_sessions([(r["screen_name"], r["timestamp_ms"]) for r in cur], 1_800_000)
    got = views.stream_handle_sessions(spark, root).select(
        "screen_name", F.unix_millis("session_start"), F.unix_millis("session_end") - 1_800_000, "tweets")
    assert {tuple(r) for r in got.collect()} == sessions
    windows = Counter()
    for r in cur:
        t = r["timestamp_ms"]
        first = (t // 900_000) * 900_000
        for start in range(first - 2_700_000, first + 1, 900_000):
            if start <= t < start + 3_600_000:
                for tag in brute.tags(r["obj"]):
                    windows[(start, tag)] += 1
    got = views.stream_hashtag_sliding(spark, root).select(F.unix_millis("window_start"), "tag", "tweets")
    assert {tuple(r) for r in got.collect()} == {(s, t, n) for (s, t), n in windows.items()}
    recs = brute.parse_topic(root)
    hours = defaultdict(list)
    for r in recs:
        if r["outcome"] == "kept":
            hours[r["timestamp_ms"] // 3_600_000 * 3_600_000].append(r["id"])
    got = views.stream_hourly_counts(spark, root).select(F.unix_millis("window_start"), "records", "tweets")
    assert {tuple(r) for r in got.collect()} == {(h, len(ids), len(set(ids))) for h, ids in hours.items()}
    firsts = {}
    for r in cur:
        if r["user_id"] is not None:
            firsts[r["user_id"]] = min(firsts.get(r["user_id"], r["timestamp_ms"]), r["timestamp_ms"])
    days = Counter(brute.utc_day(t) for t in firsts.values())
    assert {tuple(r) for r in views.first_seen_users_daily(spark, root).collect()} == set(days.items())


def test_pagerank_sends_no_ranks_through_the_driver(spark, monkeypatch):
    plans = []

    def checkpoint(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return reliable_checkpoint(df)

    monkeypatch.setattr(graph, "reliable_checkpoint", checkpoint)
    edges = spark.createDataFrame([(i, i * 7 % 50, 1) for i in range(40)], "src BIGINT, dst BIGINT, weight BIGINT")
    graph.pagerank(edges, max_iter=2)
    # an iteration broadcasts one row, the total rank of nodes without out-edges
    assert [p.count("BroadcastExchange") for p in plans[3:]] == [1, 1]
