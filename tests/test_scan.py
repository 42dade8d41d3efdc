"""Chunked scans and summaries: running maximum and sessions equal their sequential versions
whatever the chunking, and the heavy-hitter summary keeps its error bound."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from murmuration.operators.scan import running_max_before
from murmuration.operators.sessions import sessionize
from murmuration.plans.approx import _misra_gries


@pytest.mark.parametrize("chunks", [1, 3, 16])
def test_running_max_before_matches_sequential(spark, chunks):
    rnd = random.Random(chunks)
    seqs = rnd.sample(range(10**6), 500)
    # made-up values; some NULL, some repeated
    rows = [(s, rnd.choice([None, rnd.randint(-50, 50), 7])) for s in seqs]
    df = spark.createDataFrame(rows, "seq BIGINT, v BIGINT")
    got = {r.seq: r.m for r in running_max_before(df, "seq", "v", "m", chunks=chunks).collect()}
    best, expected = None, {}
    for s, v in sorted(rows):
        expected[s] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


@pytest.mark.parametrize("chunk_ms", [7, 100, 10**9])
def test_sessions_match_sequential_split(spark, chunk_ms):
    rnd = random.Random(chunk_ms)
    gap = 30
    # made-up event times for a few keys, one of them busy; ties and exact gaps included
    events = [(rnd.choice(["hot"] * 6 + ["a", "b"]), rnd.choice([rnd.randint(0, 2000), 300, 330])) for _ in range(400)]
    got = {tuple(r) for r in sessionize(spark.createDataFrame(events, "k STRING, t BIGINT"), "k", "t", gap, chunk_ms).collect()}
    expected = set()
    for key in {k for k, _ in events}:
        ts = sorted(t for k, t in events if k == key)
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev >= gap:
                expected.add((key, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        expected.add((key, start, prev, n))
    assert got == expected


def test_heavy_hitter_summary_error_bound():
    rnd = random.Random(5)
    # a made-up skewed stream: a few heavy tags over a long tail, in several batches
    tags = [f"t{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(60_000)]
    batches = [pd.DataFrame({"tag": tags[i:i + 7_000]}) for i in range(0, len(tags), 7_000)]
    k = 50
    out = next(_misra_gries(k)(iter(batches)))
    est = {t: n for t, n in zip(out["tag"], out["est"]) if t is not None}
    total = int(out.loc[out["tag"].isna(), "est"].iloc[0])
    exact = Counter(tags)
    assert total == len(tags) and len(est) <= k
    for t, n in exact.items():
        assert 0 <= n - est.get(t, 0) <= len(tags) / (k + 1)


def test_running_sum_over_chunks(spark):
    from murmuration.operators.scan import running_sum_before

    rows = [(i // 3, i, (i * 7) % 5) for i in range(50)]
    df = spark.createDataFrame(rows, "a INT, b INT, v BIGINT").repartition(3)
    got = {(r.a, r.b): r.s for r in running_sum_before(df, ["a", "b"], "v", "s", chunks=6).collect()}
    assert got == {(a, b): sum(v for *_, v in rows[:b]) for a, b, _ in rows}
