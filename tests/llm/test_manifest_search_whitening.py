"""The dataset manifest, exact search and whitening, against brute force on small tables."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.llm import manifest, search, whitening


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """(root, for each leaf the neighbours before and after on every level)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            first = at[i] - at[i] % 8
            path.append((nodes[first: at[i]], nodes[at[i] + 1: first + 8]))
            at[i] //= 8
        nodes = [digest(*nodes[i: i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{None: 1}, {"b": 9, "a": 1}, {"x": 600, None: 513, "é": 70, "z": 512, "": 8}])
def test_manifest_proves_every_row_and_only_unchanged_ones(spark, sizes):
    rows = [(i, g, f"text {i}" if i % 5 else None, "r", "p")
            for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows[::-1], "id bigint, lang string, text string, root string, position string")
    leaves = docs.withColumn("leaf", manifest.row_digest([F.col("id"), F.col("text")]))
    got = {r["id"]: r for r in manifest.inclusion_proofs(leaves, "lang", "id", "leaf").select(
        "*", manifest.folded_root(F.col("leaf"), F.col("path")).alias("folded"),
        manifest.folded_root(F.sha2(F.lit("another"), 256), F.col("path")).alias("other"),
        manifest.proof_digest(F.col("path")).alias("proof")).collect()}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, t)))
                   for i, own, t, *_ in rows if own == g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    assert len(got) == len(rows)
    for g, (subroot, paths), onward in zip(groups, trees, above):
        for i, path in zip([i for i, own, *_ in rows if own == g], paths):
            r = got[i]
            assert (r["subroot"], r["root"], r["folded"], r["position"]) == (subroot, root, root, "p")
            assert r["proof"] == digest(*[d for step in path + onward for side in step for d in side])
            assert r["other"] != root


def test_manifest_of_repeated_rows_and_of_none(spark):
    rows = spark.createDataFrame([(1, "a")] * 20 + [(None, "a")], "id bigint, lang string").withColumn(
        "leaf", manifest.row_digest([F.col("id")]))
    proofs = manifest.inclusion_proofs(rows, "lang", "id", "leaf")
    assert proofs.where(manifest.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == 21
    assert manifest.inclusion_proofs(rows.limit(0), "lang", "id", "leaf").count() == 0


def test_search_finds_the_best_and_breaks_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 7)  # several blocks, as on large tables
    monkeypatch.setattr(search, "LEAST", 40)
    random = np.random.default_rng(1)
    weights = {i: [int(x) for x in random.integers(-3, 4, size=random.integers(0, 6))] for i in range(200)}
    weights |= {i: [2, 2, 2] for i in range(200, 240)}
    odd = [(1000, None), (1001, [1, None]), (None, [1])]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    expected = {(q, k + 1, i, -s) for q in weights if q % 10 == 0 for k, (s, i) in enumerate(sorted(
        (-score(weights[q], w), i) for i, w in weights.items() if i != q)[:10])}
    table = spark.createDataFrame([*weights.items(), *odd], "vec_id bigint, weights array<bigint>").withColumn(
        "weights", F.when(~F.exists("weights", lambda x: x.isNull()), F.col("weights"))).withColumn("id", F.lit("x"))
    got = search.top_matches(table.where("vec_id % 10 = 0"), table).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    few = table.where("vec_id in (10, 20, 30)")
    assert search.top_matches(few, few).count() == 6
    assert search.top_matches(few, few.limit(0)).count() == search.top_matches(few.limit(0), few).count() == 0


def test_whole_weights(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [float("inf")], [None], None, []]
    rows = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    assert [r[0] for r in rows.select(search.whole_weights(F.col("v"))).collect()] == [[512, -1], *[None] * 4, []]


def bases(n):
    return np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(3).normal(size=(40, 40)), bases(30) * np.logspace(0, -9, 30) @ bases(30).T, np.eye(12),
    bases(20) * np.repeat(np.arange(10, 0, -1), 2) @ bases(20), np.diag([3.0, 0, 2, 0]), np.ones((5, 5)),
    np.zeros((3, 3)), np.array([[2.0]]), bases(16) * (1 + 1e-9 * np.arange(16)) @ bases(16).T,
], ids=["random", "graded", "identity", "pairs", "zeros", "rank one", "nothing", "single", "close"])
def test_singular_values_and_vectors(matrix):
    values, axes = whitening.principal_axes(matrix, 8)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(values, expected, rtol=1e-13, atol=1e-14 * max(expected[0], 1))
    assert axes.shape[1] == min(8, np.linalg.matrix_rank(matrix))
    assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ axes, axes * values[: axes.shape[1]] ** 2, atol=1e-12 * max(expected[0], 1) ** 2)


def test_whitening(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(300, 12)) * np.linspace(1, 0.1, 12)) @ random.normal(size=(12, 12)) + 5
    good = {i: [float(np.float32(x)) for x in v] for i, v in enumerate(vectors)}
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [1.0] * 3), (904, [])]
    frame = spark.createDataFrame([*good.items(), *odd], "vec_id bigint, embedding array<float>").withColumn("n", F.lit("x"))
    rows = whitening.whiten(frame).collect()
    x = np.floor(np.array(list(good.values())) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(x))
    variance, axes = variance[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :8] / np.sqrt(variance[:8])
    got = np.zeros((300, 8))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 300 and r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], variance[r["component"] - 1] / variance.sum(), rel_tol=1e-9)
        assert r["deviation"] == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(axis=0)))
    assert len(rows) == 2400
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-8)


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id bigint, embedding array<double>")
    rows = whitening.whiten(same).collect()
    assert len(rows) == 8 and all(r["whitened"] is None and r["deviation"] == 0 for r in rows)
    assert whitening.whiten(same.limit(0)).count() == 0
