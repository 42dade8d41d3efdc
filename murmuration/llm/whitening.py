"""Whitening of embedding vectors from the singular values of the data itself.

The covariance is never formed, since that would square the condition number.  Tasks reduce
their centred rows to small triangular factors (QR, block by block), which are reduced again
to one.  Householder reflections make it bidiagonal, the differential quotient-difference
algorithm with shifts (dqds) finds its singular values to high relative accuracy, and twisted
factorisations give a vector for each of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.search import whole_weights
from murmuration.llm.tables import stored

COMPONENTS = 8
OFFSET = 100_000
FACTORS = 32  # triangular factors that the driver reduces to one
EPS = np.finfo(float).eps
NO_VARIANCE = 1e-12  # singular values up to this share of the largest are rounding errors
CLOSE = 1e-3  # relative gap below which singular vectors are made orthogonal explicitly


# ---------------------------------------------------------------- singular values and vectors


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) with ``r`` = U B V' for a square matrix, by Householder reflections."""
    a, n = r.astype(float), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        x[0] += math.copysign(np.linalg.norm(x), x[0])
        return x / (np.linalg.norm(x) or 1.0)

    for k in range(n):
        h = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(h, h @ a[k:, k:])
        if k < n - 2:
            h = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ h, h)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _transformed(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None, or a last q below 0, if ``shift`` is above the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        share = q[i + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * share)
        d = (d * share if off else q[i + 1]) - shift
    return [*new_q, d], new_e


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The singular values of an upper bidiagonal matrix, falling."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    blocks = [([float(x) ** 2 for x in diagonal / scale], [float(x) ** 2 for x in above / scale], 0.0)]
    found = []
    while blocks:
        q, e, shifted = blocks.pop()  # eigenvalues of the block are those of (q, e) plus what was shifted off
        if len(q) > 1 and q[0] * 1.5 < q[-1]:
            q, e = q[::-1], e[::-1]  # small values leave at the end
        while len(q) > 1:
            negligible = [i for i, off in enumerate(e) if off <= EPS ** 2 * (shifted + min(q[i], q[i + 1]))]
            if negligible:
                at = negligible[-1] + 1
                blocks.append((q[:at], e[: at - 1], shifted))
                q, e = q[at:], e[at:]
                continue
            # the smaller eigenvalue of the last two rows, which nears the smallest of all
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            half = (a + b) / 2
            shift = max(0.0, (a * b - c) / (half + math.sqrt(((a - b) / 2) ** 2 + c))) * (1 - 4 * EPS)
            while True:
                step = _transformed(q, e, shift)
                if step is not None and step[0][-1] >= 0:
                    break
                # a failure in the last row alone says how much too large the shift was
                shift = shift / 4 if step is None else max(0.0, (shift + step[0][-1]) * (1 - 4 * EPS))
                shift = shift if shift > EPS * q[-1] else 0.0
            (q, e), shifted = step, shifted + shift
        found.append(shifted + q[0])
    return np.sqrt(np.sort(found)[::-1]) * scale


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit vectors z with B'B z close to value**2 z, the best twist of the factorisation first."""
    n, eigen = len(diagonal), value ** 2
    tiny = EPS ** 2 * max(eigen, float((diagonal ** 2).max()), np.finfo(float).tiny / EPS ** 3)
    safe = lambda x: x if abs(x) > tiny else tiny
    d = [safe(float(x) ** 2) for x in diagonal]
    low = [float(x) * float(y) / z for x, y, z in zip(above, diagonal, d)]  # B'B = L D L'
    down, up = [0.0] * n, [0.0] * n  # factors from the top, and from the bottom
    s, p = [-eigen] * n, [0.0] * n
    for i in range(n - 1):
        down[i] = d[i] * low[i] / safe(s[i] + d[i])
        s[i + 1] = down[i] * low[i] * s[i] - eigen
    p[-1] = d[-1] - eigen
    for i in range(n - 2, -1, -1):
        share = d[i] / safe(d[i] * low[i] ** 2 + p[i + 1])
        up[i] = low[i] * share
        p[i] = p[i + 1] * share - eigen
    for k in np.argsort([abs(s[i] + p[i] + eigen) for i in range(n)], kind="stable"):
        z = np.zeros(n)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def principal_axes(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All singular values of ``r``, falling, and as columns the right singular vectors of the first ``most``.

    Values that are rounding errors beside the largest count as 0 and get no vector.
    """
    diagonal, above, v = bidiagonalise(r)
    values = singular_values(diagonal, above)
    values[values <= NO_VARIANCE * values[0]] = 0
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values[:most]):
        if not value:
            break
        close = [vectors[i] for i in range(k) if values[i] - value < CLOSE * values[i]]
        best, left = None, 0.0
        for z in _twisted(diagonal, above, value):
            for _ in range(2):
                for other in close:
                    z = z - (z @ other) * other
            norm = float(np.linalg.norm(z))
            if norm > left:
                best, left = z / norm, norm
            if left > 0.5:
                break
        vectors.append(best)
    return values, v @ np.array(vectors).T if vectors else np.zeros((len(r), 0))


# ---------------------------------------------------------------- over the whole table


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``: a row per vector and component.

    Vectors are rounded down to 1024ths first.  Null vectors, those that hold null or non-finite numbers,
    and those shorter than the longest take no part.  Components are numbered from 1 by falling variance;
    those without variance have a null ``whitened``.  ``deviation`` is the squared distance to the mean, exact,
    times ``n`` squared; null beyond 64 bits.  ``identity_error`` says how far the covariance of ``whitened``
    is from the identity.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.transform(
        whole_weights(F.col(vector_col)), lambda x: x + OFFSET).alias("x")).where(F.size("x") > 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            widths = batch.column(0).value_lengths().to_numpy()
            for width in np.unique(widths):
                x = _rows(batch.column(0).filter(pa.array(widths == width)))
                held = sums.setdefault(int(width), [0, 0])
                held[0] += len(x)
                held[1] = held[1] + x.sum(axis=0)
        for width, (n, total) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([width] * width), pa.array(range(width)), pa.array([n] * width), pa.array(total)],
                ["width", "dimension", "n", "total"])

    totals = usable.select("x").mapInArrow(add, "width bigint, dimension bigint, n bigint, total bigint").groupBy(
        "width", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    longest = sorted(totals.collect(), key=lambda r: (-r["width"], r["dimension"]))  # a row per dimension
    width = longest[0]["width"] if longest else 1
    n = longest[0]["n"] if longest else 1
    total = np.array([r["total"] for r in longest[:width]] or [0], dtype=np.int64)
    usable = usable.where(F.size("x") == width)

    def triangular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            if batch.num_rows:
                block = (n * _rows(batch.column(0)) - total) / n
                r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
        if r is not None:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([r.reshape(-1).tolist()])], ["part", "r"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            for own in batch.column(1):
                r = np.linalg.qr(np.vstack([r, np.array(own.as_py()).reshape(-1, width)]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([r.reshape(-1).tolist()])], ["part", "r"])

    factor = "part bigint, r array<double>"
    factors = usable.select("x").mapInArrow(triangular, factor).repartition(FACTORS, "part").sortWithinPartitions("part")
    r = np.vstack([np.zeros((width, width)), *(  # one factor a partition
        np.array(row["r"]).reshape(-1, width) for row in factors.mapInArrow(merged, factor).collect())])
    values, axes = principal_axes(np.linalg.qr(r, mode="r"), min(components, width))
    whitening = axes * math.sqrt(n) / values[: axes.shape[1]]
    explained = values ** 2 / max(float((values ** 2).sum()), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = n * _rows(batch.column(1)) - total
            squared = (off.astype(object) ** 2).sum(axis=1) if len(off) else []  # Python's integers don't overflow
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([s if s < 2 ** 63 else None for s in squared], type=pa.int64()),
                pa.array(list(off / n @ whitening), type=pa.list_(pa.float64())),
            ], ["id", "deviation", "whitened"])

    id_type = usable.schema["id"].dataType.simpleString()
    done = stored(usable.mapInArrow(project, f"id {id_type}, deviation bigint, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(axes.shape[1]) for j in range(i + 1)]
    error = max([0.0, *(abs(c - (i == j)) for (i, j), c in zip(pairs, done.agg(*[
        F.coalesce(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]), F.lit(0.0)) for i, j in pairs
    ]).first()))]) if pairs else 0.0
    each = F.array(*[F.struct(
        F.lit(k + 1).alias("component"), F.get("whitened", F.lit(k)).alias("value"),
        F.lit(float(explained[k])).alias("explained")) for k in range(min(components, width))])
    return done.select("id", "deviation", F.inline(each)).select(
        F.col("id").alias(id_col), "component", F.lit(n).cast("bigint").alias("n"), "deviation",
        F.col("value").alias("whitened"), "explained", F.lit(float(error)).alias("identity_error"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector along the eight directions of largest variance, each scaled to variance 1."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
