"""Near-duplicate vectors of one label, found by iterative quantisation.

A rotation learnt from a sample turns every vector into a balanced binary code, such that
similar vectors differ in few bits.  Several tables each file the vectors under some of
the code's bits; similar vectors almost surely agree in one table.  How many tables that
takes is measured on partners made for the sampled vectors.  Vectors that meet are
compared exactly, in double precision, and a pair counts in the first table it meets in.

Tasks return sums and spanning links, never pairs, and tables' large entries are split
into blocks that are compared block by block, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.tables import stored
from murmuration.operators.graph import connected_components

SIMILAR = 0.98
SAMPLE = 10_000  # vectors the rotation is learnt from, at most
BITS = 64
BLOCK = 1000
PAIRS = 100_000  # compared at once
MISSED = 0.002  # share of pairs at the threshold that may meet in no table
TABLES = 64  # if pairs need more to meet, tables file by fewer bits instead


def learn_rotation(vectors: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) for balanced codes: principal axes, rotated to lie close to binary values."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :BITS]
    projected = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = right.T @ left.T
    return mean, axes @ rotation


def _codes(unit: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return ((unit - mean) @ projection >= 0) @ (np.uint64(1) << np.arange(projection.shape[1], dtype=np.uint64))


def _differing_bits(unit: np.ndarray, mean: np.ndarray, projection: np.ndarray, threshold: float) -> np.ndarray:
    """The code bits in which SAMPLE pairs at the threshold differ, each a sampled vector and a made partner.

    Partners lie off in the direction of one sampled vector from another, so they vary as the data does:
    directions drawn evenly would mostly miss the axes that the codes read.
    """
    random = np.random.default_rng(13)
    own = unit[np.arange(SAMPLE) % len(unit)]
    off = unit[random.integers(len(unit), size=SAMPLE)] - unit[random.integers(len(unit), size=SAMPLE)]
    off -= np.einsum("ij,ij->i", off, own)[:, None] * own
    off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-12)
    partner = threshold * own + math.sqrt(1 - threshold ** 2) * off
    return _codes(own, mean, projection) ^ _codes(partner, mean, projection)


def _table_masks(bits: int, size: int, differing: np.ndarray) -> np.ndarray:
    """Which bits each table files by, at most ``size``; as many tables as the pairs need to meet."""
    for used in range(size, -1, -1):  # without any bit, all vectors meet
        random = np.random.default_rng(11)
        order, masks, apart = np.zeros(0, dtype=np.uint64), [], np.ones(len(differing), dtype=bool)
        while apart.mean() > MISSED and len(masks) < TABLES:
            if len(order) < used:
                order = np.concatenate([order, random.permutation(bits).astype(np.uint64)])
            masks.append(np.bitwise_or.reduce(np.uint64(1) << order[:used]))
            order = order[used:]
            apart &= (differing & masks[-1]) != 0
        if apart.mean() <= MISSED:
            break
    return np.array(masks, dtype=np.uint64)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = SIMILAR) -> DataFrame:
    """``(id, n_links, component_id, kept)``: one row per vector.

    Only vectors of equal, non-null labels and equal lengths are compared.  Vectors that are null,
    zero, or hold null or non-finite numbers link with nothing.  Ids are unique integers; identical
    vectors are links like any other.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    ) & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))
    distinct = stored(rows.where(usable).groupBy("label", "v").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    shape = distinct.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = shape["width"] or 1
    sample = np.zeros((1, width))
    picked = distinct.orderBy(F.xxhash64("first")).limit(SAMPLE).select("v").toArrow()["v"].to_pylist()
    if picked:
        sample = _padded(picked, width)
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    mean, projection = learn_rotation(sample)
    bits = projection.shape[1]
    masks = _table_masks(bits, min(bits, max(8, int(math.log2(shape["n"] + 1)) - 3)),
                         _differing_bits(sample, mean, projection, threshold))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _padded(batch.column(0).to_pylist(), width)
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # keeps squares in range
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            code = _codes(unit, mean, projection)
            keys = (code[:, None] & masks).astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[1:], pa.array([u.tobytes() for u in unit]), pa.array(code.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * len(masks), type=pa.int32()),
                                         pa.array(keys.reshape(-1))),
            ], ["first", "copies", "size", "label", "unit", "code", "keys"])

    label_type = distinct.schema["label"].dataType.simpleString()
    coded = stored(distinct.select("v", "first", "copies", F.size("v").alias("size"), "label").mapInArrow(
        encode, f"first bigint, copies bigint, size int, label {label_type}, unit binary, code bigint,"
                " keys array<bigint>"), "codes")
    entry = ["label", "size", "table", "key"]
    filed = coded.select("first", "label", "size", F.posexplode("keys").alias("table", "key"))
    blocks = filed.groupBy(*entry).agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    # each block meets itself and every other block of its entry
    met = filed.join(blocks, entry).withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64(*entry, F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
        "table", "own", (F.col("own") == F.col("other")).alias("alone"), "first")
    together = met.join(coded.select("first", "copies", "unit", "code"), "first").select(
        "meeting", "table", "own", "alone", "first", "copies", "code", "unit")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            meeting = table["meeting"].to_numpy()
            whole = int(np.searchsorted(meeting, meeting[-1])) if len(meeting) else 0
            held = table.slice(whole)
            yield from _compare_meetings(table.slice(0, whole), masks, threshold)
        if held is not None:
            yield from _compare_meetings(held, masks, threshold)

    found = stored(together.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        compare, "first bigint, linked bigint, root bigint"), "links")
    linked = found.groupBy("first").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.where("first != root"), "first", "root").select(
        F.col("node").alias("first"), "component")
    classes = distinct.join(linked, "first", "left").join(groups, "first", "left").select(
        F.col("label").alias("l"), F.col("v").alias("w"), F.coalesce("component", "first").alias("c"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n"))
    return rows.join(classes, (F.col("label") == F.col("l")) & (F.col("v") == F.col("w")), "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"),
        F.coalesce("c", "id").alias("component_id"), (F.coalesce("c", "id") == F.col("id")).alias("kept"))


def _padded(rows: list[list[float]], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _compare_meetings(table: pa.Table, masks: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    """For rows sorted by meeting: how many vectors each links to, and a root it is connected with."""
    n = table.num_rows
    if not n:
        return
    meeting, which, own, alone, first, copies, code = (table[i].to_numpy() for i in range(7))
    unit = np.frombuffer(b"".join(table["unit"].to_pylist()), dtype=np.float64).reshape(n, -1)
    later = np.searchsorted(meeting, meeting, side="right") - np.arange(n) - 1  # partners after each row
    ends = np.cumsum(later)
    linked, root = np.zeros(n, dtype=np.int64), np.arange(n)
    for begin in range(0, int(ends[-1]), PAIRS):
        pair = np.arange(begin, min(begin + PAIRS, int(ends[-1])))
        a = np.searchsorted(ends, pair, side="right")
        b = a + 1 + pair - (ends[a] - later[a])
        apart = (code[a] ^ code[b]).view(np.uint64)
        new = alone[a] | (own[a] != own[b])
        for earlier in range(len(masks) - 1):  # counted where they met first
            new &= (earlier >= which[a]) | ((apart & masks[earlier]) != 0)
        a, b = a[new], b[new]
        close = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        a, b = a[close], b[close]
        np.add.at(linked, a, copies[b])
        np.add.at(linked, b, copies[a])
        while True:  # connect this share of the links before the next
            low = np.minimum(root[a], root[b])
            if (root[a] == root[b]).all():
                break
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            root = root[root]
    while (root != root[root]).any():
        root = root[root]
    some = linked > 0
    yield pa.RecordBatch.from_arrays(
        [pa.array(first[some]), pa.array(linked[some]), pa.array(first[root[some]])], ["first", "linked", "root"])


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and the smallest id of its group."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
