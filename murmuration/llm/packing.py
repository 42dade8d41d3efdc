"""Packing documents into fixed-length training sequences by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing depends only on how many
pieces of each length there are: at most one number per possible length, however large
the corpus.  Best-fit decreasing runs on those numbers, placing equal pieces together,
and yields a short table of runs.  Spark then gives each piece its number among those
of its length and looks up its place.  The result is that of packing all pieces one by
one in a single global pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm import text
from murmuration.llm.tokens import rank_encoder, read_vocabulary
from murmuration.session import reliable_checkpoint

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


class OpenCapacities:
    """A segment tree over remaining capacities that finds the tightest open one."""

    def __init__(self, largest: int) -> None:
        self.width = 1 << (largest + 1).bit_length()
        self.open = [False] * (2 * self.width)

    def set(self, capacity: int, is_open: bool) -> None:
        at = capacity + self.width
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, need: int) -> int | None:
        """The smallest open capacity of at least ``need``."""
        at = need + self.width
        while not self.open[at]:
            while at & 1:  # a right child: everything to its right lies under a higher node
                at //= 2
            if at == 0:
                return None
            at += 1
            if at & (at - 1) == 0:  # wrapped around to the next level: nothing is left
                return None
        while at < self.width:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.width


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Rows are ``(length, first number, first sequence, offset)``: pieces of that length
    from that number on, up to the next row of the length, go to consecutive sequences
    from that one on, all at that offset.
    """
    free = OpenCapacities(capacity)
    waiting: dict[int, list[tuple[int, int]]] = {}  # capacity left: (first sequence, how many)
    runs, opened = [], 0

    def leave(left: int, first: int, many: int) -> None:
        if many and left:
            waiting.setdefault(left, []).append((first, many))
            free.set(left, True)

    for length in sorted(counts, reverse=True):
        number, todo = 0, counts[length]
        while todo:
            left = free.tightest(length)
            if left is None:
                left = capacity
                first, many = opened, -(-todo // (capacity // length))
                opened += many
            else:
                first, many = waiting[left].pop()
                if not waiting[left]:
                    free.set(left, False)
            # the tightest sequence takes pieces until no further one fits, then the next does
            each = left // length
            full = min(many, todo // each)
            for begin, size, fits in ((first, full, each), (first + full, int(full < many and todo > full * each),
                                                             todo - full * each)):
                if size:
                    for k in range(fits):
                        runs.append((length, number, begin, capacity - left + k * length))
                        number += size
                    todo -= size * fits
                    leave(left - fits * length, begin, size)
                    full = begin - first + size
            leave(left, first + full, many - full)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


Batches = Iterator[pa.RecordBatch]

_NUMBERS = "_part int, _rank bigint"  # what _numbering adds


def _cutting(vocabulary: str, capacity: int, end_id: int) -> Callable[[Batches], Batches]:
    """From batches of ``(id, text)`` to those of ``cut_documents``."""

    def run(batches: Batches) -> Batches:
        own = rank_encoder(vocabulary)
        for batch in batches:
            for row, end, _, _ in text.slices(batch.column(1)):
                ids, first = own.encode(batch.column(1).slice(row, end - row).fill_null("").to_pylist())
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                total = np.diff(first) + 1
                pieces = -(-total // capacity)
                document = np.repeat(np.arange(end - row), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                shorter = total - (pieces - 1) * capacity
                length = np.where(piece == 0, shorter[document], capacity)
                start = np.where(piece == 0, 0, shorter[document] + (piece - 1) * capacity)
                ends = pa.array(np.concatenate(([0], np.cumsum(length * 4))), type=pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row).take(pa.array(document)),
                    pa.array(piece, type=pa.int32()), pa.array(start), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(document), [None, ends.buffers()[1], pa.py_buffer(ids)]),
                ], ["id", "piece", "start", "length", "ids"])

    return run


def _numbering(place: int, capacity: int) -> Callable[[Batches], Batches]:
    """Count along: which piece of its length, column ``place``, each one is within its partition."""

    def number(batches: Batches) -> Batches:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(place).to_numpy()
            order = np.argsort(length, kind="stable")
            many = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(length), dtype=np.int64)
            rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(many) - many, many)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), part), type=pa.int32()), pa.array(rank + seen[length])],
                [*batch.schema.names, "_part", "_rank"])
            seen += many

    return number


def _cut(docs: DataFrame, id_col: str, text_col: str, run: Callable[[Batches], Batches], more: str = "") -> DataFrame:
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, piece int, start bigint, length bigint, ids binary{more}").withColumnRenamed("id", id_col)


def cut_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """``(id, piece, start, length, ids)``: token ids of each text and a final ``end_id``, in pieces.

    Texts of up to ``capacity`` ids stay whole.  Longer ones are cut so that only the first
    piece may be shorter.  ``ids`` is binary: unsigned 32-bit, little-endian.  A null or empty
    text is a piece of the end id alone.
    """
    return _cut(docs, id_col, text_col, _cutting(vocabulary, capacity, end_id))


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by their column ``length``.

    Lengths lie between 1 and ``capacity``.  Pieces of a sequence follow each other without
    gaps from offset 0.  Columns named ``sequence_id`` or ``offset`` are replaced; an empty
    table stays empty.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    number = _numbering(pieces.columns.index("length"), capacity)
    return _placed(pieces.mapInArrow(number, f"{schema}, {_NUMBERS}"), capacity)


def _placed(numbered: DataFrame, capacity: int) -> DataFrame:
    """Numbered pieces with their places instead of their numbers."""
    kept = [c for c in numbered.columns if c not in ("sequence_id", "offset", "_part", "_rank")]
    # The numbers hold only for the partitions as they are, so they are written before use.
    numbered = reliable_checkpoint(numbered)
    per_part = numbered.groupBy("length", "_part").agg(F.count("*").alias("_many"))
    totals = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_many").alias("n")).collect()}
    runs = best_fit_runs(totals, capacity)
    keys = runs[:, 0] << 48 | runs[:, 1]  # up to 2**48 pieces of one length

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = per_part.select("length", "_part", F.coalesce(F.sum("_many").over(before), F.lit(0)).alias("_first"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def find(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        row = runs[np.searchsorted(keys, length.to_numpy() << 48 | nth.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth.to_numpy() - row[:, 1], "offset": row[:, 3]})

    return numbered.join(first, ["length", "_part"]).withColumn(
        "_at", find("length", F.col("_rank") + F.col("_first"))).select(
        *kept, F.col("_at.sequence_id").alias("sequence_id"), F.col("_at.offset").alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Each piece of every document with its ids, their checksum and its place in a training sequence.

    To fill a sequence, put its pieces' ``ids`` one behind the other by ``offset``.  A list of places alone needs
    no ids; leaving them out saves moving them.
    """
    cut, number = _cutting(vocabulary, SEQUENCE_LENGTH, END_OF_DOCUMENT), _numbering(3, SEQUENCE_LENGTH)
    # in one pass: two passes keep two Python processes for each task, with the executor's memory for both
    pieces = _cut(docs, "doc_id", "text", lambda batches: number(cut(batches)), f", {_NUMBERS}").withColumn(
        "ids_crc32", F.crc32("ids"))
    return _placed(pieces if with_ids else pieces.drop("ids"), SEQUENCE_LENGTH)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_vocabulary(), with_ids=False)
