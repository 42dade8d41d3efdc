"""Repeated passages found with a sparse suffix array.

A suffix array sorts every suffix of the corpus; repeats then stand next to each other.
This one keeps only suffixes that begin at positions chosen by their content, about one in
eight, so that any repeated passage of ``FOUND`` words holds the same chosen position in
each of its copies.  Spark sorts them twice, equal beginnings by the words that follow and
by those that precede, so that neighbours match farthest to either side.  Each suffix is
compared with the one before it, and matches are extended word by word to both sides.

A suffix is compared with its neighbours only, so a passage with a million copies costs two
million comparisons, and no document meets more than four others at one position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm import text
from murmuration.llm.repeats import sliding_min
from murmuration.llm.tables import stored, temporary_tables

SHORTEST = 35  # words of the shortest repeat that is reported
FOUND = 50  # repeats of so many words are always found

_INDEX_BITS = np.uint64((1 << 28) - 1)


def chosen_suffixes(words: text.Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash of the first SHORTEST words) of each kept suffix."""
    starts, windows = words.windows(FOUND)
    if not len(starts):
        return starts, windows
    at = np.arange(len(words.hashes) - SHORTEST + 1)
    own = text.mix(words.hashes)
    key = text.range_hash(own, at, at + SHORTEST)
    least = sliding_min(text.mix(key, 5) & ~_INDEX_BITS | at.astype(np.uint64), FOUND - SHORTEST + 1)
    kept = np.unique((least[starts] & _INDEX_BITS).astype(np.int64))
    return kept, key[kept]


def _words_around(words: text.Words, first: np.ndarray, owner: np.ndarray, step: int) -> pa.Array:
    """Codes of the words behind each suffix's beginning (``step`` 1) or of those before it (-1), nearest first.

    A repeat of FOUND words reaches no farther beyond the chosen position nearest to its edge.
    """
    nearest = first + SHORTEST if step > 0 else first - 1
    at = nearest[:, None] + step * np.arange(FOUND - SHORTEST)
    inside = (at >= words.first[owner][:, None]) & (at < words.first[owner + 1][:, None])
    codes = np.zeros(at.shape, dtype=">u2")
    codes[inside] = text.mix(words.hashes[at[inside]], 3) >> np.uint64(48)
    ends = np.arange(len(first) + 1, dtype=np.int32) * (2 * at.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(codes.tobytes())])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_repeated, passages)`` for every document that repeats a passage or is repeated.

    ``passages`` lists ``(first, last)`` word numbers, from 0, last inclusive, merged where they touch.
    All have at least SHORTEST words that occur again, in this document or another; wherever FOUND words
    occur again, a passage is found.  Documents without any, null and short texts are left out.  Ids are
    integers; rows with a null id are ignored and rows repeated with one id are one document.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(1)):
                words = text.find_words(data, offsets)
                first, key = chosen_suffixes(words)
                owner = np.searchsorted(words.first, first, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(key.view(np.int64)),
                    batch.column(0).slice(row, end - row).take(pa.array(owner)),
                    pa.array((first - words.first[owner]).astype(np.int32)),
                    _words_around(words, first, owner, 1), _words_around(words, first, owner, -1),
                ], ["key", "id", "at", "behind", "before"])

    suffixes = docs.mapInArrow(keep, "key bigint, id bigint, at int, behind binary, before binary")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each suffix that begins like the one before it, and the partition's first and last suffix.

        ``other_x`` is the other side's words; ``other_y`` too, where no earlier row has them.
        """
        part = TaskContext.get().partitionId()
        last, repeats = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc, at = (c.to_numpy() for c in batch.columns[:3])
            other = batch.column(3)
            if last is None:
                yield _pairs([doc[0]], [at[0]], [None], [None], [key[0]], 2 * part, other[:1], [None])
                last = (key[0], None, None, None)
            before = [np.concatenate(([x if x is not None else 0], c[:-1])) for x, c in zip(last, (key, doc, at))]
            same = before[0] == key
            same[0] &= last[1] is not None
            first = same & ~np.concatenate(([repeats], same[:-1]))  # the suffix before it is the first of its kind
            other_y = pc.if_else(pa.array(first), pa.concat_arrays([pa.array([last[3]], other.type), other[:-1]]), None)
            yield _pairs(doc[same], at[same], before[1][same], before[2][same], key[same], -1,
                         other.filter(pa.array(same)), other_y.filter(pa.array(same)))
            last, repeats = (key[-1], doc[-1], at[-1], other[-1].as_py()), same[-1]
        if last is not None:
            yield _pairs([last[1]], [last[2]], [None], [None], [last[0]], 2 * part + 1, [last[3]], [None])

    def sorted_by(suffixes: DataFrame, side: str, other: str) -> DataFrame:
        order = ["key", side, "id", "at"]
        return suffixes.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "key", "id", "at", other).mapInArrow(
            neighbours, "x bigint, at_x int, y bigint, at_y int, key bigint, edge int, other_x binary, other_y binary")

    def pairs_of(found: DataFrame) -> DataFrame:
        # two rows per partition: equal suffixes may stand on both sides of a border
        edges = Window.orderBy("edge")
        across = found.where("edge >= 0").select(
            "x", "at_x", F.lag("x").over(edges).alias("y"), F.lag("at_x").over(edges).alias("at_y"),
            (F.lag("key").over(edges) == F.col("key")).alias("same"), "edge").where("same and edge % 2 = 0")
        return found.where("edge < 0").select("x", "at_x", "y", "at_y").unionByName(
            across.select("x", "at_x", "y", "at_y")).where("x != y or at_x != at_y")

    # both orders often find the same two suffixes, in either direction
    one, other = F.struct(F.col("x").alias("d"), F.col("at_x").alias("at")), F.struct(
        F.col("y").alias("d"), F.col("at_y").alias("at"))
    with temporary_tables(docs.sparkSession) as store:
        behind = store(sorted_by(suffixes, "behind", "before"), "behind")
        # most suffixes begin like no other; only the rest are sorted again
        again = behind.select("key", F.col("x").alias("id"), F.col("at_x").alias("at"), F.col("other_x").alias("before"))
        again = again.unionByName(behind.where("other_y is not null").select(
            "key", F.col("y").alias("id"), F.col("at_y").alias("at"), F.col("other_y").alias("before")))
        before = store(sorted_by(again.withColumn("none", F.lit(None).cast("binary")), "before", "none"), "before")
        pairs = pairs_of(behind).unionByName(pairs_of(before)).select(
            F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).select(
            F.col("a.d").alias("x"), F.col("a.at").alias("at_x"), F.col("b.d").alias("y"), F.col("b.at").alias("at_y"))
        meetings = stored(pairs.groupBy("x", "y").agg(F.collect_set(F.struct("at_x", "at_y")).alias("seeds")), "meetings")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(2)):
                part = batch.slice(row, end - row)
                mine = text.find_words(data, offsets)
                theirs = (w.hashes[w.first[i]: w.first[i + 1]] for _, _, d, o in text.slices(part.column(3))
                          for w in (text.find_words(d, o),) for i in range(len(o) - 1))
                ids, spans = [], []
                for i, (other, x, y, seeds) in enumerate(zip(
                        theirs, part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(4).to_pylist())):
                    for start, stop, shift in _extended(
                            mine.hashes[mine.first[i]: mine.first[i + 1]], other,
                            sorted((s["at_y"] - s["at_x"], s["at_x"]) for s in seeds)):
                        ids += [x, y]
                        spans += [(start, stop), (start + shift, stop + shift)]
                first, last = zip(*spans) if spans else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                    ["id", "first", "last"])

    spans = meetings.join(docs.toDF("x", "text_x"), "x").join(docs.toDF("y", "text_y"), "y").select(
        "x", "y", "text_x", "text_y", "seeds").mapInArrow(extend, "id bigint, first int, last int")
    merged = spans.distinct().groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("s"))
    ends = F.aggregate("s", F.expr("cast(array() as array<struct<first:int,last:int>>)"), _merge_next)
    return merged.select(F.col("id").alias(id_col), ends.alias("passages")).select(
        id_col, F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["last"] - p["first"] + 1)
        .alias("n_repeated"), "passages")


def _merge_next(done, span):
    """Add a span to merged ones that begin no later."""
    touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["last"] >= span["first"] - 1)
    return F.when(touches, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
        F.get(done, F.size(done) - 1)["first"].alias("first"),
        F.greatest(F.get(done, F.size(done) - 1)["last"], span["last"]).alias("last"))))
    ).otherwise(F.concat(done, F.array(span)))


def _pairs(x, at_x, y, at_y, key, edge: int, other_x, other_y) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(x, pa.int64()), pa.array(at_x, pa.int32()), pa.array(y, pa.int64()), pa.array(at_y, pa.int32()),
        pa.array(key, pa.int64()), pa.array([edge] * len(x), pa.int32()),
        *(o if isinstance(o, pa.Array) else pa.array(o, pa.binary()) for o in (other_x, other_y)),
    ], ["x", "at_x", "y", "at_y", "key", "edge", "other_x", "other_y"])


def _extended(mine: np.ndarray, other: np.ndarray, seeds: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """(first, last, shift) of the longest equal stretches around seeds ``(shift, first)``, in order of shift."""
    shift, unequal, covered = None, None, -1
    for own_shift, start in seeds:
        if own_shift != shift:
            shift, covered = own_shift, -1
            low, high = max(0, -shift), min(len(mine), len(other) - shift)
            unequal = np.flatnonzero(mine[low:high] != other[low + shift: high + shift]) + low
        if start <= covered:
            continue
        place = int(np.searchsorted(unequal, start))
        first = int(unequal[place - 1]) + 1 if place else low
        covered = int(unequal[place]) - 1 if place < len(unequal) else high - 1
        if covered - first + 1 >= SHORTEST:
            yield first, covered, shift


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that share passages with others or repeat their own, and where."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
