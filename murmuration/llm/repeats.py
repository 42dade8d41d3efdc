"""Removing passages that occur more than once anywhere in the corpus.

A window is a fixed number of consecutive words.  Every word covered by a window whose
words also start somewhere else is removed.  Comparing all windows of a corpus would
move several times its size, so each window is filed under one of the short word runs
it holds, chosen by content: equal windows choose equally.  Neighbouring windows mostly
share that choice and travel as one stretch of text, known by hashes alone.

- Stretches whose chosen run occurs once in the corpus hold no repeated window.
- Stretches that occur twice as a whole are repeated as a whole.
- Only where equal runs stand in different surroundings are single windows compared,
  one copy of each different stretch.

All counts are pre-aggregated where the rows lie, so a passage that a third of all
documents share is as cheap as a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import text
from murmuration.llm.tables import stored

WINDOW = 35
RUN = 16  # words of the run a window is filed under

_INDEX_BITS = np.uint64(28)
_INDEX = np.uint64((1 << 28) - 1)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (size - span)], values[size - span:]) if span < size else values


def stretches(words: text.Words, window: int) -> tuple[np.ndarray, ...]:
    """(first window, how many, hash of the chosen run, hash of all words) of each stretch."""
    starts, _ = words.windows(window)
    none = np.zeros(0, dtype=np.int64)
    if not len(starts):
        return none, none, none, none
    run = min(RUN, window)
    at = np.arange(len(words.hashes) - run + 1)
    runs = text.range_hash(text.mix(words.hashes), at, at + run)
    # of equal hashes the first run is chosen, which is the same one in equal windows
    keys = text.mix(runs, 3) & ~_INDEX | at.astype(np.uint64)
    chosen = (sliding_min(keys, window - run + 1) & _INDEX).astype(np.int64)[starts]
    begins = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1))))
    many = np.diff(np.append(begins, len(starts)))
    first = starts[begins]
    whole = text.range_hash(text.mix(words.hashes, 1), first, first + many + window - 1)
    return first, many, runs[chosen[begins]].view(np.int64), whole.view(np.int64)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(id, spans)`` for documents with repeated windows; ``docs`` holds ``id`` and ``text``.

    A span is ``(first, many)``: that many windows from that word on are repeated.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(1)):
                words = text.find_words(data, offsets)
                first, many, run, whole = stretches(words, window)
                owner = np.searchsorted(words.first, first, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row).take(pa.array(owner)),
                    pa.array((first - words.first[owner]).astype(np.int32)), pa.array(many.astype(np.int32)),
                    pa.array(run), pa.array(whole),
                ], ["id", "first", "many", "run", "whole"])

    found = docs.mapInArrow(find, "id bigint, first int, many int, run bigint, whole bigint")
    again = found.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    filed = stored(found.join(again, "run"), "stretches")
    different = filed.groupBy("run", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "first", "many")).alias("one"))
    mixed = different.groupBy("run").agg(F.count("*").alias("kinds")).where("kinds > 1").select("run")
    repeated = filed.join(different.where("n > 1").select("run", "whole"), ["run", "whole"]).select(
        "id", "first", "many")

    # one copy of each stretch that shares its run with other stretches
    open_ = different.join(mixed, "run").groupBy("one.id").agg(
        F.collect_list(F.struct("one.first", "one.many", "n")).alias("parts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(1)):
                words = text.find_words(data, offsets)
                parts = batch.column(2).slice(row, end - row)
                document = np.repeat(np.arange(end - row), parts.value_lengths().to_numpy())
                first, many, n = (c.to_numpy() for c in parts.flatten().flatten())
                start = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                document = np.repeat(document, many)
                at = start + words.first[document]
                hashes = text.range_hash(text.mix(words.hashes, 2), at, at + window).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row).take(pa.array(document)),
                    pa.array(start.astype(np.int32)), pa.array(hashes), pa.array(np.repeat(n, many)),
                ], ["id", "first", "hash", "n"])

    windows = docs.join(open_, "id").select("id", "text", "parts").mapInArrow(
        compare, "id bigint, first int, hash bigint, n bigint")
    twice = windows.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")
    single = windows.where("n = 1").join(twice, "hash").select("id", "first", F.lit(1).alias("many"))
    return repeated.unionByName(single).groupBy("id").agg(F.collect_list(F.struct("first", "many")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """The same rows without repeated passages, plus ``n_words`` and ``n_removed``.

    Changed texts are their remaining words joined by one space; texts without a repeat stay as they
    are, null ones too.  Ids are integers and should be unique: rows that share an id are compared as one
    document each, but lose what is repeated in any of them.  Rows without an id are neither compared nor
    changed.  Columns named ``n_words`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    source = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    longest = max(map(len, docs.columns))
    key, held = "k" * (longest + 1), "s" * (longest + 1)  # longer than any column's name, so they clash with none
    spans = repeated_spans(source, window).select(F.col("id").alias(key), F.col("spans").alias(held))
    position = docs.columns.index(text_col)
    names = [*docs.columns, "n_words", "n_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(position)):
                part = batch.slice(row, end - row)
                words = text.find_words(data, offsets)
                parts = part.column(len(names) - 2)
                document = np.repeat(np.arange(end - row), parts.value_lengths().fill_null(0).to_numpy())
                first, many = (c.to_numpy().astype(np.int64) for c in parts.flatten().flatten())
                begin = first + words.first[document]
                depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                stop = np.minimum(begin + many + window - 1, words.first[document + 1])
                np.add.at(depth, np.minimum(begin, stop), 1)
                np.add.at(depth, stop, -1)
                gone = np.cumsum(depth[:-1]) > 0
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
                texts = part.column(position).to_pylist()
                for i in np.flatnonzero(removed):
                    own = slice(words.first[i], words.first[i + 1])
                    kept = ~gone[own]
                    texts[i] = b" ".join([data[a:b].tobytes() for a, b in zip(
                        words.starts[own][kept], words.ends[own][kept])]).decode()
                columns = [*part.columns[: len(names) - 2], pa.array(words.per_doc), pa.array(removed)]
                columns[position] = pa.array(texts, type=pa.string())
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.join(spans, F.col(id_col) == F.col(key), "left").drop(key).mapInArrow(
        cut, f"{schema}, n_words bigint, n_removed bigint")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word count, how many words repeated passages cover, and a digest of the words left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t\\n\\x0B\\f\\r]+", " ")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(plain).cast("binary"), 256).alias("kept_sha256"))
