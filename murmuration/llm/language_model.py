"""How likely a text is: a word count baseline and a probabilistic suffix tree over bytes.

The tree predicts the next byte from the longest context it holds of what came before, up
to five bytes.  A context is held if it was seen often enough for its next-byte distribution
to be told apart from that of the context one byte shorter: the test weighs how far the two
diverge by how often the context occurs, so a growing corpus grows the tree, in each of its
languages.  Distributions are smoothed toward the shorter context and add up to 1 over all
bytes, so a text's score is a true log probability.

A text is read in lower case as its words joined by one space and closed by an end mark.
The tree is a table: one row for each run of a context and the byte behind it, with that
byte's probability.  Frequent runs travel to every task; the others meet their rows in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.llm import text
from murmuration.llm.quality import is_held_out
from murmuration.llm.tables import stored

DEPTH = 5
SEEN = 8  # a context needs this many occurrences
GAIN = 3.0  # nats by which a context must explain the training text better than the shorter one
FREQUENT_RUN = 2e-7  # share of the text; at most 5 million runs reach it
FREQUENT_WORD = 2e-6  # at most 500,000 words reach it; their counts go to every task
END = 10
END_WORD = int(text.mix(np.array([1], dtype=np.uint64), 99)[0].view(np.int64))


def runs_of(words: text.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(runs, each document's first, its end): DEPTH + 1 bytes packed first byte highest, for every byte of the
    documents as the tree reads them.  What lies between the documents belongs to none.
    """
    size = words.ends - words.starts
    before = np.concatenate(([0], np.cumsum(size + 1)))  # bytes of the words before each word
    length = np.maximum(before[words.first[1:]] - before[words.first[:-1]], 1)
    start = np.cumsum(length + DEPTH - 1) - (length + DEPTH - 1)
    # further end marks behind each document clear what the next one's contexts can see
    out = np.full(DEPTH + int((length + DEPTH - 1).sum()), END, dtype=np.uint8)
    document = np.repeat(np.arange(len(start)), words.per_doc)
    at = DEPTH + start[document] + before[:-1] - before[words.first[document]]
    out[(at + size)[words.first[document + 1] - 1 != np.arange(len(size))]] = 32
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(at, size) + inner] = words.data[np.repeat(words.starts, size) + inner]
    runs = np.zeros(len(out) - DEPTH, dtype=np.uint64)
    for i in range(DEPTH + 1):
        runs = runs << np.uint64(8) | out[i: len(runs) + i]
    return runs, start, start + length


def _inside(first: np.ndarray, end: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """``value[i]`` from ``first[i]`` up to ``end[i]``, and 0 elsewhere."""
    change = np.zeros(n + 1, dtype=np.int8)
    change[first] += value
    change[end] -= value
    return np.cumsum(change[:-1], dtype=np.int8)


def count_text(docs: DataFrame) -> DataFrame:
    """``(kind, key, n, uses)`` of each word (kind 0) and each run of DEPTH + 1 bytes (kind 1).

    ``docs`` holds ``text`` and ``learn``; ``n`` counts occurrences in rows to learn from, ``uses`` all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list] = {(kind, learn): [] for kind in (0, 1) for learn in (0, 1)}

        def flush(kind: int, learn: int) -> pa.RecordBatch:
            parts = held[kind, learn]
            keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate([n for _, n in parts]), minlength=len(keys)).astype(np.int64)
            parts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys.view(np.int64)), pa.array(n * learn),
                 pa.array(n)], ["kind", "key", "n", "uses"])

        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(0)):
                learn = batch.column(1).slice(row, end - row).to_numpy(zero_copy_only=False).astype(np.int8)
                words = text.find_words(data, offsets, lower=True)
                hashes = np.concatenate([words.hashes, np.full(end - row, END_WORD, dtype=np.int64).view(np.uint64)])
                runs, first, stop = runs_of(words)
                for kind, keys, group in ((0, hashes, np.concatenate([np.repeat(learn, words.per_doc), learn]) + 1),
                                          (1, runs, _inside(first, stop, learn + 1, len(runs)))):
                    for side in (0, 1):
                        own = keys[group == side + 1]
                        if len(own):
                            held[kind, side].append(np.unique(own, return_counts=True))
                        if sum(len(k) for k, _ in held[kind, side]) > 2_000_000:  # passes on what it has and goes on
                            yield flush(kind, side)
        for (kind, side), parts in held.items():
            if parts:
                yield flush(kind, side)

    return docs.select("text", "learn").mapInArrow(count, "kind int, key bigint, n bigint, uses bigint").groupBy(
        "kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def grow_tree(runs: DataFrame) -> DataFrame:
    """``(key, uses, logp)``: log10 of the last byte's probability behind the other bytes of each run.

    ``runs`` holds ``key``, ``n`` and ``uses`` as counted.  From the empty context on, each length takes the
    probabilities of the one before; a context that fails the test leaves them as they are.
    """
    spread = runs.select(F.explode(F.array(*[
        F.struct(F.lit(length).alias("length"), F.col("key").bitwiseAND((1 << 8 * (length + 1)) - 1).alias("key"))
        for length in range(DEPTH + 1)])).alias("own"), "n", "uses").select("own.*", "n", "uses")
    levels = stored(spread.groupBy("length", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "runs")
    context = Window.partitionBy(F.shiftright("key", 8))  # at most 256 rows
    tree = None
    for length in range(DEPTH + 1):
        own = levels.where(F.col("length") == length).drop("length")
        if tree is None:
            own = own.withColumn("shorter", F.lit(1 / 256))
        else:
            own = own.withColumn("end", F.col("key").bitwiseAND((1 << 8 * length) - 1)).join(
                tree.select(F.col("key").alias("end"), F.col("p").alias("shorter")), "end").drop("end")
        own = own.withColumn("seen", F.sum("n").over(context)).withColumn("kinds", F.count_if(F.col("n") > 0).over(context))
        # bytes never seen here share the weight of the shorter context
        weight = F.nullif(F.col("seen") + F.col("kinds"), F.lit(0))
        share = F.col("kinds") / weight
        mixed = F.col("n") / weight + share * F.col("shorter")
        own = own.withColumn("mixed", F.coalesce(mixed, "shorter"))
        known = F.col("n") > 0
        apart = F.sum(F.when(known, F.col("mixed") * F.log(F.col("mixed") / F.col("shorter")))).over(context)
        unseen = F.greatest(1 - F.sum(F.when(known, F.col("shorter"))).over(context), F.lit(0.0))
        gain = F.col("seen") * (apart + unseen * share * F.log(share))
        held = F.lit(True) if length == 0 else (F.col("seen") >= SEEN) & (gain >= GAIN)
        tree = own.withColumn("held", held).select(
            "key", "uses", F.when(F.col("held"), F.col("mixed")).otherwise(F.col("shorter")).alias("p"))
    return tree.select("key", "uses", F.log10("p").alias("logp"))


class RunTable:
    """Values by key, found for a whole array at once.

    Each key has one slot; keys that find theirs taken go to the next, smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.tables = []
        while len(keys):
            bits = len(keys).bit_length()
            slot = self._slot(keys, len(self.tables), bits)
            own, held = np.full(1 << bits, np.uint64(2**64 - 1)), np.zeros(1 << bits)
            own[slot], held[slot] = keys, values
            self.tables.append((bits, own, held))
            left = own[slot] != keys
            keys, values = keys[left], values[left]

    @staticmethod
    def _slot(keys: np.ndarray, number: int, bits: int) -> np.ndarray:
        return text.mix(keys, number) >> np.uint64(64 - bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(values, whether found); 0 where not."""
        out, missing = np.zeros(len(keys)), np.arange(len(keys))
        for number, (bits, own, held) in enumerate(self.tables):
            wanted = keys[missing]
            slot = self._slot(wanted, number, bits)
            hit = own[slot] == wanted
            out[missing[hit]] = held[slot[hit]]
            missing = missing[~hit]
        found = np.ones(len(keys), dtype=bool)
        found[missing] = False
        return out, found


def _lists(values: np.ndarray, chosen: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The chosen values of each range, as lists; nothing is chosen outside the ranges."""
    before = np.concatenate(([0], np.cumsum(chosen)))
    return text.pack_rows(values[chosen].view(np.int64), np.append(before[first], before[end[-1]]))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` per row, learning from rows where ``learn`` is true.

    ``base_score`` adds the log10 of each word's smoothed share of the training words, the end mark
    counting as one; ``score`` is the tree's log10 probability of the text.  Null texts are empty and
    repeated rows are answered each.  Without training text every byte is equally likely.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored(count_text(source), "counts")
    sums = {r["kind"]: r for r in counts.groupBy("kind").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses"), F.count_if(F.col("n") > 0).alias("v")).collect()}
    n, vocabulary = (sums[0]["n"], sums[0]["v"]) if sums else (0, 0)
    size = n + 0.1 * (vocabulary + 1)
    tree = stored(grow_tree(counts.where("kind = 1")), "tree")
    words = counts.where("kind = 0")

    def frequent(rows: DataFrame, share: float, kind: int, value: str) -> RunTable:
        least = share * sums[kind]["uses"] if sums else 0
        found = rows.where((F.col("uses") >= least) | (F.col("key") == END_WORD)).select("key", value).toArrow()
        return RunTable(found["key"].to_numpy().view(np.uint64), found[value].to_numpy())

    common_runs = frequent(tree, FREQUENT_RUN, 1, "logp")
    common_words = frequent(words, FREQUENT_WORD, 0, "n")
    end_count = common_words.find(np.array([END_WORD]).view(np.uint64))[0][0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(1)):
                found = text.find_words(data, offsets, lower=True)
                runs, first, stop = runs_of(found)
                logp, common = common_runs.find(runs)
                inside = _inside(first, stop, np.ones(len(first), dtype=np.int8), len(runs)) > 0
                total = np.concatenate(([0], np.cumsum(np.where(inside, logp, 0.0))))
                times, listed = common_words.find(found.hashes)
                share = np.concatenate(([0], np.cumsum(np.where(listed, np.log10((times + 0.1) / size), 0.0))))
                known = np.concatenate(([0], np.cumsum(times > 0)))
                low, high = found.first[:-1], found.first[1:]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(found.per_doc + 1),
                    pa.array(known[high] - known[low] + int(end_count > 0)),
                    pa.array(share[high] - share[low] + np.log10((end_count + 0.1) / size)),
                    pa.array(total[stop] - total[first]),
                    _lists(found.hashes, ~listed, low, high), _lists(runs, inside & ~common, first, stop),
                ], ["id", "n_tokens", "n_known", "base", "score", "words", "runs"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = stored(source.select("id", "text").mapInArrow(
        score, f"id {id_type}, n_tokens bigint, n_known bigint, base double, score double, words array<bigint>,"
               " runs array<bigint>").withColumn("row", F.monotonically_increasing_id()), "scored")
    # what is too rare for the tasks' own tables meets its row in a join
    rare = scored.select("row", F.lit(0).alias("kind"), F.explode("words").alias("key")).unionByName(
        scored.select("row", F.lit(1).alias("kind"), F.explode("runs").alias("key")))
    values = words.select("kind", "key", F.col("n").alias("times"), F.log10((F.col("n") + 0.1) / size).alias("value")
                          ).unionByName(tree.select(F.lit(1).alias("kind"), "key", F.lit(0).cast("bigint").alias("times"),
                                                    F.col("logp").alias("value")))
    more = rare.join(values, ["kind", "key"]).groupBy("row").agg(
        F.count_if(F.col("times") > 0).alias("more_known"),
        F.sum(F.when(F.col("kind") == 0, F.col("value")).otherwise(0.0)).alias("more_base"),
        F.sum(F.when(F.col("kind") == 1, F.col("value")).otherwise(0.0)).alias("more_score"))

    def both(own: str, joined: str) -> Column:
        return F.col(own) + F.coalesce(F.col(joined), F.lit(0))

    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", both("n_known", "more_known").alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"), both("base", "more_base").alias("base_score"),
        both("score", "more_score").alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability under models of the documents not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = is_held_out(folds=10)
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
