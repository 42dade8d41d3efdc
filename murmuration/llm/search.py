"""Exact top-k search by inner product, term at a time.

Candidates are dealt into blocks, and so are the queries; each block of queries meets each
block of candidates in one task.  There, the candidates are turned into postings: for each
dimension, who has a weight in it, and which.  A query adds the postings of its own
dimensions, times its weights, into one dense array of scores, from which the best are
selected.  The best of all blocks are merged in the end.  Nothing is pruned, so no match is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
BEST = 10
QUERIES = 4096  # in a block, about
LEAST, MOST = 4096, 131_072  # candidates in a block: few enough to use all cores, and for a worker's memory


def whole_weights(vector: Column, scale: int = SCALE) -> Column:
    """The vector in whole numbers, floor(scale * x); null if it is null or holds null or non-finite numbers."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale).cast("bigint")))


def _matrix(weights: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row for each list, filled up with zeros."""
    weights = weights.combine_chunks()
    length = weights.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(length), width), dtype=np.int64)
    out[np.arange(width) < length[:, None]] = weights.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Where the k highest scores are, ties to smaller ids, leaving out the query's own id."""
    many = k + int((ids == own).sum())
    if many < len(scores):
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - many)[len(scores) - many])
    else:
        at = np.arange(len(scores))
    at = at[ids[at] != own]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = BEST, id_col: str = "vec_id",
                weights_col: str = "weights") -> DataFrame:
    """``(query_id, rank, id, score)``: the k candidates of the highest inner product with each query.

    Both tables hold integer ids and whole-number weights, missing dimensions counting as 0.  Rows with a null
    id or null weights take no part.  Ties go to the smaller id; a candidate with the query's id is
    left out.  Each id stands once in a table.  A query without any candidate gives no row.
    Scores are exact as long as they fit into 64 bits.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(weights_col).cast("array<bigint>").alias("w")
                           ).where("id is not null and w is not null")

    queries, candidates = usable(queries), usable(candidates)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    asked, there = queries.count(), candidates.count()
    query_blocks = max(1, -(-asked // QUERIES))
    blocks = max(-(-there // MOST), min(cores, there // LEAST), 1)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_blocks - 1))).alias(other))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and held.num_rows:
            width = max(max(t["w"].combine_chunks().value_lengths().to_pylist()) for t in (asked, held))
            ids, columns = held["id"].to_numpy(), _matrix(held["w"], width).T
            postings = [(at, column[at]) for column in columns for at in [np.flatnonzero(column)]]
            for own, weights in zip(asked["id"].to_pylist(), _matrix(asked["w"], width)):
                scores = np.zeros(len(ids), dtype=np.int64)
                for term in np.flatnonzero(weights):
                    at, weight = postings[term]
                    scores[at] += weights[term] * weight
                at = _best(scores, ids, own, k)
                found["query_id"].append(np.full(len(at), own))
                found["vec_id"].append(ids[at])
                found["score"].append(scores[at])
        return pa.table({name: np.concatenate([np.zeros(0, dtype=np.int64), *parts]) for name, parts in found.items()})

    meeting = ["query_block", "block"]
    found = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*meeting).cogroup(
        dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(*meeting)
    ).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("vec_id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        "vec_id", whole_weights(F.col("embedding")).alias("weights"))
    return top_matches(vectors.where("vec_id % 100 = 0"), vectors)
