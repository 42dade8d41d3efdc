"""Distributed prefix scans over a global order.

A running aggregate over the whole table in ``seq`` order is not a window
without a partition key, which would funnel every row through one task.
Instead the rows are range-partitioned on the order column into chunks that
Spark sizes, each chunk scans its own rows, and a table with one row per chunk
(bounded by the partition count, not by the data) carries the carry-in from
earlier chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.session import reliable_checkpoint


def _chunked(df: DataFrame, order: Sequence[str], chunks: int | None) -> DataFrame:
    """``df`` with the number of its chunk; chunks follow the order."""
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning makes partition ids follow the order; the checkpoint pins
    # that assignment so every later read sees the same chunks.
    return reliable_checkpoint(df.repartitionByRange(n, *order).withColumn("_chunk", F.spark_partition_id()))


def running_sum_before(df: DataFrame, order: Sequence[str], value: str, out: str,
                       chunks: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows before in ``order`` (0 for the first row).

    The columns of ``order`` must be unique together.
    """
    chunked = _chunked(df, order, chunks)
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # one row per chunk, as below
    before = chunked.groupBy("_chunk").agg(F.sum(value).alias("_sum")).select(
        "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return chunked.join(F.broadcast(before), "_chunk").withColumn(
        out, F.col("_carry") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_chunk", "_carry")


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       chunks: int | None = None) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a smaller ``order`` (NULL for the first row).

    ``order`` must be unique.
    """
    chunked = _chunked(df, [order], chunks)
    per_chunk = chunked.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    # one row per chunk: a bounded table, safe to order in one task and to broadcast
    before = per_chunk.select(
        "_chunk",
        F.max("_chunk_max").over(
            Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"),
    )
    inside = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = chunked.join(F.broadcast(before), "_chunk").withColumn("_local", F.max(value).over(inside))
    result = F.when(F.col("_carry").isNull(), F.col("_local")).when(
        F.col("_local").isNull(), F.col("_carry")
    ).otherwise(F.greatest("_carry", "_local"))
    return scanned.withColumn(out, result).drop("_chunk", "_carry", "_local")
