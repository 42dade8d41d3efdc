"""Intermediate results kept as tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from murmuration.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back.

    What follows starts from files all executors see: losing one costs no recomputation, and
    plans stay short however many steps came before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stored`` for tables that are needed only inside the ``with`` block.

    They share one new folder, which is removed at the end of the block; nothing that leaves
    the block may still read them.
    """
    folder = run_folder(spark, "temporary")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
