"""Stores of the stream jobs, in any file format that Spark writes.

* **Keyed table** (the wide table, the document store, running counters): rows carry an
  ordering column.  A batch only appends its rows, whatever partitions they fall in; reading
  keeps one row per key, the last in order or the first.  So no batch rewrites stored data,
  and replaying one changes nothing that is read.  Rows seeded from an existing table have a
  NULL order: they lose to any delivered record where the last one wins, and beat it where
  the first one does.
* **Batch-partitioned log** (quarantine, job metrics): each micro-batch owns partition
  ``batch_id=N`` and overwrites it, so a replayed batch replaces its own output.

A keyed table's files belong to writes.  A numbered record (:mod:`murmuration.streaming.versions`)
says which writes are live, so every reader sees the table as some finished write left it,
and compaction replaces many writes by one while consumers go on writing.  Files that are no
longer live stay until somebody removes them: a reader may still need them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmuration.operators import dedupe
from murmuration.streaming.versions import VersionLog


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class KeyedTable:
    """An append-only table; its current rows are, per key, those with the largest ``order``.

    With ``first_wins``, those with the smallest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str],
                 partition_by: Sequence[str] = (), order: str = "seq", first_wins: bool = False,
                 fmt: str = "parquet"):
        self.spark, self.path, self.schema, self.fmt = spark, path.rstrip("/"), schema, fmt
        self.key, self.partition_by, self.order = list(key), list(partition_by), order
        self.first_wins = first_wins
        self.columns = StructType.fromDDL(schema).names
        self.versions = VersionLog(spark, f"{self.path}/versions")
        missing = [c for c in self.partition_by if c not in self.key]
        if missing:
            # a filter on partitions must see every version of the keys it keeps
            raise ValueError(f"partition columns {missing} are not part of the key")

    def exists(self) -> bool:
        return self.versions.last() >= 0

    def _live(self) -> tuple[int, dict]:
        """The last version: ``whole``, a write with one row per key, if any, and ``appended`` ones."""
        number = self.versions.last()
        return number, self.versions.read(number) if number >= 0 else {"whole": None, "appended": []}

    def _switch(self, change: Callable[[dict], dict]) -> None:
        """Make ``change`` to the last version, or to the one that another job has made meanwhile."""
        while True:
            number, live = self._live()
            if self.versions.add(number + 1, change(live)):
                return

    def _rows_of(self, live: dict) -> DataFrame:
        writes = [*([live["whole"]] if live["whole"] else []), *live["appended"]]
        if not writes:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.format(self.fmt).schema(self.schema).option("basePath", f"{self.path}/data").load(
            [f"{self.path}/data/write={w}" for w in writes]).select(*self.columns)
        if not live["appended"]:
            return rows
        pick = dedupe.earliest_per_key if self.first_wins else dedupe.latest_per_key
        return pick(rows, self.key, self.order).select(*self.columns)

    def read(self) -> DataFrame:
        """One row per key; filters on partition columns prune the scan.

        Right after seeding or compaction this is a plain scan, without a shuffle.
        """
        return self._rows_of(self._live()[1])

    def _write(self, rows: DataFrame) -> str:
        write = uuid.uuid4().hex
        # adaptive execution sizes the write tasks per partition value: a day's
        # rows are grouped into few files, a skewed day is split
        rows.select(*self.columns).hint("rebalance", *self.partition_by).write.format(self.fmt).partitionBy(
            *self.partition_by).save(f"{self.path}/data/write={write}")
        return write

    def seed(self, rows: DataFrame) -> None:
        """Make existing rows, one per key, the whole table; their order is NULL."""
        order = StructType.fromDDL(self.schema)[self.order].dataType
        write = self._write(rows.withColumn(self.order, F.lit(None).cast(order)))
        self._switch(lambda live: {"whole": write, "appended": []})

    def upsert(self, incoming: DataFrame) -> None:
        """Append ``incoming``, any number of rows per key."""
        write = self._write(incoming)
        self._switch(lambda live: {**live, "appended": [*live["appended"], write]})

    def compact(self) -> bool:
        """Merge all that is live now into one write with one row per key, in few files per partition.

        What others append meanwhile stays appended.  False, changing nothing, if somebody else
        has replaced the same writes meanwhile.
        """
        return self.rewrite(lambda rows: rows)

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> bool:
        """Like :meth:`compact`, with ``change`` made to the current rows; it keeps one row per key."""
        _, before = self._live()
        if before["whole"] is None and not before["appended"]:
            return True
        write = self._write(change(self._rows_of(before)))
        replaced = []

        def swap(live: dict) -> dict:
            same = live["whole"] == before["whole"] and live["appended"][: len(before["appended"])] == before["appended"]
            replaced.append(same)
            return {"whole": write, "appended": live["appended"][len(before["appended"]):]} if same else live

        self._switch(swap)
        return replaced[-1]


class ConnectorTable:
    """A store reached through a Spark connector whose writes upsert by primary key.

    Wide-column stores overwrite a row on a primary-key write, so an upsert is a
    plain append of the batch's latest row per key.  ``fmt`` and ``options``
    name the store's connector and table; the connector must be on the
    classpath.  Not exercised by the tests.
    """

    def __init__(self, spark: SparkSession, fmt: str, options: dict[str, str], key: Sequence[str],
                 order: str = "seq", columns: Sequence[str] | None = None):
        self.spark, self.fmt, self.options = spark, fmt, dict(options)
        self.key, self.order, self.columns = list(key), order, list(columns) if columns else None

    def read(self) -> DataFrame:
        return self.spark.read.format(self.fmt).options(**self.options).load()

    def upsert(self, incoming: DataFrame) -> None:
        latest = dedupe.latest_per_key(incoming, self.key, self.order)
        if self.columns:
            latest = latest.select(*self.columns)
        latest.write.format(self.fmt).options(**self.options).mode("append").save()


class BatchLog:
    """Per-micro-batch output partitions; replaying a batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self, schema: str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema + ", batch_id BIGINT")
        return reader.parquet(self.path)


class ConnectorTopic:
    """Publishes each batch's ``value`` column, unkeyed, through any format that Spark writes, such as ``kafka``.

    Delivery is at least once: a replayed batch is published again, and the consumer's keyed
    stores absorb the repeats.  ``options`` are the format's, such as the brokers and the topic.
    """

    def __init__(self, fmt: str, options: dict[str, str]):
        self.fmt, self.options = fmt, dict(options)

    def write(self, rows: DataFrame) -> None:
        rows.select(F.col("value").cast("string").alias("value")).write.format(self.fmt).options(
            **self.options).mode("append").save()
