"""A topic in a folder: batches of records that appear whole and once, and never change.

Readers are :mod:`murmuration.sources.topic` for streams and :meth:`Topic.read` for batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmuration.sources import topic as source
from murmuration.streaming.versions import VersionLog


class Topic:
    """Records with a ``partition``, an ``offset`` that grows within it, ``value`` and ``arrived_at``."""

    def __init__(self, spark: SparkSession, path: str, more: str = ""):
        """``more``: schema of further columns that the publisher keeps beside each record."""
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = source.SCHEMA + (f", {more}" if more else "")
        self.versions = VersionLog(spark, f"{self.path}/versions")

    def exists(self) -> bool:
        return self.versions.last() >= 0

    def published(self, batch_id: int) -> bool:
        return self.versions.has(batch_id)

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Publish a batch, unless a batch of that number was published before.

        Numbers count from 0 without gaps, as those of a stream's micro-batches do.  A job that dies
        here and runs the batch again leaves one copy: readers know files only by the batch's record.
        """
        if self.published(batch_id):
            return
        write = f"write={uuid.uuid4().hex}"
        rows.write.partitionBy("partition").parquet(f"{self.path}/data/{write}")
        written = self.spark.read.schema(self.schema).parquet(f"{self.path}/data/{write}")
        files = written.groupBy("partition", F.col("_metadata.file_name").alias("name")).agg(
            F.min("offset").alias("first"), (F.max("offset") + 1).alias("beyond")).collect()  # a row per file
        starts = self.ends(batch_id - 1)
        ends = dict(starts)
        for f in files:
            ends[str(f["partition"])] = max(ends.get(str(f["partition"]), 0), f["beyond"])
        self.versions.add(batch_id, {
            "write": write[6:], "starts": starts, "ends": ends,
            "files": [[f"{write}/partition={f['partition']}/{f['name']}", f["partition"], f["first"], f["beyond"]]
                      for f in files]})

    def ends(self, batch_id: int | None = None) -> dict[str, int]:
        """Where each partition ended after a batch, by default the last one."""
        number = self.versions.last() if batch_id is None else batch_id
        return self.versions.read(number)["ends"] if number >= 0 else {}

    def read(self) -> DataFrame:
        """All published records."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        writes = self.spark.read.schema("write STRING").json(f"{self.path}/versions")
        rows = self.spark.read.schema(self.schema + ", write STRING").parquet(f"{self.path}/data")
        # leaves out what was never finished
        return rows.join(writes, "write", "left_semi").select(*StructType.fromDDL(self.schema).names)

    def stream(self, from_latest: bool = False) -> DataFrame:
        """The topic as a stream; a query that resumes goes on from the positions in its checkpoint."""
        source.register(self.spark)
        return self.spark.readStream.format("published_topic").option("path", self.path).option(
            "startingOffsets", "latest" if from_latest else "earliest").load()
