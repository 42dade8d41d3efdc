"""A published topic as a stream that resumes every partition from its own position.

The topic's folder holds Parquet files and a numbered record for each published batch
(:class:`murmuration.streaming.topic.Topic`), which names the batch's files, the offsets in each,
and where every partition ends.  The stream's position is one offset per partition, saved in
the query's checkpoint; a batch reads the files that overlap the offsets between two positions,
one task a file.  Offsets of different partitions have nothing to do with each other.

Files are read with Arrow, so the path must be one that Arrow opens: a mounted folder, or an
``hdfs://``, ``s3://`` or ``gs://`` address.

Usage::

    register(spark)
    spark.readStream.format("published_topic").option("path", folder)
        .option("startingOffsets", "latest")   # only for a new query; default: earliest
        .load()                                # partition, offset, value, arrived_at
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# The reader runs in Python workers; ship this module with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "partition INT, offset BIGINT, value STRING, arrived_at TIMESTAMP"


class _FileRange(InputPartition):
    """The records of one file whose offsets lie in [first, end)."""

    def __init__(self, file: str, partition: int, first: int, end: int):
        super().__init__(file)
        self.file, self.partition, self.first, self.end = file, partition, first, end


class TopicReader(DataSourceStreamReader):
    def __init__(self, path: str, starting: str = "earliest"):
        if starting not in ("earliest", "latest"):
            raise ValueError("startingOffsets is earliest or latest")
        self.path, self.starting, self.last = path.rstrip("/"), starting, -1

    def _files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def _record(self, number: int) -> dict | None:
        files, root = self._files()
        name = f"{root}/versions/{number:012d}.json"
        if files.get_file_info(name).type == fs.FileType.NotFound:
            return None
        with files.open_input_stream(name) as stream:
            return json.loads(stream.read())

    def latestOffset(self) -> dict:
        """Where each partition ends."""
        if self.last < 0:
            files, root = self._files()
            found = files.get_file_info(fs.FileSelector(f"{root}/versions", allow_not_found=True))
            self.last = max((int(f.base_name[:12]) for f in found if f.base_name[0].isdigit()), default=-1)
        while self._record(self.last + 1) is not None:
            self.last += 1
        return self._record(self.last)["ends"] if self.last >= 0 else {}

    def initialOffset(self) -> dict:
        return self.latestOffset() if self.starting == "latest" else {}

    def partitions(self, start: dict, end: dict) -> list[_FileRange]:
        self.latestOffset()
        out, number = [], self.last
        missing = {p: n for p, n in end.items() if n > start.get(p, 0)}
        while missing and number >= 0:  # back to the batch where the last partition starts
            record = self._record(number)
            for name, partition, first, beyond in record["files"]:
                lo, hi = max(first, start.get(str(partition), 0)), min(beyond, end.get(str(partition), 0))
                if lo < hi:
                    out.append(_FileRange(name, partition, lo, hi))
            missing = {p: n for p, n in missing.items() if record["starts"].get(p, 0) > start.get(p, 0)}
            number -= 1
        return out

    def read(self, partition: _FileRange) -> Iterator[pa.RecordBatch]:
        files, root = self._files()
        with files.open_input_file(f"{root}/data/{partition.file}") as stream:
            for batch in pq.ParquetFile(stream).iter_batches(8192, columns=["offset", "value", "arrived_at"]):
                offset = batch.column("offset")
                batch = batch.filter(pc.and_(pc.greater_equal(offset, partition.first), pc.less(offset, partition.end)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([partition.partition] * batch.num_rows, type=pa.int32()), batch.column("offset"),
                    batch.column("value"), batch.column("arrived_at").cast(pa.timestamp("us", "UTC"), safe=False),
                ], ["partition", "offset", "value", "arrived_at"])


class PublishedTopicSource(DataSource):
    """``spark.readStream.format("published_topic")``."""

    @classmethod
    def name(cls) -> str:
        return "published_topic"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TopicReader(self.options["path"], self.options.get("startingOffsets", "earliest"))


def register(spark: SparkSession) -> None:
    """Make ``spark.readStream.format("published_topic")`` available in this session."""
    spark.dataSource.register(PublishedTopicSource)
