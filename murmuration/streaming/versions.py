"""Numbered records, each written once: how stores and topics switch to new files in one step.

Data files are written first, to a folder that nobody reads.  A record that names them then
appears under the next number with a single rename that never replaces anything.  A job that
dies before it has changed nothing; of two that want the same number, one learns that it came second.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

NAME_DIGITS = 12


def record_name(number: int) -> str:
    return f"{number:0{NAME_DIGITS}d}.json"


class VersionLog:
    """A folder of numbered JSON records on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm, self._gateway = spark._jvm, spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._at("").getFileSystem(self._conf)
        self._known = -1

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def last(self) -> int:
        """The largest number, or -1."""
        if self._known < 0 and self._fs.exists(self._at("")):
            names = [s.getPath().getName() for s in self._fs.listStatus(self._at(""))]
            self._known = max((int(n[:NAME_DIGITS]) for n in names if n[0].isdigit()), default=-1)
        while self._known >= 0 and self.has(self._known + 1):
            self._known += 1
        return self._known

    def has(self, number: int) -> bool:
        return self._fs.exists(self._at(record_name(number)))

    def read(self, number: int) -> dict:
        stream = self._fs.open(self._at(record_name(number)))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, record: dict) -> bool:
        """Write a record; False, changing nothing, if there is one of that number already."""
        draft = self._at(f".{uuid.uuid4().hex}")
        stream = self._fs.create(draft, True)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()
        files = self._jvm.org.apache.hadoop.fs
        try:
            files.FileContext.getFileContext(draft.toUri(), self._conf).rename(
                draft, self._at(record_name(number)), self._gateway.new_array(files.Options.Rename, 0))
        except Py4JJavaError as error:
            self._fs.delete(draft, False)
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            return False
        return True
