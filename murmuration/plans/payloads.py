"""What the feed's records look like inside, to notice when the sender changes their format."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import json as J
from murmuration.plans.tweets import unique_topic

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean",
          type(None): "null"}
_PROFILE = pa.schema([("path", pa.string()), ("type", pa.string()), ("records", pa.int64()),
                      ("first_seq", pa.int64()), ("last_seq", pa.int64())])


def member_paths(record: dict) -> set[tuple[str, str]]:
    """(path, type) of every value inside ``record``, at any depth."""
    found, todo = set(), [("", record)]
    while todo:
        path, value = todo.pop()
        inner = []
        if isinstance(value, dict):
            inner = [(f"{path}/{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", element) for element in value]
        found.update((at, _TYPES[type(member)]) for at, member in inner)
        todo += [(at, member) for at, member in inner if isinstance(member, (dict, list))]
    return found


def profile_members(records: DataFrame) -> DataFrame:
    """``(path, type, records, first_seq, last_seq)`` over ``records``, which holds ``seq`` and a JSON object ``value``.

    No path is known beforehand, so records are walked in Python, in Arrow batches; each batch passes on one
    row for each path and type, however many records it holds.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list[int]] = {}
            for seq, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # numbers only need a type, and may be too long to convert
                for key in member_paths(json.loads(value, parse_int=lambda digits: 0)):
                    have = seen.setdefault(key, [0, seq, seq])
                    have[:] = have[0] + 1, min(have[1], seq), max(have[2], seq)
            # an escape may name half a character, which no text can hold
            rows = [(path.encode("utf-8", "replace").decode(), kind, *have) for (path, kind), have in seen.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(_PROFILE.names, row)) for row in rows], schema=_PROFILE)

    return records.select("seq", "value").mapInArrow(
        walk, "path string, type string, records bigint, first_seq bigint, last_seq bigint",
    ).groupBy("path", "type").agg(
        F.sum("records").alias("records"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Members of the topic's well-formed records: their types, how many records have them and since when."""
    return profile_members(J.parse_once(unique_topic(spark, root)).where(J.is_single_object()))
