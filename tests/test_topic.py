"""Published topics: batches appear once, and a stream resumes every partition from its own position."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from murmuration.session import run_folder
from murmuration.streaming import jobs
from murmuration.streaming.topic import Topic
from murmuration.streaming.versions import VersionLog

START = dt.datetime(2016, 11, 9, tzinfo=dt.timezone.utc)


def records(spark, rows):
    """Made-up records ``(partition, offset, value)``, arriving a minute apart by offset."""
    return spark.createDataFrame(
        [(p, o, v, START + dt.timedelta(minutes=o)) for p, o, v in rows],
        "partition INT, offset BIGINT, value STRING, arrived_at TIMESTAMP")


def consumed(spark, topic, folder, from_latest=False):
    query = topic.stream(from_latest).writeStream.format("parquet").option("path", f"{folder}/out").option(
        "checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.read.parquet(f"{folder}/out").select(
        "partition", "offset", "value", (F.unix_seconds("arrived_at") / 60).cast("int"))
    return sorted(tuple(r) for r in rows.collect())


def test_a_number_is_given_once(spark):
    log = VersionLog(spark, run_folder(spark, "versions"))
    assert log.last() == -1
    assert log.add(0, {"a": "é"}) and not log.add(0, {"a": "other"}) and log.add(1, {})
    assert (log.last(), log.read(0)) == (1, {"a": "é"})
    assert VersionLog(spark, log.path).last() == 1


def test_stream_resumes_each_partition_where_it_stopped(spark):
    folder = run_folder(spark, "topic")
    topic = Topic(spark, f"{folder}/topic")
    minute = int(START.timestamp()) // 60
    first = [(0, 0, "a"), (0, 1, None), (2, 0, "b")]
    second = [(0, 2, "c"), (1, 0, "d"), (1, 1, ""), (2, 5, "e")]
    topic.publish(records(spark, first), 0)
    seen = lambda rows: sorted((p, o, v, minute + o) for p, o, v in rows)
    assert consumed(spark, topic, f"{folder}/all") == seen(first)
    topic.publish(records(spark, second), 1)
    topic.publish(records(spark, second), 1)  # a batch that is run again
    topic.publish(records(spark, []), 2)
    assert topic.ends() == {"0": 3, "1": 2, "2": 6}
    assert consumed(spark, topic, f"{folder}/all") == seen(first + second)
    assert consumed(spark, topic, f"{folder}/all") == seen(first + second)  # nothing new
    assert sorted(tuple(r)[:3] for r in topic.read().collect()) == sorted(first + second)
    late = [(0, 3, "f")]
    query = topic.stream(from_latest=True)  # positions are taken when the query first starts
    writer = query.writeStream.format("parquet").option("path", f"{folder}/late/out").option(
        "checkpointLocation", f"{folder}/late/checkpoint").trigger(availableNow=True)
    writer.start().awaitTermination()
    topic.publish(records(spark, late), 3)
    assert consumed(spark, topic, f"{folder}/late", from_latest=True) == seen(late)


def landed(spark, folder, responses):
    """Made-up feed responses, appended as one file."""
    rows = [(i, "replay", START, START + dt.timedelta(minutes=10), START + dt.timedelta(minutes=m), 200,
             gzip.compress(body)) for i, m, body in responses]
    spark.createDataFrame(rows, jobs.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/feed")


def test_fetches_landed_twice_are_published_once(spark):
    folder = run_folder(spark, "twice")
    ingest = jobs.IngestRun(spark, f"{folder}/ingest")
    lines = lambda: sorted((r.offset, r.value) for r in ingest.topic.read().collect())
    for _ in range(2):  # before one batch
        landed(spark, folder, [(1, 20, b'{"a":1}\n{"b":2}\n')])
    ingest.start(f"{folder}/feed").awaitTermination()
    assert lines() == [(1, '{"a":1}'), (2, '{"b":2}')]
    landed(spark, folder, [(1, 30, b'{"a":1}\n{"b":2}\n')])  # and once more after it
    ingest.start(f"{folder}/feed").awaitTermination()
    assert len(lines()) == 2


def test_lines_read_before_ingest_stopped_are_not_published_again(spark):
    folder = run_folder(spark, "stopped")
    ingest, consume = jobs.IngestRun(spark, f"{folder}/ingest"), jobs.ConsumeRun(spark, f"{folder}/consume")

    def stop(batch_id, stage):
        raise RuntimeError("stopped after publishing")

    landed(spark, folder, [(1, 20, b'{"a":1}\n{"b":2}\n')])
    with pytest.raises(StreamingQueryException):
        ingest.start(f"{folder}/feed", hook=stop).awaitTermination()
    consume.start(ingest.topic, available_now=True).awaitTermination()
    ingest.start(f"{folder}/feed").awaitTermination()
    consume.start(ingest.topic, available_now=True).awaitTermination()
    assert sorted(r.value for r in consume.quarantine.read(jobs.QUARANTINE_SCHEMA).collect()) == ['{"a":1}', '{"b":2}']


def test_lines_reach_another_format_as_well(spark):
    from murmuration.streaming.stores import ConnectorTopic

    folder = run_folder(spark, "text")
    landed(spark, folder, [(1, 20, b'{"a":1}\n{"b":2}\n')])
    jobs.IngestRun(spark, f"{folder}/ingest", ConnectorTopic("text", {"path": f"{folder}/lines"})).start(
        f"{folder}/feed").awaitTermination()
    assert sorted(r.value for r in spark.read.text(f"{folder}/lines").collect()) == ['{"a":1}', '{"b":2}']
