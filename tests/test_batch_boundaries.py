"""Stream results do not depend on where micro-batch boundaries fall."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

import brute
from murmuration.plans.tweets import RECOVERY_HI, RECOVERY_LO
from murmuration.session import run_folder
from murmuration.streaming import jobs, views
from murmuration.streaming.stores import BatchLog


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    """The sf0.01 topic as four files in seq order, read one file per micro-batch."""
    topic = spark.read.parquet(f"{data_dir}/sf0.01/topic_log.parquet")
    cuts = topic.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    folder = run_folder(spark, "landed") + "/topic"
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = topic
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder, f"{data_dir}/sf0.01"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_views_equal_single_batch(spark, landed):
    folder, root = landed
    multi = views.hourly_counts(spark, folder, run_folder(spark, "hc"), max_files_per_trigger=1)
    assert _rows(multi) == _rows(views.stream_hourly_counts(spark, root))
    multi = views.batch_outcomes(spark, folder, run_folder(spark, "bo"), max_files_per_trigger=1)
    assert _rows(multi) == _rows(views.stream_batch_outcomes(spark, root))
    multi = views.current_tweets_table(spark, folder, run_folder(spark, "ct"), max_files_per_trigger=1)
    assert _rows(multi.drop("id_range")) == _rows(views.current_tweets_stream(spark, root).drop("id_range"))


def test_consume_equals_single_batch(spark, landed):
    folder, root = landed
    run = jobs.seeded_consume_run(spark, root)
    run.start(folder, available_now=True, max_files_per_trigger=1).awaitTermination()
    assert _rows(run.wide_rows()) == _rows(jobs.consume_wide_table(spark, root))
    assert _rows(run.documents()) == _rows(jobs.consume_documents(spark, root))
    assert run.batch_counts().count() == 4


def test_recovery_after_a_gap_equals_an_uninterrupted_run(spark, data_dir):
    """The consumer misses the middle third of the topic; recovery of a time range repairs that range."""
    root = f"{data_dir}/sf0.01"
    topic = spark.read.parquet(f"{root}/topic_log.parquet")
    lo_seq, hi_seq = topic.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)
    gapped = run_folder(spark, "gapped") + "/topic"
    topic.where((F.col("seq") <= lo_seq) | (F.col("seq") > hi_seq)).coalesce(1).write.parquet(gapped)

    outage = jobs.ConsumeRun(spark, run_folder(spark, "outage"))
    outage.start(gapped, available_now=True).awaitTermination()
    folder = run_folder(spark, "repair")
    jobs.start_recover(spark, f"{root}/topic_log.parquet", outage.wide, BatchLog(spark, f"{folder}/counts"),
                       f"{folder}/checkpoint", RECOVERY_LO, RECOVERY_HI).awaitTermination()

    steady = jobs.ConsumeRun(spark, run_folder(spark, "steady"))
    steady.start(f"{root}/topic_log.parquet", available_now=True).awaitTermination()

    in_range = set()
    for r in brute.parse_topic(root):
        if r["outcome"] == "kept" and RECOVERY_LO < r["timestamp_ms"] < RECOVERY_HI:
            in_range.add((*brute.utc_parts(r["timestamp_ms"]), r["id"]))

    def rows(run):
        return {tuple(r) for r in run.wide_rows().collect() if tuple(r[:5]) in in_range}

    repaired, expected = rows(outage), rows(steady)
    assert repaired == expected and len(expected) == len(in_range)


def test_ingest_result_does_not_depend_on_when_responses_land(spark):
    """Made-up responses: an empty first success, a success after a failure, and a slice never served."""
    def at(minute):
        return dt.datetime(2016, 11, 9, 0, minute, tzinfo=dt.timezone.utc)

    one, two = gzip.compress(b'{"a":1}\n\n{"b":2}\n'), gzip.compress(b'{"c":3}\n')
    responses = [
        (1, at(0), at(10), at(30), 200, gzip.compress(b"")), (2, at(10), at(20), at(31), 503, None),
        (3, at(20), at(30), at(32), 500, None), (4, at(0), at(10), at(33), 200, two),
        (5, at(10), at(20), at(34), 200, one), (6, at(10), at(20), at(35), 200, two),
    ]
    rows = [(i, "replay", *rest) for i, *rest in responses]
    results = []
    for files in ([rows], [[r] for r in rows]):
        folder = run_folder(spark, "feed")
        for part in files:
            spark.createDataFrame(part, jobs.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        run = jobs.IngestRun(spark, f"{folder}/run")
        run.start(f"{folder}/feed", max_files_per_trigger=1).awaitTermination()
        lines = run.topic.read().select("offset", "fetch_id", "line_no", "value")
        results.append((_rows(lines), _rows(run.unserved().select(F.minute("slice_to")))))
    assert results[0] == results[1]
    assert [r[1:] for r in results[0][0]] == [(5, 1, '{"a":1}'), (5, 3, '{"b":2}')]
    assert len(results[0][1]) == 1
