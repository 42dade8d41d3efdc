"""Plan properties: one parse per record, no Python in topic reports, pruned store reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmuration.operators import records
from murmuration.plans import engagement, quality, tweets
from murmuration.session import run_folder
from murmuration.streaming import jobs

TOPIC_REPORTS = [
    tweets.record_classification, tweets.current_tweets, tweets.tweet_flatten, tweets.document_enrich,
    quality.redelivery_report, quality.delete_notice_matches, quality.redelivery_rate_daily,
    engagement.top_hashtags, engagement.mention_edges, engagement.hourly_tweet_volume,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", TOPIC_REPORTS, ids=[q.__name__ for q in TOPIC_REPORTS])
def test_topic_reports_parse_once_without_python(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.01"))
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_projection_reaches_the_scan(spark, data_dir):
    plan = _plan(tweets.current_tweets(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_reading_one_day_of_a_store_prunes_the_others(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    store = jobs.wide_store(spark, run_folder(spark, "pruned") + "/wide")
    jobs.seed_wide(store, jobs.tables.wide_tweets(spark, root))
    plan = _plan(store.read().where((F.col("month") == 11) & (F.col("date") == 3)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [" in scan and "= 11)" in scan and "= 3)" in scan


def test_spread_only_touches_under_partitioned_scans(spark):
    from murmuration.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores


def test_unique_records_sort_no_whole_records(spark):
    topic = spark.range(50).selectExpr("id % 40 AS seq", "repeat('x', 9) AS value")
    unique = records.unique_records(topic)
    assert unique.count() == 40
    plan = _plan(unique)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
