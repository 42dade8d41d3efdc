"""Approximate reports with stated error bounds.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
* lag quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
* heavy-hitter hashtags use a Misra-Gries summary of at most ``k`` counters per
  partition, merged by summing.  A merged estimate undercounts the true count
  by at most N/(k+1), where N is the number of (tweet, tag) pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.calendar import epoch_ms, utc_day
from murmuration.operators import records as R
from murmuration.plans.engagement import tweet_tags
from murmuration.plans.tweets import current_tweets_with, parsed_topic

# The summary function runs in Python workers; shipping this module with the
# job lets it run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# relative standard deviation asked of HyperLogLog++: 0.5% keeps a 2% bound at
# about four standard deviations
DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
HEAVY_COUNTERS = 2_000


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting accounts per UTC day of current tweets (HyperLogLog++)."""
    cur = current_tweets_with(spark, root, fields=["id", "seq", "timestamp_ms", "user_id"])
    return (
        cur.where(F.col("user_id").isNotNull())
        .groupBy(utc_day(F.col("timestamp_ms")).alias("day"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users"))
    )


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tweet ids among valid records, to size deduplication (HyperLogLog++)."""
    v = R.valid(parsed_topic(spark, root)).select("id")
    return v.agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("ids"))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: kept deliveries and the estimated median, 90th and 99th percentile of arrival lag."""
    k = R.distinct_records(
        R.kept(parsed_topic(spark, root)).select(
            "seq", "timestamp_ms", (epoch_ms(F.col("arrived_at")) - F.col("timestamp_ms")).alias("lag_ms")
        )
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        k.groupBy(utc_day(F.col("timestamp_ms")).alias("day"))
        .agg(F.count("*").alias("records"), q.alias("q"))
        .select("day", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            total += len(b)
            counters = counters.add(b["tag"].value_counts(), fill_value=0)
            if len(counters) > k:
                # subtract the (k+1)-th largest count from all and drop the non-positive
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"tag": counters.index.astype(object), "est": counters.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"tag": [None], "est": [total]})], ignore_index=True)

    return summarize


def approx_heavy_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Tags carried by at least 1% of (tweet, tag) pairs, found in one bounded-memory pass.

    Each partition keeps at most ``HEAVY_COUNTERS`` counters; the per-partition
    summaries (plus each partition's pair count, under a NULL tag) are summed.
    Reported tags have an estimate of at least 0.95% of N, which keeps every
    tag of 1% and no tag under 0.9%.
    """
    pairs = tweet_tags(spark, root).select("tag")
    summaries = pairs.mapInPandas(_misra_gries(HEAVY_COUNTERS), "tag string, est long")
    merged = summaries.groupBy("tag").agg(F.sum("est").alias("est"))
    total = merged.where(F.col("tag").isNull()).select(F.lit(0).alias("_k"), F.col("est").alias("n"))
    # ``total`` is one row, so broadcasting it is always safe
    return (
        merged.where(F.col("tag").isNotNull())
        .withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .where(F.col("est") >= F.col("n") * (HEAVY_SHARE * 0.95))
        .select("tag", F.col("est").cast("bigint").alias("est_tweets"))
    )
