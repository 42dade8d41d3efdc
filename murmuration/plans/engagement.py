"""Activity and engagement reports over current tweets.

"Current tweets" are the latest kept delivery of each tweet id.  Every report
computes the few record fields it needs before the per-id reduction, so the
JSON is parsed once and the shuffle carries only those fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions import entities as E
from murmuration.functions import json as J
from murmuration.functions.calendar import utc_day, utc_parts
from murmuration.operators import dedupe
from murmuration.operators import records as R
from murmuration.plans.tweets import current_tweets_with, parsed_topic

HOUR_KEY = ["year", "month", "date", "hour"]


def _hour_cols(ms: str = "timestamp_ms"):
    parts = utc_parts(F.col(ms))
    return [parts[k].alias(k) for k in HOUR_KEY]


def hourly_tweet_volume(spark: SparkSession, root: str) -> DataFrame:
    """Current tweets, distinct handles and retweets per UTC hour bucket."""
    cur = current_tweets_with(spark, root, fields=["id", "seq", "timestamp_ms", "screen_name", "is_retweet"])
    return cur.groupBy(*_hour_cols()).agg(
        F.count("*").alias("tweets"),
        F.count_distinct("screen_name").alias("handles"),
        F.count_if("is_retweet").alias("retweets"),
    )


def reply_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: valid tweet ids and how many of them are (currently) replies."""
    v = R.valid(parsed_topic(spark, root)).select("id", "seq", "timestamp_ms", "reply")
    latest = dedupe.latest_per_key(v, ["id"])
    return latest.groupBy(*_hour_cols()).agg(
        F.count("*").alias("tweets"),
        F.count_if("reply").alias("replies"),
    ).withColumn("reply_share", (F.col("replies") / F.col("tweets")).cast("double"))


def handle_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per exact handle: current tweets and the first and last tweet time."""
    cur = current_tweets_with(spark, root, fields=["id", "seq", "timestamp_ms", "screen_name"])
    return cur.groupBy("screen_name").agg(
        F.count("*").alias("tweets"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
    )


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posting accounts per UTC day of current tweets."""
    cur = current_tweets_with(spark, root, fields=["id", "seq", "timestamp_ms", "user_id"])
    return (
        cur.where(F.col("user_id").isNotNull())
        .groupBy(utc_day(F.col("timestamp_ms")).alias("day"))
        .agg(F.count_distinct("user_id").alias("users"))
    )


def first_seen_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose earliest current tweet falls on each UTC day."""
    cur = current_tweets_with(spark, root, fields=["id", "seq", "timestamp_ms", "user_id"])
    first = cur.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("timestamp_ms").alias("first_ms")
    )
    return first.groupBy(utc_day(F.col("first_ms")).alias("day")).agg(F.count("*").alias("new_users"))


def _current_tags(spark: SparkSession, root: str) -> DataFrame:
    return current_tweets_with(spark, root, {"tags": E.hashtags()}, fields=["id", "seq", "timestamp_ms"])


def tweet_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per (current tweet, distinct lower-cased hashtag)."""
    cur = _current_tags(spark, root)
    return cur.select("id", "timestamp_ms", F.explode("tags").alias("tag"))


def top_hashtags(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k hashtags carried by the most current tweets (ties by tag), ranked from 1."""
    counts = tweet_tags(spark, root).groupBy("tag").agg(F.count("*").alias("tweets"))
    # the top-k is taken per partition and merged (TakeOrderedAndProject); the
    # rank window then only sees k rows
    top = counts.orderBy(F.desc("tweets"), F.asc("tag")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("tweets"), F.asc("tag")))
    return top.select(rank.cast("int").alias("rank"), "tag", "tweets")


def hashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current tweets per UTC day and lower-cased hashtag."""
    t = tweet_tags(spark, root)
    return t.groupBy(utc_day(F.col("timestamp_ms")).alias("day"), "tag").agg(F.count("*").alias("tweets"))


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Current tweets carrying both tags of each unordered tag pair."""
    cur = _current_tags(spark, root)
    pairs = cur.select(F.explode(E.tag_pairs(F.col("tags"))).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count("*").alias("tweets"))


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    """Weighted who-mentions-whom edges: tweets per (author, mentioned account)."""
    cur = current_tweets_with(spark, root, {"mentions": E.mentioned_ids()}, fields=["id", "seq", "user_id"])
    edges = cur.where(F.col("user_id").isNotNull()).select(
        "user_id", F.explode("mentions").alias("mentioned_id")
    )
    return edges.groupBy("user_id", "mentioned_id").agg(F.count("*").alias("tweets"))


def retweet_counts_by_original(spark: SparkSession, root: str) -> DataFrame:
    """Distinct current retweets per original tweet id."""
    orig = J.integer_member("retweeted_status.id")
    cur = current_tweets_with(spark, root, {"original_id": orig}, fields=["id", "seq", "is_retweet"])
    return (
        cur.where(F.col("is_retweet") & F.col("original_id").isNotNull())
        .groupBy("original_id")
        .agg(F.count("*").alias("retweets"))
    )


def retweet_share_by_handle(spark: SparkSession, root: str) -> DataFrame:
    """Per exact handle: current tweets, retweets and their share."""
    cur = current_tweets_with(spark, root, fields=["id", "seq", "screen_name", "is_retweet"])
    return cur.groupBy("screen_name").agg(
        F.count("*").alias("tweets"), F.count_if("is_retweet").alias("retweets")
    ).withColumn("share", (F.col("retweets") / F.col("tweets")).cast("double"))


def lang_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current tweets per UTC day and declared language (NULL is its own group)."""
    cur = current_tweets_with(spark, root, {"lang": J.string_member("lang")}, fields=["id", "seq", "timestamp_ms"])
    return cur.groupBy(utc_day(F.col("timestamp_ms")).alias("day"), "lang").agg(F.count("*").alias("tweets"))


def source_app_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current tweets per posting application named in the source field."""
    app = E.source_app(J.string_member("source"))
    cur = current_tweets_with(spark, root, {"app": app}, fields=["id", "seq"])
    return cur.groupBy("app").agg(F.count("*").alias("tweets"))
