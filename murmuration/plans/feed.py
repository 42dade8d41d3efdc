"""Feed queries: decoded lines, replay-slice selection, audits and the feed-topic diff.

Which response of a replay slice counts: the fully decodable 2xx response
received first (ties by smallest fetch_id); failed attempts and later successes
are ignored.  Live responses all count.  The selection is computed from a
narrow status table; bodies are decoded again only for the chosen responses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import dedupe
from murmuration.operators import records as R
from murmuration.plans.tweets import parsed_topic
from murmuration.sources import feed as FS
from murmuration.sources import tables

SLICE = ["slice_from", "slice_to"]
BACKFILL_MINUTES = 5


def _mode(name: str):
    return F.lower(F.col("stream_mode")) == name


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every successful, fully decodable response."""
    return FS.lines_of(tables.feed_slices(spark, root))


def _meta(feed: DataFrame) -> DataFrame:
    return feed.drop("body")


def fetch_outcomes(feed: DataFrame) -> DataFrame:
    """Response metadata with decodability and line counts (no bodies)."""
    status = FS.fetch_status(feed)
    return _meta(feed).join(status, "fetch_id", "left").select(
        *[c for c in feed.columns if c != "body"],
        F.coalesce("decodable", F.lit(False)).alias("decodable"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "nonempty_lines")],
    )


def chosen_replay(outcomes: DataFrame) -> DataFrame:
    """Per replay slice, the earliest fully decodable 2xx response."""
    ok = outcomes.where(_mode("replay") & F.col("decodable"))
    first = ok.groupBy(*SLICE).agg(F.min(F.struct("fetched_at", "fetch_id")).alias("f"))
    return first.select(*SLICE, F.col("f.fetch_id").alias("fetch_id"))


def published_lines(feed: DataFrame, chosen_ids: DataFrame) -> DataFrame:
    """Non-empty lines of the chosen responses, all of them known to be decodable."""
    lines = FS.lines_of(feed.join(chosen_ids, "fetch_id", "left_semi"), checked=True)
    return lines.where(F.col("value") != "")


def one_per_fetch(feed: DataFrame) -> DataFrame:
    """The feed with one row per ``fetch_id``, the earliest: a repeated replay lands the same fetches again.

    Repeats are rare, so only their responses are shuffled.
    """
    repeated = feed.groupBy("fetch_id").count().where(F.col("count") > 1).select("fetch_id")
    copies = dedupe.earliest_per_key(feed.join(repeated, "fetch_id", "left_semi"), ["fetch_id"], "fetched_at")
    return feed.join(repeated, "fetch_id", "left_anti").unionByName(copies)


def ingest_selection(feed: DataFrame) -> DataFrame:
    """fetch_id of every response the ingest job publishes: all live ones, one per replay slice."""
    outcomes = fetch_outcomes(feed)
    live = outcomes.where(_mode("live") & F.col("decodable")).select("fetch_id")
    return live.unionByName(chosen_replay(outcomes).select("fetch_id"))


def ingest_lines(spark: SparkSession, root: str) -> DataFrame:
    """The records the ingest job publishes: (fetch_id, line_no, value), keep-alives dropped."""
    feed = tables.feed_slices(spark, root)
    return published_lines(feed, ingest_selection(feed))


def ingest_replay_slices(spark: SparkSession, root: str, start: dt.datetime | None = None,
                         end: dt.datetime | None = None) -> DataFrame:
    """Replay mode: the lines of each slice's chosen response within [start, end]."""
    feed = tables.feed_slices(spark, root)
    replay = feed.where(_mode("replay"))
    if start is not None:
        replay = replay.where(F.col("slice_from") >= F.lit(start))
    if end is not None:
        replay = replay.where(F.col("slice_to") <= F.lit(end))
    chosen = chosen_replay(fetch_outcomes(replay))
    lines = published_lines(replay, chosen)
    return lines.join(chosen, "fetch_id").select(*SLICE, "fetch_id", "line_no", "value")


def unserved_slices(spark: SparkSession, root: str) -> DataFrame:
    """Replay slices left without any fully decodable successful response."""
    outcomes = fetch_outcomes(tables.feed_slices(spark, root)).where(_mode("replay"))
    return outcomes.groupBy(*SLICE).agg(F.bool_or("decodable").alias("served")).where(~F.col("served")).select(*SLICE)


def ingest_live_backfill(spark: SparkSession, root: str, start: dt.datetime | None = None) -> DataFrame:
    """Live mode from ``start``: every decodable live response connected at or after start - 5 min.

    Without a start, the job follows the feed from its first live connection.
    """
    feed = tables.feed_slices(spark, root).where(_mode("live"))
    if start is None:
        # one scalar: the first live connection time
        start = feed.agg(F.min("slice_from")).first()[0]
    if start is not None:
        feed = feed.where(
            F.col("slice_from") >= F.lit(start) - F.expr(f"INTERVAL {BACKFILL_MINUTES} MINUTES")
        )
    ok = FS.fetch_status(feed).where(F.col("decodable")).select("fetch_id")
    return published_lines(feed, ok)


def feed_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per replay slice: attempts, fully decodable successes, the response used and its lines."""
    outcomes = fetch_outcomes(tables.feed_slices(spark, root)).where(_mode("replay"))
    per_slice = outcomes.groupBy(*SLICE).agg(
        F.count("*").alias("attempts"),
        F.count_if("decodable").alias("successes"),
        F.min(F.when(F.col("decodable"), F.struct("fetched_at", "fetch_id", "nonempty_lines"))).alias("u"),
    )
    return per_slice.select(
        *SLICE, "attempts", "successes",
        F.col("u.fetch_id").alias("used_fetch_id"),
        F.coalesce(F.col("u.nonempty_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def feed_topic_diff(spark: SparkSession, root: str) -> DataFrame:
    """Valid tweets fetched from the feed whose id no valid topic record carries."""
    lines = ingest_lines(spark, root)
    fed = R.valid(R.parse_records(lines)).select("id", "fetch_id", "line_no")
    first = dedupe.earliest_per_key(fed.select("id", F.struct("fetch_id", "line_no").alias("pos")), ["id"], "pos")
    topic_ids = R.valid(parsed_topic(spark, root)).select("id")
    missing = first.join(topic_ids, "id", "left_anti")
    return missing.select("id", "pos.fetch_id", "pos.line_no")
