"""Streaming views over the topic.

Two shapes:

* **Counts per period** (hourly event-time counts, outcomes per arrival bucket): the stream
  notes a few bytes per record in a keyed table and holds no state; counts are taken on
  reading, so late and repeated records of any age count right.
* **Views of the current-tweets table**: a stream keeps one row per tweet id
  (the latest kept delivery) in a keyed table partitioned by id range; sliding hashtag
  windows, handle sessions and first-seen accounts are computed from that
  table's final state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import entities as E
from murmuration.functions.calendar import MS_PER_HOUR, epoch_ms, utc_day
from murmuration.operators import records as R
from murmuration.operators.sessions import sessionize
from murmuration.plans.tweets import BATCH_MS
from murmuration.session import run_folder
from murmuration.sources import tables
from murmuration.streaming.jobs import TOPIC_SCHEMA, stream_source
from murmuration.streaming.stores import KeyedTable

SESSION_GAP_MS = 30 * 60 * 1000


def _event_time(ms: str = "timestamp_ms"):
    return F.timestamp_millis(F.col(ms))


def _trigger_opts(max_files_per_trigger: int | None) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}


def _record_table(spark: SparkSession, topic_path: str, folder: str, columns: dict[str, Column], kept: bool,
                  max_files_per_trigger: int | None) -> DataFrame:
    """Run a stream that notes ``columns``, two whole numbers, of every record; return them, a row per record.

    Nothing stays in the stream's state: each batch appends a few bytes per record, and records that come
    twice, in one batch or in different ones, are told apart by their seq on reading.  The rows are
    partitioned by the UTC day of the first column, a time in milliseconds.
    """
    at, what = columns
    table = KeyedTable(spark, f"{folder}/records", f"day DATE, seq BIGINT, {at} BIGINT, {what} BIGINT",
                       key=["day", "seq"], partition_by=["day"], order=at)

    def note(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_records(tables.spread(batch))
        rows = (R.kept(parsed) if kept else parsed).select("seq", *[c.cast("bigint").alias(n) for n, c in columns.items()])
        table.upsert(rows.withColumn("day", utc_day(F.col(at))))

    stream = stream_source(spark, topic_path, TOPIC_SCHEMA, **_trigger_opts(max_files_per_trigger))
    stream.writeStream.foreachBatch(note).option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return table.read()


def _bucket(ms: Column, size: int) -> Column:
    return ms - F.pmod(ms, F.lit(size))


# ------------------------------------------------------------ counts per period


def hourly_counts(spark: SparkSession, topic_path: str, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly-count stream over a topic folder; return records and tweets per event-time window."""
    rows = _record_table(spark, topic_path, folder, {
        "hour_ms": _bucket(F.col("timestamp_ms"), MS_PER_HOUR), "id": F.col("id")}, True, max_files_per_trigger)
    return rows.groupBy("hour_ms").agg(F.count("*").alias("records"), F.count_distinct("id").alias("tweets")).select(
        F.timestamp_millis("hour_ms").alias("window_start"),
        F.timestamp_millis(F.col("hour_ms") + MS_PER_HOUR).alias("window_end"), "records", "tweets")


def stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept records and distinct tweets per one-hour event-time window, late records included."""
    return hourly_counts(spark, tables.table_path(root, "topic_log"), run_folder(spark, "hourly_counts"))


OUTCOMES = (R.MALFORMED, R.INVALID, R.REPLY, R.KEPT)


def batch_outcomes(spark: SparkSession, topic_path: str, folder: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the outcome stream over a topic folder; return records by outcome per arrival bucket."""
    rows = _record_table(spark, topic_path, folder, {
        "bucket_ms": _bucket(epoch_ms(F.col("arrived_at")), BATCH_MS),
        "outcome": F.array_position(F.lit(list(OUTCOMES)), F.col("outcome"))}, False, max_files_per_trigger)
    return rows.groupBy("bucket_ms").agg(F.count("*").alias("records"), *[
        F.count_if(F.col("outcome") == i + 1).alias(name)
        for i, name in enumerate(("malformed", "invalid", "replies", "kept"))
    ]).select(F.timestamp_millis("bucket_ms").alias("batch_start"), "records", "malformed", "invalid", "replies", "kept")


def stream_batch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second arrival micro-batch: records and their split by outcome."""
    return batch_outcomes(spark, tables.table_path(root, "topic_log"), run_folder(spark, "batch_outcomes"))


# ------------------------------------------------------------ current-tweets table

CURRENT_SCHEMA = (
    "id_range BIGINT, id BIGINT, seq BIGINT, timestamp_ms BIGINT, user_id BIGINT, "
    "screen_name STRING, tags ARRAY<STRING>"
)
# tweet ids grow with time; 2^48 of them span a few days, so a micro-batch of
# new tweets touches one or two ranges and only those are rewritten
ID_RANGE_BITS = 48


def current_table(spark: SparkSession, path: str) -> KeyedTable:
    """One row per tweet id, the latest kept delivery; partitioned by id range."""
    return KeyedTable(spark, path, CURRENT_SCHEMA, key=["id_range", "id"], partition_by=["id_range"])


def _maintain_current(table: KeyedTable):
    def process(batch: DataFrame, batch_id: int) -> None:
        kept = R.kept(R.parse_records(tables.spread(batch))).select(
            F.shiftright(F.col("id"), ID_RANGE_BITS).alias("id_range"),
            "id", "seq", "timestamp_ms", "user_id", "screen_name", E.hashtags().alias("tags"),
        )
        if not kept.isEmpty():
            table.upsert(kept)

    return process


def current_tweets_table(spark: SparkSession, topic_path: str, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream that maintains the current-tweets table over a topic folder; return its state."""
    table = current_table(spark, f"{folder}/current")
    stream = stream_source(spark, topic_path, TOPIC_SCHEMA, **_trigger_opts(max_files_per_trigger))
    (
        stream.writeStream.foreachBatch(_maintain_current(table))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return table.read()


def current_tweets_stream(spark: SparkSession, root: str) -> DataFrame:
    """The current-tweets table after streaming the whole topic under ``root``."""
    return current_tweets_table(spark, tables.table_path(root, "topic_log"), run_folder(spark, "current_tweets"))


def stream_hashtag_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Current tweets per (one-hour window sliding by 15 minutes, lower-cased tag)."""
    cur = current_tweets_stream(spark, root)
    tagged = cur.select(_event_time().alias("t"), F.explode("tags").alias("tag"))
    return (
        tagged.groupBy(F.window("t", "1 hour", "15 minutes").alias("w"), "tag")
        .agg(F.count("*").alias("tweets"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "tweets")
    )


def stream_handle_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per exact handle, split by 30 quiet minutes."""
    cur = current_tweets_stream(spark, root).select("screen_name", "timestamp_ms")
    s = sessionize(cur, "screen_name", "timestamp_ms", SESSION_GAP_MS, chunk_ms=MS_PER_HOUR)
    return s.select(
        "screen_name",
        F.timestamp_millis("first_ms").alias("session_start"),
        F.timestamp_millis(F.col("last_ms") + SESSION_GAP_MS).alias("session_end"),
        "tweets",
    )


def first_seen_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose earliest current tweet falls on each UTC day, however late it arrived."""
    cur = current_tweets_stream(spark, root).where(F.col("user_id").isNotNull())
    first = cur.groupBy("user_id").agg(F.min("timestamp_ms").alias("first_ms"))
    return first.groupBy(utc_day(F.col("first_ms")).alias("day")).agg(F.count("*").alias("new_users"))

