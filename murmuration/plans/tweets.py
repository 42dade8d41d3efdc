"""Record-level queries: classification, parsing, flattening and the duplicate policies.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame.  Expensive work (the JSON parse) happens once per
row on the executors; only narrow projections cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import json as J
from murmuration.functions.calendar import MS_PER_HOUR, bucket_start, epoch_ms
from murmuration.operators import dedupe
from murmuration.operators import records as R
from murmuration.operators.scan import running_max_before
from murmuration.sources import tables

BATCH_MS = 10_000

# Reference SQL (DuckDB, tables registered as views under their names).
TOPIC_REWIND_SQL = "SELECT DISTINCT seq, value, arrived_at FROM topic_log"


def parsed_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every topic row with its outcome and typed fields (copies of a seq included)."""
    return R.parse_records(tables.topic_log(spark, root))


def unique_topic(spark: SparkSession, root: str) -> DataFrame:
    """The topic with one row per seq (copies of a record removed)."""
    return R.unique_records(tables.topic_log(spark, root))


def topic_rewind(spark: SparkSession, root: str) -> DataFrame:
    """The whole retained topic from its earliest record, one row per seq."""
    return unique_topic(spark, root)


def record_classification(spark: SparkSession, root: str) -> DataFrame:
    """One row per record (distinct seq) with its outcome."""
    return R.distinct_records(parsed_topic(spark, root).select("seq", "outcome"))


def consume_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed and invalid records with the reason, value unchanged."""
    bad = parsed_topic(spark, root).where(F.col("outcome").isin(R.MALFORMED, R.INVALID))
    return R.distinct_records(bad.select("seq", "value", F.col("outcome").alias("reason")))


TWEET_FIELDS = ["seq", "id", "timestamp_ms", "created_at", "text", "screen_name", "user_id",
                "reply", "retweeted", "is_retweet"]


def tweets_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Typed tweet fields of every valid record (reply or kept), one row per delivery."""
    return R.valid(R.parse_records(unique_topic(spark, root))).select(*TWEET_FIELDS)


def tweet_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Each kept record as seq plus the 14 wide-table columns, before deduplication."""
    return R.kept(R.parse_records(unique_topic(spark, root))).select(*R.wide_columns())


CURRENT_FIELDS = ["id", "seq", "timestamp_ms", "user_id", "screen_name", "text", "is_retweet"]


def current_tweets_with(spark: SparkSession, root: str, extra: dict[str, Column] | None = None,
                        fields: list[str] | None = None) -> DataFrame:
    """Current tweets (latest kept delivery per id) with extra columns computed from the record.

    Extra columns are evaluated on the parsed record before the shuffle, so
    downstream queries never re-parse and only ship what they use.
    """
    cols = [F.col(c) for c in (fields or CURRENT_FIELDS)]
    cols += [c.alias(n) for n, c in (extra or {}).items()]
    narrow = R.kept(parsed_topic(spark, root)).select(*cols)
    return dedupe.latest_per_key(narrow, ["id"])


def current_tweets(spark: SparkSession, root: str) -> DataFrame:
    """One row per tweet id: its latest kept delivery (last write wins)."""
    df = current_tweets_with(spark, root, {"entities": J.compact_member("entities")})
    return df.select(*CURRENT_FIELDS, "entities")


def first_per_id(spark: SparkSession, root: str) -> DataFrame:
    """One row per tweet id: its earliest kept delivery (first write wins)."""
    narrow = R.kept(parsed_topic(spark, root)).select("id", "seq", "text")
    return dedupe.earliest_per_key(narrow, ["id"]).select("id", "seq", "text")


def document_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each kept record as a store document with ``_id``, ``tweet_handle`` and ``retweet`` set."""
    return R.kept(R.parse_records(unique_topic(spark, root))).select("seq", *R.document_columns())


def new_document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct kept tweet ids the document store does not hold yet."""
    ids = R.kept(parsed_topic(spark, root)).select("id").distinct()
    return dedupe.absent_keys(ids, tables.tweet_docs(spark, root).withColumnRenamed("_id", "id"), "id")


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept records per 10-second arrival bucket; buckets without a kept record give no row."""
    k = R.kept(parsed_topic(spark, root)).select("seq", "arrived_at")
    k = R.distinct_records(k)
    return (
        k.groupBy(bucket_start(epoch_ms(F.col("arrived_at")), BATCH_MS).alias("batch_start"))
        .agg(F.count("*").alias("kept"))
    )


def recovery_counts_of(records: DataFrame, lo: int, hi: int) -> DataFrame:
    """Records read and records whose top-level timestamp lies strictly between lo and hi.

    Replies and records lacking other tweet fields count; the cheap substring
    test runs before the timestamp is read.
    """
    ts = J.id_member("timestamp_ms", J.MAX_EPOCH_MS)
    in_range = (
        F.coalesce(F.col("value").contains("timestamp_ms"), F.lit(False))
        & F.coalesce(J.is_single_object(), F.lit(False))
        & F.coalesce((ts > F.lit(lo)) & (ts < F.lit(hi)), F.lit(False))
    )
    return selected_counts(J.parse_once(records).select("seq", in_range.alias("in_range")))


def selected_counts(records: DataFrame) -> DataFrame:
    """Distinct records ``(seq, in_range)`` and how many of them are in range."""
    return R.distinct_records(records.select("seq", "in_range")).agg(
        F.count("*").alias("records_read"),
        F.count_if("in_range").alias("records_in_range"),
    )


RECOVERY_LO = 1478716200000
RECOVERY_HI = 1479282255000


def recovery_counts(spark: SparkSession, root: str) -> DataFrame:
    """The whole backlog's record count and how many records the recovery range selects."""
    return recovery_counts_of(tables.topic_log(spark, root), RECOVERY_LO, RECOVERY_HI)


def watermark_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Kept records a one-hour event-time watermark would have dropped.

    The watermark seen by a record is the largest event time among kept records
    with a smaller seq, minus one hour: a running maximum in seq order, computed
    as a distributed prefix scan.
    """
    k = R.distinct_records(R.kept(parsed_topic(spark, root)).select("seq", "id", "timestamp_ms"))
    marked = running_max_before(k, "seq", "timestamp_ms", "_max_before")
    return marked.select(
        "seq", "id", "timestamp_ms", (F.col("_max_before") - MS_PER_HOUR).alias("watermark_ms")
    ).where(F.col("timestamp_ms") < F.col("watermark_ms"))
