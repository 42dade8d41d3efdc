"""Input-quality and delivery reports over the topic.

Redeliveries, byte-identical repeats, arrival lag, quarantine volume, feed
notices and delete notices.  Comparisons of long strings use their SHA-256
digest, so shuffles carry 64 hex characters instead of whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions import json as J
from murmuration.functions.calendar import MS_PER_HOUR, epoch_ms, utc_day
from murmuration.operators import dedupe
from murmuration.operators import records as R
from murmuration.plans.tweets import current_tweets_with, parsed_topic
from murmuration.sources import tables

NOTICE_KINDS = ["delete", "limit", "info", "scrub_geo"]

# Reference SQL (DuckDB, tables registered as views under their names).
EXACT_DUPLICATE_RECORDS_SQL = """
SELECT min(seq) AS first_seq, count(*) AS copies
FROM (SELECT DISTINCT seq, value FROM topic_log WHERE value IS NOT NULL)
GROUP BY value
HAVING count(*) >= 2
"""


def _digest(col: str):
    return F.sha2(F.col(col), 256)


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Tweets delivered more than once, and whether their value or text changed."""
    v = R.distinct_records(
        R.valid(parsed_topic(spark, root)).select(
            "seq", "id", _digest("value").alias("vh"), _digest("text").alias("th")
        )
    )
    per_value = v.groupBy("id", "vh").agg(
        F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.min("th").alias("th_lo"), F.max("th").alias("th_hi"),
    )
    return (
        per_value.groupBy("id")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count("*").alias("distinct_values"),
            F.min("lo").alias("first_seq"),
            F.max("hi").alias("last_seq"),
            (F.min("th_lo") != F.max("th_hi")).alias("text_changed"),
        )
        .where(F.col("deliveries") >= 2)
    )


def exact_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Values carried byte for byte by two or more records (distinct seqs)."""
    recs = R.distinct_records(
        tables.topic_log(spark, root).where(F.col("value").isNotNull())
        .select("seq", _digest("value").alias("vh"))
    )
    return (
        recs.groupBy("vh").agg(F.min("seq").alias("first_seq"), F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_seq", "copies")
    )


def _lag():
    return epoch_ms(F.col("arrived_at")) - F.col("timestamp_ms")


def arrival_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the tweet: lag from its timestamp to its first arrival."""
    v = R.valid(parsed_topic(spark, root)).select("id", "seq", "timestamp_ms", "arrived_at")
    first = dedupe.earliest_per_key(v, ["id"])
    lag = first.select(utc_day(F.col("timestamp_ms")).alias("day"), _lag().alias("lag_ms"))
    return lag.groupBy("day").agg(
        F.count("*").alias("tweets"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").cast("double").alias("avg_lag_ms"),
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Every valid delivery that arrived more than an hour after its own timestamp."""
    v = R.valid(parsed_topic(spark, root)).select(
        "seq", "id", "timestamp_ms", _lag().alias("lag_ms")
    ).where(F.col("lag_ms") > MS_PER_HOUR)
    return R.distinct_records(v)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per UTC arrival day and reason."""
    bad = R.distinct_records(
        parsed_topic(spark, root)
        .where(F.col("outcome").isin(R.MALFORMED, R.INVALID))
        .select("seq", "arrived_at", F.col("outcome").alias("reason"))
    )
    return bad.groupBy(
        utc_day(epoch_ms(F.col("arrived_at"))).alias("day"), "reason"
    ).agg(F.count("*").alias("records"))


def notice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records carrying each kind of feed notice at top level."""
    df = J.parse_once(tables.topic_log(spark, root))
    kinds = F.array(*[F.when(J.has_top_level_member(k), F.lit(k)) for k in NOTICE_KINDS])
    notices = df.where(F.coalesce(J.is_single_object(), F.lit(False))).select(
        "seq", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind")
    )
    return R.distinct_records(notices).groupBy("kind").agg(F.count("*").alias("records"))


def delete_notice_matches(spark: SparkSession, root: str) -> DataFrame:
    """Deleted ids named by notices, and whether the topic or either store holds them.

    The four id sources are tagged and unioned, then reduced in one grouped
    aggregation: no join, and one shuffle of narrow rows.
    """
    parsed = parsed_topic(spark, root)
    notice_id = J.id_member("delete.status.id")
    is_notice = F.coalesce(J.is_single_object(), F.lit(False)) & notice_id.isNotNull()
    no_seq = F.lit(None).cast("bigint")
    # one pass over the topic yields both the notices and the kept ids
    both = F.array(
        F.when(is_notice, F.struct(notice_id.alias("id"), F.col("seq").alias("notice_seq"),
                                   F.lit(False).alias("t"))),
        F.when(F.col("outcome") == R.KEPT, F.struct(F.col("id").alias("id"), no_seq.alias("notice_seq"),
                                                    F.lit(True).alias("t"))),
    )
    topic_side = parsed.select(F.explode(F.filter(both, lambda x: x.isNotNull())).alias("x")).select(
        "x.id", "x.notice_seq", "x.t", F.lit(False).alias("w"), F.lit(False).alias("d")
    )
    in_wide = tables.wide_tweets(spark, root).select(
        "id", F.lit(None).cast("bigint").alias("notice_seq"),
        F.lit(False).alias("t"), F.lit(True).alias("w"), F.lit(False).alias("d"))
    in_docs = tables.tweet_docs(spark, root).select(
        F.col("_id").alias("id"), F.lit(None).cast("bigint").alias("notice_seq"),
        F.lit(False).alias("t"), F.lit(False).alias("w"), F.lit(True).alias("d"))
    tagged = topic_side.unionByName(in_wide).unionByName(in_docs)
    return (
        tagged.groupBy("id")
        .agg(
            F.min("notice_seq").alias("first_notice_seq"),
            F.bool_or("t").alias("in_topic"),
            F.bool_or("w").alias("in_wide"),
            F.bool_or("d").alias("in_docs"),
        )
        .where(F.col("first_notice_seq").isNotNull())
    )


def user_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest seen profile (largest timestamp, then seq) of every posting account."""
    v = R.valid(parsed_topic(spark, root)).where(F.col("user_id").isNotNull()).select(
        "user_id", "timestamp_ms", "seq", "screen_name",
        J.string_member("user.name").alias("name"),
        J.integer_member("user.followers_count").alias("followers_count"),
    )
    packed = F.struct("timestamp_ms", "seq", "screen_name", "name", "followers_count")
    return v.groupBy("user_id").agg(F.max(packed).alias("p")).select(
        "user_id", "p.screen_name", "p.name", "p.followers_count"
    )


def handle_history(spark: SparkSession, root: str) -> DataFrame:
    """Every (account, exact handle spelling) seen, with its record count and time span."""
    v = R.distinct_records(
        R.valid(parsed_topic(spark, root)).where(F.col("user_id").isNotNull())
        .select("seq", "user_id", "screen_name", "timestamp_ms")
    )
    return v.groupBy("user_id", "screen_name").agg(
        F.count("*").alias("records"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
    )


def redelivery_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day: valid records, how many repeat an id delivered before, and their share.

    A record is a redelivery when a valid record of the same id has a smaller
    seq.  Records are first counted per (id, arrival day), combining map-side;
    a window over each id's days (bounded by the calendar, not by how often
    a tweet was delivered) finds the day of the first delivery, whose count
    loses that one record.  One parse, no self-join.
    """
    v = R.distinct_records(R.valid(parsed_topic(spark, root)).select("seq", "id", "arrived_at"))
    per_day = v.groupBy("id", utc_day(epoch_ms(F.col("arrived_at"))).alias("day")).agg(
        F.count("*").alias("n"), F.min("seq").alias("first_seq"))
    by_id = Window.partitionBy("id")
    first_of_id = F.min("first_seq").over(by_id)
    flagged = per_day.select(
        "day", "n", (F.col("n") - (F.col("first_seq") == first_of_id).cast("long")).alias("again"))
    return flagged.groupBy("day").agg(
        F.sum("n").alias("records"), F.sum("again").alias("redeliveries")
    ).withColumn("share", (F.col("redeliveries") / F.col("records")).cast("double"))


def doc_text_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents whose text differs from the current tweet of the same id.

    First write wins in the document store, so a later edit of a tweet never
    reaches it; this lists those ids with both texts.  Documents without a
    string text compare as NULL and are listed when the current text exists.
    """
    cur = current_tweets_with(spark, root, fields=["id", "seq", "text"]).select(
        "id", F.col("text").alias("current_text"))
    docs = J.parse_once(tables.tweet_docs(spark, root), "doc")
    stored_text = F.when(F.coalesce(J.is_single_object("doc"), F.lit(False)), J.string_member("text"))
    docs = docs.select(F.col("_id").alias("id"), stored_text.alias("stored_text"))
    return docs.join(cur, "id").where(~F.col("stored_text").eqNullSafe(F.col("current_text"))).select(
        "id", "stored_text", "current_text")
