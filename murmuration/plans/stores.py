"""Reports and the schema migration over the two stores.

The migration rebuilds the wide table with ``timestamp`` (epoch milliseconds
from the stored raw tweet) in place of ``hour``, drops stored replies, zeroes
both counters and sends rows it cannot convert to a reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import json as J
from murmuration.functions.calendar import utc_parts
from murmuration.operators.scan import running_sum_before
from murmuration.plans.tweets import current_tweets_with
from murmuration.sources import tables

MALFORMED = "malformed"
NO_TIMESTAMP = "no_timestamp"

# Reference SQL (DuckDB, tables registered as views under their names) for the
# store reports that plain SQL states exactly.
WIDE_PARTITION_SIZES_SQL = """
SELECT year, month, date, count(*) AS rows, count(DISTINCT id) AS ids
FROM wide_tweets
GROUP BY year, month, date
"""

STORE_RECONCILIATION_SQL = """
WITH w AS (SELECT id, count(*) AS wide_rows FROM wide_tweets GROUP BY id),
d AS (
  SELECT _id AS id,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.text') = 'VARCHAR'
              THEN json_extract_string(doc, '$.text') END AS dtext
  FROM tweet_docs
),
ids AS (SELECT id FROM w UNION SELECT id FROM d)
SELECT ids.id,
       coalesce(w.wide_rows, 0) AS wide_rows,
       d.id IS NOT NULL AS in_docs,
       CASE WHEN w.id IS NOT NULL AND d.id IS NOT NULL AND d.dtext IS NOT NULL
            THEN EXISTS (SELECT 1 FROM wide_tweets x WHERE x.id = ids.id AND x.text = d.dtext) END AS text_equal
FROM ids LEFT JOIN w ON w.id = ids.id LEFT JOIN d ON d.id = ids.id
"""


def _parse_raw(wide: DataFrame) -> DataFrame:
    df = J.parse_once(wide, "raw_tweet")
    ok = F.coalesce(J.is_single_object("raw_tweet"), F.lit(False))
    return df.select(
        "*",
        ok.alias("_ok"),
        J.id_member("timestamp_ms", J.MAX_EPOCH_MS).alias("_raw_ms"),
        J.present_not_null("in_reply_to_status_id").alias("_reply"),
    )


def wide_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids per stored day partition (year, month, date)."""
    w = tables.wide_tweets(spark, root)
    return w.groupBy("year", "month", "date").agg(
        F.count("*").alias("rows"), F.count_distinct("id").alias("ids")
    )


def calendar_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored wide rows whose calendar columns contradict their raw tweet's timestamp."""
    p = _parse_raw(tables.wide_tweets(spark, root)).where(F.col("_ok") & F.col("_raw_ms").isNotNull())
    exp = utc_parts(F.col("_raw_ms"))
    out = p.select(
        "year", "month", "date", "hour", "id", F.col("_raw_ms").alias("raw_ms"),
        exp["year"].alias("exp_year"), exp["month"].alias("exp_month"),
        exp["date"].alias("exp_date"), exp["hour"].alias("exp_hour"),
    )
    differs = (
        (F.col("year") != F.col("exp_year")) | (F.col("month") != F.col("exp_month"))
        | (F.col("date") != F.col("exp_date")) | (F.col("hour") != F.col("exp_hour"))
    )
    return out.where(differs)


def migration_outcomes(wide: DataFrame) -> DataFrame:
    """Every stored row with ``_status``: 'migrate', 'reply', 'malformed' or 'no_timestamp'."""
    p = _parse_raw(wide)
    status = (
        F.when(~F.col("_ok"), F.lit(MALFORMED))
        .when(F.col("_reply"), F.lit("reply"))
        .when(F.col("_raw_ms").isNull(), F.lit(NO_TIMESTAMP))
        .otherwise(F.lit("migrate"))
    )
    return p.withColumn("_status", status)


def converted_rows(outcomes: DataFrame) -> DataFrame:
    """Rows in the migrated schema, still with their ``hour``: two of them may share a new key."""
    return outcomes.where(F.col("_status") == "migrate").select(
        "year", "month", "date", F.col("_raw_ms").alias("timestamp"), "id", "id_str",
        "created_at", "tweet_handle", "text",
        F.lit(0).cast("smallint").alias("favourite_count"),
        F.lit(0).cast("smallint").alias("retweet_count"),
        "entities", "user", "raw_tweet", "hour",
    )


def migrated_rows(outcomes: DataFrame) -> DataFrame:
    """The migrated schema: ``timestamp`` in ``hour``'s place, counters reset, rest copied."""
    # two stored rows may collapse onto one new key; keep exactly one of them
    return converted_rows(outcomes).drop("hour").dropDuplicates(tables.MIGRATED_KEY)


def rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Stored key and reason of every row the migration cannot convert (replies excluded)."""
    return outcomes.where(F.col("_status").isin(MALFORMED, NO_TIMESTAMP)).select(
        *tables.WIDE_KEY, F.col("_status").alias("reason")
    )


def migrate_wide_table_view(spark: SparkSession, root: str) -> DataFrame:
    """The migrated table as a lazy view (see :mod:`murmuration.streaming.jobs` for the writing job)."""
    return migrated_rows(migration_outcomes(tables.wide_tweets(spark, root)))


def migration_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows the migration cannot convert, other than replies, with the reason."""
    return rejected_rows(migration_outcomes(tables.wide_tweets(spark, root)))


def store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per id in either store: wide rows, presence in the document store, text agreement.

    Both stores are tagged and unioned, grouped first by (id, text) - which
    puts a wide row and a document with equal text in the same group - and then
    by id.  Two aggregations, no join.
    """
    # texts are compared through their SHA-256 digests, so the shuffles move
    # 64 characters per row instead of whole texts
    wide = tables.wide_tweets(spark, root).select(
        "id", F.sha2(F.col("text"), 256).alias("t"), F.lit(1).alias("w"), F.lit(False).alias("d"),
        F.lit(False).alias("dt"),
    )
    docs = J.parse_once(tables.tweet_docs(spark, root), "doc")
    doc_text = F.when(F.coalesce(J.is_single_object("doc"), F.lit(False)), J.string_member("text"))
    docs = docs.select(
        F.col("_id").alias("id"), F.sha2(doc_text, 256).alias("t"), F.lit(0).alias("w"), F.lit(True).alias("d"),
        doc_text.isNotNull().alias("dt"),
    )
    by_text = wide.unionByName(docs).groupBy("id", "t").agg(
        F.sum("w").alias("w"), F.bool_or("d").alias("d"), F.bool_or("dt").alias("dt")
    )
    per_id = by_text.groupBy("id").agg(
        F.sum("w").cast("bigint").alias("wide_rows"),
        F.bool_or("d").alias("in_docs"),
        F.bool_or("dt").alias("doc_has_text"),
        F.bool_or(F.col("dt") & (F.col("w") > 0)).alias("match"),
    )
    text_equal = F.when(
        (F.col("wide_rows") > 0) & F.col("in_docs") & F.col("doc_has_text"), F.col("match")
    )
    return per_id.select("id", "wide_rows", "in_docs", text_equal.alias("text_equal"))


def recovery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time ranges ``(lo, hi)``, exclusive, to recover because the wide table lacks their tweets.

    A range spans successive tweet times at each of which a current tweet isn't stored.
    """
    current = current_tweets_with(spark, root, fields=["id", "seq", "timestamp_ms"]).select(
        "id", "timestamp_ms", *[c.alias(n) for n, c in utc_parts(F.col("timestamp_ms")).items()])
    stored = tables.wide_tweets(spark, root).select(*tables.WIDE_KEY).distinct().withColumn("stored", F.lit(True))
    times = current.join(stored, tables.WIDE_KEY, "left").groupBy("timestamp_ms").agg(
        F.count_if(F.col("stored").isNull()).alias("missing")).withColumn(
        "complete", F.when(F.col("missing") == 0, 1).otherwise(0))
    # times between the same two complete ones share the number of complete ones before them
    return running_sum_before(times, ["timestamp_ms"], "complete", "run").where("missing > 0").groupBy("run").agg(
        (F.min("timestamp_ms") - 1).alias("lo"), (F.max("timestamp_ms") + 1).alias("hi"),
        F.sum("missing").alias("tweets")).drop("run")
