"""Jobs that mend the stores in place while others read and write them.

Each rewrites a store's current rows and switches readers over in one step
(:meth:`murmuration.streaming.stores.KeyedTable.rewrite`); what a consumer appends meanwhile stays.
Running one again changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions import json as J
from murmuration.operators import dedupe
from murmuration.operators import records as R
from murmuration.plans import stores as store_plans
from murmuration.session import run_folder
from murmuration.sources import tables
from murmuration.streaming import jobs
from murmuration.streaming.stores import KeyedTable
from murmuration.streaming.topic import Topic

BEFORE_TOPIC = -(2**62)  # added to write numbers, it orders them before every seq of a topic
AFTER_TOPIC = 2**63 - 1


def compact_live_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide table after a consumer and a compaction worked on it at the same time.

    The table starts with the rows that earlier batches appended.
    """
    run = jobs.ConsumeRun(spark, run_folder(spark, "live"))
    run.wide.upsert(tables.read_table(spark, root, "wide_appends").withColumn(
        "seq", F.col("write_id") + F.lit(BEFORE_TOPIC)))
    consumer = run.start(tables.table_path(root, "topic_log"), available_now=True)
    run.wide.compact()
    consumer.awaitTermination()
    run.wide.compact()
    return run.wide_rows()


def migrate_into(target: KeyedTable, wide: DataFrame, rejects_path: str) -> None:
    """Add the stored rows of ``wide`` to a table under the migrated schema that a consumer writes to.

    Whichever is written first, a row from the topic beats a stored one, and of stored rows that meet at a key
    the one with the smallest hour stays.  So the job may start at any time, stop and be repeated.  Rows that can't
    be converted go to ``rejects_path``.
    """
    outcomes = store_plans.migration_outcomes(wide).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target.upsert(store_plans.converted_rows(outcomes).withColumn("seq", F.lit(BEFORE_TOPIC) - F.col("hour")))
        store_plans.rejected_rows(outcomes).write.mode("overwrite").parquet(rejects_path)
    finally:
        outcomes.unpersist()


def migrate_live_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide table under its new schema, migrated while a consumer stored the topic's tweets in it."""
    run = jobs.ConsumeRun(spark, run_folder(spark, "migrate_live"))
    run.wide = jobs.migrated_store(spark, f"{run.folder}/wide_v2")
    consumer = run.start(tables.table_path(root, "topic_log"), available_now=True)
    migrate_into(run.wide, tables.wide_tweets(spark, root), f"{run.folder}/rejects")
    consumer.awaitTermination()
    return run.wide.read().select(*tables.MIGRATED_COLUMNS)


def honour_notices(spark: SparkSession, root: str) -> DataFrame:
    """The document store after carrying out the topic's notices on both stores."""
    run = jobs.seeded_consume_run(spark, root)
    run.honour_notices(tables.topic_log(spark, root))
    return run.documents()


def parsed_raw(wide: DataFrame) -> DataFrame:
    """Every stored row as ``stored``, with the outcome and fields of its ``raw_tweet`` as a record."""
    return R.parse_records(wide.select(F.struct(*wide.columns).alias("stored"), F.col("raw_tweet").alias("value")))


def repaired_rows(wide: DataFrame) -> DataFrame:
    """Wide rows built anew from their own raw tweets, under the keys that follow from these.

    Replies go; rows whose raw tweet isn't valid stay as they are.  Where rows meet at one key, a rebuilt one
    that was stored there wins, then the rebuilt one with the smallest stored key, then an unchanged one.
    Further columns stay with their row.
    """
    kept = F.col("outcome") == R.KEPT
    built = F.struct(*R.wide_columns(include_seq=False))
    rows = parsed_raw(wide).where(F.col("outcome") != R.REPLY).select(
        "stored", kept.alias("rebuilt"), F.when(kept, built).otherwise(
            F.struct(*[F.col(f"stored.{c}") for c in tables.WIDE_COLUMNS])).alias("row"))
    old, new = (F.struct(*[F.col(f"{side}.{c}") for c in tables.WIDE_KEY]) for side in ("stored", "row"))
    more = [c for c in wide.columns if c not in tables.WIDE_COLUMNS]
    ranked = rows.select("row.*", *[F.col(f"stored.{c}") for c in more], F.struct(
        F.when(F.col("rebuilt"), F.when(old == new, 0).otherwise(1)).otherwise(2), old).alias("_rank"))
    return dedupe.earliest_per_key(ranked, tables.WIDE_KEY, "_rank").select(*wide.columns)


def reported_counters(records: DataFrame) -> DataFrame:
    """``(id, favourite_count, retweet_count)``: what the latest retweet among topic records says of a tweet.

    Later is larger by timestamp, then seq.  Counts beyond a SMALLINT are its largest value.
    """
    original = J.extract_once(R.valid(R.parse_records(records)).select("seq", "timestamp_ms", J.PARSED), {
        "id": J.id_member("retweeted_status.id"), "favourites": J.id_member("retweeted_status.favorite_count"),
        "retweets": J.id_member("retweeted_status.retweet_count")})
    reports = original.where("id is not null and favourites is not null and retweets is not null").select(
        "id", F.struct("timestamp_ms", "seq").alias("_at"), *[
            F.least(F.col(c), F.lit(32767)).cast("smallint").alias(n)
            for c, n in (("favourites", "favourite_count"), ("retweets", "retweet_count"))])
    return dedupe.latest_per_key(reports, ["id"], "_at").drop("_at")


def with_counters(wide: DataFrame, reports: DataFrame) -> DataFrame:
    """Wide rows with the reported counters of their tweet, where there are any."""
    told = reports.toDF("_id", "_favourites", "_retweets")
    return wide.join(told, F.col("id") == F.col("_id"), "left").withColumns({
        "favourite_count": F.coalesce("_favourites", "favourite_count"),
        "retweet_count": F.coalesce("_retweets", "retweet_count")}).select(*wide.columns)


def refresh_counters(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide table with the counters that the topic's retweets report."""
    table = jobs.wide_store(spark, f"{run_folder(spark, 'refresh')}/wide")
    jobs.seed_wide(table, tables.wide_tweets(spark, root))
    reports = reported_counters(tables.topic_log(spark, root))
    table.rewrite(lambda rows: with_counters(rows, reports))
    return table.read().select(*tables.WIDE_COLUMNS)


def wide_changes(writes: DataFrame, after: int | None = None) -> DataFrame:
    """Of writes to the wide table, by ``write_id``, those that changed it, as ``insert`` or ``update``.

    A write equal to the key's previous one changes nothing.  With ``after``, only later writes are judged,
    and earlier ones only read where they share a key.  Rows are compared by a digest, so only narrow rows
    are shuffled and sorted by key; the rows themselves follow for the changes.
    """
    content = [c for c in tables.WIDE_COLUMNS if c not in tables.WIDE_KEY]
    # to_json leaves nulls out and quotes text, so different rows give different texts
    narrow = writes.select("write_id", *tables.WIDE_KEY, F.sha2(F.to_json(F.struct(*content)), 256).alias("digest"))
    if after is not None:
        writes = writes.where(F.col("write_id") > after)
        narrow = narrow.join(writes.select(*tables.WIDE_KEY).distinct(), tables.WIDE_KEY, "left_semi")
    by_key = Window.partitionBy(*tables.WIDE_KEY).orderBy("write_id")
    changes = narrow.withColumn("before", F.lag("digest").over(by_key)).where(
        "before is null or before != digest").select(
        "write_id", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"))
    return writes.join(changes, "write_id").select("write_id", "change", *tables.WIDE_COLUMNS)


CHANGE_SCHEMA = f"change STRING, {tables.WIDE_SCHEMA}"


def publish_changes(writes: DataFrame, feed: Topic) -> None:
    """Publish the changes that came after the last published one, as JSON messages with ``write_id`` as offset.

    Copies of the table follow the topic as a stream and resume where they stopped.
    """
    last = feed.ends().get("0")
    changes = wide_changes(writes, None if last is None else last - 1)
    feed.publish(changes.select(
        F.lit(0).alias("partition"), F.col("write_id").alias("offset"),
        F.to_json(F.struct("change", *tables.WIDE_COLUMNS)).alias("value"), F.current_timestamp().alias("arrived_at"),
    ), feed.versions.last() + 1)


def read_changes(feed: Topic) -> DataFrame:
    """All published changes: ``write_id``, ``change`` and the row as written."""
    return feed.read().select(F.col("offset").alias("write_id"), F.from_json("value", CHANGE_SCHEMA).alias("c")).select(
        "write_id", "c.*")


def wide_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Which rows of the wide table each write changed, published to a topic and read back."""
    feed = Topic(spark, f"{run_folder(spark, 'changes')}/feed")
    publish_changes(tables.read_table(spark, root, "wide_appends"), feed)
    return read_changes(feed)


def repair_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide table after rebuilding its rows from their own raw tweets."""
    table = jobs.wide_store(spark, f"{run_folder(spark, 'repair')}/wide")
    jobs.seed_wide(table, tables.wide_tweets(spark, root))
    table.rewrite(repaired_rows)
    return table.read().select(*tables.WIDE_COLUMNS)


def missing_documents(wide: DataFrame) -> DataFrame:
    """A document for each tweet among the raw tweets of wide rows; the row with the smallest key supplies it."""
    kept = R.kept(parsed_raw(wide)).select(
        *R.document_columns(), F.struct(*[F.col(f"stored.{c}") for c in tables.WIDE_KEY]).alias("_key"))
    return dedupe.earliest_per_key(kept, ["_id"], "_key").drop("_key")


def backfill_documents(spark: SparkSession, root: str) -> DataFrame:
    """The document store after adding the tweets that only the wide table held."""
    store = jobs.doc_store(spark, f"{run_folder(spark, 'backfill')}/docs")
    jobs.seed_docs(store, tables.tweet_docs(spark, root))
    # ordered last, they give way to any document that is stored or still comes from the topic
    store.upsert(missing_documents(tables.wide_tweets(spark, root)).withColumn("seq", F.lit(AFTER_TOPIC)))
    return store.read().select(*tables.DOC_COLUMNS)
