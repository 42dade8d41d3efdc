"""The pipeline's jobs: ingest, consume, recover and migrate.

* **ingest**  - feed responses -> decode -> drop keep-alive lines -> topic folder;
* **consume** - topic -> classify -> quarantine, and for non-replies both the
  wide table (last write wins) and the document store (first write wins);
* **recover** - the whole topic from its earliest record -> tweets stamped
  strictly inside (lo, hi) -> wide table, plus counts before and after the
  time filter; stops once caught up;
* **migrate** - wide table -> new schema with ``timestamp`` in place of ``hour``.

Stream jobs use Structured Streaming with a checkpoint and ``foreachBatch``.
Every write is idempotent (rows that win by their key, insert-if-absent, or
per-batch partition overwrite), so a batch replayed after a failure changes nothing,
and no watermark drops late records: tweets of any age are stored.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmuration.operators import dedupe
from murmuration.operators import records as R
from murmuration.operators.scan import running_sum_before
from murmuration.plans import feed as feed_plans
from murmuration.plans import stores as store_plans
from murmuration.plans.tweets import RECOVERY_HI, RECOVERY_LO, selected_counts
from murmuration.session import run_folder
from murmuration.sources import replay, tables
from murmuration.streaming.notices import NoticeBook
from murmuration.streaming.stores import BatchLog, ConnectorTopic, KeyedTable, _exists
from murmuration.streaming.topic import Topic

TOPIC_SCHEMA = "seq BIGINT, value STRING, arrived_at TIMESTAMP"
FEED_SCHEMA = (
    "fetch_id BIGINT, stream_mode STRING, slice_from TIMESTAMP, slice_to TIMESTAMP, "
    "fetched_at TIMESTAMP, http_status INT, body BINARY"
)
# a record's place in arrival order: a number where the topic has one order, and where it has
# several partitions its time of arrival, with ties broken by the offset within a partition
SEQ = "BIGINT"
POSITION = "STRUCT<arrived_at: TIMESTAMP, partition: INT, offset: BIGINT>"
QUARANTINE_SCHEMA = "seq BIGINT, value STRING, reason STRING"
# every response handled; last_seq is the topic order of its last line if it was published
HANDLED_SCHEMA = (
    "fetch_id BIGINT, stream_mode STRING, slice_from TIMESTAMP, slice_to TIMESTAMP, "
    "decodable BOOLEAN, last_seq BIGINT"
)
DAY_PARTITIONS = ["year", "month", "date"]
MICRO_BATCH = "10 seconds"

Hook = Callable[[int, str], None]


def _no_hook(batch_id: int, stage: str) -> None:
    return None


def stream_source(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """A file stream over a folder of Parquet files, or over a single Parquet file."""
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=MICRO_BATCH)
    return writer.start()


# ---------------------------------------------------------------- stores


HOUR_PARTITIONS = DAY_PARTITIONS + ["hour"]


def wide_store(spark: SparkSession, path: str, hourly: bool = False, seq: str = SEQ,
               fmt: str = "parquet") -> KeyedTable:
    """The time-bucketed wide table keyed by (year, month, date, hour, id), partitioned by day.

    With ``hourly``, day partitions are split by hour as well, so that reading an
    hour doesn't scan its day.
    """
    return KeyedTable(spark, path, f"{tables.WIDE_SCHEMA}, seq {seq}", tables.WIDE_KEY,
                      HOUR_PARTITIONS if hourly else DAY_PARTITIONS, fmt=fmt)


def doc_store(spark: SparkSession, path: str, seq: str = SEQ, fmt: str = "parquet") -> KeyedTable:
    """The document store keyed by ``_id``: the document that arrived first is never replaced."""
    return KeyedTable(spark, path, f"{tables.DOC_SCHEMA}, seq {seq}", ["_id"], first_wins=True, fmt=fmt)


def seed_wide(store: KeyedTable, wide: DataFrame) -> None:
    """Start the wide store from stored rows (copies of a key collapse to one)."""
    store.seed(wide.dropDuplicates(tables.WIDE_KEY))


def seed_docs(store: KeyedTable, docs: DataFrame) -> None:
    """Start the document store from stored documents."""
    store.seed(docs)


# ---------------------------------------------------------------- consume


BATCH_COUNTS_SCHEMA = "records BIGINT, quarantined BIGINT, replies BIGINT, kept BIGINT"


def _outcome_counts(narrow: DataFrame) -> tuple:
    """The batch's distinct records by outcome, in the order of BATCH_COUNTS_SCHEMA."""
    o = F.col("outcome")
    return tuple(narrow.select("seq", "outcome").distinct().agg(
        F.count("*"), F.count_if(o.isin(R.MALFORMED, R.INVALID)), F.count_if(o == R.REPLY), F.count_if(o == R.KEPT),
    ).first())


class BadRecord(ValueError):
    """A malformed or invalid record reached a consumer that doesn't tolerate any."""


def _consume_batch(wide: KeyedTable, docs: KeyedTable, quarantine: BatchLog, hook: Hook,
                   counts: BatchLog | None = None, fail_fast: bool = False):
    is_bad = F.col("outcome").isin(R.MALFORMED, R.INVALID)
    # a table under the migrated schema takes its rows straight from the topic
    wide_columns = tables.MIGRATED_COLUMNS if "timestamp" in (wide.columns or ()) else tables.WIDE_COLUMNS
    quarantined = ["seq", F.col("raw_tweet").alias("value"), F.col("outcome").alias("reason")]

    def store(narrow: DataFrame, batch_id: int) -> None:
        if not fail_fast:
            quarantine.write(R.distinct_records(narrow.where(is_bad).select(*quarantined)), batch_id)
        kept = narrow.where(F.col("outcome") == R.KEPT)
        numbers = _outcome_counts(narrow)
        if counts is not None:
            counts.write(narrow.sparkSession.createDataFrame([numbers], BATCH_COUNTS_SCHEMA), batch_id)
        if numbers[3] == 0:
            hook(batch_id, "empty")
            return
        wide.upsert(kept.select("seq", *wide_columns))
        hook(batch_id, "wide")
        docs.upsert(kept.select(F.col("id").alias("_id"), "seq", "tweet_handle", "retweet", "doc"))
        hook(batch_id, "docs")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_records(tables.spread(batch))
        is_kept = F.col("outcome") == R.KEPT
        narrow = parsed.select(
            "outcome",
            *R.wide_columns(),
            F.col("timestamp_ms").alias("timestamp"),
            F.col("retweeted").alias("retweet"),
            F.when(is_kept, R.document_json()).alias("doc"),
        )
        # parse once, feed all outputs, release
        narrow = narrow.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first_bad = narrow.where(is_bad).select(*quarantined).orderBy("seq").first() if fail_fast else None
            if first_bad is None:
                store(narrow, batch_id)
                return
            store(narrow.where(F.col("seq") < first_bad["seq"]), batch_id)
            quarantine.write(narrow.sparkSession.createDataFrame([first_bad], QUARANTINE_SCHEMA), batch_id)
            raise BadRecord(f"record {first_bad['seq']} is {first_bad['reason']}")
        finally:
            narrow.unpersist()

    return process


def _saved_start_seq(spark: SparkSession, topic: DataFrame, checkpoint: str) -> int:
    """The largest seq present at the consumer's first start, saved in its checkpoint folder."""
    path = checkpoint.rstrip("/") + "/start_seq"
    if _exists(spark, path):
        return spark.read.parquet(path).first()[0]
    start = topic.agg(F.coalesce(F.max("seq"), F.lit(-(2**63))).alias("start_seq"))
    start.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()[0]


def positioned(records: DataFrame, seq: str = SEQ) -> DataFrame:
    """Records of a published topic with their place in arrival order as ``seq``."""
    place = F.col("offset") if seq == SEQ else F.struct("arrived_at", "partition", "offset")
    return records.select(place.alias("seq"), "value", "arrived_at")


def start_consume(spark: SparkSession, topic: str | DataFrame, wide: KeyedTable, docs: KeyedTable,
                  quarantine: BatchLog, checkpoint: str, *, from_latest: bool = False,
                  available_now: bool = False, max_files_per_trigger: int | None = None,
                  hook: Hook = _no_hook, counts: BatchLog | None = None,
                  fail_fast: bool = False) -> StreamingQuery:
    """Start the consume job on a folder of Parquet files, or on a stream of ``(seq, value, arrived_at)``.

    With ``from_latest``, records present at the first start are skipped; the
    bound is saved in the checkpoint folder so a restart keeps it.  With
    ``counts``, every micro-batch reports its records, quarantined records,
    replies and kept tweets (repeated deliveries counted each time).

    With ``fail_fast``, the first malformed or invalid record ends the job with
    :class:`BadRecord`.  What precedes it is stored, and the record alone is
    quarantined.  The topic's files must then hold its records in ``seq`` order.
    """
    if isinstance(topic, str):
        opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
        stream = stream_source(spark, topic, TOPIC_SCHEMA, **opts)
        if from_latest:
            start_seq = _saved_start_seq(spark, spark.read.schema(TOPIC_SCHEMA).parquet(topic), checkpoint)
            stream = stream.where(F.col("seq") > F.lit(start_seq))
    else:
        stream = topic
    return _start(stream, _consume_batch(wide, docs, quarantine, hook, counts, fail_fast), checkpoint, available_now)


class ConsumeRun:
    """Folders of one consume run: stores, quarantine and checkpoint.

    ``seq`` is ``POSITION`` for a published topic with several partitions; ``fmt`` is the file format of
    both stores.
    """

    def __init__(self, spark: SparkSession, folder: str, hourly: bool = False, seq: str = SEQ, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.seq = seq
        self.wide = wide_store(spark, f"{folder}/wide", hourly, seq, fmt)
        self.docs = doc_store(spark, f"{folder}/docs", seq, fmt)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine")
        self.counts = BatchLog(spark, f"{folder}/batch_counts")
        self.notices = NoticeBook(spark, f"{folder}/notices")
        self.checkpoint = f"{folder}/checkpoint"

    def start(self, topic: str | Topic, **kwargs) -> StreamingQuery:
        """Start consuming a folder of Parquet files or a published topic."""
        if isinstance(topic, Topic):
            topic = positioned(topic.stream(kwargs.pop("from_latest", False)), self.seq)
        return start_consume(self.spark, topic, self.wide, self.docs, self.quarantine,
                             self.checkpoint, counts=self.counts, **kwargs)

    def batch_counts(self) -> DataFrame:
        return self.counts.read(BATCH_COUNTS_SCHEMA)

    def honour_notices(self, records: DataFrame) -> None:
        """Carry out the delete and scrub_geo notices among topic records on both stores.

        They are remembered, and apply to whatever the consumer stores later.
        """
        self.notices.add(records)
        self.wide.rewrite(lambda rows: self.notices.applied(rows, "id", "raw_tweet"))
        self.docs.rewrite(lambda rows: self.notices.applied(rows, "_id", "doc"))

    def wide_rows(self) -> DataFrame:
        return self.notices.applied(self.wide.read().select(*tables.WIDE_COLUMNS), "id", "raw_tweet")

    def documents(self) -> DataFrame:
        return self.notices.applied(self.docs.read().select(*tables.DOC_COLUMNS), "_id", "doc")


def seeded_consume_run(spark: SparkSession, root: str, **kwargs) -> ConsumeRun:
    """A consume run in a fresh folder whose stores start from the stored tables under ``root``."""
    run = ConsumeRun(spark, run_folder(spark, "consume"), **kwargs)
    seed_wide(run.wide, tables.wide_tweets(spark, root))
    seed_docs(run.docs, tables.tweet_docs(spark, root))
    return run


def consume_topic(spark: SparkSession, root: str) -> ConsumeRun:
    """Run the consume job over the whole topic, on stores seeded from the stored tables."""
    run = seeded_consume_run(spark, root)
    run.start(tables.table_path(root, "topic_log"), available_now=True).awaitTermination()
    return run


def consume_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide table after consuming the topic: last write wins per key."""
    return consume_topic(spark, root).wide_rows()


def consume_documents(spark: SparkSession, root: str) -> DataFrame:
    """The document store after consuming the topic: first write wins, stored documents kept."""
    return consume_topic(spark, root).documents()


def consume_fail_fast(spark: SparkSession, root: str) -> DataFrame:
    """The record that ends a consumer which tolerates no bad record, and how many came before it."""
    run = ConsumeRun(spark, run_folder(spark, "fail_fast"))
    try:
        run.start(tables.table_path(root, "topic_log"), available_now=True, fail_fast=True).awaitTermination()
    except StreamingQueryException:
        if not _exists(spark, run.quarantine.path):
            raise
    if not _exists(spark, run.quarantine.path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA + ", records_before BIGINT")
    before = run.batch_counts().agg(F.sum("records").alias("records_before"))  # one row
    return run.quarantine.read(QUARANTINE_SCHEMA).drop("batch_id").join(F.broadcast(before), F.lit(True))


# ---------------------------------------------------------------- recover


def _recover_batch(wide: KeyedTable, metrics: BatchLog, lo: int, hi: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        in_range = F.coalesce(
            F.col("value").contains("timestamp_ms") & (F.col("outcome") != R.MALFORMED)
            & (F.col("timestamp_ms") > F.lit(lo)) & (F.col("timestamp_ms") < F.lit(hi)), F.lit(False))
        # parsed once; only rows to be stored keep more than two columns
        parsed = R.parse_records(tables.spread(batch)).select("seq", in_range.alias("in_range"), F.when(
            in_range & (F.col("outcome") == R.KEPT), F.struct(*R.wide_columns())).alias("row")).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            metrics.write(selected_counts(parsed), batch_id)
            wide.upsert(parsed.where("row is not null").select("row.*"))
        finally:
            parsed.unpersist()

    return process


def start_recover(spark: SparkSession, topic: str | DataFrame, wide: KeyedTable, metrics: BatchLog,
                  checkpoint: str, lo: int, hi: int) -> StreamingQuery:
    """Rewind the topic, rewrite wide rows of tweets stamped in (lo, hi), stop once caught up.

    ``topic`` is a folder of Parquet files or a stream of ``(seq, value, arrived_at)`` from its earliest record.
    """
    stream = stream_source(spark, topic, TOPIC_SCHEMA) if isinstance(topic, str) else topic
    return _start(stream, _recover_batch(wide, metrics, lo, hi), checkpoint, available_now=True)


def recover_time_range(spark: SparkSession, root: str, lo: int = RECOVERY_LO, hi: int = RECOVERY_HI) -> DataFrame:
    """The wide table after recovering the range (lo, hi) from the whole topic."""
    folder = run_folder(spark, "recover")
    wide = wide_store(spark, f"{folder}/wide")
    seed_wide(wide, tables.wide_tweets(spark, root))
    metrics = BatchLog(spark, f"{folder}/recovery_counts")
    start_recover(spark, tables.table_path(root, "topic_log"), wide, metrics,
                  f"{folder}/checkpoint", lo, hi).awaitTermination()
    return wide.read().select(*tables.WIDE_COLUMNS)


# ---------------------------------------------------------------- migrate


def migrate(wide: DataFrame, target_path: str, rejects_path: str) -> None:
    """Rebuild ``wide`` under the migrated schema; unconvertible rows go to the reject table.

    The target is rewritten whole, so a rerun gives the same table.
    """
    outcomes = store_plans.migration_outcomes(wide).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            store_plans.migrated_rows(outcomes)
            .hint("rebalance", *DAY_PARTITIONS)
            .write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy(*DAY_PARTITIONS).parquet(target_path)
        )
        store_plans.rejected_rows(outcomes).write.mode("overwrite").parquet(rejects_path)
    finally:
        outcomes.unpersist()


MIGRATED_SCHEMA = (
    "year SMALLINT, month SMALLINT, date SMALLINT, timestamp BIGINT, id BIGINT, id_str STRING, "
    "created_at STRING, tweet_handle STRING, text STRING, favourite_count SMALLINT, "
    "retweet_count SMALLINT, entities STRING, user STRING, raw_tweet STRING"
)


def migrated_store(spark: SparkSession, path: str) -> KeyedTable:
    """A wide table under the migrated schema that a consumer can write to."""
    return KeyedTable(spark, path, f"{MIGRATED_SCHEMA}, seq BIGINT", tables.MIGRATED_KEY, DAY_PARTITIONS)


def migrate_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the migration of the stored wide table and read the new table back."""
    folder = run_folder(spark, "migrate")
    migrate(tables.wide_tweets(spark, root), f"{folder}/wide_v2", f"{folder}/rejects")
    return spark.read.schema(MIGRATED_SCHEMA).parquet(f"{folder}/wide_v2").select(*tables.MIGRATED_COLUMNS)


# ---------------------------------------------------------------- ingest


def _ingest_batch(topic: Topic, handled: BatchLog, hook: Hook, live_since=None, also_to: ConnectorTopic | None = None):
    def process(batch: DataFrame, batch_id: int) -> None:
        if live_since is not None:
            # live mode from a start time, taking the backfill before it
            since = F.lit(live_since) - F.expr(f"INTERVAL {feed_plans.BACKFILL_MINUTES} MINUTES")
            batch = batch.where((F.lower("stream_mode") != "live") | (F.col("slice_from") >= since))
        earlier = None
        if _exists(topic.spark, handled.path):
            earlier = handled.read(HANDLED_SCHEMA).where(F.col("batch_id") != batch_id)
            batch = batch.join(earlier.select("fetch_id"), "fetch_id", "left_anti")
        feed = feed_plans.one_per_fetch(batch).persist(StorageLevel.MEMORY_AND_DISK)
        outcomes = feed_plans.fetch_outcomes(feed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            chosen, last_seq = feed_plans.chosen_replay(outcomes), 0
            if earlier is not None:
                last_seq = earlier.agg(F.coalesce(F.max("last_seq"), F.lit(0))).first()[0]
                # a slice served by an earlier batch keeps its first response, be it empty
                chosen = chosen.join(_served(earlier), feed_plans.SLICE, "left_anti")
            live = outcomes.where((F.lower("stream_mode") == "live") & F.col("decodable")).select("fetch_id")
            picks = outcomes.join(live.unionByName(chosen.select("fetch_id")), "fetch_id", "left_semi")
            # lines are numbered on from the last published one, response by response
            picks = running_sum_before(picks.select("fetch_id", "fetched_at", "lines"),
                                       ["fetched_at", "fetch_id"], "lines", "before").select(
                "fetch_id", "lines", (F.col("before") + last_seq).alias("before"))
            published = feed_plans.published_lines(feed, picks.select("fetch_id")).join(picks, "fetch_id").select(
                F.lit(0).alias("partition"), (F.col("before") + F.col("line_no")).alias("offset"), "value",
                F.current_timestamp().alias("arrived_at"), "fetch_id", "line_no")
            if also_to is not None and not topic.published(batch_id):
                also_to.write(published)
            topic.publish(published, batch_id)
            hook(batch_id, "published")
            handled.write(outcomes.join(picks.drop("lines"), "fetch_id", "left").select(
                "fetch_id", "stream_mode", *feed_plans.SLICE, "decodable",
                (F.col("before") + F.col("lines")).alias("last_seq")), batch_id)
        finally:
            outcomes.unpersist()
            feed.unpersist()

    return process


def _served(handled: DataFrame) -> DataFrame:
    """The replay slices with a decodable response."""
    return handled.where((F.lower("stream_mode") == "replay") & F.col("decodable")).select(
        *feed_plans.SLICE).distinct()


class IngestRun:
    """Folders of one ingest run: the published topic, the responses handled and the checkpoint.

    ``also_to`` publishes the lines through a connector as well, such as to a message broker.
    """

    def __init__(self, spark: SparkSession, folder: str, also_to: ConnectorTopic | None = None):
        self.spark, self.also_to = spark, also_to
        self.topic = Topic(spark, f"{folder}/topic", "fetch_id BIGINT, line_no BIGINT")
        self.handled = BatchLog(spark, f"{folder}/responses")
        self.checkpoint = f"{folder}/checkpoint"

    def start(self, feed_path: str, available_now: bool = True, max_files_per_trigger: int | None = None,
              hook: Hook = _no_hook, live_since=None) -> StreamingQuery:
        """Start ingesting; with ``live_since``, live responses connected before it minus the backfill are skipped."""
        opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
        stream = stream_source(self.spark, feed_path, FEED_SCHEMA, **opts)
        process = _ingest_batch(self.topic, self.handled, hook, live_since, self.also_to)
        return _start(stream, process, self.checkpoint, available_now)

    def replay(self, options: dict[str, str], feed_path: str, at_once: int = 144) -> None:
        """Fetch a past interval and publish it, ``at_once`` slices after another.

        ``options`` are those of the replay source (:mod:`murmuration.sources.replay`).  Responses are kept
        under ``feed_path``.  A replay that was stopped, or left slices unserved, fetches only these when it
        is run again.
        """
        replay.register(self.spark)
        if _exists(self.spark, feed_path):
            self.start(feed_path).awaitTermination()
        wanted = replay.slices(replay.parse_time(options["from"]), replay.parse_time(options["to"]),
                               int(options.get("sliceMinutes", replay.SLICE_MINUTES)))
        served = set()
        if _exists(self.spark, self.handled.path):  # a row per slice
            served = {r[0] for r in _served(self.handled.read(HANDLED_SCHEMA)).select(F.unix_seconds("slice_from")).collect()}
        starts = [a.strftime(replay.TIME_FORMAT) for a, _ in wanted if int(a.timestamp()) not in served]
        for i in range(0, len(starts), at_once):
            self.spark.read.format("feed_replay").options(**options).option(
                "starts", ",".join(starts[i: i + at_once])).option("run", uuid.uuid4().hex).load().write.mode("append").parquet(feed_path)
            self.start(feed_path).awaitTermination()

    def unserved(self) -> DataFrame:
        """Replay slices that no response so far has served."""
        if not _exists(self.spark, self.handled.path):
            return self.spark.createDataFrame([], "slice_from TIMESTAMP, slice_to TIMESTAMP")
        handled = self.handled.read(HANDLED_SCHEMA)
        tried = handled.where(F.lower("stream_mode") == "replay").select(*feed_plans.SLICE).distinct()
        return tried.join(_served(handled), feed_plans.SLICE, "left_anti")

    def published(self) -> DataFrame:
        return self.topic.read().select("fetch_id", "line_no", "value")


def ingest_feed_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job over the stored feed responses and read the published records back."""
    run = IngestRun(spark, run_folder(spark, "ingest"))
    run.start(tables.table_path(root, "feed_slices")).awaitTermination()
    return run.published()


def feed_to_stores(spark: SparkSession, root: str) -> DataFrame:
    """The wide table after publishing the feed's lines to a new topic and consuming that topic."""
    ingest = IngestRun(spark, run_folder(spark, "feed_to_stores"))
    ingest.start(tables.table_path(root, "feed_slices")).awaitTermination()
    run = seeded_consume_run(spark, root)
    run.start(ingest.topic, available_now=True).awaitTermination()
    return run.wide_rows()


# ---------------------------------------------------------------- compact


def wide_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The append-only wide table rewritten with one row per key, each day in few files.

    The row written last survives whole.
    """
    table = wide_store(spark, f"{run_folder(spark, 'compact')}/wide")
    appended = tables.read_table(spark, root, "wide_appends").select(*tables.WIDE_COLUMNS, "write_id")
    table.seed(dedupe.latest_per_key(appended, tables.WIDE_KEY, "write_id"))
    return table.read().select(*tables.WIDE_COLUMNS)
