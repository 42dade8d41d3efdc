"""Table readers.

Each stored table is a Parquet dataset named ``<name>.parquet`` under a root
folder.  Readers pass explicit schemas where partition columns would otherwise
be inferred with the wrong type, and never collect anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["seq", "value", "arrived_at"]

WIDE_SCHEMA = (
    "year SMALLINT, month SMALLINT, date SMALLINT, hour SMALLINT, id BIGINT, id_str STRING, "
    "created_at STRING, tweet_handle STRING, text STRING, favourite_count SMALLINT, "
    "retweet_count SMALLINT, entities STRING, user STRING, raw_tweet STRING"
)
WIDE_COLUMNS = [c.split()[0] for c in WIDE_SCHEMA.split(", ")]
WIDE_KEY = ["year", "month", "date", "hour", "id"]

MIGRATED_COLUMNS = [("timestamp" if c == "hour" else c) for c in WIDE_COLUMNS]
MIGRATED_KEY = ["year", "month", "date", "timestamp", "id"]

DOC_SCHEMA = "_id BIGINT, tweet_handle STRING, retweet BOOLEAN, doc STRING"
DOC_COLUMNS = ["_id", "tweet_handle", "retweet", "doc"]

FEED_COLUMNS = ["fetch_id", "stream_mode", "slice_from", "slice_to", "fetched_at", "http_status", "body"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    A topic folder of a few large single-row-group files would otherwise parse
    on a few cores.  Scans that already have at least as many partitions as
    cores, the normal case for large inputs, are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def topic_log(spark: SparkSession, root: str, balanced: bool = True) -> DataFrame:
    """The topic's retained backlog as ``(seq, value, arrived_at)`` rows, copies included.

    ``balanced`` spreads a scan with fewer partitions than cores (see :func:`spread`).
    """
    scan = read_table(spark, root, "topic_log").select(*TOPIC_COLUMNS)
    return spread(scan) if balanced else scan


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic in the topic_log shape (needs the Kafka connector on the classpath).

    ``seq`` is the record offset; the feed publishes to one partition, so offsets
    are arrival order.  ``arrived_at`` is the broker timestamp.
    """
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrived_at"),
    )


def wide_tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wide_tweets").select(*WIDE_COLUMNS)


def tweet_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweet_docs").select(*DOC_COLUMNS)


def feed_slices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_slices").select(*FEED_COLUMNS)
