"""Queries with a reference SQL statement, compared with DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from murmuration.plans import quality, stores, tweets

CASES = [
    ("topic_rewind", tweets.topic_rewind, tweets.TOPIC_REWIND_SQL),
    ("exact_duplicate_records", quality.exact_duplicate_records, quality.EXACT_DUPLICATE_RECORDS_SQL),
    ("wide_partition_sizes", stores.wide_partition_sizes, stores.WIDE_PARTITION_SIZES_SQL),
    ("store_reconciliation", stores.store_reconciliation, stores.STORE_RECONCILIATION_SQL),
]


def _duck(root, sql):
    con = duckdb.connect()
    for t in ("topic_log", "wide_tweets", "tweet_docs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, query, sql):
    df = query(spark, root)
    if "arrived_at" in df.columns:
        df = df.withColumn("arrived_at", F.unix_micros("arrived_at"))
        sql = f"SELECT * REPLACE (epoch_us(arrived_at) AS arrived_at) FROM ({sql})"
    got = {tuple(r) for r in df.collect()}
    assert got == set(_duck(root, sql))
