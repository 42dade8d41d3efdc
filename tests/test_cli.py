"""The command-line entry runs the jobs with the same results as the library calls."""

from __future__ import annotations

from murmuration.__main__ import main
from murmuration.operators import dedupe
from murmuration.operators import records as R
from murmuration.session import run_folder
from murmuration.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_migrate_and_consume_from_the_command_line(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = run_folder(spark, "cli")
    main(["migrate", "--wide", f"{root}/wide_tweets.parquet", "--out", f"{out}/wide_v2", "--rejects", f"{out}/rejects"])
    got = spark.read.schema(jobs.MIGRATED_SCHEMA).parquet(f"{out}/wide_v2").select(*jobs.tables.MIGRATED_COLUMNS)
    assert got.count() == jobs.migrate_wide_table(spark, root).count()
    main(["consume", "--topic", f"{root}/topic_log.parquet", "--out", f"{out}/consume", "--once"])
    run = jobs.ConsumeRun(spark, f"{out}/consume")
    # a fresh consume over empty stores holds exactly the topic's kept tweets, one per key
    kept = R.kept(R.parse_records(spark.read.parquet(f"{root}/topic_log.parquet"))).select(*R.wide_columns())
    expected = dedupe.latest_per_key(kept, jobs.tables.WIDE_KEY).select(*jobs.tables.WIDE_COLUMNS)
    assert _rows(run.wide_rows()) == _rows(expected)
