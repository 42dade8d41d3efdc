"""Command-line entry: run one of the pipeline's jobs on a Spark cluster.

    python -m murmuration ingest  --feed DIR --out DIR [--once]
    python -m murmuration replay  --url TEMPLATE --from YYYYmmddHHMM --to YYYYmmddHHMM --out DIR
    python -m murmuration consume --topic DIR --out DIR [--from-latest] [--once]
    python -m murmuration recover --topic DIR --wide DIR --checkpoint DIR --lo MS --hi MS
    python -m murmuration migrate --wide DIR --out DIR --rejects DIR

On a cluster, submit ``murmuration/__main__.py`` with ``spark-submit`` and the
package on ``--py-files``, followed by the same arguments.  Streaming jobs run
in 10-second micro-batches until stopped, or drain what is there and stop
with ``--once``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from murmuration.sources import replay
from murmuration.streaming import jobs
from murmuration.streaming.stores import BatchLog
from murmuration.streaming.topic import Topic


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="murmuration", description="Run a job of the tweet pipeline.")
    sub = p.add_subparsers(dest="job", required=True)
    ing = sub.add_parser("ingest", help="decode landed feed responses and publish their lines")
    ing.add_argument("--feed", required=True, help="folder of feed responses (Parquet)")
    ing.add_argument("--out", required=True, help="folder for the topic, report and checkpoint")
    ing.add_argument("--once", action="store_true")
    ing.add_argument("--max-files-per-trigger", type=int, help="cap each micro-batch at this many new files")
    ing.add_argument("--live-since", help="UTC start yyyyMMddHHmm: skip live responses older than it minus 5 minutes")
    rep = sub.add_parser("replay", help="fetch a past interval slice by slice and publish its lines")
    rep.add_argument("--url", required=True, help="URL template with {from} and {to}")
    rep.add_argument("--from", dest="start", required=True)
    rep.add_argument("--to", dest="end", required=True)
    rep.add_argument("--slice-minutes", default="10")
    rep.add_argument("--user")
    rep.add_argument("--password")
    rep.add_argument("--out", required=True)
    con = sub.add_parser("consume", help="stream the topic into the wide table and the document store")
    con.add_argument("--topic", required=True)
    con.add_argument("--out", required=True, help="folder for stores, quarantine and checkpoint")
    con.add_argument("--from-latest", action="store_true")
    con.add_argument("--once", action="store_true")
    con.add_argument("--max-files-per-trigger", type=int, help="cap each micro-batch at this many new files")
    con.add_argument("--hourly", action="store_true", help="partition the wide table by hour within each day")
    con.add_argument("--fail-fast", action="store_true", help="end the job at the first malformed or invalid record")
    rec = sub.add_parser("recover", help="rewrite wide rows of tweets stamped in (lo, hi)")
    rec.add_argument("--topic", required=True)
    rec.add_argument("--wide", required=True, help="wide-table folder to upsert into")
    rec.add_argument("--checkpoint", required=True)
    rec.add_argument("--lo", type=int, required=True)
    rec.add_argument("--hi", type=int, required=True)
    com = sub.add_parser("compact", help="merge what many batches appended to the wide table, while it is in use")
    com.add_argument("--wide", required=True)
    mig = sub.add_parser("migrate", help="rebuild the wide table under the new schema")
    mig.add_argument("--wide", required=True)
    mig.add_argument("--out", required=True)
    mig.add_argument("--rejects", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    # the jobs report through their own tables; no web UI is started
    spark = (
        SparkSession.builder.appName(f"murmuration-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.job == "ingest":
        run = jobs.IngestRun(spark, args.out)
        since = replay.parse_time(args.live_since) if args.live_since else None
        run.start(args.feed, available_now=args.once, live_since=since,
                  max_files_per_trigger=args.max_files_per_trigger).awaitTermination()
    elif args.job == "replay":
        options = {"url": args.url, "from": args.start, "to": args.end, "sliceMinutes": args.slice_minutes}
        if args.user is not None:
            options |= {"user": args.user, "password": args.password or ""}
        jobs.IngestRun(spark, args.out).replay(options, f"{args.out}/feed")
    elif args.job == "consume":
        run = jobs.ConsumeRun(spark, args.out, hourly=args.hourly)
        topic = Topic(spark, args.topic)
        run.start(topic if topic.exists() else args.topic, from_latest=args.from_latest, available_now=args.once, fail_fast=args.fail_fast,
                  max_files_per_trigger=args.max_files_per_trigger).awaitTermination()
    elif args.job == "recover":
        wide = jobs.wide_store(spark, args.wide)
        metrics = BatchLog(spark, f"{args.checkpoint}_recovery_counts")
        topic = Topic(spark, args.topic)
        source = jobs.positioned(topic.stream()) if topic.exists() else args.topic
        jobs.start_recover(spark, source, wide, metrics, args.checkpoint, args.lo, args.hi).awaitTermination()
    elif args.job == "compact":
        jobs.wide_store(spark, args.wide).compact()
    elif args.job == "migrate":
        wide = jobs.wide_store(spark, args.wide)
        rows = wide.read() if wide.exists() else spark.read.schema(jobs.tables.WIDE_SCHEMA).parquet(args.wide)
        jobs.migrate(rows, args.out, args.rejects)


if __name__ == "__main__":
    main()
