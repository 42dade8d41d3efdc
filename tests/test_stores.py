"""Stream jobs and their Parquet stores: consume, recover, migrate, replays."""

from __future__ import annotations

import json

import brute
from murmuration.plans import stores as S
from murmuration.session import run_folder
from murmuration.streaming import jobs

WIDE = ["year", "month", "date", "hour", "id", "id_str", "created_at", "tweet_handle", "text",
        "favourite_count", "retweet_count", "entities", "user", "raw_tweet"]


def _wide_row(r):
    obj = r["obj"]
    y, m, d, h = brute.utc_parts(r["timestamp_ms"])
    ent = brute.compact(obj["entities"]) if "entities" in obj else None
    return (y, m, d, h, r["id"], str(r["id"]), r["created_at"], r["screen_name"], r["text"], 0, 0,
            ent, brute.compact(obj["user"]), r["value"])


def _norm(row):
    row = list(row)
    for i in (11, 12):
        row[i] = None if row[i] is None else json.loads(row[i])
    return tuple(json.dumps(x, sort_keys=True) if isinstance(x, (dict, list)) else x for x in row)


def _expected_wide(root, keep=lambda r: True):
    stored = {}
    for r in brute.read_rows(root, "wide_tweets"):
        stored[(r["year"], r["month"], r["date"], r["hour"], r["id"])] = tuple(r[c] for c in WIDE)
    best = {}
    for r in brute.parse_topic(root):
        if r["outcome"] == "kept" and keep(r):
            row = _wide_row(r)
            k = row[:5]
            if k not in best or r["seq"] > best[k][0]:
                best[k] = (r["seq"], row)
    stored.update({k: row for k, (_, row) in best.items()})
    return {_norm(v) for v in stored.values()}


def test_consume_wide_table(spark, root):
    got = {_norm(r) for r in jobs.consume_wide_table(spark, root).collect()}
    assert got == _expected_wide(root)


def test_consume_documents(spark, root):
    stored = {r["_id"]: (r["tweet_handle"], r["retweet"], json.loads(r["doc"])) for r in brute.read_rows(root, "tweet_docs")}
    for i, r in brute.earliest_by_id(brute.parse_topic(root)).items():
        if i not in stored:
            doc = dict(r["obj"])
            doc.update(_id=i, tweet_handle=r["screen_name"], retweet=r["retweeted"])
            stored[i] = (r["screen_name"], r["retweeted"], doc)
    got = {r._id: (r.tweet_handle, r.retweet, json.loads(r.doc)) for r in jobs.consume_documents(spark, root).collect()}
    assert got == stored


def test_replayed_batch_changes_nothing(spark, root):
    run = jobs.seeded_consume_run(spark, root)
    topic = spark.read.parquet(f"{root}/topic_log.parquet")
    process = jobs._consume_batch(run.wide, run.docs, run.quarantine, jobs._no_hook)
    process(topic, 0)
    first_wide = {tuple(r) for r in run.wide_rows().collect()}
    first_docs = {tuple(r) for r in run.documents().collect()}
    process(topic, 0)
    assert {tuple(r) for r in run.wide_rows().collect()} == first_wide
    assert {tuple(r) for r in run.documents().collect()} == first_docs
    assert run.quarantine.read().count() == run.quarantine.read().select("seq").distinct().count()


def test_recover_time_range(spark, root):
    lo, hi = 1478716200000, 1479282255000
    got = {_norm(r) for r in jobs.recover_time_range(spark, root, lo, hi).collect()}
    assert got == _expected_wide(root, lambda r: lo < r["timestamp_ms"] < hi)


def test_migration(spark, root):
    migrated, rejects = {}, set()
    for r in brute.read_rows(root, "wide_tweets"):
        obj = brute.strict_object(r["raw_tweet"])
        key = (r["year"], r["month"], r["date"], r["hour"], r["id"])
        if obj is None:
            rejects.add((*key, "malformed"))
            continue
        if obj.get("in_reply_to_status_id") is not None:
            continue
        ms = brute.as_id(obj.get("timestamp_ms"), brute.MAX_EPOCH_MS)
        if ms is None:
            rejects.add((*key, "no_timestamp"))
            continue
        # two stored rows may collapse onto one new key; either may survive
        migrated.setdefault((r["year"], r["month"], r["date"], ms, r["id"]), []).append(r)
    got = jobs.migrate_wide_table(spark, root).collect()
    assert len(got) == len(migrated)
    for g in got:
        candidates = migrated[(g.year, g.month, g.date, g.timestamp, g.id)]
        assert g.favourite_count == 0 and g.retweet_count == 0
        assert (g.text, g.user, g.entities, g.raw_tweet) in {
            (c["text"], c["user"], c["entities"], c["raw_tweet"]) for c in candidates}
    assert {tuple(r) for r in S.migration_rejects(spark, root).collect()} == rejects


def test_upsert_rejects_key_without_partition(spark):
    from murmuration.streaming.stores import KeyedTable
    try:
        KeyedTable(spark, run_folder(spark, "bad"), "a INT, b INT, seq BIGINT", ["a"], ["b"])
    except ValueError:
        return
    raise AssertionError("a partition column outside the key must be refused")


def test_consume_reports_batch_counts(spark, root):
    run = jobs.consume_topic(spark, root)
    recs = brute.parse_topic(root)
    row = run.batch_counts().groupBy().sum("records", "quarantined", "replies", "kept").first()
    assert tuple(row) == (
        len(recs),
        sum(r["outcome"] in ("malformed", "invalid") for r in recs),
        sum(r["outcome"] == "reply" for r in recs),
        sum(r["outcome"] == "kept" for r in recs),
    )


def test_feed_reaches_both_stores(spark, data_dir):
    """Gzip feed responses -> ingest -> topic folder -> consume -> wide table and documents."""
    root = f"{data_dir}/sf0.1"
    ingest = jobs.IngestRun(spark, run_folder(spark, "e2e-ingest"))
    ingest.start(f"{root}/feed_slices.parquet").awaitTermination()
    topic = ingest.topic.read().select("offset", "value", "fetch_id", "line_no").collect()
    assert len({r.offset for r in topic}) == len(topic)
    run = jobs.ConsumeRun(spark, run_folder(spark, "e2e-consume"))
    run.start(ingest.topic, available_now=True).awaitTermination()
    best, first = {}, {}
    for r in sorted(topic, key=lambda r: r.offset):
        outcome, obj = brute.classify(r.value)
        if outcome != "kept":
            continue
        rec = {"value": r.value, "obj": obj, "id": brute.as_id(obj["id"]), "text": obj["text"],
               "timestamp_ms": brute.as_id(obj["timestamp_ms"]), "created_at": obj["created_at"],
               "screen_name": obj["user"]["screen_name"]}
        row = _wide_row(rec)
        best[row[:5]] = row
        first.setdefault(rec["id"], rec)
    assert {_norm(r) for r in run.wide_rows().collect()} == {_norm(v) for v in best.values()}
    assert {r._id for r in run.documents().collect()} == set(first)


def test_hourly_layout_gives_the_same_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    run = jobs.ConsumeRun(spark, run_folder(spark, "hourly"), hourly=True)
    jobs.seed_wide(run.wide, jobs.tables.wide_tweets(spark, root))
    jobs.seed_docs(run.docs, jobs.tables.tweet_docs(spark, root))
    run.start(f"{root}/topic_log.parquet", available_now=True).awaitTermination()
    assert sorted(tuple(r) for r in run.wide_rows().collect()) == sorted(
        tuple(r) for r in jobs.consume_wide_table(spark, root).collect())


def test_compaction_keeps_the_row_written_last(spark, root):
    last = {}
    for r in brute.read_rows(root, "wide_appends"):
        k = (r["year"], r["month"], r["date"], r["hour"], r["id"])
        if k not in last or r["write_id"] > last[k]["write_id"]:
            last[k] = r
    got = [tuple(r) for r in jobs.wide_compaction(spark, root).collect()]
    assert len(got) == len(last)
    assert set(got) == {tuple(r[c] for c in WIDE) for r in last.values()}


def test_fail_fast_stops_at_the_first_bad_record(spark, root):
    recs = sorted(brute.parse_topic(root), key=lambda r: r["seq"])
    at = next(i for i, r in enumerate(recs) if r["outcome"] in ("malformed", "invalid"))
    got = [tuple(r) for r in jobs.consume_fail_fast(spark, root).collect()]
    assert got == [(recs[at]["seq"], recs[at]["value"], recs[at]["outcome"], at)]


def test_recovery_gaps(spark, root):
    stored = {(r["year"], r["month"], r["date"], r["hour"], r["id"]) for r in brute.read_rows(root, "wide_tweets")}
    missing = {}
    for i, r in brute.latest_by_id(brute.parse_topic(root)).items():
        ms = r["timestamp_ms"]
        missing[ms] = missing.get(ms, 0) + ((*brute.utc_parts(ms), i) not in stored)
    expected, run = set(), []
    for ms in [*sorted(missing), None]:
        if ms is not None and missing[ms]:
            run.append(ms)
        elif run:
            expected.add((run[0] - 1, run[-1] + 1, sum(missing[t] for t in run)))
            run = []
    assert {tuple(r) for r in S.recovery_gaps(spark, root).collect()} == expected


def test_feed_joins_the_stored_tweets(spark, data_dir):
    root = f"{data_dir}/odd"
    ingest = jobs.IngestRun(spark, run_folder(spark, "ingest"))
    ingest.start(f"{root}/feed_slices.parquet").awaitTermination()
    expected = {(r["year"], r["month"], r["date"], r["hour"], r["id"]): _norm(r[c] for c in WIDE)
                for r in brute.read_rows(root, "wide_tweets")}
    for r in sorted(ingest.topic.read().collect(), key=lambda r: r.offset):
        outcome, obj = brute.classify(r.value)
        if outcome == "kept":
            row = _wide_row({"value": r.value, "obj": obj, "id": brute.as_id(obj["id"]), "text": obj["text"],
                             "timestamp_ms": brute.as_id(obj["timestamp_ms"]), "created_at": obj["created_at"],
                             "screen_name": obj["user"]["screen_name"]})
            expected[row[:5]] = _norm(row)
    assert {_norm(r) for r in jobs.feed_to_stores(spark, root).collect()} == set(expected.values())
