"""Jobs that mend live stores: compaction, notices, repair and backfill, against brute force."""

from __future__ import annotations

import json

import brute
import pytest

from murmuration.session import run_folder
from murmuration.sources import tables
from murmuration.streaming import jobs, maintenance
from murmuration.streaming.stores import KeyedTable
from murmuration.streaming.topic import Topic
from test_stores import WIDE, _norm, _wide_row


def _key(row):
    return tuple(row[c] for c in WIDE[:5])


def _raw_record(row):
    """A stored row's raw tweet as a parsed record: (outcome, record)."""
    outcome, obj = brute.classify(row["raw_tweet"])
    if outcome != "kept":
        return outcome, None
    return outcome, {"value": row["raw_tweet"], "obj": obj, "id": brute.as_id(obj["id"]), "text": obj["text"],
                     "timestamp_ms": brute.as_id(obj["timestamp_ms"]), "created_at": obj["created_at"],
                     "screen_name": obj["user"]["screen_name"], "retweeted": obj.get("retweeted")}


def _documents(df):
    return {r._id: (r.tweet_handle, r.retweet, brute.strict_object(r.doc) or r.doc) for r in df.collect()}


def test_compaction_beside_a_consumer(spark, root):
    expected = {}
    for r in sorted(brute.read_rows(root, "wide_appends"), key=lambda r: r["write_id"]):
        expected[_key(r)] = _norm(r[c] for c in WIDE)
    for r in sorted(brute.parse_topic(root), key=lambda r: r["seq"]):
        if r["outcome"] == "kept":
            row = _wide_row(r)
            expected[row[:5]] = _norm(row)
    got = [_norm(r) for r in maintenance.compact_live_table(spark, root).collect()]
    assert len(got) == len(expected) and set(got) == set(expected.values())


def test_migration_beside_a_consumer(spark, root):
    stored, expected = {}, {}
    for r in brute.read_rows(root, "wide_tweets"):
        obj = brute.strict_object(r["raw_tweet"])
        ms = brute.as_id(obj.get("timestamp_ms"), brute.MAX_EPOCH_MS) if obj else None
        if ms is not None and obj.get("in_reply_to_status_id") is None:
            stored.setdefault((r["year"], r["month"], r["date"], ms, r["id"]), []).append(r)
    for r in sorted(brute.parse_topic(root), key=lambda r: r["seq"]):
        if r["outcome"] == "kept":
            row = _wide_row(r)
            expected[(*row[:3], r["timestamp_ms"], row[4])] = r["value"]
    rows = maintenance.migrate_live_table(spark, root).collect()
    got = {(r.year, r.month, r.date, r.timestamp, r.id): r for r in rows}
    assert len(got) == len(rows) and got.keys() == stored.keys() | expected.keys()
    for key, row in got.items():
        assert row.favourite_count == row.retweet_count == 0
        if key in expected:
            assert row.raw_tweet == expected[key]
        else:
            first = min(r["hour"] for r in stored[key])
            assert (row.text, row.raw_tweet) in {(r["text"], r["raw_tweet"]) for r in stored[key] if r["hour"] == first}


def test_a_repeated_migration_changes_nothing(spark, data_dir):
    wide = tables.wide_tweets(spark, f"{data_dir}/odd")
    folder = run_folder(spark, "again")
    target = jobs.migrated_store(spark, f"{folder}/wide")
    maintenance.migrate_into(target, wide, f"{folder}/rejects")
    before = sorted(map(str, target.read().collect()))
    maintenance.migrate_into(target, wide, f"{folder}/rejects")
    assert before and sorted(map(str, target.read().collect())) == before


@pytest.mark.parametrize("first_wins", [False, True])
def test_table_keeps_what_others_write_during_a_compaction(spark, first_wins):
    table = KeyedTable(spark, run_folder(spark, "table"), "k INT, v STRING, seq BIGINT", ["k"], first_wins=first_wins)
    rows = lambda values: spark.createDataFrame(values, table.schema)
    read = lambda: {r.k: r.v for r in table.read().collect()}
    table.upsert(rows([(1, "a", 1), (2, "b", 2)]))
    before = table.read()

    def meanwhile(current):
        table.upsert(rows([(1, "late", 3), (3, "c", 4)]))
        return current

    assert table.rewrite(meanwhile)
    after = {1: "a" if first_wins else "late", 2: "b", 3: "c"}
    assert read() == after and {r.k for r in before.collect()} == {1, 2}  # a reader keeps its version

    def compacted_by_another(current):
        table.compact()
        return current.where("k = 1")

    assert not table.rewrite(compacted_by_another)
    assert read() == after
    assert "Aggregate" not in table.read()._jdf.queryExecution().toString()  # a plain scan
    table.seed(rows([(9, "z", None)]))
    assert read() == {9: "z"}


def test_notices(spark, root):
    deleted, limits = set(), {}
    integer = lambda x: x if brute.is_int(x) else brute.as_id(x)
    inside = lambda obj, *path: None if not isinstance(obj, dict) else obj.get(path[0]) if len(path) == 1 else inside(
        obj.get(path[0]), *path[1:])
    for r in brute.read_rows(root, "topic_log"):
        obj = brute.strict_object(r["value"])
        if (i := integer(inside(obj, "delete", "status", "id"))) is not None:
            deleted.add(i)
        user, up_to = integer(inside(obj, "scrub_geo", "user_id")), integer(inside(obj, "scrub_geo", "up_to_status_id"))
        if user is not None and up_to is not None:
            limits[user] = max(limits.get(user, up_to), up_to)
    expected = {}
    for r in brute.read_rows(root, "tweet_docs"):
        doc = brute.strict_object(r["doc"])
        if doc and r["_id"] <= limits.get(integer(inside(doc, "user", "id")), -1):
            doc = {k: None if k in ("geo", "coordinates", "place") else v for k, v in doc.items()}
        if r["_id"] not in deleted:
            expected[r["_id"]] = (r["tweet_handle"], r["retweet"], doc or r["doc"])
    run = jobs.seeded_consume_run(spark, root)
    topic = spark.read.parquet(f"{root}/topic_log.parquet")
    for _ in range(2):  # again changes nothing
        run.honour_notices(topic)
        assert _documents(run.documents()) == expected
    wide = {r["id"] for r in brute.read_rows(root, "wide_tweets")}
    assert {r.id for r in run.wide_rows().select("id").collect()} == wide - deleted
    # delivered again, deleted tweets stay away
    run.start(f"{root}/topic_log.parquet", available_now=True).awaitTermination()
    assert not deleted & {r._id for r in run.documents().select("_id").collect()}
    assert not deleted & {r.id for r in run.wide_rows().select("id").collect()}


def test_scrubbing_only_touches_places_of_the_tweet_itself(spark):
    run = jobs.ConsumeRun(spark, run_folder(spark, "scrub"))
    # made-up documents: scrubbed, too new, another account, and no JSON object
    place = '"geo":{"x":[1.5]},"place":null,"retweeted_status":{"geo":1}'
    docs = [(5, f'{{"user":{{"id":7}},{place}}}'), (6, f'{{"user":{{"id":"7"}},{place}}}'),
            (4, f'{{"user":{{"id":8}},{place}}}'), (3, "[1]"), (2, None), (1, '{"delete":1}')]
    jobs.seed_docs(run.docs, spark.createDataFrame([(i, None, None, d) for i, d in docs], jobs.tables.DOC_SCHEMA))
    notices = ['{"scrub_geo":{"user_id":"7","up_to_status_id":5}}', '{"scrub_geo":{"user_id":7,"up_to_status_id":2}}',
               '{"delete":{"status":{"id":"1"}}}', '{"scrub_geo":{"user_id":8}}', '[{"delete":{"status":{"id":4}}}]', None]
    run.honour_notices(spark.createDataFrame(list(enumerate(notices)), "seq BIGINT, value STRING"))
    got = {r._id: r.doc for r in run.documents().collect()}
    assert json.loads(got.pop(5)) == {"user": {"id": 7}, "geo": None, "place": None, "retweeted_status": {"geo": 1}}
    assert got == {i: d for i, d in docs if i in (2, 3, 4, 6)}


def test_repair(spark, root):
    best = {}
    for r in brute.read_rows(root, "wide_tweets"):
        outcome, record = _raw_record(r)
        if outcome != "reply":
            row = _wide_row(record) if record else tuple(r[c] for c in WIDE)
            rank = (2 if not record else int(row[:5] != _key(r)), _key(r))
            best[row[:5]] = min(best.get(row[:5], (rank, row)), (rank, row), key=lambda x: x[0])
    repaired = maintenance.repair_wide_table(spark, root)
    got = [_norm(r) for r in repaired.collect()]
    assert len(got) == len(best) and set(got) == {_norm(row) for _, row in best.values()}
    assert {_norm(r) for r in maintenance.repaired_rows(repaired).collect()} == set(got)


def test_backfill(spark, root):
    expected = {r["_id"]: (r["tweet_handle"], r["retweet"], brute.strict_object(r["doc"]) or r["doc"])
                for r in brute.read_rows(root, "tweet_docs")}
    for r in sorted(brute.read_rows(root, "wide_tweets"), key=_key):
        _, record = _raw_record(r)
        if record and record["id"] not in expected:
            own = {"_id": record["id"], "tweet_handle": record["screen_name"], "retweet": record["retweeted"]}
            expected[record["id"]] = (own["tweet_handle"], own["retweet"], {**record["obj"], **own})
    assert _documents(maintenance.backfill_documents(spark, root)) == expected


def test_counters_follow_the_latest_retweet(spark, root):
    latest = {}
    for r in brute.parse_topic(root):
        original = r["obj"].get("retweeted_status") if r["outcome"] in ("kept", "reply") else None
        if isinstance(original, dict):
            told = [brute.as_id(original.get(k)) for k in ("id", "favorite_count", "retweet_count")]
            at = (r["timestamp_ms"], r["seq"])
            if None not in told and (told[0] not in latest or at > latest[told[0]][0]):
                latest[told[0]] = (at, min(told[1], 32767), min(told[2], 32767))
    expected = set()
    for r in brute.read_rows(root, "wide_tweets"):
        _, r["favourite_count"], r["retweet_count"] = latest.get(r["id"], (0, r["favourite_count"], r["retweet_count"]))
        expected.add(_norm(r[c] for c in WIDE))
    assert {_norm(r) for r in maintenance.refresh_counters(spark, root).collect()} == expected


def test_change_feed(spark, root):
    held, expected = {}, {}
    for r in sorted(brute.read_rows(root, "wide_appends"), key=lambda r: r["write_id"]):
        row = tuple(r[c] for c in WIDE)
        if held.get(row[:5]) != row:
            expected[r["write_id"]] = ("update" if row[:5] in held else "insert", *row)
        held[row[:5]] = row
    # in two runs, the second with only what came after the first
    writes, feed = spark.read.parquet(f"{root}/wide_appends.parquet"), Topic(spark, run_folder(spark, "changes"))
    half = sorted(expected)[len(expected) // 2]
    for part in (writes.where(f"write_id <= {half}"), writes, writes):
        maintenance.publish_changes(part, feed)
    got = maintenance.read_changes(feed).collect()
    assert len(got) == len(expected) and {r["write_id"]: tuple(r)[1:] for r in got} == expected
    assert max(feed.ends(0).values()) == half + 1
