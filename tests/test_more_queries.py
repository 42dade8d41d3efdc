"""Remaining queries: recovery counts, new ids, approximate ids, feed modes, account clusters."""

from __future__ import annotations

import brute
from test_feed import _oracle

from murmuration.plans import approx, feed
from murmuration.plans import tweets as T


def test_recovery_counts(spark, root):
    lo, hi = T.RECOVERY_LO, T.RECOVERY_HI
    topic = brute.topic(root)
    in_range = 0
    for r in topic.values():
        v = r["value"]
        obj = brute.strict_object(v)
        if v is not None and "timestamp_ms" in v and obj is not None:
            ms = brute.as_id(obj.get("timestamp_ms"), brute.MAX_EPOCH_MS)
            in_range += ms is not None and lo < ms < hi
    row = T.recovery_counts(spark, root).first()
    assert (row.records_read, row.records_in_range) == (len(topic), in_range)


def test_new_document_ids_and_approx_ids(spark, root):
    recs = brute.parse_topic(root)
    stored = {r["_id"] for r in brute.read_rows(root, "tweet_docs", ["_id"])}
    kept = {r["id"] for r in recs if r["outcome"] == "kept"}
    assert {r.id for r in T.new_document_ids(spark, root).collect()} == kept - stored
    valid = {r["id"] for r in recs if r["outcome"] in ("reply", "kept")}
    est = approx.approx_distinct_ids(spark, root).first().ids
    assert abs(est - len(valid)) <= 0.02 * len(valid)


def test_replay_and_live_modes(spark, root):
    rows, decoded, chosen, _ = _oracle(root)
    replay = {(f, i + 1, v) for _, f in chosen.values() for i, v in enumerate(decoded[f]) if v != ""}
    got = {(r.fetch_id, r.line_no, r.value) for r in feed.ingest_replay_slices(spark, root).collect()}
    assert got == replay
    live = [r for r in rows if r["stream_mode"].lower() == "live"]
    if live:
        start = min(r["slice_from"] for r in live)
        ids = {r["fetch_id"] for r in live if r["fetch_id"] in decoded}
        expected = {(f, i + 1, v) for f in ids for i, v in enumerate(decoded[f]) if v != ""}
        assert {tuple(r) for r in feed.ingest_live_backfill(spark, root, start).collect()} == expected
    served = {k for k in chosen}
    all_slices = {(r["slice_from"], r["slice_to"]) for r in rows if r["stream_mode"].lower() == "replay"}
    assert feed.unserved_slices(spark, root).count() == len(all_slices - served)


def test_feed_topic_diff(spark, root):
    _, _, _, published = _oracle(root)
    topic_ids = {r["id"] for r in brute.parse_topic(root) if r["outcome"] in ("reply", "kept")}
    first = {}
    for f, n, v in sorted(published):
        outcome, obj = brute.classify(v)
        if outcome in ("reply", "kept"):
            i = brute.as_id(obj["id"])
            first.setdefault(i, (f, n))
    expected = {(i, f, n) for i, (f, n) in first.items() if i not in topic_ids}
    assert {tuple(r) for r in feed.feed_topic_diff(spark, root).collect()} == expected


def test_streaming_ingest_live_start(spark, root):
    import datetime as dt

    from murmuration.session import run_folder
    from murmuration.streaming import jobs

    rows, decoded, chosen, _ = _oracle(root)
    live = [r for r in rows if r["stream_mode"].lower() == "live"]
    if not live:
        return
    start = sorted(r["slice_from"] for r in live)[len(live) // 2]
    since = start - dt.timedelta(minutes=5)
    keep = {r["fetch_id"] for r in live if r["fetch_id"] in decoded and r["slice_from"] >= since}
    keep |= {f for _, f in chosen.values()}
    expected = {(f, i + 1, v) for f in keep for i, v in enumerate(decoded[f]) if v != ""}
    run = jobs.IngestRun(spark, run_folder(spark, "live-since"))
    run.start(f"{root}/feed_slices.parquet", live_since=start).awaitTermination()
    assert {tuple(r) for r in run.published().collect()} == expected
