"""Feed decoding and the choice of responses per replay slice."""

from __future__ import annotations

import gzip
from collections import defaultdict

from pyspark.sql import functions as F

import brute
from murmuration.plans import feed as P
from murmuration.sources.feed import is_complete, line_batches
from murmuration.streaming import jobs


def decode_body(body):
    return [line for some in line_batches(body) for line in some] if is_complete(body) else None


def test_line_endings():
    assert decode_body(gzip.compress(b"a\nb\r\nc\rd")) == ["a", "b", "c", "d"]
    assert decode_body(gzip.compress(b"a\n")) == ["a"]
    assert decode_body(gzip.compress(b"\n\n")) == ["", ""]
    assert decode_body(gzip.compress(b" \n")) == [" "]
    assert decode_body(gzip.compress(b"a\n\r")) == ["a", ""]
    assert decode_body(gzip.compress(b"")) == []


def test_undecodable_bodies():
    body = gzip.compress(b'{"a":1}\n' * 100)
    assert decode_body(body[:-7]) is None
    assert decode_body(gzip.compress(b"\xff\xfe bad utf-8")) is None
    assert decode_body(body + b"trailing") is None
    assert decode_body(b"not gzip") is None
    assert decode_body(None) is None


def _oracle(root):
    rows = brute.read_rows(root, "feed_slices")
    decoded = {}
    for r in rows:
        if 200 <= r["http_status"] <= 299:
            lines = decode_body(r["body"])
            if lines is not None:
                decoded[r["fetch_id"]] = lines
    chosen = {}
    for r in rows:
        if r["stream_mode"].lower() == "replay" and r["fetch_id"] in decoded:
            k = (r["slice_from"], r["slice_to"])
            if k not in chosen or (r["fetched_at"], r["fetch_id"]) < chosen[k]:
                chosen[k] = (r["fetched_at"], r["fetch_id"])
    used = {fid for _, fid in chosen.values()} | {
        r["fetch_id"] for r in rows if r["stream_mode"].lower() == "live" and r["fetch_id"] in decoded}
    published = {(f, i + 1, v) for f in used for i, v in enumerate(decoded[f]) if v != ""}
    return rows, decoded, chosen, published


def test_feed_lines_and_ingest(spark, root):
    rows, decoded, chosen, published = _oracle(root)
    got = {tuple(r) for r in P.feed_lines(spark, root).collect()}
    assert got == {(f, i + 1, v) for f, ls in decoded.items() for i, v in enumerate(ls)}
    assert {tuple(r) for r in P.ingest_lines(spark, root).collect()} == published
    assert {tuple(r) for r in jobs.ingest_feed_to_topic(spark, root).collect()} == published


def _us(ts):
    return brute.epoch_ms(ts) * 1000 + ts.microsecond % 1000


def test_fetch_audit(spark, root):
    rows, decoded, chosen, _ = _oracle(root)
    per = defaultdict(lambda: [0, 0])
    for r in rows:
        if r["stream_mode"].lower() == "replay":
            k = (r["slice_from"], r["slice_to"])
            per[k][0] += 1
            per[k][1] += r["fetch_id"] in decoded
    expected = set()
    for (a, b), (n, ok) in per.items():
        used = chosen.get((a, b), (None, None))[1]
        lines = sum(1 for v in decoded[used] if v != "") if used is not None else 0
        expected.add((_us(a), _us(b), n, ok, used, lines))
    audit = P.feed_fetch_audit(spark, root).select(
        F.unix_micros("slice_from"), F.unix_micros("slice_to"), "attempts", "successes", "used_fetch_id", "lines")
    assert {tuple(r) for r in audit.collect()} == expected
