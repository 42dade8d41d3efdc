"""The replay data source: slicing, retries and a file-backed end-to-end read."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
import re
import tempfile
import zlib

from pyspark.sql import functions as F

from murmuration.plans import feed as P
from murmuration.session import run_folder
from murmuration.sources import feed, replay
from murmuration.streaming import jobs

UTC = dt.timezone.utc


def test_slices_are_half_open_and_cover():
    a, b = dt.datetime(2016, 11, 9, 0, 0, tzinfo=UTC), dt.datetime(2016, 11, 9, 0, 25, tzinfo=UTC)
    got = replay.slices(a, b, 10)
    assert [(x.minute, y.minute) for x, y in got] == [(0, 10), (10, 20), (20, 25)]


def test_retries_until_success_then_stops():
    whole = gzip.compress(b"{}\n")
    answers = iter([(503, None), (429, None), (200, whole[:-4]), (200, whole), (200, b"never")])
    waits = []
    got = list(replay.fetch_slice("u", {}, attempts=5, backoff_s=1.0,
                                  opener=lambda url, h, t: next(answers), sleep=waits.append))
    assert [(a, s, b) for a, _, s, b in got] == [
        (0, 503, None), (1, 429, None), (2, 200, whole[:-4]), (3, 200, whole)]
    assert waits == [1.0, 2.0, 4.0]


def test_gives_up_after_attempts_and_on_client_errors():
    got = list(replay.fetch_slice("u", {}, attempts=3, backoff_s=0, opener=lambda *a: (500, None), sleep=lambda s: None))
    assert [s for _, _, s, _ in got] == [500, 500, 500]
    got = list(replay.fetch_slice("u", {}, attempts=3, backoff_s=0, opener=lambda *a: (401, None), sleep=lambda s: None))
    assert [s for _, _, s, _ in got] == [401]


def test_reads_file_urls_and_feeds_the_selection(spark):
    folder = tempfile.mkdtemp(prefix="replay-")
    # made-up feed responses for two of three slices; the third slice has no file
    bodies = {"201611090000": b'{"a":1}\n\n{"b":2}\r\n', "201611090010": b"\n"}
    for start, body in bodies.items():
        with open(os.path.join(folder, f"{start}.json.gz"), "wb") as f:
            f.write(gzip.compress(body))
    replay.register(spark)
    df = (
        spark.read.format("feed_replay")
        .option("url", f"file://{folder}/{{from}}.json.gz")
        .option("from", "201611090000").option("to", "201611090030")
        .option("sliceMinutes", "10").option("attempts", "2").option("backoffSeconds", "0")
        .load()
    )
    rows = df.select("slice_from", "http_status").collect()
    assert len(rows) == 3 and sorted(r.http_status for r in rows) == [200, 200, 404]
    chosen = P.chosen_replay(P.fetch_outcomes(df))
    lines = P.published_lines(df, chosen).select("line_no", "value").orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in lines] == [(1, '{"a":1}'), (3, '{"b":2}')]
    assert df.where(F.col("http_status") == 404).count() == 1


def test_a_replay_fetches_only_what_is_missing(spark):
    folder = tempfile.mkdtemp(prefix="replay-")
    # made-up responses; the second slice can't be served at first
    write = lambda start, text: open(os.path.join(folder, f"{start}.gz"), "wb").write(gzip.compress(text))
    write("201611090000", b'{"a":1}\n')
    write("201611090020", b'{"c":3}\n')
    options = {"url": f"file://{folder}/{{from}}.gz", "from": "201611090000", "to": "201611090030", "attempts": "1"}
    run = jobs.IngestRun(spark, run_folder(spark, "replayed"))
    for served in ({'{"a":1}', '{"c":3}'}, {'{"a":1}', '{"b":2}', '{"c":3}'}):
        run.replay(options, f"{folder}/feed", at_once=2)
        assert sorted(r.value for r in run.published().collect()) == sorted(served)
        write("201611090010", b'{"b":2}\n')
    fetched = spark.read.parquet(f"{folder}/feed").groupBy("slice_from").count().collect()
    assert sorted(r["count"] for r in fetched) == [1, 1, 2]


def split_lines(body):
    """The lines of a whole body at once, or None if it doesn't decode."""
    try:
        text = gzip.decompress(body).decode()
    except (OSError, EOFError, ValueError, zlib.error):
        return None
    return re.split("\r\n|\r|\n", text.removesuffix("\n").removesuffix("\r") if text.endswith("\r\n") else text[:-1]
                    if text.endswith(("\r", "\n")) else text) if text else []


def test_bodies_are_inflated_piece_by_piece(monkeypatch):
    rnd = random.Random(3)
    for size in (1, 2, 7, 1 << 20):
        monkeypatch.setattr(feed, "INFLATED_AT_ONCE", size)
        for _ in range(150):
            text = "".join(rnd.choice(["\r", "\n", "\r\n", "a", "é", "😀", " "]) for _ in range(rnd.randrange(12)))
            body = gzip.compress(text.encode())
            broken = [body[: rnd.randrange(len(body))], body + b"x", gzip.compress(b"a\n\xff"), gzip.compress(b"\n\xc3")]
            for b in (body, *broken):
                expected = split_lines(b) if b is body else None
                assert feed.is_complete(b) == (expected is not None)
                if expected is not None:
                    assert [x for some in feed.line_batches(b) for x in some] == expected
    assert not feed.is_complete(None) and not feed.is_complete(b"")
    monkeypatch.setattr(feed, "INFLATED_AT_ONCE", 1 << 16)
    assert max(len(x) for x in feed.line_batches(gzip.compress(b"line\n" * 10 ** 6))) < 1 << 16
