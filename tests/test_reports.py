"""Reports over the topic compared with brute-force Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

import brute
from murmuration.plans import approx, engagement, quality
from murmuration.plans import tweets as T
from murmuration.streaming import views


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_redelivery_report(spark, root):
    by_id = defaultdict(list)
    for r in brute.parse_topic(root):
        if r["outcome"] in ("reply", "kept"):
            by_id[r["id"]].append(r)
    expected = {
        (i, len(rs), len({r["value"] for r in rs}), min(r["seq"] for r in rs), max(r["seq"] for r in rs),
         len({r["text"] for r in rs}) > 1)
        for i, rs in by_id.items() if len(rs) >= 2
    }
    assert _rows(quality.redelivery_report(spark, root)) == expected


def test_exact_duplicates(spark, root):
    by_value = defaultdict(list)
    for seq, r in brute.topic(root).items():
        if r["value"] is not None:
            by_value[r["value"]].append(seq)
    expected = {(min(s), len(s)) for s in by_value.values() if len(s) >= 2}
    assert _rows(quality.exact_duplicate_records(spark, root)) == expected


def test_batch_counts_and_outcomes(spark, root):
    recs = brute.parse_topic(root)
    kept = Counter(r["arrived_ms"] // 10_000 * 10_000 for r in recs if r["outcome"] == "kept")
    got = {(r.ms, r.kept) for r in T.batch_counts(spark, root).select(F.unix_millis("batch_start").alias("ms"), "kept").collect()}
    assert got == set(kept.items())
    split = defaultdict(Counter)
    for r in recs:
        split[r["arrived_ms"] // 10_000 * 10_000][r["outcome"]] += 1
    got = _rows(views.stream_batch_outcomes(spark, root).withColumn("batch_start", F.unix_millis("batch_start")))
    assert got == {(b, sum(c.values()), c["malformed"], c["invalid"], c["reply"], c["kept"]) for b, c in split.items()}


def test_lag_reports(spark, root):
    recs = brute.parse_topic(root)
    first = brute.earliest_by_id(recs, ("reply", "kept"))
    days = defaultdict(list)
    for r in first.values():
        days[brute.utc_day(r["timestamp_ms"])].append(r["arrived_ms"] - r["timestamp_ms"])
    got = {r.day: (r.tweets, r.min_lag_ms, r.max_lag_ms, r.avg_lag_ms) for r in quality.arrival_lag_daily(spark, root).collect()}
    assert set(got) == set(days)
    for d, lags in days.items():
        n, lo, hi, avg = got[d]
        assert (n, lo, hi) == (len(lags), min(lags), max(lags)) and abs(avg - sum(lags) / len(lags)) < 1e-6
    late = {(r["seq"], r["id"], r["timestamp_ms"], r["arrived_ms"] - r["timestamp_ms"]) for r in recs
            if r["outcome"] in ("reply", "kept") and r["arrived_ms"] - r["timestamp_ms"] > 3_600_000}
    assert _rows(quality.late_arrivals(spark, root)) == late


def test_notices(spark, root):
    counts = Counter()
    for r in brute.topic(root).values():
        obj = brute.strict_object(r["value"])
        if obj is not None:
            for k in ("delete", "limit", "info", "scrub_geo"):
                if k in obj:
                    counts[k] += 1
    assert _rows(quality.notice_counts(spark, root)) == set(counts.items())


def test_delete_notice_matches(spark, root):
    recs = brute.parse_topic(root)
    kept_ids = {r["id"] for r in recs if r["outcome"] == "kept"}
    wide_ids = {r["id"] for r in brute.read_rows(root, "wide_tweets", ["id"])}
    doc_ids = {r["_id"] for r in brute.read_rows(root, "tweet_docs", ["_id"])}
    first = {}
    for r in brute.topic(root).values():
        obj = brute.strict_object(r["value"])
        d = obj.get("delete") if obj else None
        s = d.get("status") if isinstance(d, dict) else None
        i = brute.as_id(s.get("id")) if isinstance(s, dict) else None
        if i is not None:
            first[i] = min(first.get(i, r["seq"]), r["seq"])
    expected = {(i, s, i in kept_ids, i in wide_ids, i in doc_ids) for i, s in first.items()}
    assert _rows(quality.delete_notice_matches(spark, root)) == expected


def test_handle_reports(spark, root):
    recs = brute.parse_topic(root)
    cur = brute.latest_by_id(recs).values()
    per = defaultdict(list)
    for r in cur:
        per[r["screen_name"]].append(r)
    expected = {(h, len(rs), min(r["timestamp_ms"] for r in rs), max(r["timestamp_ms"] for r in rs)) for h, rs in per.items()}
    assert _rows(engagement.handle_activity(spark, root)) == expected
    share = {(h, len(rs), sum(r["is_retweet"] for r in rs), sum(r["is_retweet"] for r in rs) / len(rs)) for h, rs in per.items()}
    assert _rows(engagement.retweet_share_by_handle(spark, root)) == share
    hist = defaultdict(list)
    for r in recs:
        if r["outcome"] in ("reply", "kept") and r["user_id"] is not None:
            hist[(r["user_id"], r["screen_name"])].append(r["timestamp_ms"])
    assert _rows(quality.handle_history(spark, root)) == {(u, h, len(t), min(t), max(t)) for (u, h), t in hist.items()}


def test_hourly_and_daily(spark, root):
    recs = brute.parse_topic(root)
    cur = list(brute.latest_by_id(recs).values())
    hours = defaultdict(list)
    for r in cur:
        hours[brute.utc_parts(r["timestamp_ms"])].append(r)
    expected = {(*k, len(rs), len({r["screen_name"] for r in rs}), sum(r["is_retweet"] for r in rs)) for k, rs in hours.items()}
    assert _rows(engagement.hourly_tweet_volume(spark, root)) == expected
    days = defaultdict(set)
    for r in cur:
        if r["user_id"] is not None:
            days[brute.utc_day(r["timestamp_ms"])].add(r["user_id"])
    assert _rows(engagement.daily_active_users(spark, root)) == {(d, len(u)) for d, u in days.items()}
    approx_rows = {r.day: r.users for r in approx.approx_distinct_users_daily(spark, root).collect()}
    assert set(approx_rows) == set(days)
    assert all(abs(approx_rows[d] - len(u)) <= 0.05 * len(u) for d, u in days.items())
    valid_latest = brute.latest_by_id(recs, ("reply", "kept")).values()
    rate = defaultdict(list)
    for r in valid_latest:
        rate[brute.utc_parts(r["timestamp_ms"])].append(r["reply"])
    got = {(r.year, r.month, r.date, r.hour): (r.tweets, r.replies) for r in engagement.reply_rate_hourly(spark, root).collect()}
    assert got == {k: (len(v), sum(v)) for k, v in rate.items()}


def test_hashtags(spark, root):
    cur = list(brute.latest_by_id(brute.parse_topic(root)).values())
    counts = Counter(t for r in cur for t in brute.tags(r["obj"]))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    got = [(r.rank, r.tag, r.tweets) for r in engagement.top_hashtags(spark, root).orderBy("rank").collect()]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    pairs = Counter()
    for r in cur:
        ts = brute.tags(r["obj"])
        for i in range(len(ts)):
            for j in range(i + 1, len(ts)):
                pairs[(ts[i], ts[j])] += 1
    assert _rows(engagement.hashtag_cooccurrence(spark, root)) == {(a, b, n) for (a, b), n in pairs.items()}
    daily = Counter((brute.utc_day(r["timestamp_ms"]), t) for r in cur for t in brute.tags(r["obj"]))
    assert _rows(engagement.hashtag_daily_counts(spark, root)) == {(d, t, n) for (d, t), n in daily.items()}
    total = sum(counts.values())
    heavy = {r.tag: r.est_tweets for r in approx.approx_heavy_hashtags(spark, root).collect()}
    assert {t for t, n in counts.items() if n >= 0.01 * total} <= set(heavy)
    assert all(counts[t] >= 0.009 * total and abs(counts[t] - n) <= 0.001 * total for t, n in heavy.items())


def test_mentions_and_retweets(spark, root):
    cur = list(brute.latest_by_id(brute.parse_topic(root)).values())
    edges = Counter((r["user_id"], m) for r in cur if r["user_id"] is not None for m in brute.mentions(r["obj"]))
    assert _rows(engagement.mention_edges(spark, root)) == {(u, v, n) for (u, v), n in edges.items()}
    originals = Counter()
    for r in cur:
        rs = r["obj"].get("retweeted_status")
        if r["is_retweet"] and isinstance(rs, dict) and brute.as_int(rs.get("id")) is not None:
            originals[rs["id"]] += 1
    assert _rows(engagement.retweet_counts_by_original(spark, root)) == set(originals.items())


def test_lang_and_source(spark, root):
    cur = list(brute.latest_by_id(brute.parse_topic(root)).values())
    lang = Counter((brute.utc_day(r["timestamp_ms"]), brute.as_str(r["obj"].get("lang"))) for r in cur)
    assert _rows(engagement.lang_daily_counts(spark, root)) == {(d, g, n) for (d, g), n in lang.items()}

    def app(src):
        if not isinstance(src, str):
            return None
        i = src.find(">")
        j = src.find("<", i + 1) if i >= 0 else -1
        return src[i + 1:j] if j >= 0 else src

    apps = Counter(app(r["obj"].get("source")) for r in cur)
    assert _rows(engagement.source_app_counts(spark, root)) == set(apps.items())


def test_user_profile_latest(spark, root):
    best = {}
    for r in brute.parse_topic(root):
        if r["outcome"] in ("reply", "kept") and r["user_id"] is not None:
            k = (r["timestamp_ms"], r["seq"])
            if r["user_id"] not in best or k > best[r["user_id"]][0]:
                best[r["user_id"]] = (k, r)
    expected = {
        (u, r["screen_name"], brute.as_str(r["obj"]["user"].get("name")),
         brute.as_int(r["obj"]["user"].get("followers_count")))
        for u, (_, r) in best.items()
    }
    assert _rows(quality.user_profile_latest(spark, root)) == expected


def test_quarantine_summary(spark, root):
    c = Counter((brute.utc_day(r["arrived_ms"]), r["outcome"]) for r in brute.parse_topic(root)
                if r["outcome"] in ("malformed", "invalid"))
    assert _rows(quality.quarantine_summary(spark, root)) == {(d, o, n) for (d, o), n in c.items()}


def test_watermark_late_records(spark, root):
    kept = sorted((r for r in brute.parse_topic(root) if r["outcome"] == "kept"), key=lambda r: r["seq"])
    expected, top = set(), None
    for r in kept:
        if top is not None and r["timestamp_ms"] < top - 3_600_000:
            expected.add((r["seq"], r["id"], r["timestamp_ms"], top - 3_600_000))
        top = r["timestamp_ms"] if top is None else max(top, r["timestamp_ms"])
    assert _rows(T.watermark_late_records(spark, root)) == expected


def test_lag_quantiles_rank_bound(spark, root):
    days = defaultdict(list)
    for r in brute.parse_topic(root):
        if r["outcome"] == "kept":
            days[brute.utc_day(r["timestamp_ms"])].append(r["arrived_ms"] - r["timestamp_ms"])
    for row in approx.approx_lag_quantiles(spark, root).collect():
        lags = sorted(days[row.day])
        assert row.records == len(lags)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in lags
            # the value's rank interval must come within 0.01 of the target
            lo = sum(x < v for x in lags) / len(lags)
            hi = sum(x <= v for x in lags) / len(lags)
            assert lo - 0.01 <= q <= hi + 0.01 or abs(hi - q) <= 0.01


def test_redelivery_rate_daily(spark, root):
    valid = [r for r in brute.parse_topic(root) if r["outcome"] in ("reply", "kept")]
    first = {}
    for r in valid:
        first[r["id"]] = min(first.get(r["id"], r["seq"]), r["seq"])
    days = defaultdict(lambda: [0, 0])
    for r in valid:
        d = days[brute.utc_day(r["arrived_ms"])]
        d[0] += 1
        d[1] += r["seq"] > first[r["id"]]
    expected = {(d, n, k, k / n) for d, (n, k) in days.items()}
    assert _rows(quality.redelivery_rate_daily(spark, root)) == expected


def test_doc_text_drift(spark, root):
    cur = brute.latest_by_id(brute.parse_topic(root))
    expected = set()
    for r in brute.read_rows(root, "tweet_docs"):
        if r["_id"] in cur:
            obj = brute.strict_object(r["doc"])
            stored = obj.get("text") if obj is not None and isinstance(obj.get("text"), str) else None
            if stored != cur[r["_id"]]["text"]:
                expected.add((r["_id"], stored, cur[r["_id"]]["text"]))
    assert _rows(quality.doc_text_drift(spark, root)) == expected
