"""Record classification, typed parsing and the two duplicate policies."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import brute
from murmuration.operators import records as R
from murmuration.plans import tweets as T

# Hand-written records covering the edge rules; the values are made up for the test.
EDGE_ROWS = [
    (1, '{"id":1,"timestamp_ms":"1483228799999","created_at":"c","text":"t","user":{"screen_name":"A"}}'),
    (2, '{"id":"2","timestamp_ms":1483228800000,"created_at":"c","text":"t","user":{"screen_name":"a"}}'),
    (3, '{"id":3,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}} x'),
    (4, '{"id":4,"id":4,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}}'),
    (5, '{"id":5,"timestamp_ms":"abc","created_at":"c","text":"t","user":{"screen_name":"a"}}'),
    (6, '{"id":6,"timestamp_ms":"9223372036854775807","created_at":"c","text":"t","user":{"screen_name":"a"}}'),
    (7, '{"id":7,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"},"in_reply_to_status_id":""}'),
    (8, '{"id":8,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"},"in_reply_to_status_id":null}'),
    (9, '{"id":9,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"},"retweeted":"false"}'),
    (10, '{"id":10,"timestamp_ms":"1","created_at":"c","text":5,"user":{"screen_name":"a"}}'),
    (11, '[1]'),
    (12, '42'),
    (13, 'null'),
    (14, '   '),
    (15, ''),
    (16, None),
    (17, '{"id":17,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}}]'),
    (18, '{"id":18,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}},{}'),
    (19, '{"id":-19,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}}'),
    (20, '{"id":20,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"},'
         '"retweeted_status":{"in_reply_to_status_id":5},"retweeted":false,"_id":1,"retweet":true}'),
    (21, '{"id":21,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"},"in_reply_to_status_id":{}}'),
    (22, '{"id":22,"timestamp_ms":"1","created_at":"c","text":"t","user":"a"}'),
    (23, ' \n{"id":23,"timestamp_ms":"1","created_at":"c","text":"\\u00e9\\n\\"q\\"","user":{"screen_name":"a"}}\r\n'),
    (24, '{"id":24,"timestamp_ms":"253402300800000","created_at":"c","text":"t","user":{"screen_name":"a"}}'),
    (25, '{"a":1,"a":{"b":1}}'),
    (26, "{'id':26}"),
    # text that closes the parser's array early, a digit string with a newline, an escaped member name
    (40, '{"id":40,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}}]}'),
    (41, '{"id":41,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}}],[{}'),
    (42, '{"id":42,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}} ] junk }'),
    (43, '{"id":"43\\n","timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"}}'),
    (44, '{"id":44,"timestamp_ms":"1","created_at":"c","text":"t","user":{"screen_name":"a"},"\\u005fid":7}'),
]


@pytest.fixture(scope="module")
def edge_topic(spark):
    rows = [(seq, v, None) for seq, v in EDGE_ROWS]
    return spark.createDataFrame(rows, "seq BIGINT, value STRING, arrived_at TIMESTAMP")


def test_edge_outcomes_match_strict_json(edge_topic):
    got = {r.seq: r.outcome for r in R.parse_records(edge_topic).select("seq", "outcome").collect()}
    expected = {seq: brute.classify(v)[0] for seq, v in EDGE_ROWS}
    assert got == expected
    # spot checks of the rules themselves
    assert got[3] == got[4] == got[17] == got[18] == got[25] == got[26] == "malformed"
    assert got[5] == got[6] == got[9] == got[10] == got[19] == got[22] == got[24] == "invalid"
    assert got[7] == got[21] == "reply"
    assert got[8] == got[20] == got[2] == got[23] == "kept"


def test_edge_fields_and_wide_row(edge_topic):
    p = R.parse_records(edge_topic).where(F.col("outcome") == "kept")
    rows = {r.seq: r for r in p.select(*R.wide_columns(), "retweeted", "is_retweet").collect()}
    assert (rows[1].year, rows[1].month, rows[1].date, rows[1].hour) == (2016, 12, 31, 23)
    assert (rows[2].year, rows[2].month, rows[2].date, rows[2].hour) == (2017, 1, 1, 0)
    assert rows[2].id == 2 and rows[2].id_str == "2"
    assert rows[23].text == 'é\n"q"'
    assert rows[23].raw_tweet == EDGE_ROWS[22][1]
    assert rows[1].entities is None
    assert rows[20].is_retweet and rows[20].retweeted is False
    assert rows[1].favourite_count == 0 and rows[1].retweet_count == 0


def test_document_members_replaced(edge_topic):
    p = R.parse_records(edge_topic).where(F.col("seq") == 20)
    doc = json.loads(p.select(R.document_json().alias("d")).first().d)
    assert doc["_id"] == 20 and doc["retweet"] is False and doc["tweet_handle"] == "a"
    assert doc["retweeted_status"] == {"in_reply_to_status_id": 5}
    escaped = R.parse_records(edge_topic).where(F.col("seq") == 44).select(R.document_json().alias("d")).first().d
    names = json.loads(escaped, object_pairs_hook=lambda pairs: [k for k, _ in pairs])
    assert names.count("_id") == 1


def test_classification_matches_oracle(spark, root):
    got = {r.seq: r.outcome for r in T.record_classification(spark, root).collect()}
    expected = {r["seq"]: r["outcome"] for r in brute.parse_topic(root)}
    assert got == expected


def test_tweets_parsed_matches_oracle(spark, root):
    got = {tuple(r) for r in T.tweets_parsed(spark, root).collect()}
    fields = ["seq", "id", "timestamp_ms", "created_at", "text", "screen_name", "user_id", "reply",
              "retweeted", "is_retweet"]
    expected = {tuple(r[f] for f in fields) for r in brute.parse_topic(root) if r["outcome"] in ("reply", "kept")}
    assert got == expected


def test_flatten_matches_oracle(spark, root):
    got = {r.seq: r for r in T.tweet_flatten(spark, root).collect()}
    kept = [r for r in brute.parse_topic(root) if r["outcome"] == "kept"]
    assert set(got) == {r["seq"] for r in kept}
    for r in kept:
        g = got[r["seq"]]
        assert (g.year, g.month, g.date, g.hour) == brute.utc_parts(r["timestamp_ms"])
        assert g.id == r["id"] and g.id_str == str(r["id"]) and g.raw_tweet == r["value"]
        assert g.tweet_handle == r["screen_name"] and g.text == r["text"]
        assert json.loads(g.user) == r["obj"]["user"]
        if "entities" in r["obj"]:
            assert json.loads(g.entities) == r["obj"]["entities"]
        else:
            assert g.entities is None


def test_last_and_first_write_win(spark, root):
    recs = brute.parse_topic(root)
    latest = brute.latest_by_id(recs)
    earliest = brute.earliest_by_id(recs)
    cur = {r.id: (r.seq, r.text) for r in T.current_tweets(spark, root).collect()}
    first = {r.id: (r.seq, r.text) for r in T.first_per_id(spark, root).collect()}
    assert cur == {i: (r["seq"], r["text"]) for i, r in latest.items()}
    assert first == {i: (r["seq"], r["text"]) for i, r in earliest.items()}


def test_document_enrich_matches_oracle(spark, root):
    got = {r.seq: r for r in T.document_enrich(spark, root).collect()}
    for r in brute.parse_topic(root):
        if r["outcome"] != "kept":
            continue
        doc = dict(r["obj"])
        doc.update(_id=r["id"], tweet_handle=r["screen_name"], retweet=r["retweeted"])
        g = got[r["seq"]]
        assert g._id == r["id"] and g.retweet == r["retweeted"]
        assert json.loads(g.doc) == doc


def test_quarantine_partitions_records(spark, root):
    q = {r.seq: (r.value, r.reason) for r in T.consume_quarantine(spark, root).collect()}
    recs = brute.parse_topic(root)
    assert q == {r["seq"]: (r["value"], r["outcome"]) for r in recs if r["outcome"] in ("malformed", "invalid")}


def test_parse_runs_once_per_record(spark, root):
    plan = T.current_tweets(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
