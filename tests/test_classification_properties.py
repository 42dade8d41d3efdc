"""Randomized test: Spark's record outcome equals the strict-JSON oracle on generated records.

The records are made up for the test: tweet-like objects whose fields take
random types and forms, passed through random textual mutations.  A fixed
seed keeps every run identical.
"""

from __future__ import annotations

import json
import random

import pytest

import brute
from murmuration.operators import records as R

MUTATIONS = ["none"] * 8 + ["trailing", "dup", "truncate", "quote", "control", "wrap", "space", "bom",
                            "float", "exp", "comma", "second", "escape", "bigexp", "negzero"]


def _scalar(rnd):
    return rnd.choice([
        None, True, False,
        rnd.randint(-(2**70), 2**70), rnd.randint(0, 2**63 - 1), rnd.randint(0, 10**13),
        rnd.uniform(-1e6, 1e6), 1.0, -0.0,
        "".join(rnd.choice("ab1é\"\\\n€😀") for _ in range(rnd.randint(0, 6))),
        str(rnd.randint(0, 10**20)), "", " 1", "+5", "1.5", "٣",
    ])


def _value(rnd, depth=0):
    kind = rnd.random()
    if depth < 2 and kind < 0.15:
        return [_value(rnd, depth + 1) for _ in range(rnd.randint(0, 3))]
    if depth < 2 and kind < 0.3:
        return {rnd.choice(["a", "id", "text", "B"]): _value(rnd, depth + 1) for _ in range(rnd.randint(0, 3))}
    return _scalar(rnd)


def _record(rnd):
    obj = {}
    fields = {
        "id": lambda: rnd.choice([rnd.randint(0, 2**63 - 1), str(rnd.randint(0, 2**64)), _value(rnd)]),
        "timestamp_ms": lambda: rnd.choice([rnd.randint(0, 253402300800001), str(rnd.randint(0, 10**14)), _value(rnd)]),
        "created_at": lambda: rnd.choice(["Wed Nov 09 18:30:00 +0000 2016", _value(rnd)]),
        "text": lambda: rnd.choice(["t", "é\n\"", _value(rnd)]),
        "user": lambda: rnd.choice([{"screen_name": rnd.choice(["Ab", _value(rnd)]), "id": _value(rnd)}, _value(rnd)]),
        "retweeted": lambda: rnd.choice([True, False, None, _value(rnd)]),
        "in_reply_to_status_id": lambda: rnd.choice([None, 5, "5", "", False, {}, 0, _value(rnd)]),
        "entities": lambda: _value(rnd),
    }
    good = {"id": 7, "timestamp_ms": "1478716200001", "created_at": "c", "text": "t",
            "user": {"screen_name": "Ab"}, "retweeted": False}
    for name, make in fields.items():
        roll = rnd.random()
        if name in good and roll < 0.55:
            obj[name] = good[name]
        elif roll < (0.5 if name == "in_reply_to_status_id" else 0.9):
            obj[name] = make()
    text = json.dumps(obj, ensure_ascii=rnd.random() < 0.5,
                      separators=rnd.choice([(",", ":"), (", ", ": ")]))
    m = rnd.choice(MUTATIONS)
    if m == "trailing":
        text += rnd.choice([" x", "]", "}", "{}", "//c", "\x00", " \n", ",{}"])
    elif m == "dup" and obj:
        text = text[:-1] + "," + json.dumps(rnd.choice(list(obj))) + ":1}"
    elif m == "truncate" and len(text) > 2:
        text = text[: rnd.randrange(1, len(text))]
    elif m == "quote":
        text = text.replace('"', "'", 2)
    elif m == "control":
        i = text.find('":"')
        text = text[: i + 3] + "\t" + text[i + 3:] if i >= 0 else text
    elif m == "wrap":
        text = "[" + text + "]"
    elif m == "space":
        text = rnd.choice([" ", "\n", "\r\n", "\t"]) + text + rnd.choice(["", " ", "\n"])
    elif m == "bom":
        text = "﻿" + text
    elif m == "float":
        text = text.replace('"id":', '"id":1.5,"y":', 1).replace('"id": ', '"id": 2.25, "y": ', 1)
    elif m == "exp":
        text = text.replace('"timestamp_ms":', '"timestamp_ms":1e12,"z":', 1)
    elif m == "comma":
        text = text[:-1] + ",}"
    elif m == "second":
        text = text + text
    elif m == "escape":
        text = text.replace('"text":"', '"text":"\\x', 1)
    elif m == "bigexp":
        text = text[:-1] + ',"n":1e400}'
    elif m == "negzero":
        text = text[:-1] + ',"n":-0}'
    return text


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_outcomes_match_oracle(spark, seed):
    rnd = random.Random(seed)
    batch = [_record(rnd) for _ in range(600)]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(batch)],
                               "seq BIGINT, value STRING, arrived_at TIMESTAMP")
    got = {r.seq: (r.outcome, r.id, r.timestamp_ms, r.text, r.reply) for r in
           R.parse_records(df).select("seq", "outcome", "id", "timestamp_ms", "text", "reply").collect()}
    outcomes = set()
    for i, v in enumerate(batch):
        outcome, obj = brute.classify(v)
        outcomes.add(outcome)
        g = got[i]
        assert g[0] == outcome, (v, g)
        if outcome in ("reply", "kept"):
            expected = (brute.as_id(obj["id"]), brute.as_id(obj["timestamp_ms"], brute.MAX_EPOCH_MS), obj["text"])
            assert g[1:4] == expected, v
    assert outcomes == {"malformed", "invalid", "reply", "kept"}
