"""Brute-force Python versions of the record rules, used as test oracles.

They run on the driver over small test tables only; the library itself never
does this.
"""

from __future__ import annotations

import datetime as _dt
import json
import re

import pyarrow.parquet as _pq

MAX_BIGINT = 2**63 - 1
MAX_EPOCH_MS = 253402300799999
_DIGITS = re.compile(r"[0-9]+")


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated member")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def strict_object(value):
    """The parsed object when ``value`` is exactly one strict JSON object, else None."""
    if value is None:
        return None
    try:
        obj = json.loads(value, object_pairs_hook=_no_dups, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def as_id(x, max_value=MAX_BIGINT):
    if is_int(x):
        v = x
    elif isinstance(x, str) and _DIGITS.fullmatch(x):
        v = int(x)
    else:
        return None
    return v if 0 <= v <= max_value else None


def as_int(x):
    return x if is_int(x) and -(2**63) <= x <= MAX_BIGINT else None


def as_str(x):
    return x if isinstance(x, str) else None


def classify(value):
    obj = strict_object(value)
    if obj is None:
        return "malformed", None
    user = obj.get("user")
    handle = as_str(user.get("screen_name")) if isinstance(user, dict) else None
    rt = obj.get("retweeted", None)
    ok = (
        as_id(obj.get("id")) is not None
        and as_id(obj.get("timestamp_ms"), MAX_EPOCH_MS) is not None
        and as_str(obj.get("created_at")) is not None
        and as_str(obj.get("text")) is not None
        and handle is not None
        and (rt is None or isinstance(rt, bool))
    )
    if not ok:
        return "invalid", obj
    if "in_reply_to_status_id" in obj and obj["in_reply_to_status_id"] is not None:
        return "reply", obj
    return "kept", obj


# ---------------------------------------------------------------- table-level oracles

EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def read_rows(root, name, columns=None):
    return _pq.read_table(f"{root}/{name}.parquet", columns=columns).to_pylist()


def epoch_ms(ts):
    """Epoch milliseconds (truncated) of a timezone-aware datetime."""
    delta = ts - EPOCH
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def utc_parts(ms):
    d = EPOCH + _dt.timedelta(milliseconds=ms)
    return d.year, d.month, d.day, d.hour


def utc_day(ms):
    return (EPOCH + _dt.timedelta(milliseconds=ms)).date()


def topic(root):
    """{seq: row} with one row per distinct seq."""
    out = {}
    for r in read_rows(root, "topic_log"):
        out[r["seq"]] = r
    return out


def parse_topic(root):
    """Every record: dict with seq, value, arrived_ms, outcome and, when valid, typed fields."""
    recs = []
    for seq, r in topic(root).items():
        outcome, obj = classify(r["value"])
        rec = {"seq": seq, "value": r["value"], "arrived_ms": epoch_ms(r["arrived_at"]),
               "outcome": outcome, "obj": obj}
        if outcome in ("reply", "kept"):
            user = obj["user"]
            rt = obj.get("retweeted")
            rec.update(
                id=as_id(obj["id"]), timestamp_ms=as_id(obj["timestamp_ms"], MAX_EPOCH_MS),
                created_at=obj["created_at"], text=obj["text"], screen_name=user["screen_name"],
                user_id=as_int(user.get("id")), reply=outcome == "reply",
                retweeted=rt if isinstance(rt, bool) else None,
                is_retweet=obj.get("retweeted_status") is not None,
            )
        recs.append(rec)
    return recs


def latest_by_id(recs, outcomes=("kept",)):
    out = {}
    for r in recs:
        if r["outcome"] in outcomes and (r["id"] not in out or r["seq"] > out[r["id"]]["seq"]):
            out[r["id"]] = r
    return out


def earliest_by_id(recs, outcomes=("kept",)):
    out = {}
    for r in recs:
        if r["outcome"] in outcomes and (r["id"] not in out or r["seq"] < out[r["id"]]["seq"]):
            out[r["id"]] = r
    return out


def tags(obj):
    ents = obj.get("entities")
    items = ents.get("hashtags") if isinstance(ents, dict) else None
    if not isinstance(items, list):
        return []
    found = {h["text"].lower() for h in items if isinstance(h, dict) and isinstance(h.get("text"), str)}
    return sorted(found)


def mentions(obj):
    ents = obj.get("entities")
    items = ents.get("user_mentions") if isinstance(ents, dict) else None
    if not isinstance(items, list):
        return set()
    return {m["id"] for m in items if isinstance(m, dict) and as_int(m.get("id")) is not None}


def compact(x):
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)
