"""The profile of record members, against a recursive walk."""

from __future__ import annotations

import brute

from murmuration.plans import payloads


def _walk(path, value):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    if isinstance(value, dict):
        for name, member in value.items():
            yield from _walk(f"{path}/{name}", member)
    elif isinstance(value, list):
        for element in value:
            yield from _walk(f"{path}[]", element)


def test_payload_fields(spark, root):
    seqs = {}
    for seq, row in brute.topic(root).items():
        record = brute.strict_object(row["value"])
        if record is not None:
            for key in set(_walk("", record)) - {("", "object")}:
                seqs.setdefault(key, []).append(seq)
    rows = payloads.payload_fields(spark, root).collect()
    assert {(r.path, r.type): (r.records, r.first_seq, r.last_seq) for r in rows} == {
        key: (len(own), min(own), max(own)) for key, own in seqs.items()}
    assert len(rows) == len(seqs)


def test_members_of_odd_records(spark):
    deep = '{"a":' + "[" * 300 + "]" * 300 + "}"
    values = ['{"a":[{"b":1},{"b":2.5},{"b":null}],"A":{},"":true}', '{"a":[]}', "{}", deep, '{"n":' + "9" * 5000 + "}"]
    rows = payloads.profile_members(spark.createDataFrame(list(enumerate(values)), "seq bigint, value string")).collect()
    found = {(r.path, r.type): (r.records, r.first_seq, r.last_seq) for r in rows}
    assert found["/a", "array"] == (3, 0, 3) and found["/a[]/b", "number"] == (1, 0, 0)
    assert found["/a[]/b", "null"] == found["/A", "object"] == found["/", "boolean"] == (1, 0, 0)
    assert found["/n", "number"] == (1, 4, 4) and ("/a" + "[]" * 299, "array") in found
