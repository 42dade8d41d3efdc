"""All stages over a small corpus whose result is known."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline


@pytest.fixture
def write(spark, tmp_path):
    def tables(rows, labels, columns="doc_id bigint, text string, _id string"):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return tables


def test_only_clean_text_reaches_the_sequences(spark, write):
    rng = random.Random(3)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)]

    bad = {i: " ".join(w.upper() + "!!" for w in words(60)) for i in range(0, 100, 2)}
    good = {i: " ".join(words(60)) for i in range(1, 100, 2)}
    first, passage, around = words(80), words(40), [" ".join(words(50)) for _ in range(4)]
    secret = " token=abcdefghijklmnop1234"  # a made-up credential for the test
    docs = {**bad, **good,
            200: " ".join(first), 201: " ".join([*first[:-1], "changed"]), 202: " ".join(first),
            203: " ".join([around[0], *passage, around[1]]), 204: " ".join([around[2], *passage, around[3]]),
            205: good[1][::-1] + secret, 206: " ".join(words(3000))}
    expected = {**good, 200: docs[200], 203: " ".join(around[:2]), 204: " ".join(around[2:]),
                205: good[1][::-1] + " <assign>", 206: docs[206]}
    folder = write([(i, t, "x") for i, t in docs.items()], [(i, i % 2) for i in range(100)])

    rows = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], dtype="<u4").tolist())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {i: tokenizer.decode(own[:-1], skip_special_tokens=False) for i, own in ids.items()} == expected
    assert all(own[-1] == 2 for own in ids.values())
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_odd_and_missing_rows(spark, write):
    rows = [(1, None, "x"), (2, "", None), (None, "a b", "x"), (3, "one two", "x"), (3, "one two", "x")]
    folder = write(rows, [(None, 1), (9, None)])
    found = corpus_pipeline.run(spark, folder).select("doc_id", "length").collect()
    assert sorted(r["doc_id"] or 0 for r in found) == [0, 1, 2, 3, 3]  # nothing is labelled, so nothing is rejected
