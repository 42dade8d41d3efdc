"""The operators that compare documents with each other, against brute force on small corpora."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.llm import embeddings, language_model, near_duplicates, repeats, suffixes
from murmuration.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, size string, x string"


def corpus(seed):
    """Random texts, near copies of a few, passages in common, junk, and odd rows."""
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared, bases = fresh(60), [fresh(120) for _ in range(3)]
    texts = [fresh(rng.randint(1, 150)) for _ in range(30)]
    for base in bases:
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(copy)
    texts += [fresh(30) + shared[rng.randint(0, 9):] + fresh(30) for _ in range(12)] + [["ha"] * 90, ["Ha"] * 90]
    joined = [" ".join(t) for t in texts]
    return joined + [joined[0], joined[0], None, "", " \n\t", "one two", "One TWO"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)


def groups_of(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_near_duplicate_groups(spark):
    texts = corpus(1)
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups_of(links, range(len(sets)))
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)


def repeated_words(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    times = Counter(tuple(w[i: i + window]) for w in words for i in range(len(w) - window + 1))
    return words, [{k for i in range(len(w) - window + 1) if times[tuple(w[i: i + window])] > 1
                    for k in range(i, i + window)} for w in words]


def test_repeated_passages_are_removed_and_nothing_else(spark):
    texts = corpus(2)
    words, gone = repeated_words(texts, repeats.WINDOW)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        kept = " ".join(w for k, w in enumerate(words[i]) if k not in gone[i])
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(words[i]), len(gone[i]))
        assert rows[i]["text"] == (kept if gone[i] else text)
    assert repeats.remove_repeats(frame(spark, texts).limit(0)).count() == 0


def test_suffix_array_finds_every_long_repeat_and_no_false_one(spark):
    texts = corpus(3)
    short, long = (repeated_words(texts, n)[1] for n in (suffixes.SHORTEST, suffixes.FOUND))
    rows = {r["doc_id"]: {k for p in r["passages"] for k in range(p["first"], p["last"] + 1)}
            for r in suffixes.repeated_passages(frame(spark, texts)).collect()}
    assert {i for i, s in enumerate(long) if s} <= set(rows)
    assert all(found and found <= short[i] for i, found in rows.items())


def test_repeats_around_a_very_common_passage_are_found_to_their_edges(spark):
    rng = random.Random(7)
    fresh = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    texts = []
    for _ in range(8):
        common = fresh(40)
        texts += [fresh(20) + common + fresh(20) for _ in range(30)]
        texts += [fresh(20) + b + common + fresh(20) for b in [fresh(12) for _ in range(10)] * 2]
        texts += [fresh(20) + common + b + fresh(20) for b in [fresh(12) for _ in range(10)] * 2]
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    rows = {r["doc_id"]: {k for p in r["passages"] for k in range(p["first"], p["last"] + 1)}
            for r in suffixes.repeated_passages(frame(spark, texts)).collect()}
    for i, expected in enumerate(repeated_words(texts, suffixes.FOUND)[1]):
        assert expected <= rows.get(i, set())


def tree_of(texts):
    """The suffix tree by its definition: a function giving the next byte's probability behind a context."""
    depth = language_model.DEPTH
    follows = {}
    for body in texts:
        stream = b"\n" * depth + body
        for at in range(depth, len(stream)):
            for length in range(depth + 1):
                follows.setdefault(stream[at - length: at], Counter())[stream[at]] += 1

    @cache
    def share(context):
        shorter = share(context[1:]) if context else [1 / 256] * 256
        own = follows.get(context)
        if not own:
            return shorter
        weight = own.total() + len(own)
        mixed = [(own[b] + len(own) * shorter[b]) / weight for b in range(256)]
        gain = own.total() * sum(m * math.log(m / s) for m, s in zip(mixed, shorter))
        return mixed if not context or (
            own.total() >= language_model.SEEN and gain >= language_model.GAIN) else shorter

    def score(body):
        stream = b"\n" * depth + body
        return sum(math.log10(share(stream[at - depth: at])[stream[at]]) for at in range(depth, len(stream)))

    return score


def as_read(text):
    """A text as the model reads it: lower-case words, single spaces, an end mark."""
    return (" ".join(WORD.findall((text or "").lower())) + "\n").encode()


@pytest.mark.parametrize("common", [0.0, 1e-3, 2.0])
def test_text_probability_equals_the_definition(spark, monkeypatch, common):
    # all, some or none of the words and runs are common enough to travel with the tasks
    monkeypatch.setattr(language_model, "FREQUENT_RUN", common)
    monkeypatch.setattr(language_model, "FREQUENT_WORD", common)
    texts = corpus(4) + ["\u00e9t\u00e9 \u4f60\u597d unseen", "unseen twice twice"]
    words = [WORD.findall((t or "").lower()) + ["\n"] for t in texts]
    times = Counter(w for i, own in enumerate(words) if i % 4 for w in own)
    total, kinds = sum(times.values()), len(times)
    tree = tree_of([as_read(t) for i, t in enumerate(texts) if i % 4])
    rows = {r["doc_id"]: r for r in language_model.score_texts(frame(spark, texts), F.expr("doc_id % 4 != 0")).collect()}
    assert len(rows) == len(texts)
    for i, own in enumerate(words):
        base = sum(math.log10((times[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (
            len(own), sum(times[w] > 0 for w in own), total)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
        assert math.isclose(rows[i]["score"], tree(as_read(texts[i])), rel_tol=1e-9)


def test_probabilities_of_all_texts_stay_below_one(spark):
    learnt = ["ab a", "a", "b ab", "", "a b", "aa"] * 40
    every = [t for n in range(7) for t in map("".join, product("ab ", repeat=n)) if t == " ".join(t.split())]
    rows = language_model.score_texts(frame(spark, learnt + every), F.col("doc_id") < len(learnt)).collect()
    total = sum(10 ** r["score"] for r in rows if r["doc_id"] >= len(learnt))
    assert 0.8 < total <= 1


def test_text_probability_without_training_text_or_rows(spark):
    rows = language_model.score_texts(frame(spark, ["a b", None]), F.lit(None).cast("boolean")).orderBy("doc_id").collect()
    assert [r["n_known"] for r in rows] == [0, 0]
    assert [round(r["score"] / math.log10(1 / 256), 9) for r in rows] == [4, 1]
    assert language_model.score_texts(frame(spark, ["a"]).limit(0), F.lit(True)).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16))
    vectors = [(c + rng.normal(size=16) * 0.04).tolist() for c in centres for _ in range(25)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    labels = [None if i % 17 == 5 else i % 2 for i in range(len(vectors))]
    frame = spark.createDataFrame([(i, v, n) for i, (v, n) in enumerate(zip(vectors, labels))],
                                  "vec_id bigint, embedding array<double>, label int")
    usable = [i for i, v in enumerate(vectors) if labels[i] is not None and v and len(v) == 16
              and None not in v and np.isfinite(v).all() and any(v)]
    links = []
    for a, b in combinations(usable, 2):
        x, y = np.array(vectors[a]), np.array(vectors[b])
        if labels[a] == labels[b] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= embeddings.SIMILAR:
            links.append((a, b))
    assert len(links) > 100
    rows = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(frame).collect()}
    assert len(rows) == len(vectors)
    found = sum(r["n_links"] for r in rows.values())
    assert 0.98 * 2 * len(links) <= found <= 2 * len(links)
    if found == 2 * len(links):
        expected = groups_of(links, range(len(vectors)))
        assert {i: r["component_id"] for i, r in rows.items()} == expected


def test_similar_vectors_meet_even_if_all_share_a_direction(spark):
    rng = np.random.default_rng(3)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    own = rng.normal(size=(1000, 64))
    own[:, 0] = 0
    own = unit(own) * math.sqrt(1 - 0.95 ** 2)
    own[:, 0] = 0.95
    off = rng.normal(size=own.shape)
    off = unit(off - (off * own).sum(axis=1, keepdims=True) * own)
    similar = embeddings.SIMILAR + 1e-6
    pairs = np.concatenate([own, similar * own + math.sqrt(1 - similar ** 2) * off])
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(pairs.tolist())],
                                  "vec_id bigint, embedding array<double>, label int")
    linked = embeddings.near_duplicate_vectors(frame).where("n_links > 0").count()
    assert linked >= 0.98 * len(pairs)


def test_passages_leave_no_table_of_all_suffixes(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(str(rng.random()) for _ in range(400))) for i in range(100)]
    folder = checkpoint_root(spark).removeprefix("file:")

    def kept() -> int:
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)

    before = kept()
    assert suffixes.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).count() == 0
    assert kept() - before < 100_000
