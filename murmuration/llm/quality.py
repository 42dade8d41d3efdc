"""Text quality by a vote of the most similar labelled documents.

A document is described by the shapes of its words (runs of lower case, upper case,
digits and marks) and by how often a word follows itself, so the description carries
over between topics and languages.  A singular value decomposition of the labelled
documents' descriptions gives a latent space of a few dozen dimensions.  Each document's
cosine with every labelled vector is computed exactly, in blocks, and the labels are
averaged with weights that fall off steeply with distance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import text

TERMS = 2048  # hashed word shapes
LATENT = 64
REFERENCES = 4096  # labelled documents that vote, at most; bounds what the tasks receive
SHARPNESS = 0.02  # cosine distance at which a vote's weight falls by e
ACCEPT = 0.3

_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[97:123] = 1
_SHAPE[65:91] = 2
_SHAPE[48:58] = 3
_SHAPE[128:] = 1


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed word shapes, a row per document."""
    words = text.find_words(data, offsets, lower=True)
    n = len(offsets) - 1
    document = np.repeat(np.arange(n), words.per_doc)
    shape = _SHAPE[data]
    kept = np.ones(len(data), dtype=bool)  # a run of one kind counts once
    kept[1:] = shape[1:] != shape[:-1]
    kept[words.starts] = True
    at = np.concatenate(([0], np.cumsum(kept)))
    shapes = text.range_hash(text.mix(shape[kept]), at[words.starts], at[words.ends])
    again = np.zeros(len(shapes), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (document[1:] == document[:-1])
    counts = np.zeros(n * TERMS, dtype=np.float32)
    for term in (shapes, text.mix(again.astype(np.uint64), 1)):
        counts += np.bincount(document * TERMS + (term % np.uint64(TERMS)).astype(np.int64), minlength=n * TERMS)
    return counts.reshape(n, TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), dtype=np.float32)


@dataclass(frozen=True)
class QualityVote:
    """The labelled vectors and the way into their latent space; at most a few megabytes."""

    weights: np.ndarray
    axes: np.ndarray
    references: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.sqrt(counts) * self.weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The weighted mean label of all references, per row; 0.5 without references."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.latent(counts) @ self.references.T
        weight = np.exp((cosine - cosine.max(axis=1, keepdims=True)) / SHARPNESS)
        return np.clip(weight @ self.labels / weight.sum(axis=1), 0, 1).astype(float)


def fit_quality_vote(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", references: int = REFERENCES) -> QualityVote:
    """Learn from labelled documents: ``references`` of them at most, picked by a hash of their id.

    Rows of ``labels`` without an id or label are ignored; so are labels without a document.
    """
    picked = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("double").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(references)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(1)):
                rows = [zlib.compress(c.tobytes(), 1) for c in describe(data, offsets)]  # nearly all counts are 0
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(rows)],
                                                 ["label", "counts"])

    # never more than ``references`` ids and labels
    found = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(picked), id_col).select(
        "label", "_text").mapInArrow(count, "label double, counts binary").collect()
    seen = np.zeros(TERMS, dtype=bool)
    for r in found:
        seen |= _unpacked(r["counts"]) > 0
    used = np.flatnonzero(seen)  # about a hundred shapes occur at all; the rest weigh nothing
    # the same model whatever the row order
    found = sorted((_unpacked(r["counts"])[used].tobytes(), r["label"]) for r in found)[:references]
    counts = np.frombuffer(b"".join(c for c, _ in found), dtype=np.float32).reshape(len(found), len(used))
    weights = np.zeros(TERMS, dtype=np.float32)
    often = (counts > 0).sum(axis=0)
    weights[used] = np.where(often > 0, np.log((len(counts) + 1) / (often + 1)) + 1, 0)
    rows = np.empty_like(counts)
    for row, own in zip(rows, counts):
        whole = np.zeros((1, TERMS), dtype=np.float32)  # rounded like the documents that are scored
        whole[0, used] = own
        row[:] = _unit(np.sqrt(whole) * weights)[0, used]
    main = np.linalg.eigh(rows.T @ rows)[1][:, -LATENT:].astype(np.float32)  # right singular vectors
    axes = np.zeros((TERMS, main.shape[1]), dtype=np.float32)
    axes[used] = main
    return QualityVote(weights, axes, _unit(rows @ main), np.array([y for _, y in found], dtype=np.float32))


def score_quality(docs: DataFrame, vote: QualityVote, text_col: str = "text", out: str = "score") -> DataFrame:
    """The same rows with ``out``: 0 to 1, higher for better text; null and empty texts are scored too.

    ``out`` replaces a column of that name.
    """
    docs = docs.drop(out)
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(position)):
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vote.score(describe(data, offsets)))],
                                                 [*part.schema.names, out])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{out}` double")


def is_held_out(id_col: str = "doc_id", folds: int = 5):
    """Whether a document is kept from training: its id's checksum is a multiple of ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels of the documents not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out())
    return score_quality(docs, fit_quality_vote(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
