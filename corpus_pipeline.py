"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns what stays,
written as Parquet in between, so a failure costs one stage.  All stages but the last
return the columns of ``documents``; further columns pass through them unchanged.

A null text counts as empty and stays null; whether it stays at all is up to the quality
stage, which judges it as the empty text.  Exact copies are near duplicates of each other
unless they are empty.  Rows that repeat an id are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.near_duplicates import near_duplicate_groups
from murmuration.llm.packing import pack_documents
from murmuration.llm.quality import ACCEPT, fit_quality_vote, score_quality
from murmuration.llm.repeats import remove_repeats
from murmuration.llm.secrets import mask_secrets
from murmuration.llm.tokens import read_vocabulary
from murmuration.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as low quality."""
    vote = fit_quality_vote(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, vote, out="_score").where(F.col("_score") >= ACCEPT).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words belong to no group and stay, as do repeated rows of the document kept.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    dropped = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur again anywhere; a text may end up empty, but its row stays."""
    return _with_length(remove_repeats(docs).drop("n_words", "n_removed"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by their kind."""
    return _with_length(mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of every document: its token ids and its place in a training sequence.

    An empty or null text is one piece that holds the end token alone.
    """
    return pack_documents(docs, read_vocabulary())


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date, if the documents have it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
