"""Quality rules per document and per host, written in DataFrame functions only.

A document is judged by what its own words look like, then by the company it keeps:
hosts whose documents mostly fail are rejected whole.  Failure rates of small hosts say
little, so every rate is pulled toward the rate usual among hosts, by a beta prior
fitted to all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm.tables import stored

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SYMBOL_LIMIT = 0.1  # symbols per word, as in published rules for web text
DUP_LINE_LIMIT = 0.3  # share of lines that repeat an earlier one, likewise
HOST_LIMIT = 0.5  # a host is rejected if more of its documents than this are expected to fail


def _words(text: Column) -> Column:
    """The maximal runs of characters other than the white space above."""
    return F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")


def _runs_of_three(words: str) -> Column:
    """(hash, first word) of every run of three words, in order of hash, so that equal runs stand side by side."""
    n = F.size(words)
    return F.sort_array(F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("i")))))


def _repeated_words(runs: str) -> Column:
    """How many words lie in a run that occurs at least twice; ``runs`` names a column, read once per run."""
    twice = F.filter(runs, lambda r, k: F.coalesce(r["h"] == F.get(runs, k - 1)["h"], F.lit(False))
                     | F.coalesce(r["h"] == F.get(runs, k + 1)["h"], F.lit(False)))
    covered = F.flatten(F.transform(twice, lambda r: F.array(r["i"], r["i"] + 1, r["i"] + 2)))
    # texts under three words have no runs; depending on the session, the size of null is null or -1
    return F.greatest(F.size(F.array_distinct(covered)), F.lit(0))


def document_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source") -> DataFrame:
    """``(id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    failed)`` per row.

    ``base_failed`` marks short and repetitive texts, ``failed`` also those full of symbols or of
    repeated lines.  A null text has no words and fails.  Other columns are ignored; repeated rows are answered each.
    """
    measured = docs.select(
        F.col(id_col), F.col(host_col).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
    ).withColumn("_words", _words(F.col("_text"))).withColumn(
        "_lines", F.filter(F.split("_text", "\n"), lambda line: F.translate(line, WHITE, "") != "")
    ).withColumn("_runs", _runs_of_three("_words"))
    counted = measured.select(
        id_col, "host",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", WHITE, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("_runs").cast("long").alias("n_repeat_words"), F.size("_lines").alias("_n_lines"),
    )
    return counted.withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ).withColumn(
        "failed", F.col("base_failed") | (F.col("n_symbols") > SYMBOL_LIMIT * F.col("n_words"))
        | (F.col("n_dup_lines") > DUP_LINE_LIMIT * F.col("_n_lines"))).drop("_n_lines")


def host_rates(judged: DataFrame) -> DataFrame:
    """``(host, n_docs, n_failed, rate)``: each host's expected share of failing documents.

    The prior's mean is the mean rate over hosts and its weight follows from how much more the
    rates differ than chance would make them (method of moments).  Without such a difference the
    weight is that of a million documents.  Null hosts form one host.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("inverse"),
    ).withColumn("chance", F.col("mean") * (1 - F.col("mean")))
    between = F.col("spread") - F.col("chance") * F.col("inverse")
    weight = F.when(between > 0, F.greatest(F.col("chance") / between - 1, F.lit(0.0))).otherwise(F.lit(0.0))
    weight = F.when(between > 0, weight).otherwise(F.lit(1e6))
    prior = prior.select("mean", weight.alias("weight"), F.lit(0).alias("_one"))
    # the prior is a single row
    return hosts.withColumn("_one", F.lit(0)).join(F.broadcast(prior), "_one").select(
        "host", "n_docs", "n_failed",
        ((F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))).alias("rate"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     host_limit: float = HOST_LIMIT) -> DataFrame:
    """``document_rules`` with the host's ``host_rate`` and ``kept``: not ``base_failed``, and the host passes.

    Documents of a host, however many, stay where they are: hosts are counted where the rows lie
    and their rates joined back, split by Spark if one host holds much of the data.
    """
    # hosts and documents both read the judgements, which cost far more than these narrow rows
    judged = stored(document_rules(docs, id_col, text_col, host_col), "judged")
    rates = host_rates(judged).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"))
    return judged.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host").withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_rate") <= host_limit))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it and its host pass."""
    verdicts = quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "host", "host_rate")
