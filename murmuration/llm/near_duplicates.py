"""Groups of documents whose five-word shingles overlap by at least four fifths.

Two such documents share so many shingles that they must meet in a short prefix of
their shingles under *every* global order.  The join uses several orders:

1. By a hash.  Only the lowest third of each document's shingles leaves its task.  Most
   documents share too few of them with any other and drop out; the shingles of the rest
   are then counted in full, which tells how similar a document can be to any other.
2. By how many documents have the shingle, rarest first, with ties broken by different
   hashes for each further order.  Passages that very many documents share come last.

Exact copies are joined to one representative first.  Documents that meet are compared
with the most typical document of their meeting point, not with each other.  Only those
that stay in different groups are compared pairwise, and their distances to that typical
document rule out most of these pairs.  So a large group of copies costs a few comparisons
per document, and no link that connects two groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import text
from murmuration.llm.tables import stored, temporary_tables
from murmuration.operators.graph import connected_components

SHINGLE = 5
ORDERS = 3  # orders by rarity that a pair must pass


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of each document in ascending order, offset of each document's first).

    A document with fewer than five words has one shingle, its whole word sequence.
    """
    words = text.find_words(data, offsets, lower=True)
    n = len(offsets) - 1
    at, hashes = words.windows(SHINGLE)
    owner = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.per_doc > 0) & (words.per_doc < SHINGLE))
    whole = text.range_hash(text.mix(words.hashes), words.first[short], words.first[short + 1])
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(n + 1))


def _least_shared(size):
    """What a document of this many shingles shares with any partner: four fifths, rounded up."""
    return (4 * size + 4) // 5


def _profile(docs: DataFrame) -> DataFrame:
    """``(id, size, a, b, low)``: set size, two sums that identify the set, and its lowest shingles by hash.

    ``low`` is long enough that partners have a tenth of their shingles in common within it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(1)):
                hashes, first = shingle_sets(data, offsets)
                size = np.diff(first)
                none = np.zeros(1, dtype=np.uint64)  # a plain 0 would turn the sums into rounded floats
                sums = [np.concatenate((none, np.cumsum(text.mix(hashes, seed)))) for seed in (1, 2)]
                marks = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
                many = np.minimum(size, size - _least_shared(size) + 1 + size // 10)
                rank = np.arange(len(hashes)) - np.repeat(first[:-1], size)
                low = hashes[rank < np.repeat(many, size)].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(size), *map(pa.array, marks),
                    text.pack_rows(low, np.concatenate(([0], np.cumsum(many)))),
                ], ["id", "size", "a", "b", "low"])

    return docs.mapInArrow(run, "id bigint, size bigint, a bigint, b bigint, low array<bigint>")


def _unshared(tokens: DataFrame) -> DataFrame:
    """``(id, odd)``: how many of each document's ``token`` rows no other document has."""
    return tokens.groupBy("token").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy(
        "id").agg(F.count("*").alias("odd"))


def _all_shingles(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(1)):
                hashes, first = shingle_sets(data, offsets)
                owner = np.repeat(np.arange(end - row), np.diff(first))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row).take(pa.array(owner)),
                                                  pa.array(hashes.view(np.int64))], ["id", "token"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, token bigint")


def _can_link(x: str, y: str) -> str:
    """SQL: whether two documents could overlap enough if they shared all that others have of them too."""
    most = f"least(size_{x} - odd_{x}, size_{y} - odd_{y})"
    return f"100 * {most} >= 80 * (size_{x} + size_{y} - {most})"


IN_LOW = "least(size, size - floor((4 * size + 4) / 5) + 1 + floor(size / 10))"  # length of ``low``, see _profile
LEAST_IN_LOW = "1 + floor(floor((4 * size + 4) / 5) / 10)"  # what partners share within ``low``, see _profile


def _prefixes(representatives: DataFrame) -> DataFrame:
    """``(id, size, odd, orders)``: each document's prefix under every order by rarity."""
    tokens = representatives.select("id", F.explode("low").alias("token"))
    known = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    shared = tokens.join(known, "token").groupBy("id").agg(F.collect_list(F.struct("df", "token")).alias("shared"))
    length = F.size("shared") - F.expr(LEAST_IN_LOW) + 1

    def prefix(seed: int) -> Column:
        ranked = F.array_sort(F.transform("shared", lambda s: F.struct(
            s["df"], F.xxhash64(s["token"], F.lit(seed)), s["token"].alias("token"))))
        return F.slice(ranked, F.lit(1), length.cast("int"))["token"]

    return representatives.join(shared, "id").where(length > 0).select(
        "id", "size", "odd",
        F.array(*[prefix(seed) for seed in range(ORDERS)]).alias("orders"))


def _compared(pairs: DataFrame, prefixes: DataFrame, texts: DataFrame) -> DataFrame:
    """``(x, y, differ, linked)`` for the pairs that pass all orders: how many shingles only one of them has."""
    side = prefixes.select("id", "orders")
    passing = pairs.join(side.toDF("x", "of_x"), "x").join(side.toDF("y", "of_y"), "y").where(
        F.forall(F.arrays_zip("of_x", "of_y"), lambda o: F.arrays_overlap(o["of_x"], o["of_y"]))).select("x", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text.slices(batch.column(2)):
                part = batch.slice(row, end - row)
                own, first = shingle_sets(data, offsets)
                differ, total = [], []
                other = (s for _, _, d, o in text.slices(part.column(3)) for s in _each(*shingle_sets(d, o)))
                for mine, theirs in zip(_each(own, first), other):
                    total.append(len(mine) + len(theirs))
                    differ.append(total[-1] - 2 * len(np.intersect1d(mine, theirs, assume_unique=True)))
                linked = 9 * np.array(differ) <= np.array(total)  # the same as 100 * shared >= 80 * union
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(differ, pa.int64()), pa.array(linked)], ["x", "y", "differ", "linked"])

    return passing.join(texts.toDF("x", "text_x"), "x").join(texts.toDF("y", "text_y"), "y").select(
        "x", "y", "text_x", "text_y").mapInArrow(compare, "x bigint, y bigint, differ bigint, linked boolean")


def _each(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return np.split(values, first[1:-1])


def _open_pairs(members: DataFrame, compared: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs ``(x, y)`` of one centre's members in different groups that may still link.

    Let D(x) be the shingles that only one of x and the centre has.  x and y differ by |D(x)| + |D(y)|
    less twice what D(x) and D(y) share, and the shingles that y alone has are in D(y) but never shared.
    So they differ by at least |D(x)| - |D(y)| + 2 * odd(y).  A document too far from its centre is thus
    too far from the centre's other edited copies as well, and a large group of copies leaves few pairs.
    """
    at_most = "size + size_c"
    at_least = "size + size_c - 2 * least(size - odd, size_c - odd_c)"  # for members not compared
    known = members.join(compared.select(F.col("x").alias("id"), F.col("y").alias("centre"), "differ"),
                         ["id", "centre"], "left").select(
        "id", "centre", "size", "odd", F.expr(f"coalesce(differ, {at_least})").alias("least"),
        F.expr(f"coalesce(differ, {at_most})").alias("most"))
    known = known.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).join(
        groups.toDF("centre", "main"), "centre", "left").withColumn("main", F.coalesce("main", "centre"))
    x, y = (known.select("centre", *[F.col(c).alias(f"{c}_{s}") for c in known.columns if c != "centre"]) for s in "xy")
    return x.where("component_x != main_x").join(y, "centre").where(
        "component_x != component_y and (component_y = main_y or id_x < id_y) and " + _can_link("x", "y") + """
        and 9 * greatest(least_x - most_y + 2 * odd_y, least_y - most_x + 2 * odd_x) <= size_x + size_y""").select(
        F.col("id_x").alias("x"), F.col("id_y").alias("y")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` per row; ids are integers.

    ``component_id`` is the smallest id reachable over links, the document's own included.  Null, empty
    and blank texts have no shingles and link with nothing.  Rows repeated with one id are one document
    if their texts agree; rows with a null id are left out, as nothing can refer to them.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    with temporary_tables(spark) as store:
        with temporary_tables(spark) as store_briefly:
            shingles = store_briefly(_profile(docs), "shingles")
            profile = stored(shingles.drop("low"), "sets")
            same = profile.where("size > 0").groupBy("size", "a", "b").agg(F.min("id").alias("class"))
            # shingles that a single set has, told by what identifies it: no need to pick a document for it first
            odd = shingles.select("a", F.explode("low").alias("token")).groupBy("token").agg(
                F.min("a").alias("a"), F.max("a").alias("other")).where("a = other").groupBy("a").agg(
                F.count("*").alias("odd"))
            close = same.join(odd, "a", "left").where(
                f"{IN_LOW} - coalesce(odd, 0) >= {LEAST_IN_LOW}").select(F.col("class").alias("id"))
            # few documents are left; only their texts are kept
            texts = store(docs.join(close, "id").dropDuplicates(["id"]), "texts")
        groups = stored(_group(texts, store), "groups")
    classes = same.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    return profile.join(classes, ["size", "a", "b"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def _group(texts: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(class, component)`` of the linked documents among ``texts``, rows ``(id, text)``."""
    odd = _unshared(_all_shingles(texts))
    close = _profile(texts).drop("a", "b").join(odd, "id", "left").withColumn("odd", F.coalesce("odd", F.lit(0))).where(
        "5 * (size - odd) >= 4 * size")
    prefixes = store(_prefixes(close), "prefixes")

    # who meets: one row per document and token of its first prefix, then per document and the most
    # typical document of a meeting point, its centre
    meeting = prefixes.select("id", "size", "odd", F.explode(F.col("orders")[0]).alias("token"))
    centres = meeting.groupBy("token").agg(F.min(F.struct("odd", "id", "size")).alias("c")).select(
        "token", F.col("c.id").alias("centre"), F.col("c.size").alias("size_c"), F.col("c.odd").alias("odd_c"))
    members = store(meeting.join(centres, "token").where("id != centre").drop("token").distinct(), "members")
    near = members.toDF("x", "size_x", "odd_x", "y", "size_y", "odd_y").where(_can_link("x", "y")).select("x", "y")
    compared = store(_compared(near, prefixes, texts), "compared")
    links = compared.where("linked").select("x", "y")
    groups = store(connected_components(links, "x", "y"), "groups").select(F.col("node").alias("id"), "component")

    # members of one centre that are still in different groups are compared with each other
    late = store(_compared(_open_pairs(members, compared, groups), prefixes, texts), "late")
    return connected_components(links.unionByName(late.where("linked").select("x", "y")), "x", "y").select(
        F.col("node").alias("class"), "component")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shingle count and the smallest document id of its near-duplicate group."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
