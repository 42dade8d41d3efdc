"""Merkle manifest of a dataset: one digest that fixes every row, and a proof for each row.

Rows are the leaves of one hash tree per group, ordered by their key; the trees' roots are
the leaves of a last tree over all groups.  Up to eight neighbours share a parent.  Only
every third level is stored.  To prove its leaves, a task takes the up to 512 stored nodes of
one aligned subtree, computes the levels between them and the next stored one again, hands
out the neighbours met on the way up and forgets the rest.  So the manifest costs about one
digest a row on disk, and no task holds more than one subtree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.llm.tables import stored

CHILDREN = 8
STORED_EVERY = 3  # levels from one stored level to the next
SUBTREE = CHILDREN ** STORED_EVERY

NODE = "tree string, position bigint, total bigint, digest string"
PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
PATH_TYPE = "array<struct<before: string, after: string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value's byte count, a colon and the value's text; a null is a dash."""
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
        for c in columns]), 256)


def _levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """``nodes`` and the levels above them: up to the root of a whole tree, else to the next stored level."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= STORED_EVERY:
        below = levels[-1]
        levels.append([sha256("".join(below[i: i + CHILDREN]).encode()).hexdigest()
                       for i in range(0, len(below), CHILDREN)])
    return levels


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves``, stored in order, with their ``position`` in their tree and the tree's ``total``."""
    sorted_ = stored(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order, "digest")
        .withColumn("_row", F.monotonically_increasing_id()), "leaves"  # partition in the upper bits
    ).withColumn("_part", F.shiftright("_row", 33))
    # a row for each partition and tree in it; as a stored table it is broadcast if it is small
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    parts = stored(parts.select(
        "tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy("tree")).alias("total")), "leaf_counts")
    return sorted_.join(parts, ["tree", "_part"]).withColumn("position", F.col("_row") + F.col("_shift")).drop(
        "_row", "_part", "_shift")


def _subtree() -> Column:
    return F.expr(f"position div {SUBTREE}")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next stored level: the root of each subtree; the root of a whole tree stays as it is."""

    def root(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("position")
        total = subtree["total"][0].as_py()
        top = _levels(subtree["digest"].to_pylist(), total <= SUBTREE)[-1]
        return pa.table([subtree["tree"][:1], pa.array([subtree["position"][0].as_py() // SUBTREE]),
                         pa.array([-(-total // SUBTREE)]), pa.array(top)], ["tree", "position", "total", "digest"])

    return nodes.select("tree", "position", "total", "digest").groupBy("tree", _subtree()).applyInArrow(root, NODE)


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """From the leaves to the trees' roots, one table for each stored level."""
    levels, largest = [leaves], leaves.agg(F.max("total")).first()[0] or 0
    while largest > 1 or len(levels) == 1:
        levels.append(stored(_parents(levels[-1]), "nodes"))
        largest = -(-largest // SUBTREE)
    return levels


def _proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with what ``above`` says of their subtree's root, and their own way up before its ``path``."""
    names, rest = nodes.columns, [c for c in above.columns if c not in (*nodes.columns, "path")]

    def prove(subtree: pa.Table, top: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("position").select(names)
        levels = _levels(subtree["digest"].to_pylist(), subtree["total"][0].as_py() <= SUBTREE)
        onward = [(s["before"], s["after"]) for s in top["path"][0].as_py()]
        paths = []
        for i in range(subtree.num_rows):
            path, at = [], i
            for level in levels[:-1]:
                first = at - at % CHILDREN
                path.append(("".join(level[first: at]), "".join(level[at + 1: first + CHILDREN])))
                at //= CHILDREN
            paths.append(path + onward)
        for name in rest:
            subtree = subtree.append_column(name, pa.repeat(top[name][0], subtree.num_rows))
        return subtree.append_column("path", pa.array(paths, type=PATH))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*nodes.schema, *above.select(rest).schema])
    return nodes.groupBy("tree", _subtree()).cogroup(above.groupBy("tree", "position")).applyInArrow(
        prove, f"{schema}, path {PATH_TYPE}")


def _all_proved(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their paths, given those of the trees' roots."""
    for nodes in levels[-2::-1]:
        roots = _proved(nodes, roots)
    return roots


def inclusion_proofs(rows: DataFrame, group_col: str, key_col: str, digest_col: str) -> DataFrame:
    """``rows`` with ``subroot``, the digest of their group, ``root``, that of all rows, and ``path``.

    ``path`` lists, from the leaf up, the neighbours' digests before and after the node; see
    :func:`folded_root`.  Null groups form a group, which comes first, like null keys.  Rows with equal
    keys are ordered by digest.  Digests are not null.  Columns named ``subroot``, ``root`` or ``path``
    are replaced; an empty table gives an empty one.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(key_col).alias("key"), F.col(digest_col).alias("digest"), F.struct(*kept).alias("row"))
    levels = _stored_levels(_placed(leaves, ["key"]))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    last = _stored_levels(_placed(subroots, ["group"]))
    root = last[-1].select("tree", "position", F.col("digest").alias("root"), F.array().cast(PATH_TYPE).alias("path"))
    tops = _all_proved(last, root).select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("position"),
        F.col("digest").alias("subroot"), "root", "path")
    return _all_proved(levels, tops).select("row.*", "subroot", "root", "path")


def folded_root(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path; another one than stated means another row."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of the path's digests from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
