"""Iterative graph algorithms on DataFrames.

Each iteration is a handful of joins and grouped aggregations over edge or
pointer tables; the loop stops on a convergence number computed by Spark (a
count or a sum, the only values brought to the driver).  Intermediate tables
are checkpointed in the shared checkpoint folder every iteration, so lineage
stays short and a lost executor costs one iteration, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from murmuration.session import reliable_checkpoint


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` with component = smallest node id of its undirected component.

    Alternates the large-star and small-star operations of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
    O(log^2 n) rounds whatever the graph's diameter.  Each node's work is a
    grouped min, so a hub with millions of neighbours is combined map-side
    rather than materialized as a list.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    nodes = e.select(F.col("u").alias("n")).union(e.select(F.col("v").alias("n"))).distinct()
    # self-loops link nothing; nodes seen only in them come back from ``nodes``
    e, shape = _checkpoint_edges(
        e.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    for _ in range(max_rounds):
        small, new_shape = _checkpoint_edges(_small_star(_large_star(e)))
        changed = new_shape != shape
        if not changed:
            # equal size and checksum: confirm exactly that the edge set is unchanged
            before = e.select("u", "v", F.lit(True).alias("_old"))
            after = small.select("u", "v", F.lit(True).alias("_new"))
            changed = (
                before.join(after, ["u", "v"], "full_outer")
                .where(F.col("_old").isNull() | F.col("_new").isNull())
                .limit(1).count() > 0
            )
        e, shape = small, new_shape
        if not changed:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    # after convergence every non-root node points to its component's minimum
    labels = e.select(F.col("u").alias("n"), F.col("v").alias("component"))
    return nodes.join(labels, "n", "left").select(
        F.col("n").alias("node"), F.coalesce("component", "n").alias("component")
    )


def _checkpoint_edges(e: DataFrame) -> tuple[DataFrame, tuple]:
    """Checkpoint an edge set, observing its size and an order-free checksum on the way."""
    shape = Observation()
    e = reliable_checkpoint(e.observe(
        shape, F.count("*").alias("n"),
        F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ))
    got = shape.get
    return e, (got["n"], got["h"])


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    sym = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(m, "u")
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        m.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500) -> DataFrame:
    """``(node, rank)``: weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    Power iteration until the L1 change of the rank vector falls below ``tol``.
    The remaining error is at most ``damping/(1-damping)`` times that change,
    so the result is within about ``6 * tol`` (L1) of the unique fixed point.
    An iteration reads the previous ranks three times (flow, dangling mass and
    the update itself), so each iteration's ranks are checkpointed: the plan
    stays one iteration deep, and a lost executor costs one iteration.  The joins
    of an iteration are merge joins, since a broadcast would send the ranks
    through the driver each time.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("wt"))
    out_w = e.groupBy("u").agg(F.sum("wt").alias("out_wt"))
    # normalized transition weights, computed once
    trans = reliable_checkpoint(e.join(out_w, "u").select("u", "v", (F.col("wt") / F.col("out_wt")).alias("p")))
    nodes = reliable_checkpoint(
        e.select(F.col("u").alias("n")).union(e.select(F.col("v").alias("n"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("n").alias("node"), F.lit(0.0).alias("rank"))
    has_out = out_w.select(F.col("u").alias("n"), F.lit(True).alias("has_out"))
    ranks = reliable_checkpoint(
        nodes.join(has_out, "n", "left").select(
            "n", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("r")
        )
    )
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(
            F.lit(0).alias("_k"), F.coalesce(F.sum("r"), F.lit(0.0)).alias("d")
        )
        flow = (
            trans.join(ranks.select(F.col("n").alias("u"), "r").hint("merge"), "u")
            .groupBy(F.col("v").alias("n")).agg(F.sum(F.col("r") * F.col("p")).alias("in_r"))
        )
        new = (
            ranks.join(flow.hint("merge"), "n", "left")
            .withColumn("_k", F.lit(0))
            # one row: the total rank of nodes without out-edges
            .join(F.broadcast(dangling), "_k")
            .select(
                "n", "has_out", F.col("r").alias("old"),
                (F.lit(base) + damping * (F.coalesce("in_r", F.lit(0.0)) + F.col("d") / n)).alias("r"),
            )
        )
        # the L1 change is observed while the checkpoint is written: one job per iteration
        change = Observation()
        new = reliable_checkpoint(new.observe(change, F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta")))
        delta = change.get["delta"]
        ranks = new.drop("old")
        if delta is None or delta < tol:
            break
    return ranks.select(F.col("n").alias("node"), F.col("r").alias("rank"))


def follow_pointers(links: DataFrame, node: str = "node", parent: str = "parent",
                    max_rounds: int = 64) -> DataFrame:
    """``(node, root, depth)`` for every node with a parent, by pointer jumping.

    ``links`` holds each node's parent.  A chain ends at the first node that has
    no row in ``links``.  Every round replaces a pointer by its target's pointer
    and adds the depths, so chains of length L resolve in about log2(L) rounds.
    Nodes whose chain runs into a cycle get NULL root and depth.
    """
    ptr = reliable_checkpoint(
        links.select(F.col(node).alias("x"), F.col(parent).alias("t"), F.lit(1).cast("long").alias("d"))
    )
    size = ptr.count()
    for _ in range(max_rounds):
        hop = ptr.select(F.col("x").alias("t"), F.col("t").alias("t2"), F.col("d").alias("d2"))
        moved = ptr.join(hop, "t", "left")
        nxt = moved.select(
            "x",
            F.coalesce("t2", "t").alias("t"),
            (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
            F.col("t2").isNotNull().alias("open"),
        )
        # chains still open after their depth exceeds the node count must loop;
        # the open ones are counted while the round's checkpoint is written
        still = Observation()
        nxt = reliable_checkpoint(
            nxt.observe(still, F.count_if(F.col("open") & (F.col("d") <= size)).alias("pending")))
        pending = still.get["pending"]
        ptr = nxt
        if pending == 0:
            break
    done = ~F.col("open")
    return ptr.select(
        F.col("x").alias(node),
        F.when(done, F.col("t")).alias("root"),
        F.when(done, F.col("d")).alias("depth"),
    )
