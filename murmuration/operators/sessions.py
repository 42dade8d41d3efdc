"""Gap-based sessionization that splits hot keys.

A window partitioned by the key alone would put all events of the busiest
account into one task.  Instead events are cut into time chunks per key; the
previous-event lookup and the running count of session starts run inside
(key, chunk), and a small table with one row per (key, chunk) carries the last
event time and the number of session starts across chunk boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap: int, chunk_ms: int) -> DataFrame:
    """``(key, first_ms, last_ms, tweets)`` per session.

    Within a key, events sorted by ``ts`` form one session while each comes less
    than ``gap`` after the previous one; a gap of ``gap`` or more starts a new
    session.
    """
    d = df.select(key, ts, F.floor(F.col(ts) / chunk_ms).alias("_chunk"))
    per_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks = d.groupBy(key, "_chunk").agg(F.max(ts).alias("_last")).select(
        key, "_chunk", F.lag("_last").over(per_chunk).alias("_carry_last")
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts)
    rows = d.join(chunks, [key, "_chunk"]).withColumn(
        "_prev", F.coalesce(F.lag(ts).over(in_chunk), F.col("_carry_last"))
    )
    rows = rows.withColumn(
        "_start", (F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") >= gap)).cast("long")
    ).withColumn(
        # peers with equal times share the count: RANGE frame up to the current time
        "_local", F.sum("_start").over(in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    )
    starts = rows.groupBy(key, "_chunk").agg(F.sum("_start").alias("_n")).select(
        key, "_chunk",
        F.coalesce(
            F.sum("_n").over(per_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    numbered = rows.join(starts, [key, "_chunk"]).withColumn("_session", F.col("_before") + F.col("_local"))
    return numbered.groupBy(key, "_session").agg(
        F.min(ts).alias("first_ms"), F.max(ts).alias("last_ms"), F.count("*").alias("tweets")
    ).drop("_session")
