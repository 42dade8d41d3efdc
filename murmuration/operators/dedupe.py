"""Duplicate policies.

The wide table keeps the latest delivery of a key (last write wins) and the
document store keeps the earliest (first write wins).  Both are expressed as a
grouped ``max``/``min`` over a struct led by ``seq``: the aggregation combines
partially on the map side, so a tweet redelivered many times, or a key holding
a large share of the rows, is reduced before the shuffle instead of landing
whole in one task as a window sort would.  ``seq`` is unique per record and
rows sharing a seq are identical copies, so the survivor is never arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], order: str, take_max: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in key and c != order]
    packed = F.struct(F.col(order), *[F.col(c) for c in rest])
    agg = F.max(packed) if take_max else F.min(packed)
    return df.groupBy(*key).agg(agg.alias("_pick")).select(
        *key, F.col(f"_pick.{order}").alias(order), *[F.col(f"_pick.{c}").alias(c) for c in rest]
    )


def latest_per_key(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key: the one with the largest ``order`` (last write wins)."""
    return _pick(df, key, order, take_max=True)


def earliest_per_key(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key: the one with the smallest ``order`` (first write wins)."""
    return _pick(df, key, order, take_max=False)


def absent_keys(incoming: DataFrame, stored_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not among ``stored_keys`` (a left anti-join).

    Only the stored key column is scanned (Parquet column pruning).  Adaptive
    execution broadcasts the stored keys when they prove small at run time and
    otherwise shuffles both sides on the key.
    """
    return incoming.join(stored_keys.select(key), key, "left_anti")
