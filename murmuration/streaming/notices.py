"""Deletions and removals of places that the feed's notices ask for.

Notices are kept beside the stores, not only carried out once: a tweet that is delivered
again after its deletion stays deleted, whenever the notice arrived.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import json as J
from murmuration.streaming.stores import KeyedTable

PLACES = ("geo", "coordinates", "place")


def _integer(path: str) -> Column:
    """A JSON integer or a string of digits, within BIGINT."""
    return F.coalesce(J.integer_member(path), J.id_member(path))


class NoticeBook:
    """Deleted tweet ids, and for accounts the id up to which their tweets lose their places."""

    def __init__(self, spark: SparkSession, folder: str):
        self.deleted = KeyedTable(spark, f"{folder}/deleted", "id BIGINT, seq BIGINT", ["id"])
        self.scrubbed = KeyedTable(spark, f"{folder}/scrubbed", "user_id BIGINT, up_to BIGINT", ["user_id"], order="up_to")

    def add(self, records: DataFrame) -> None:
        """Take up the notices among topic records ``(seq, value)``; repeated ones change nothing."""
        fields = J.extract_once(J.parse_once(records.select("seq", "value")), {
            "_object": F.coalesce(J.is_single_object(), F.lit(False)), "id": _integer("delete.status.id"),
            "user_id": _integer("scrub_geo.user_id"), "up_to": _integer("scrub_geo.up_to_status_id")})
        notices = fields.where("_object and (id is not null or (user_id is not null and up_to is not null))").select(
            "seq", "id", "user_id", "up_to").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.deleted.upsert(notices.where("id is not null"))
            self.scrubbed.upsert(notices.where("user_id is not null and up_to is not null"))
        finally:
            notices.unpersist()

    def applied(self, rows: DataFrame, id_col: str, json_col: str) -> DataFrame:
        """``rows`` without deleted tweets; in ``json_col``, the tweet as JSON, scrubbed places are null.

        Members that a tweet lacks aren't added, nested tweets keep theirs, and text that isn't one JSON
        object stays as it is.
        """
        if self.deleted.exists():
            gone = self.deleted.read().select(F.col("id").alias("_gone"))
            rows = rows.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")
        if not self.scrubbed.exists():
            return rows
        limits = self.scrubbed.read().select(F.col("user_id").alias("_user"), F.col("up_to").alias("_up_to"))
        has_place = F.lit(False)
        for name in PLACES:
            has_place = has_place | J.present_not_null(name)
        parsed = J.extract_once(J.parse_once(rows, json_col), {
            "_author": F.when(J.is_single_object(json_col) & has_place, _integer("user.id"))})
        scrubbed = F.col(id_col) <= F.col("_up_to")
        return parsed.join(limits, F.col("_author") == F.col("_user"), "left").withColumn(
            json_col, F.when(scrubbed, J.null_members(PLACES)).otherwise(F.col(json_col))).select(*rows.columns)
