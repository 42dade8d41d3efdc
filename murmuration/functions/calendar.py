"""Epoch-millisecond calendar arithmetic that never consults the session time zone.

Calendar parts are derived from integer arithmetic on the epoch value and
``date_from_unix_date``, so the same record lands in the same UTC bucket on
every cluster, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def utc_day(ms: Column) -> Column:
    """UTC calendar day (DATE) of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_parts(ms: Column) -> dict[str, Column]:
    """UTC year, month, day of month and hour as SMALLINT columns."""
    day = utc_day(ms)
    return {
        "year": F.year(day).cast("smallint"),
        "month": F.month(day).cast("smallint"),
        "date": F.dayofmonth(day).cast("smallint"),
        "hour": F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("smallint"),
    }


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated."""
    return F.unix_millis(ts)


def bucket_start(ms: Column, width_ms: int, offset_ms: int = 0) -> Column:
    """Start (TIMESTAMP) of the epoch-aligned bucket of ``width_ms`` holding ``ms``."""
    start = F.floor((ms - offset_ms) / width_ms) * width_ms + offset_ms
    return F.timestamp_millis(start.cast("bigint"))
