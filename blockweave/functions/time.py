"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_week_start(ts: Column | str) -> Column:
    """Monday, 00:00 UTC of a timestamp's week, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY))
    monday = day - F.pmod(day + 3, F.lit(7))  # day 0 was a Thursday
    return F.timestamp_micros(monday * MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))
