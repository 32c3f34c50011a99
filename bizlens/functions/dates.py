"""Date and time column expressions with the calendar rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_minute(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less timestamp (floored)."""
    return F.floor(F.timestamp_diff("SECOND", _epoch(), ts) / F.lit(60))


def minutes_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both truncated to the
    minute, then whole minutes between (10:00:59 -> 10:01:00 is 1; may be negative)."""
    return (epoch_minute(end) - epoch_minute(start)).cast("bigint")


def sunday_week_of_year(d: Column) -> Column:
    """Week of year where weeks start on Sunday and the week holding 1 January is
    week 1 (values 1 to 54)."""
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # 1 = Sunday
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def epoch_day(d: Column) -> Column:
    """Days since 1970-01-01 as a bigint, for exact day arithmetic in sums."""
    return F.datediff(d, F.lit("1970-01-01").cast("date")).cast("bigint")
