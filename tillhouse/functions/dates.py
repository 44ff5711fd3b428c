"""Date and time expressions: batch stamps, calendar fields and boundary-counting differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity sentinels of the history tables: "since always" and the open end.
SINCE_ALWAYS = dt.datetime(1900, 1, 1, 0, 0, 0)
OPEN_END = dt.datetime(2261, 12, 31, 23, 59, 59)
NEVER_LOADED = SINCE_ALWAYS

STAMP_PATTERN = r"_(\d{8}T\d{6})[^_]*$"


def batch_stamp(file_name: Column) -> Column:
    """The ``yyyyMMddTHHmmss`` stamp after the last ``_`` of a batch file name."""
    return F.regexp_extract(file_name, STAMP_PATTERN, 1)


def batch_time(file_name: Column) -> Column:
    """The batch instant (UTC session zone) encoded in a batch file name."""
    return F.try_to_timestamp(batch_stamp(file_name), F.lit("yyyyMMdd'T'HHmmss"))


def batch_id(file_name: Column) -> Column:
    """Epoch seconds of the batch stamp, e.g. ``stores_20240102T030405.csv`` gives 1704164645."""
    return F.unix_timestamp(batch_time(file_name))


def feed_name(file_name: Column) -> Column:
    """The file name before its last ``_``."""
    return F.regexp_extract(file_name, r"^(.*)_[^_]*$", 1)


def ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def whole_seconds(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def sunday_week(d: Column) -> Column:
    """Week of the year starting on Sundays, 0..53; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("bigint")


def year_boundaries(start: Column, end: Column) -> Column:
    """Year boundaries crossed from ``start`` to ``end`` (2006-12-31 to 2024-01-01 gives 18)."""
    return (F.year(end) - F.year(start)).cast("bigint")


def month_boundaries(start: Column, end: Column) -> Column:
    """Month boundaries crossed: 12 x year difference + month difference."""
    return (F.lit(12) * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("bigint")
