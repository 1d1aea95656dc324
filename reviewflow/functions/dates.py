"""Date expressions: the feed's strict timestamp, path dates, periods, spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's own timestamp form: fraction of 1 to 6 digits and a literal Z.
STRICT_FEED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z$"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

GRAINS = ("day", "week", "month")


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal or column from a ``date``, ISO text or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def strict_feed_day(text: Column) -> Column:
    """Calendar day of a feed timestamp in its strict form, else NULL.

    The day is the text's own date part; no zone shift is applied.
    """
    parsed = F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
    return F.when(text.rlike(STRICT_FEED_TIME) & parsed.isNotNull(), F.substring(text, 1, 10).try_cast("date"))


def leading_day(text: Column) -> Column:
    """Day of text that starts with a valid ``YYYY-MM-DD`` followed by ``T``."""
    head = F.substring(text, 1, 10)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T"), head.try_cast("date"))


def path_date(file_name: Column) -> Column:
    """Date after ``partition_date=`` in the first path segment, else NULL."""
    first = F.split_part(file_name, F.lit("/"), F.lit(1))
    value = F.regexp_extract(first, r"partition_date=(.*)$", 1)
    return F.when(value.rlike(ISO_DAY), value.try_cast("date"))


def period_start(day: Column, grain: str) -> Column:
    """First day of the period holding ``day``; weeks start on Monday."""
    if grain == "day":
        return day
    if grain == "week":
        return F.trunc(day, "week")
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def day_sequence(start: Column, end: Column) -> Column:
    """Array of every day from start to end inclusive; empty when reversed or unset."""
    return F.when(
        start.isNotNull() & end.isNotNull() & (start <= end),
        F.sequence(start, end, F.expr("INTERVAL 1 DAY")),
    ).otherwise(F.array().cast("array<date>"))


def days_before(as_of: Column, days: int) -> Column:
    """The day ``days`` before ``as_of``."""
    return F.date_sub(as_of, days)


def iso_day(day: Column) -> Column:
    """``YYYY-MM-DD`` text of a date."""
    return F.date_format(day, "yyyy-MM-dd")
