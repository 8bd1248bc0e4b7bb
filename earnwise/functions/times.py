"""Calendar days and months of instants, in UTC whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(instant: str | Column) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    ts = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(instant: str | Column) -> Column:
    """The first day of a timestamp's UTC calendar month, as a date."""
    return F.trunc(utc_day(instant), "month")
