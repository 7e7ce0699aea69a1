"""Calendar units of timestamps in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _c(timestamp: Column | str) -> Column:
    return F.col(timestamp) if isinstance(timestamp, str) else timestamp


def utc_day(timestamp: Column | str) -> Column:
    """The UTC calendar day as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(timestamp)) / 86_400).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """The first day of the UTC calendar month as a date."""
    return F.trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """The start of the UTC hour as a timestamp."""
    micros = F.unix_micros(_c(timestamp))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))
