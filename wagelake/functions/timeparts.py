"""Calendar fields of timestamps in UTC, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(c: Column | str) -> Column:
    """Shift a timestamp so that its session-time-zone fields read as its UTC fields."""
    return F.to_utc_timestamp(_as_column(c), F.current_timezone())


def utc_year(c: Column | str) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_timestamp(c))


def utc_date(c: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(utc_timestamp(c))
