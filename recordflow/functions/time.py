"""Times as UTC days and rounds, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: Column | str) -> Column:
    """The UTC date of a timestamp."""
    seconds = F.unix_seconds(F.col(time) if isinstance(time, str) else time)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def round_of(time: Column | str, seconds: int) -> Column:
    """Number of the interval of ``seconds`` that a timestamp lies in, counted from 1970 in UTC."""
    return F.floor(F.unix_seconds(F.col(time) if isinstance(time, str) else time) / seconds)


def round_start(number: Column, seconds: int) -> Column:
    """When the interval ``number`` of ``round_of`` starts."""
    return F.timestamp_seconds(number * seconds)
