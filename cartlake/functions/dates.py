"""Helpers for run timestamps and warehouse date keys."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, dayofmonth, floor, lit, pmod, year


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(to_naive_utc(timestamp).isoformat(" ")).cast("timestamp_ntz")


def start_of_day(date_col: str) -> Column:
    """Convert a date column to a ``timestamp_ntz`` at midnight."""
    return col(date_col).cast("timestamp_ntz")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def year_from_date_key(key: str) -> Column:
    """Extract the year from a date key, so reports can skip the join to the date dimension."""
    return floor(col(key) / 10000).cast("int")


def quarter_from_date_key(key: str) -> Column:
    """Extract the quarter (1 to 4) from a date key."""
    month = floor(pmod(col(key), 10000) / 100)
    return ceil(month / 3).cast("int")
