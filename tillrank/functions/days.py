"""Helpers for day keys and time keys.

A day key is a Julian day number. A time key is seconds since midnight. Neither has a time zone.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    pmod,
    trunc,
    unix_date,
)

# The day key of 1970-01-01.
EPOCH_DAY_KEY = 2440588
HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600


class DayRange(NamedTuple):
    """An inclusive range of day keys from ``start`` to ``end``. A reversed range is empty."""

    start: int
    end: int

    @property
    def day_count(self) -> int:
        return max(self.end - self.start + 1, 0)

    def holds(self, day_col: str) -> Column:
        """Return whether the day key in ``day_col`` is within the range, or null for a null key."""
        return col(day_col).between(self.start, self.end)


def to_date(day_col: str) -> Column:
    """Convert a day key to a calendar date."""
    return date_from_unix_date(col(day_col) - EPOCH_DAY_KEY)


def to_day_key(date_col: str) -> Column:
    """Convert a calendar date to a day key."""
    return unix_date(date_col) + EPOCH_DAY_KEY


def month_start(day_col: str) -> Column:
    """Return the first date of the calendar month containing a day key."""
    return trunc(to_date(day_col), "month")


def weekday_no(day_col: str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return pmod(col(day_col), lit(7)) + 1


def is_time_of_day(time_col: str) -> Column:
    """Return whether a time key is a valid time of day."""
    return col(time_col).between(0, HOURS_PER_DAY * SECONDS_PER_HOUR - 1)


def hour_of_day(time_col: str) -> Column:
    """Extract the hour (0 to 23) from a valid time key."""
    return floor(col(time_col) / SECONDS_PER_HOUR).cast("int")


def sale_timestamp(day_col: str, time_col: str) -> Column:
    """Combine a day key and a time key into a timestamp without time zone."""
    return to_date(day_col).cast("timestamp_ntz") + make_dt_interval(secs=col(time_col))
