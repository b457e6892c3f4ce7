"""Time-of-day expressions. Schedules store times as HHMM integers, so 1430 is 14:30."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName, as_column

MINUTES_PER_DAY = 1440

# The four six-hour periods of the day, starting at midnight.
PERIODS = ("Madrugada", "Mañana", "Tarde", "Noche")


def _hour(hhmm: Column) -> Column:
    return (F.least(F.greatest(hhmm, F.lit(0)), F.lit(2300)) / 100).cast("int")


def _minute(hhmm: Column) -> Column:
    return F.least(F.pmod(hhmm, F.lit(100)), F.lit(59))


def _propagate_null(hhmm: ColumnOrName, extract: Callable[[Column], Column]) -> Column:
    """Apply ``extract`` to non-null times only, as ``least`` and ``greatest`` skip nulls and would return a bound."""
    hhmm = as_column(hhmm)
    return F.when(hhmm.isNotNull(), extract(hhmm))


def hour_of(hhmm: ColumnOrName) -> Column:
    """Extract the hour, clamped to 0-23, so 2400 maps to 23 instead of rolling over to the next day."""
    return _propagate_null(hhmm, _hour)


def minute_of(hhmm: ColumnOrName) -> Column:
    """Extract the minute of the hour, capped at 59."""
    return _propagate_null(hhmm, _minute)


def minute_of_day(hhmm: ColumnOrName) -> Column:
    return _propagate_null(hhmm, lambda value: _hour(value) * 60 + _minute(value))


def hour_of_minute(minute: ColumnOrName) -> Column:
    """Convert a minute of the day to its hour."""
    return (as_column(minute) / 60).cast("int")


def half_hour_start(minute: ColumnOrName) -> Column:
    """Round a minute of the day down to the half hour."""
    return (as_column(minute) / 30).cast("int") * 30


def period_number(hhmm: ColumnOrName) -> Column:
    """Return the 1-based index of the time's period in ``PERIODS``."""
    return (hour_of(hhmm) / 6).cast("int") + 1


def period_name(number: ColumnOrName) -> Column:
    return F.get(F.lit(list(PERIODS)), as_column(number) - 1)


def period_of(hhmm: ColumnOrName) -> Column:
    return period_name(period_number(hhmm))


def day_angle(minute: ColumnOrName) -> Column:
    """Convert a minute of the day to radians for cyclical encoding, so that 23:59 is adjacent to 00:00."""
    return as_column(minute) * math.tau / MINUTES_PER_DAY


def arrival_hhmm(departure_minute: Column, duration: ColumnOrName) -> Column:
    """Return the HHMM arrival time, rounding the duration half to even and wrapping at midnight."""
    minute = F.pmod(
        departure_minute + F.rint(duration), F.lit(MINUTES_PER_DAY)
    ).try_cast("int")
    return hour_of_minute(minute) * 100 + minute % 60


def format_hhmm(hhmm: ColumnOrName) -> Column:
    """Format an HHMM time without clamping, e.g. 1430 as ``14:30:00``; return ``N/A`` if null or negative."""
    hhmm = as_column(hhmm)
    return F.when(
        hhmm >= 0, F.format_string("%02d:%02d:00", (hhmm / 100).cast("int"), hhmm % 100)
    ).otherwise("N/A")


def format_minute(minute: ColumnOrName) -> Column:
    """Format a minute of the day, e.g. 870 as ``14:30``; return ``00:00`` if null."""
    minute = F.coalesce(minute, F.lit(0))
    return F.format_string("%02d:%02d", hour_of_minute(minute), minute % 60)
