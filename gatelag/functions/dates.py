"""Column expressions for months, weekdays and timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName, as_column

# Display names for the dashboard, starting at January and Monday.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)
UNKNOWN_NAME = "Desconocido"

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _lookup_name(number: ColumnOrName, names: tuple[str, ...]) -> Column:
    number = as_column(number)
    return F.when(
        number.between(1, len(names)), F.get(F.lit(list(names)), number - 1)
    ).otherwise(UNKNOWN_NAME)


def month_name(month: ColumnOrName) -> Column:
    return _lookup_name(month, MONTH_NAMES)


def weekday_name(day_of_week: ColumnOrName) -> Column:
    return _lookup_name(day_of_week, WEEKDAY_NAMES)


def month_angle(month: ColumnOrName) -> Column:
    """Convert a month to radians for cyclical encoding, so that December is adjacent to January."""
    return as_column(month) * math.tau / 12


def month_of_date(text: ColumnOrName) -> Column:
    """Extract the month from a yyyy-MM-dd string, or return null if it is not a valid date in that format."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), F.month(text.try_cast("date")))


def truncate_to_utc_micros(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Truncate a timestamp to its UTC hour or day, as epoch microseconds, regardless of the session time zone."""
    return F.unix_micros(timestamp) - F.pmod(
        F.unix_micros(timestamp), F.lit(interval_micros)
    )
