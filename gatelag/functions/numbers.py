"""Arithmetic and parsing helpers that return null instead of raising on invalid input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName, as_column

DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise count as a long delay."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_number(
    text: ColumnOrName, kind: str = "double", numeral: str = DECIMAL_PATTERN
) -> Column:
    """Parse a string as the numeric type ``kind``, returning null if it is invalid.

    Unlike a cast, this rejects strings such as ``NaN`` and ``1d``. Integer types accept any whole
    number in range, even when it is written as ``930.0``.
    """
    text = as_column(text)
    double_value = text.try_cast("double")
    parsed = (
        finite_or_null(double_value)
        if kind == "double"
        else F.when(double_value % 1 == 0, double_value.try_cast(kind))
    )
    # A double represents every int exactly, but can lose precision for a bigint.
    return F.when(
        text.rlike(numeral),
        F.coalesce(text.try_cast(kind), parsed) if kind == "bigint" else parsed,
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total``, or null if the total is zero."""
    return F.try_divide(as_column(part) * 100.0, total)


def null_to_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(part: ColumnOrName, total: ColumnOrName) -> Column:
    return null_to_zero(F.try_divide(part, total))


def round_double(value: Column, decimals: int) -> Column:
    """Round in floating point, avoiding the per-row decimal conversion of ``round``.

    Tiny negative values round to -0.0; adding zero normalises that to 0.0.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0
