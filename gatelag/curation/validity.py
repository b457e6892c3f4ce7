"""Which flights count: those that were flown as planned and whose three codes are catalogued."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.curation.catalogues import CODE_COLUMN, Catalogues
from gatelag.functions.numbers import percent
from gatelag.functions.text import clean_code
from gatelag.operators.columns import alias_columns, without_nan
from gatelag.operators.grouping import aggregate_by_dimension

CODE_COLUMNS = ("airline", "origin_airport", "destination_airport")
VALIDITY_COLUMNS = (*CODE_COLUMNS, "cancelled", "diverted")
UNKNOWN_CODE_FLAGS = dict(
    zip(
        CODE_COLUMNS,
        ("unknown_airline", "unknown_origin", "unknown_destination"),
        strict=True,
    )
)
REJECTION_FLAGS = ("is_cancelled", "is_diverted", *UNKNOWN_CODE_FLAGS.values())

# Stands in for a null code. No cleaned code equals it, and a key that cannot be null spares the
# joins a null check that would clean every code a second time.
_MISSING_CODE = " "
MISSING_CODE_LABEL = "NAN"


def normalise_flights(flights: DataFrame) -> DataFrame:
    """Clean the three codes and turn NaN into null."""
    return without_nan(flights).withColumns(
        {c: F.coalesce(clean_code(c), F.lit(_MISSING_CODE)) for c in CODE_COLUMNS}
    )


def valid_flights(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """The raw flights that count, normalised. Repeated rows stay."""
    kept = normalise_flights(flights.filter("cancelled = 0 AND diverted = 0"))
    for column in CODE_COLUMNS:
        codes = catalogues.for_column(column).view(
            lambda table, name=column: table.select(F.col(CODE_COLUMN).alias(name))
        )
        kept = codes.join(kept, [column], "left_semi")
    return kept.select(*flights.columns)


def with_rejection_flags(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """All raw flights, normalised, with one boolean for each of the ``FAULTS``."""
    flagged = normalise_flights(flights)
    for column, flag in UNKNOWN_CODE_FLAGS.items():
        known = alias_columns({column: CODE_COLUMN, flag: F.lit(False)})
        codes = catalogues.for_column(column).view(
            lambda table, known=known: table.select(*known).distinct()
        )
        flagged = codes.join(flagged, [column])
    return fill_rejection_flags(flagged)


def fill_rejection_flags(joined: DataFrame) -> DataFrame:
    """Fill in the ``FAULTS`` after outer joins that left an ``unknown_*`` flag null for each unmatched code."""
    return joined.withColumns(
        {
            "is_cancelled": ~F.col("cancelled").eqNullSafe(0),
            "is_diverted": ~F.col("diverted").eqNullSafe(0),
            **{flag: F.col(flag).isNull() for flag in UNKNOWN_CODE_FLAGS.values()},
        }
    )


def is_valid_flight() -> Column:
    return ~reduce(operator.or_, map(F.col, REJECTION_FLAGS))


def integrity_metrics() -> list[Column]:
    """Aggregates over flights with faults: how often each code is unknown and how many flights count."""
    flights = F.count("*")
    valid = F.count_if(is_valid_flight())
    unknown = {
        f"pct_{flag}": percent(F.count_if(flag), flights)
        for flag in UNKNOWN_CODE_FLAGS.values()
    }
    return alias_columns(
        {
            "flights": flights,
            **unknown,
            "valid_flights": valid,
            "pct_valid": percent(valid, flights),
        }
    )


def _display_code(code_column: str) -> Column:
    return F.when(F.col(code_column) == _MISSING_CODE, MISSING_CODE_LABEL).otherwise(
        F.col(code_column)
    )


def find_rejected_flights(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """The flights that do not count, with every reason and enough to find them at their source."""
    shown = {column: _display_code(column) for column in CODE_COLUMNS}
    identity = (
        "month",
        "day",
        "airline",
        "flight_number",
        "origin_airport",
        "destination_airport",
    )
    rejected = with_rejection_flags(flights, catalogues).filter(~is_valid_flight())
    return rejected.withColumns(shown).select(
        *identity, "scheduled_departure", *REJECTION_FLAGS
    )


def summarise_unknown_codes(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Each code that its catalogue lacks: the flights that carry it, and those that it alone keeps from counting."""
    suspects = with_rejection_flags(flights, catalogues).filter(
        F.greatest(*UNKNOWN_CODE_FLAGS.values())
    )
    missing = {
        column: F.when(F.col(flag), _display_code(column))
        for column, flag in UNKNOWN_CODE_FLAGS.items()
    }
    faults = reduce(
        operator.add, (F.col(fault).cast("int") for fault in REJECTION_FLAGS)
    )
    counts = {"flights": F.count("*"), "recoverable": F.count_if(faults == 1)}
    codes = aggregate_by_dimension(
        suspects.withColumns(missing),
        {column: column for column in CODE_COLUMNS},
        counts,
    )
    return codes.withColumnsRenamed({"dimension": "column_name", "member": "code"})
