"""The dashboard's six filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.curation.catalogues import CODE_COLUMN, Catalogues
from gatelag.functions.clock import period_of


@dataclass(frozen=True)
class Selection:
    """Allowed values for each filter. ``None`` disables a filter; an empty list matches nothing.

    Airlines and airports may be given by cleaned code or by catalogue name. Periods refer to
    the scheduled arrival time.
    """

    months: Sequence[int] | None = None
    weekdays: Sequence[int] | None = None
    airlines: Sequence[str] | None = None
    origins: Sequence[str] | None = None
    destinations: Sequence[str] | None = None
    periods: Sequence[str] | None = None

    def apply(self, flights: DataFrame, catalogues: Catalogues) -> DataFrame:
        """Return the flights that match every filter. Expects already validated flights."""
        if self.months is not None:
            flights = flights.filter(F.col("month").isin(list(self.months)))
        if self.weekdays is not None:
            flights = flights.filter(F.col("day_of_week").isin(list(self.weekdays)))
        if self.periods is not None:
            flights = flights.filter(
                period_of("scheduled_arrival").isin(list(self.periods))
            )
        flights = _filter_by_code_or_name(
            flights, catalogues, "airline", "airline", self.airlines
        )
        flights = _filter_by_code_or_name(
            flights, catalogues, "origin_airport", "airport", self.origins
        )
        return _filter_by_code_or_name(
            flights, catalogues, "destination_airport", "airport", self.destinations
        )


ALL_FLIGHTS = Selection()


def _filter_by_code_or_name(
    flights: DataFrame,
    catalogues: Catalogues,
    code_column: str,
    name_column: str,
    allowed_values: Sequence[str] | None,
) -> DataFrame:
    if allowed_values is None:
        return flights
    is_allowed = F.col(CODE_COLUMN).isin(list(allowed_values)) | F.col(
        name_column
    ).isin(list(allowed_values))
    codes = catalogues.for_column(code_column).view(
        lambda table: table.filter(is_allowed).select(
            F.col(CODE_COLUMN).alias(code_column)
        )
    )
    return codes.join(flights, [code_column], "left_semi")
