"""Aggregate measures shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName
from gatelag.functions.delays import is_delayed, rate_band
from gatelag.functions.numbers import percent
from gatelag.operators.columns import alias_columns
from gatelag.operators.grouping import aggregate_over_groups


def delay_measures() -> dict[str, Column]:
    """Return aggregate expressions for flight counts and delay rate. Flights with a null delay count as on time."""
    flight_count = F.count("*")
    delayed_count = F.count_if(is_delayed())
    return {
        "flights": flight_count,
        "delayed": delayed_count,
        "on_time": flight_count - delayed_count,
        "pct_delayed": percent(delayed_count, flight_count),
    }


def mean_delay_when_delayed(delay_column: str = "arrival_delay") -> Column:
    """Return the mean delay of delayed flights, or null if there are none."""
    return F.avg(F.when(is_delayed(delay_column), F.col(delay_column)))


def delay_rate_by(
    flights: DataFrame, *keys: ColumnOrName, **extra_measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``delay_measures`` plus any ``extra_measures``."""
    return flights.groupBy(*keys).agg(
        *alias_columns({**delay_measures(), **extra_measures})
    )


def with_overall_rate(rates: DataFrame) -> DataFrame:
    """Add the overall delay rate across all groups and each group's delay rate band."""
    overall_rate = percent(
        aggregate_over_groups(F.sum("delayed")), aggregate_over_groups(F.sum("flights"))
    )
    return rates.withColumns(
        {"pct_overall": overall_rate, "band": rate_band("pct_delayed")}
    )
