"""Origin and destination airport comparison reports. Ties are always broken by ascending airport code."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.curation.catalogues import Catalogues
from gatelag.functions.clock import hour_of
from gatelag.functions.numbers import finite_or_null
from gatelag.functions.text import menu_label
from gatelag.operators.grouping import (
    aggregate_over_groups,
    aggregate_by_dimension,
    top,
)
from gatelag.reports.rates import delay_measures, delay_rate_by

AIRPORT_COLUMN_BY_SIDE = {
    "origin": "origin_airport",
    "destination": "destination_airport",
}
MIN_FLIGHTS = 500
HOUR_COLUMNS = [f"h{hour:02d}" for hour in range(24)]

# Labels for a destination's delay rate relative to the mean across destinations.
ABOVE_MEAN_LABEL = "Mayor al promedio"
BELOW_MEAN_LABEL = "Menor al promedio"
# Floating-point tolerance, so that a rate equal to the mean is not classified as below it.
_MEAN_TOLERANCE = 1e-11


def _aggregate_by_side(
    flights: DataFrame, measures: Mapping[str, Column], *group_columns: str
) -> DataFrame:
    aggregates = aggregate_by_dimension(
        flights, AIRPORT_COLUMN_BY_SIDE, measures, group_columns
    )
    return aggregates.withColumnsRenamed(
        {"dimension": "side", "member": "airport_code"}
    )


def _top_k_airports(
    aggregates: DataFrame,
    catalogues: Catalogues,
    measure: str,
    k: int,
    *group_columns: str,
) -> DataFrame:
    top_airports = top(
        aggregates, k, F.desc(measure), "airport_code", within=[*group_columns, "side"]
    )
    leading_columns = [*group_columns, "side", "place", "airport_code", "airport_name"]
    measure_columns = [
        column for column in aggregates.columns if column not in leading_columns
    ]
    return catalogues.attach(
        top_airports, "airport_code", airport_name="airport"
    ).select(*leading_columns, *measure_columns)


def busiest(flights: DataFrame, catalogues: Catalogues, k: int = 10) -> DataFrame:
    return _top_k_airports(
        _aggregate_by_side(flights, {"flights": F.count("*")}), catalogues, "flights", k
    )


def busiest_airports_per_airline(
    flights: DataFrame, catalogues: Catalogues, k: int = 5
) -> DataFrame:
    return _top_k_airports(
        _aggregate_by_side(flights, {"flights": F.count("*")}, "airline"),
        catalogues,
        "flights",
        k,
        "airline",
    )


def rank_by_delay_rate(
    flights: DataFrame,
    catalogues: Catalogues,
    k: int = 10,
    min_flights: int = MIN_FLIGHTS,
) -> DataFrame:
    """Return the top ``k`` origins and destinations by arrival delay rate, among those with at least ``min_flights`` flights."""
    rates = (
        _aggregate_by_side(flights, delay_measures())
        .filter(F.col("flights") >= min_flights)
        .drop("on_time")
    )
    return _top_k_airports(rates, catalogues, "pct_delayed", k)


def menu(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Return the distinct origins and destinations across all airlines, with their cities and menu labels."""
    menu_columns = {"city": "city", "label": menu_label("iata_code", "city")}
    return catalogues.attach(
        _aggregate_by_side(flights, {}), "airport_code", **menu_columns
    ).select("side", "airport_code", *menu_columns)


def delay_map(
    flights: DataFrame, catalogues: Catalogues, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return delay rates for destinations with at least ``min_flights`` flights and complete location data for a map."""
    rates = delay_rate_by(flights, "destination_airport").filter(
        F.col("flights") >= min_flights
    )
    location = {
        "city": "city",
        "state": "state",
        "latitude": finite_or_null("latitude"),
        "longitude": finite_or_null("longitude"),
    }
    with_location = catalogues.attach(
        rates, "destination_airport", airport_name="airport", **location
    )
    columns = (
        "destination_airport",
        "airport_name",
        *location,
        "flights",
        "pct_delayed",
    )
    return with_location.dropna(subset=list(location)).select(*columns)


def compare_to_mean(flights: DataFrame) -> DataFrame:
    """Compare each destination's delay rate with the unweighted mean over all destinations."""
    rates = delay_rate_by(flights, "destination_airport").withColumn(
        "mean_pct", aggregate_over_groups(F.avg("pct_delayed"))
    )
    level = F.when(
        F.col("pct_delayed") >= F.col("mean_pct") - _MEAN_TOLERANCE, ABOVE_MEAN_LABEL
    ).otherwise(BELOW_MEAN_LABEL)
    return rates.select(
        "destination_airport",
        "flights",
        "pct_delayed",
        "mean_pct",
        level.alias("delay_level"),
    )


def hour_heatmap(flights: DataFrame, catalogues: Catalogues, k: int = 15) -> DataFrame:
    """Return delay rates for the ``k`` busiest destinations, pivoted by scheduled arrival hour."""
    non_null_flights = flights.dropna(subset=["arrival_delay", "scheduled_arrival"])
    hourly_rates = delay_rate_by(
        non_null_flights,
        "destination_airport",
        hour_of("scheduled_arrival").alias("hour"),
    ).select(
        "destination_airport",
        aggregate_over_groups(F.sum("flights"), "destination_airport").alias("flights"),
        F.format_string("h%02d", "hour").alias("hour"),
        F.bround("pct_delayed", 1).alias("pct"),
    )
    pivoted = (
        hourly_rates.groupBy("destination_airport", "flights")
        .pivot("hour", HOUR_COLUMNS)
        .max("pct")
        .fillna(0.0)
    )
    top_airports = pivoted.orderBy(F.desc("flights"), "destination_airport").limit(k)
    with_names = catalogues.attach(
        top_airports, "destination_airport", airport_name="airport"
    )
    return with_names.select(
        "destination_airport", "airport_name", "flights", *HOUR_COLUMNS
    )
