"""Historical delay statistics by route and departure hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.curation.derived import ensure_columns
from gatelag.functions.delays import is_delayed
from gatelag.functions.numbers import null_to_zero
from gatelag.operators.columns import alias_columns
from gatelag.operators.lookup import Lookup

ROUTE_HOUR_KEYS = ("origin_airport", "destination_airport", "hora_salida")
ROUTE_HOUR_FEATURES = {
    "ruta_hora_n": "flights",
    "ruta_hora_rate": "delay_rate",
    "ruta_hora_mean_arr": "mean_arrival_delay",
}


def compute_route_hour_history(flights: DataFrame) -> DataFrame:
    """Compute flight count, delay rate and mean delay per route and hour from a batch or stream of valid flights."""
    flights_with_hour = ensure_columns(
        flights.filter("scheduled_departure IS NOT NULL"), "hora_salida"
    )
    total = F.count("*")
    delayed = F.count_if(is_delayed())
    metrics = {"flights": total, "delayed": delayed, "delay_rate": delayed / total}
    return flights_with_hour.groupBy(*ROUTE_HOUR_KEYS).agg(
        *alias_columns(metrics), F.avg("arrival_delay").alias("mean_arrival_delay")
    )


def with_route_hour_history(legs: DataFrame, history: Lookup) -> DataFrame:
    """Add the ``ROUTE_HOUR_FEATURES``, imputing a missing rate or mean with the average over route-hour groups."""
    avg_rate, avg_delay = history.table.agg(
        F.avg("delay_rate"), F.avg("mean_arrival_delay")
    ).first()
    features = history.view(
        lambda table: table.select(
            *ROUTE_HOUR_KEYS, *alias_columns(ROUTE_HOUR_FEATURES)
        )
    )
    return features.join(
        ensure_columns(legs, "hora_salida"), ROUTE_HOUR_KEYS
    ).withColumns(
        {
            "ruta_hora_n": null_to_zero("ruta_hora_n"),
            "ruta_hora_rate": F.coalesce("ruta_hora_rate", F.lit(avg_rate)),
            "ruta_hora_mean_arr": F.coalesce("ruta_hora_mean_arr", F.lit(avg_delay)),
        }
    )
