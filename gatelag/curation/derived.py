"""Single source of truth for derived column definitions.

The curated table stores most of them; reports and models derive any that are missing from their input.
In column names, *salida* means departure and *llegada* means arrival.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions import clock, dates, delays
from gatelag.functions.geo import great_circle_km
from gatelag.functions.numbers import round_double
from gatelag.functions.text import route_key
from gatelag.operators.columns import require_columns

COORDINATE_COLUMNS = ("origen_lat", "origen_lon", "dest_lat", "dest_lon")
CYCLE_DECIMALS = 9
# Added to the scheduled duration to avoid division by zero when computing speed.
DURATION_EPSILON = 0.001


class DerivationRule(NamedTuple):
    """An expression builder and the source columns it takes as input."""

    build: Callable[..., Column]
    sources: tuple[str, ...]

    def column(self, name: str) -> Column:
        return self.build(*map(F.col, self.sources)).alias(name)


def _cyclical_encoding_rules(
    prefix: str, to_angle: Callable[[Column], Column], source: str
) -> dict[str, DerivationRule]:
    return {
        f"{prefix}_sin": DerivationRule(
            lambda value: round_double(F.sin(to_angle(value)), CYCLE_DECIMALS),
            (source,),
        ),
        f"{prefix}_cos": DerivationRule(
            lambda value: round_double(F.cos(to_angle(value)), CYCLE_DECIMALS),
            (source,),
        ),
    }


def _endpoint_rules(
    endpoint: str, scheduled_column: str, delay_column: str
) -> dict[str, DerivationRule]:
    minute_column = f"minuto_dia_{endpoint}"
    return {
        minute_column: DerivationRule(clock.minute_of_day, (scheduled_column,)),
        f"hora_{endpoint}": DerivationRule(clock.hour_of_minute, (minute_column,)),
        f"min_{endpoint}": DerivationRule(clock.minute_of, (scheduled_column,)),
        f"periodo_{endpoint}": DerivationRule(clock.period_of, (scheduled_column,)),
        f"bucket_30_{endpoint}": DerivationRule(
            clock.half_hour_start, (minute_column,)
        ),
        f"retrasado_{endpoint}": DerivationRule(delays.delay_flag, (delay_column,)),
        **_cyclical_encoding_rules(endpoint, clock.day_angle, minute_column),
    }


DERIVATION_RULES: dict[str, DerivationRule] = {
    **_endpoint_rules("salida", "scheduled_departure", "departure_delay"),
    **_endpoint_rules("llegada", "scheduled_arrival", "arrival_delay"),
    **_cyclical_encoding_rules("month", dates.month_angle, "month"),
    "delayed": DerivationRule(lambda flag: flag, ("retrasado_llegada",)),
    "motivo_retraso": DerivationRule(
        delays.delay_reason, ("arrival_delay", *delays.DELAY_CAUSES)
    ),
    "cantidad_causas": DerivationRule(
        delays.cause_count, ("arrival_delay", *delays.DELAY_CAUSES)
    ),
    "ruta": DerivationRule(route_key, ("origin_airport", "destination_airport")),
    "distancia_hav": DerivationRule(great_circle_km, COORDINATE_COLUMNS),
    "dist_t_p": DerivationRule(
        lambda km, duration: F.try_divide(km, duration + DURATION_EPSILON),
        ("distancia_hav", "scheduled_time"),
    ),
    "abs_dep_delay": DerivationRule(F.abs, ("departure_delay",)),
}


def ensure_columns(df: DataFrame, *names: str) -> DataFrame:
    """Derive any of the named columns that are missing from ``df``. Existing columns are left unchanged."""
    existing = df.columns
    missing = [name for name in dict.fromkeys(names) if name not in existing]
    if not missing:
        return df
    require_columns(DERIVATION_RULES, missing, "the input")
    # Add the source columns first so that a dependency shared by several rules is computed only once.
    source_df = ensure_columns(
        df, *(source for name in missing for source in DERIVATION_RULES[name].sources)
    )
    return source_df.select(
        *existing,
        *(
            name if name in source_df.columns else DERIVATION_RULES[name].column(name)
            for name in missing
        ),
    )
