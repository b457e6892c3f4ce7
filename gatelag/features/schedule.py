"""Stateless features that are derived from a flight's schedule and need no fitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.curation.derived import COORDINATE_COLUMNS, ensure_columns
from gatelag.features.step import Step
from gatelag.functions.clock import day_angle, minute_of_day
from gatelag.functions.dates import month_angle
from gatelag.functions.numbers import finite_or_null, nan_to_null, null_to_zero
from gatelag.operators.columns import FLOATING_TYPES

SCHEDULE_FEATURES = (
    "month",
    "day_of_week",
    "salida_sin",
    "salida_cos",
    "llegada_sin",
    "llegada_cos",
    "month_sin",
    "month_cos",
    "scheduled_time",
    "distance",
)
BASE_FEATURES = (
    "month",
    "day_of_week",
    "salida_sin",
    "salida_cos",
    "month_sin",
    "month_cos",
    "distancia_hav",
    "minuto_dia_salida",
    "hora_salida",
)
INTERACTION_FEATURES = (
    "distancia_hav",
    "dist_t_p",
    "abs_dep_delay",
    "bucket_30_salida",
    "bucket_30_llegada",
)


@dataclass(frozen=True)
class ScheduleCycles(Step):
    """Adds the cyclical (sine and cosine) encodings in ``SCHEDULE_FEATURES`` at full precision.

    These overwrite the rounded values of a curated table to avoid training-serving skew: a request
    and a flight with the same schedule get the same features.
    """

    def apply(self, df: DataFrame) -> DataFrame:
        angles = {
            "salida": day_angle(minute_of_day("scheduled_departure")),
            "llegada": day_angle(minute_of_day("scheduled_arrival")),
            "month": month_angle("month"),
        }
        trig_funcs = {"sin": F.sin, "cos": F.cos}
        return df.withColumns(
            {
                f"{prefix}_{suffix}": func(angle)
                for prefix, angle in angles.items()
                for suffix, func in trig_funcs.items()
            }
        )


@dataclass(frozen=True)
class DepartureDelay(Step):
    """Adds the departure delay feature, defaulting to 0 if it is null or NaN or the column is absent."""

    def apply(self, df: DataFrame) -> DataFrame:
        delay = (
            nan_to_null("departure_delay")
            if "departure_delay" in df.columns
            else F.lit(None)
        )
        return df.withColumn("departure_delay", F.coalesce(delay, F.lit(0.0)))


@dataclass(frozen=True)
class BaseFeatures(Step):
    """Derives any absent ``BASE_FEATURES`` and fills missing values with 0, so that every row can be scored."""

    def apply(self, df: DataFrame) -> DataFrame:
        float_columns = {name for name, dtype in df.dtypes if dtype in FLOATING_TYPES}
        derived_df = ensure_columns(_with_haversine_distance(df), *BASE_FEATURES)
        return derived_df.withColumns(
            {
                name: null_to_zero(
                    finite_or_null(name) if name in float_columns else name
                )
                for name in BASE_FEATURES
            }
        )


def _with_haversine_distance(df: DataFrame) -> DataFrame:
    """Add ``distancia_hav`` if it is absent; it is null when the coordinate columns are missing."""
    if "distancia_hav" in df.columns or set(COORDINATE_COLUMNS) <= set(df.columns):
        return ensure_columns(df, "distancia_hav")
    return df.withColumn("distancia_hav", F.lit(None).cast("double"))


def with_best_distance(df: DataFrame) -> DataFrame:
    """Add ``best_distance`` and its unit: the great-circle distance, falling back to ``distance`` and then 0."""
    km = finite_or_null("distancia_hav")
    miles = finite_or_null("distance") if "distance" in df.columns else F.lit(None)
    unit = F.when(km.isNotNull(), "km").when(miles.isNotNull(), "mi").otherwise("none")
    best_distance = F.coalesce(km, miles, F.lit(0.0))
    return _with_haversine_distance(df).withColumns(
        {"best_distance": best_distance, "distance_unit": unit}
    )


def with_leg_features(legs: DataFrame) -> DataFrame:
    """Add the route, base features and best available distance to planned flight legs."""
    return BaseFeatures().apply(ensure_columns(with_best_distance(legs), "ruta"))
