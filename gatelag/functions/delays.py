"""Column expressions and labels for classifying delays. Missing inputs must be null, not NaN."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName, as_column

DELAY_THRESHOLD_MINUTES = 15

# Maps each cause column to its label, in the order used by delay_reason.
DELAY_CAUSES = {
    "airline_delay": "Aerolínea",
    "late_aircraft_delay": "Aeronave llegada tardía",
    "weather_delay": "Clima",
    "security_delay": "Seguridad",
    "air_system_delay": "Sistema aéreo (NAS)",
}
# Fallback reasons for flights with no causes to list.
REASON_UNKNOWN = "Desconocido"
REASON_NOT_LATE = "Sin retraso"
REASON_UNREPORTED = "Retraso sin causa reportada"

# Dashboard status labels, in display order.
STRICT_STATUSES = ("Antes de tiempo", "A tiempo", "Retrasado", "Sin dato")
TOLERANT_STATUSES = ("A tiempo (≤ 15 min)", "Retrasado (> 15 min)", "Sin dato")
JOURNEY_STATUSES = (
    "Salida y llegada a tiempo",
    "Salida a tiempo, llegada retrasada",
    "Salida retrasada, llegada a tiempo",
    "Salida y llegada retrasadas",
    "Sin dato",
)

# Inclusive lower and upper bounds of the amber delay rate band, in percent.
AMBER_BAND = (15, 25)


def is_delayed(delay: ColumnOrName = "arrival_delay") -> Column:
    """Return whether the delay exceeds 15 minutes, or null if it is unknown."""
    return as_column(delay) > DELAY_THRESHOLD_MINUTES


def delay_flag(delay: ColumnOrName = "arrival_delay") -> Column:
    """Return 1 if delayed, otherwise 0. A null delay counts as on time."""
    return F.when(is_delayed(delay), 1).otherwise(0)


def delay_reason(delay: Column, *cause_minutes: Column) -> Column:
    """Concatenate the labels of the reported causes. ``cause_minutes`` must be in ``DELAY_CAUSES`` order."""
    labels = [
        F.when(minutes > 0, label)
        for minutes, label in zip(cause_minutes, DELAY_CAUSES.values(), strict=True)
    ]
    return (
        F.when(delay.isNull(), REASON_UNKNOWN)
        .when(delay <= 0, REASON_NOT_LATE)
        .when(F.greatest(*cause_minutes) > 0, F.concat_ws(" - ", *labels))
        .otherwise(REASON_UNREPORTED)
    )


def cause_count(delay: Column, *cause_minutes: Column) -> Column:
    """Count the reported causes, returning 0 if the delay is zero or negative."""
    reported_count = reduce(
        operator.add, (F.when(minutes > 0, 1).otherwise(0) for minutes in cause_minutes)
    )
    return F.when(delay <= 0, 0).otherwise(reported_count)


def strict_status(delay: ColumnOrName) -> Column:
    """Return the 1-based index into ``STRICT_STATUSES``, with no grace period."""
    delay = as_column(delay)
    return F.when(delay < 0, 1).when(delay == 0, 2).when(delay > 0, 3).otherwise(4)


def tolerant_status(delay: ColumnOrName) -> Column:
    """Return the 1-based index into ``TOLERANT_STATUSES``, with a 15-minute grace period."""
    return F.coalesce(is_delayed(delay).cast("int") + 1, F.lit(3))


def journey_status(
    departure_delay: ColumnOrName, arrival_delay: ColumnOrName
) -> Column:
    """Return the 1-based index into ``JOURNEY_STATUSES`` for the departure and arrival delays."""
    return F.coalesce(
        is_delayed(departure_delay).cast("int") * 2
        + is_delayed(arrival_delay).cast("int")
        + 1,
        F.lit(5),
    )


def status_name(status_index: ColumnOrName, statuses: Sequence[str]) -> Column:
    return F.get(F.lit(list(statuses)), as_column(status_index) - 1)


def rate_band(pct: ColumnOrName) -> Column:
    """Classify a percentage of delayed flights as green, amber or red."""
    pct = as_column(pct)
    return (
        F.when(pct < AMBER_BAND[0], "green")
        .when(pct <= AMBER_BAND[1], "amber")
        .otherwise("red")
    )
