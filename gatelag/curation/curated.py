"""The curated flight table: valid flights enriched with catalogue attributes and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gatelag.curation import validity
from gatelag.curation.catalogues import Catalogues
from gatelag.curation.derived import COORDINATE_COLUMNS, ensure_columns
from gatelag.functions.delays import DELAY_CAUSES
from gatelag.sources.schemas import FLIGHTS, FLIGHTS_CLEAN

CURATED_TABLE = "flights_clean"
IS_KEPT_COLUMN = "is_kept"
PASSTHROUGH_COLUMNS = tuple(column for column in FLIGHTS_CLEAN if column in FLIGHTS)
REQUIRED_RAW_COLUMNS = (*PASSTHROUGH_COLUMNS, *DELAY_CAUSES, *validity.VALIDITY_COLUMNS)

_AIRPORT_FIELDS = {
    "aeropuerto": "airport",
    "ciudad": "city",
    "estado": "state",
    "lat": "latitude",
    "lon": "longitude",
}
# For each join key, a mapping of curated column name to catalogue column name.
_CATALOGUE_COLUMNS = {
    "airline": {"airline_name": "airline"},
    "origin_airport": {
        f"origen_{suffix}": field for suffix, field in _AIRPORT_FIELDS.items()
    },
    "destination_airport": {
        f"dest_{suffix}": field for suffix, field in _AIRPORT_FIELDS.items()
    },
}


def curate_flights(
    flights: DataFrame,
    catalogues: Catalogues,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Return the 41 curated columns for each valid raw flight. Supports batch and streaming input.

    The catalogues must have passed ``require_unique``. A single join per code column handles both
    validation and enrichment. Integrity metrics are collected in the same scan and reported to
    ``observation``. For a stream, pass a name, under which they appear in each micro-batch's progress report.
    """
    flagged_df = _enrich_and_flag(flights, catalogues, observation)
    return ensure_columns(
        flagged_df.filter(validity.is_valid_flight()), *FLIGHTS_CLEAN
    ).select(*FLIGHTS_CLEAN)


def curate_with_validity_flag(
    flights: DataFrame,
    catalogues: Catalogues,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Like ``curate_flights``, but keep every raw flight and record its validity in ``IS_KEPT_COLUMN``."""
    flagged_df = _enrich_and_flag(flights, catalogues, observation).withColumn(
        IS_KEPT_COLUMN, validity.is_valid_flight()
    )
    return ensure_columns(flagged_df, *FLIGHTS_CLEAN).select(
        *FLIGHTS_CLEAN, IS_KEPT_COLUMN
    )


def _enrich_and_flag(
    flights: DataFrame, catalogues: Catalogues, observation: Observation | str | None
) -> DataFrame:
    joined_df = validity.normalise_flights(
        flights.select(*dict.fromkeys(REQUIRED_RAW_COLUMNS))
    )
    for column, flag in validity.UNKNOWN_CODE_FLAGS.items():
        joined_df = catalogues.attach(
            joined_df, column, **_CATALOGUE_COLUMNS[column], **{flag: F.lit(False)}
        )
    flagged_df = validity.fill_rejection_flags(joined_df)
    return (
        flagged_df
        if observation is None
        else flagged_df.observe(observation, *validity.integrity_metrics())
    )


def with_coordinates(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Add origin and destination coordinates to valid flights, unless they are already present."""
    if set(COORDINATE_COLUMNS) <= set(flights.columns):
        return flights
    for column in ("origin_airport", "destination_airport"):
        coord_columns = {
            name: field
            for name, field in _CATALOGUE_COLUMNS[column].items()
            if name in COORDINATE_COLUMNS
        }
        flights = catalogues.attach(flights, column, **coord_columns)
    return flights
