"""Loaders for the valid flights in a data folder, the input to most jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gatelag.curation.catalogues import Catalogues
from gatelag.curation.curated import CURATED_TABLE, with_coordinates
from gatelag.curation.selection import ALL_FLIGHTS, Selection
from gatelag.curation.validity import VALIDITY_COLUMNS, valid_flights
from gatelag.operators.concurrency import run_in_parallel
from gatelag.sources.tables import find_table, read_table


def load_table_with_catalogues(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    needed: Iterable[str],
    row_limit: int | None = None,
) -> tuple[DataFrame, Catalogues]:
    """Read a flights table as stored and, in parallel, the catalogues in the same folder."""
    flights, catalogues = run_in_parallel(
        lambda: read_table(spark, data_dir, table_name, needed, row_limit),
        lambda: Catalogues.read(spark, data_dir),
    )
    return flights, catalogues


def _load_selected_flights(
    spark: SparkSession, data_dir: str, flight_filter: Selection, needed: Iterable[str]
) -> tuple[DataFrame, Catalogues]:
    if find_table(spark, data_dir, "flights") is None and find_table(
        spark, data_dir, CURATED_TABLE
    ):
        flights, catalogues = load_table_with_catalogues(
            spark, data_dir, CURATED_TABLE, needed
        )
    else:
        raw_flights, catalogues = load_table_with_catalogues(
            spark, data_dir, "flights", (*VALIDITY_COLUMNS, *needed)
        )
        flights = valid_flights(raw_flights, catalogues)
    return flight_filter.apply(flights, catalogues), catalogues


def load_flights(
    spark: SparkSession,
    data_dir: str,
    flight_filter: Selection = ALL_FLIGHTS,
    needed: Iterable[str] = (),
) -> DataFrame:
    """Load the valid flights that match the filter, raising an error if any ``needed`` column is missing.

    The folder may contain raw flights, which are cleaned on the fly, or the output of the ETL job,
    which is read as is with partition pruning by month.
    """
    return _load_selected_flights(spark, data_dir, flight_filter, needed)[0]


def load_with_catalogues(
    spark: SparkSession,
    data_dir: str,
    flight_filter: Selection = ALL_FLIGHTS,
    needed: Iterable[str] = (),
) -> tuple[DataFrame, Catalogues]:
    """Load the valid flights and the catalogues, checking that the catalogues' join keys are unique."""
    flights, catalogues = _load_selected_flights(spark, data_dir, flight_filter, needed)
    return flights, catalogues.require_unique()


def load_with_coordinates(
    spark: SparkSession, data_dir: str, needed: Iterable[str] = ()
) -> DataFrame:
    """Load the valid flights with origin and destination coordinates."""
    return with_coordinates(*load_with_catalogues(spark, data_dir, needed=needed))
