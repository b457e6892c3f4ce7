"""Streaming jobs over raw flight files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelag.curation import validity
from gatelag.curation.catalogues import Catalogues
from gatelag.curation.curated import (
    CURATED_TABLE,
    REQUIRED_RAW_COLUMNS,
    curate_with_validity_flag,
)
from gatelag.features.route_hours import ROUTE_HOUR_KEYS, compute_route_hour_history
from gatelag.sources.storage import resolve_output_folder
from gatelag.sources.tables import stream_table
from gatelag.streaming.intake import FlightIngestor
from gatelag.streaming.runner import keep_in_table, run_streams


def stream_clean_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid incoming flights to the curated table and return the daily ledger of row counts.

    Each raw file is read once, and the ledger is computed from the rows actually written.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    catalogues = Catalogues.read(spark, data_dir).require_unique()
    flights_df = stream_table(
        spark, data_dir, "flights", REQUIRED_RAW_COLUMNS, files_per_batch
    )
    ingestor = FlightIngestor(spark, folder)
    catalogues.write(folder)
    writer = curate_with_validity_flag(
        flights_df, catalogues, "integrity"
    ).writeStream.foreachBatch(ingestor.take)
    run_streams({CURATED_TABLE: writer}, folder, interval)
    return ingestor.ledger.read()


def stream_route_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the delay history per route and hour as flights arrive, and return it."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    required_columns = (
        *validity.VALIDITY_COLUMNS,
        "scheduled_departure",
        "arrival_delay",
    )
    flights_df = stream_table(
        spark, data_dir, "flights", required_columns, files_per_batch
    )
    totals_df = compute_route_hour_history(
        validity.valid_flights(flights_df, Catalogues.read(spark, data_dir))
    )
    writer, history_table = keep_in_table(
        totals_df, ROUTE_HOUR_KEYS, folder, "route_history"
    )
    run_streams({"route_history": writer}, folder, interval)
    return history_table.read()
