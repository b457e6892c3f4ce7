"""Jobs that ingest, validate and clean the raw inputs."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from gatelag.curation import extracts, validity
from gatelag.curation.catalogues import CODE_COLUMN, clean_airports
from gatelag.curation.curated import (
    CURATED_TABLE,
    PASSTHROUGH_COLUMNS,
    REQUIRED_RAW_COLUMNS,
    curate_flights,
)
from gatelag.curation.untyped import UntypedFiles
from gatelag.operators import profiling
from gatelag.operators.columns import require_unique
from gatelag.operators.concurrency import run_in_parallel
from gatelag.operators.lookup import Lookup
from gatelag.plans.inputs import load_flights, load_table_with_catalogues
from gatelag.sources.storage import join_path, exists, resolve_output_folder, write_json
from gatelag.sources.tables import export_csv, read_table, write_table
from gatelag.sources.text_files import read_numbered_lines

log = logging.getLogger(__name__)

RAW_TABLES = ("flights", "airports", "airlines")
MAX_SKIPPED_FILES_LOGGED = 20


def etl_flights_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv: bool = False,
    first_rows: int | None = None,
) -> DataFrame:
    """Build the curated flight table from the raw flights and both catalogues, in a single scan with no shuffle.

    Also writes the cleaned catalogues and ``etl_report.json``, so the output directory can serve as
    the ``data_dir`` of any report or training job. If ``csv`` is set, the table is also exported as CSV.
    ``first_rows`` limits the number of flights read from CSV input, for trial runs.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    flights_df, catalogues = load_table_with_catalogues(
        spark, data_dir, "flights", REQUIRED_RAW_COLUMNS, first_rows
    )
    catalogues.require_unique()
    observation = Observation()
    curated_df, patched_count, _ = run_in_parallel(
        lambda: write_table(
            curate_flights(flights_df, catalogues, observation),
            folder,
            CURATED_TABLE,
            partition_by=["month"],
        ),
        lambda: catalogues.airports.table.filter("patched").count(),
        lambda: catalogues.write(folder),
    )
    report = {**observation.get, "patched_airports": patched_count}
    write_json(spark, join_path(folder, "etl_report.json"), report)
    log.info("curated table written to %s: %s", folder, report)
    if csv:
        export_csv(curated_df, folder, CURATED_TABLE)
    return curated_df


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data type and non-null count for every column of the three raw tables."""
    profiles = (
        profiling.profile_columns(read_table(spark, data_dir, name, required=()), name)
        for name in RAW_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of raw flights with codes missing from the catalogues, and the share that pass validation."""
    flights_df, catalogues = load_table_with_catalogues(
        spark, data_dir, "flights", validity.VALIDITY_COLUMNS
    )
    return validity.with_rejection_flags(flights_df, catalogues).agg(
        *validity.integrity_metrics()
    )


def quarantine_invalid_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected flights with all their rejection reasons so that the source data can be fixed."""
    flights_df, catalogues = load_table_with_catalogues(
        spark, data_dir, "flights", validity.VALIDITY_COLUMNS
    )
    rejected_df = validity.find_rejected_flights(flights_df, catalogues)
    return write_table(
        rejected_df,
        resolve_output_folder(spark, data_dir, output_dir),
        "rejected_flights",
    )


def unknown_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes missing from the catalogues and the number of flights that adding each would recover."""
    return validity.summarise_unknown_codes(
        *load_table_with_catalogues(
            spark, data_dir, "flights", validity.VALIDITY_COLUMNS
        )
    )


def patch_airport_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the airport catalogue with normalized codes and the known coordinate corrections."""
    airports_df = clean_airports(read_table(spark, data_dir, "airports"))
    require_unique(
        airports_df.select(CODE_COLUMN), "airport codes collide once cleaned"
    )
    written_df = write_table(
        airports_df, resolve_output_folder(spark, data_dir, output_dir), "airports"
    )
    log.info("%d airports patched", written_df.filter("patched").count())
    return written_df


def numeric_column_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the numeric columns of valid flights and write the flights downcast to the narrowest types that fit."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    flights_df = load_flights(spark, data_dir, needed=PASSTHROUGH_COLUMNS).select(
        *PASSTHROUGH_COLUMNS
    )
    numeric_cols = [
        column for column in PASSTHROUGH_COLUMNS if column not in validity.CODE_COLUMNS
    ]
    ranges_df = write_table(
        profiling.numeric_ranges(flights_df, numeric_cols), folder, "column_ranges"
    )
    write_table(
        profiling.downcast_types(flights_df, ranges_df), folder, "flights_narrow"
    )
    return ranges_df


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV lines from the ``extracts`` directory if it exists, otherwise from the ``flight_csv_lines`` table."""
    extracts_dir = join_path(data_dir, "extracts")
    if exists(spark, extracts_dir):
        return read_numbered_lines(spark, extracts_dir)
    return read_table(spark, data_dir, "flight_csv_lines")


def audit_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected columns each CSV extract's header contains and whether the file can be loaded."""
    layouts_df = extracts.infer_file_layouts(_read_csv_lines(spark, data_dir))
    return layouts_df.select(
        "file_name", "header_fields", "data_lines", "present", "missing", "usable"
    )


def ingest_flight_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV extracts into one typed table, parsing each file according to its own header.

    Files missing a required column are listed in ``skipped_files``, and lines that do not match
    their header are written to ``malformed_lines``.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    lines_df = _read_csv_lines(spark, data_dir)
    layouts = Lookup.of(extracts.infer_file_layouts(lines_df))
    parsed_df = extracts.split_lines(lines_df, layouts)
    typed_df = parsed_df.filter("problem IS NULL").select(
        "file_name", "line_no", *extracts.typed_columns()
    )
    malformed_df = parsed_df.filter("problem IS NOT NULL").select(
        "file_name", "line_no", "problem", "line"
    )
    invalid_files_df = layouts.table.filter("NOT usable").select(
        "file_name", "missing_required", "data_lines"
    )
    loaded_df, _, skipped_files = run_in_parallel(
        lambda: write_table(typed_df, folder, "extract_flights"),
        lambda: write_table(malformed_df, folder, "malformed_lines"),
        lambda: write_table(invalid_files_df, folder, "skipped_files").take(
            MAX_SKIPPED_FILES_LOGGED
        ),
    )
    for file in skipped_files:
        log.warning("skipped %s, which lacks %s", file.file_name, file.missing_required)
    return loaded_df


def load_untyped_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_rows: int | None = None,
) -> DataFrame:
    """Load all columns of each CSV extract, inferring the schema from all its rows, and return a per-column report.

    Each file is written as a table under ``<output_dir>/files``. ``first_rows`` limits the rows loaded per file.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    files = UntypedFiles.load(_read_csv_lines(spark, data_dir), first_rows)
    files.write_tables(join_path(folder, "files"))
    return write_table(files.report, folder, "loaded_columns")
