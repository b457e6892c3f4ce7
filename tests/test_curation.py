"""Test the outputs, reports and input validation of the ingestion and cleaning jobs."""

import csv
import json
import random

import pytest
from pyspark.sql import functions as F

from gatelag.curation import extracts
from gatelag.curation.catalogues import Catalogues
from gatelag.curation.derived import ensure_columns
from gatelag.curation.validity import valid_flights
from gatelag.errors import DuplicateKeyError, MissingColumnsError
from gatelag.operators.columns import literal_table
from gatelag.plans import curation, dashboard, features
from gatelag.sources.tables import read_table
from tests.building import (
    AIRLINES,
    make_data_folder,
    make_flight,
    make_edge_case_csv_lines,
    make_edge_case_flights,
    write,
)
from tests.comparing import assert_same_rows, get_physical_plan, rows, run_reference_sql


@pytest.fixture(scope="module")
def curated(spark, odd_data, tmp_path_factory):
    """Run the ETL job twice and return its output directory."""
    output_dir = tmp_path_factory.mktemp("curated") / "new" / "folder"
    curation.etl_flights_clean(spark, odd_data, str(output_dir))
    curation.etl_flights_clean(spark, odd_data, str(output_dir), csv=True)
    return output_dir


def test_rerun_overwrites_curated_table(spark, odd_data, curated):
    expected = run_reference_sql(odd_data, "etl_flights_clean")
    assert_same_rows(
        read_table(spark, str(curated), "flights_clean").select(*expected.column_names),
        expected,
    )


def test_csv_export_includes_header_and_all_rows(odd_data, curated):
    expected = run_reference_sql(odd_data, "etl_flights_clean")
    exported_rows = [
        row
        for part in curated.glob("*.csv/part-*")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert list(exported_rows[0]) == expected.column_names
    assert sorted(row["dest_aeropuerto"] for row in exported_rows) == sorted(
        expected["dest_aeropuerto"].to_pylist()
    )


def test_etl_report_includes_integrity_metrics_and_patch_count(odd_data, curated):
    expected = run_reference_sql(odd_data, "integrity_report").to_pylist()[0] | {
        "patched_airports": 2
    }
    assert json.loads((curated / "etl_report.json").read_text()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "job",
    [
        dashboard.delay_reason_summary,
        dashboard.cause_count_summary,
        dashboard.route_menu,
        features.interaction_features,
    ],
)
def test_jobs_match_reference_sql_on_curated_data(spark, odd_data, curated, job):
    assert_same_rows(
        job(spark, str(curated)), run_reference_sql(odd_data, job.__name__)
    )


def test_reports_on_curated_data_avoid_joins_and_prune_month_partitions(spark, curated):
    plan = get_physical_plan(
        dashboard.kpi_summary(spark, str(curated), dashboard.PEAK_SEASON)
    )
    assert "Join" not in plan
    assert "PartitionFilters: [month" in plan


def test_every_flight_is_either_valid_or_quarantined(spark, odd_data):
    raw_dfs = [
        read_table(spark, odd_data, name)
        for name in ("flights", "airports", "airlines")
    ]
    valid_count = valid_flights(raw_dfs[0], Catalogues.of(*raw_dfs[1:])).count()
    assert valid_count + curation.quarantine_invalid_flights(
        spark, odd_data
    ).count() == len(make_edge_case_flights())


def test_duplicate_keys_fail_only_jobs_that_join_names(spark, tmp_path):
    data_dir = make_data_folder(
        tmp_path,
        flights=[make_flight()],
        airlines=[*AIRLINES, ("aa ", "Another Alpha")],
    )
    for job in (curation.etl_flights_clean, dashboard.airline_delay_rate):
        with pytest.raises(DuplicateKeyError, match="collide once cleaned: airline AA"):
            job(spark, data_dir)
    assert curation.integrity_report(spark, data_dir).first().valid_flights == 1
    assert dashboard.kpi_summary(spark, data_dir).first().flights == 1


def test_etl_reports_only_required_columns_as_missing(spark, tmp_path):
    data_dir = make_data_folder(tmp_path)
    write(
        data_dir,
        "flights",
        [make_flight()],
        without=["year", "tail_number", "weather_delay"],
    )
    with pytest.raises(MissingColumnsError, match="lacks the columns: weather_delay$"):
        curation.etl_flights_clean(spark, data_dir)


def test_coordinate_patching_is_idempotent(spark, odd_data, tmp_path):
    patched_df = curation.patch_airport_coordinates(spark, odd_data, str(tmp_path))
    assert_same_rows(
        curation.patch_airport_coordinates(spark, str(tmp_path)), patched_df
    )


def test_ensure_columns_preserves_existing_columns_and_derives_missing_ones(spark):
    df = literal_table(spark, [(360, 0.5)], "minuto_dia_salida int, salida_cos double")
    assert rows(ensure_columns(df, "salida_cos", "salida_sin", "hora_salida")) == [
        (360, 0.5, 1.0, 6)
    ]
    with pytest.raises(MissingColumnsError, match="scheduled_arrival"):
        ensure_columns(df, "llegada_sin")


def test_ingests_extracts_and_quarantines_malformed_input(spark, odd_data, tmp_path):
    extracts_dir = tmp_path / "data" / "extracts"
    extracts_dir.mkdir(parents=True)
    for name, _, line in sorted(make_edge_case_csv_lines()):
        with (extracts_dir / name).open("a") as file:
            file.write(line + "\n")
    ingested_df = curation.ingest_flight_csv(
        spark, str(extracts_dir.parent), str(tmp_path / "out")
    )
    assert_same_rows(
        ingested_df.withColumn("line_no", F.col("line_no") + 6),
        run_reference_sql(odd_data, "ingest_flight_csv"),
    )

    malformed_df = spark.read.parquet(f"{tmp_path}/out/malformed_lines.parquet")
    skipped_df = spark.read.parquet(f"{tmp_path}/out/skipped_files.parquet")
    expected_errors = [
        (6, "empty line"),
        (7, "too few fields"),
        (8, "too many fields"),
        (9, "unclosed quote"),
    ]
    assert rows(malformed_df.select("line_no", "problem")) == expected_errors
    assert rows(skipped_df) == [("unlabelled.csv", "MONTH,ARRIVAL_DELAY", 1)]


def test_split_fields_matches_csv_module(spark):
    # Synthetic input: random, mostly malformed lines, plus one very long field.
    rng = random.Random(0)
    lines = ["".join(rng.choices('"",,a ñ', k=rng.randint(1, 12))) for _ in range(3000)]
    lines.append('1,"' + 'x"",' * 100_000 + '",2')
    df = literal_table(spark, [(line,) for line in lines], "line string")
    csv.field_size_limit(10**6)
    for line, actual_fields in df.select(
        "line", extracts.split_fields(F.col("line"))
    ).collect():
        # After an unclosed quote, csv.reader consumes the next line as part of the same record.
        expected_fields, *remaining_records = csv.reader([line, "next line"])
        assert actual_fields == (expected_fields if remaining_records else None), line
