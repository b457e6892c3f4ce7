"""Test that partitioned writes avoid a sort, even in a session with Spark's default configuration."""

import pytest
from pyspark.sql import DataFrameWriter

from gatelag.plans.curation import etl_flights_clean
from gatelag.streaming.flights import stream_clean_flights
from tests.comparing import assert_same_rows, run_reference_sql

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def open_files(spark, setting, monkeypatch) -> dict[str, int]:
    """Record, for each subsequent write path, how many concurrent writers a task may open before it must sort."""
    setting(MAX_CONCURRENT_WRITERS_KEY, 0)
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    max_writers_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        max_writers_by_path[path] = int(
            writer._spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)
        )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return max_writers_by_path


def test_curated_table_allows_concurrent_writer_per_month_partition(
    spark, odd_data, open_files
):
    assert_same_rows(
        etl_flights_clean(spark, odd_data),
        run_reference_sql(odd_data, "etl_flights_clean"),
    )
    assert [
        max_writers >= 12
        for path, max_writers in open_files.items()
        if "flights_clean" in path
    ] == [True]
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_stream_allows_concurrent_writer_per_validity_and_month_partition(
    spark, odd_data, open_files
):
    assert_same_rows(
        stream_clean_flights(spark, odd_data),
        run_reference_sql(odd_data, "stream_clean_flights"),
    )
    assert [
        max_writers >= 24
        for path, max_writers in open_files.items()
        if "/staging/" in path
    ] == [True]
