"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

from operator import itemgetter

import pytest
from pyspark.sql.streaming import DataStreamWriter

from gatelag.errors import InputError
from gatelag.sources import storage
from gatelag.sources.keyed_table import KeyedTable
from gatelag.sources.tables import read_table
from gatelag.streaming import flights, intake
from tests.building import make_data_folder, make_edge_case_flights, write
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Return a runner that streams a table as three files, failing the second batch just after the given sink step."""
    data_dir = make_data_folder(tmp_path / "data")
    output_dir = str(tmp_path / "output")

    def run(
        job, table_name: str, records: list, sink_step: tuple[object, str], **options
    ):
        original = getattr(*sink_step)

        def call_and_crash(*args):
            original(*args)
            raise RuntimeError("made-up crash")

        write(data_dir, table_name, records[0::3], part="first")
        job(spark, data_dir, output_dir, **options)
        write(data_dir, table_name, records[1::3], part="second")
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(*sink_step, call_and_crash)
            job(spark, data_dir, output_dir, **options)
        write(data_dir, table_name, records[2::3], part="third")
        return (
            job(spark, data_dir, output_dir, files_per_batch=1, **options),
            data_dir,
            output_dir,
        )

    return run


@pytest.mark.parametrize(
    "step",
    [(intake, "daily_ledger"), (KeyedTable, "upsert"), (storage, "move")],
    ids=itemgetter(1),
)
def test_curated_table_and_ledger_match_reference_after_crash_recovery(
    spark, run_with_a_crash, step
):
    ledger_df, data_dir, output_dir = run_with_a_crash(
        flights.stream_clean_flights, "flights", make_edge_case_flights(), step
    )
    assert_same_rows(ledger_df, run_reference_sql(data_dir, "stream_clean_flights"))
    expected = run_reference_sql(data_dir, "etl_flights_clean")
    assert_same_rows(
        read_table(spark, output_dir, "flights_clean").select(*expected.column_names),
        expected,
    )


def test_raw_flights_are_read_once(spark, odd_data, monkeypatch):
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )
    flights.stream_clean_flights(spark, odd_data)
    (progress,) = [progress for query in queries for progress in query.recentProgress]
    assert (
        progress.numInputRows
        == progress.observedMetrics["integrity"]["flights"]
        == len(make_edge_case_flights())
    )


def test_rejects_table_inconsistent_with_checkpoint(spark, odd_data, tmp_path):
    (tmp_path / "other" / "flights_clean.parquet" / "month=1").mkdir(parents=True)
    with pytest.raises(InputError, match="did not write"):
        flights.stream_clean_flights(spark, odd_data, str(tmp_path / "other"))
    sink = intake.FlightIngestor(spark, str(tmp_path / "ahead"))
    sink.ledger.upsert(sink.ledger.read(), {"batch": 5, "folder": "batch-5"})
    with pytest.raises(InputError, match="checkpoint is older"):
        sink.take(spark.range(0), 0)


def test_route_history_matches_reference_after_crash_recovery(run_with_a_crash):
    history_df, data_dir, _ = run_with_a_crash(
        flights.stream_route_history,
        "flights",
        make_edge_case_flights(),
        (KeyedTable, "upsert"),
    )
    assert_same_rows(history_df, run_reference_sql(data_dir, "stream_route_history"))


def test_stream_preserves_month_partition_column(spark, odd_data, tmp_path):
    data_dir = make_data_folder(tmp_path)
    read_table(spark, odd_data, "flights").write.partitionBy("month").parquet(
        f"{data_dir}/flights.parquet"
    )
    assert_same_rows(
        flights.stream_clean_flights(spark, data_dir),
        run_reference_sql(odd_data, "stream_clean_flights"),
    )
