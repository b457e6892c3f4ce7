"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from gatelag.curation.curated import REQUIRED_RAW_COLUMNS, curate_flights
from gatelag.curation.validity import VALIDITY_COLUMNS
from gatelag.features import sets
from gatelag.operators.lookup import BROADCAST_LIMIT_SETTING
from gatelag.plans import curation, dashboard, evaluation, features
from gatelag.plans.inputs import load_table_with_catalogues, load_with_coordinates
from gatelag.sources.tables import materialize
from gatelag.streaming.flights import stream_route_history
from tests.comparing import assert_same_rows, get_physical_plan, run_reference_sql


@pytest.fixture(autouse=True)
def full_plan_text(setting):
    setting("spark.sql.maxMetadataStringLength", 2000)


def test_curation_has_no_shuffle_or_python_udfs(spark, odd_data):
    plan = get_physical_plan(
        curate_flights(
            *load_table_with_catalogues(
                spark, odd_data, "flights", REQUIRED_RAW_COLUMNS
            )
        )
    )
    assert plan.count("BroadcastHashJoin") == 3
    assert not re.search(r"\bExchange|Python|tail_number", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, odd_data):
    plan = get_physical_plan(dashboard.monthly_delay_rate(spark, odd_data))
    (scan,) = [line for line in plan.splitlines() if "flights.parquet" in line]
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert set(scanned_columns) == {"month", "arrival_delay", *VALIDITY_COLUMNS}
    assert "EqualTo(cancelled,0)" in scan


@pytest.mark.parametrize(
    "job",
    [
        dashboard.filter_options,
        dashboard.status_breakdown_long,
        dashboard.busiest_airports,
        dashboard.worst_route,
        dashboard.worst_airlines,
        dashboard.destination_hour_heatmap,
        dashboard.month_weekday_delayed,
        dashboard.approx_delay_quantiles,
        features.class_balance,
    ],
)
def test_multipart_reports_scan_flights_once_and_avoid_expensive_joins(
    spark, odd_data, job
):
    plan = get_physical_plan(job(spark, odd_data))
    assert plan.count("flights.parquet") == 1
    assert not re.search("SortMergeJoin|Cartesian|NestedLoop", plan)


def test_roc_curve_avoids_single_partition_exchange(spark, odd_data):
    plan = get_physical_plan(evaluation.roc_curve(spark, odd_data))
    assert "SinglePartition" not in plan
    assert re.search(r"Window .*\[model_name#\d+, _slice#\d+\], \[threshold", plan)


@pytest.mark.parametrize(
    "job", [features.history_feature_matrix, features.production_feature_matrix]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, odd_data, setting, job):
    setting("spark.sql.adaptive.enabled", False)
    stages = job(spark, odd_data)._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        )
        < 8000
    )


def test_history_features_use_one_join_per_key_set(spark, odd_data):
    flights_df = load_with_coordinates(spark, odd_data)
    assert (
        get_physical_plan(
            sets.with_history(flights_df).apply(materialize(flights_df))
        ).count("HashJoin")
        == 5
    )


def test_leaderboard_scans_scores_once(spark, odd_data):
    leaderboard_df = evaluation.model_leaderboard(spark, odd_data)
    leaderboard_df.collect()
    assert (
        get_physical_plan(leaderboard_df)
        .partition("== Initial Plan ==")[0]
        .count("holdout_scores.parquet")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        curation.etl_flights_clean,
        curation.ingest_flight_csv,
        features.history_feature_matrix,
        evaluation.operating_thresholds,
        stream_route_history,
    ],
)
def test_results_match_reference_with_broadcast_disabled(spark, odd_data, setting, job):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(job(spark, odd_data), run_reference_sql(odd_data, job.__name__))
