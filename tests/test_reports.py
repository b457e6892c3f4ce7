"""Tests for report filters, thresholds and rounding, and for sampled or approximate reports with no SQL equivalent."""

import math
from collections import Counter

import pytest

from gatelag.curation.selection import Selection
from gatelag.plans import dashboard
from gatelag.plans.inputs import load_flights
from gatelag.reports import overview
from tests.building import make_data_folder, make_flight
from tests.comparing import rows, run_sql


@pytest.fixture(scope="module")
def valid(spark, medium_data):
    return (
        load_flights(spark, medium_data)
        .select(*overview.SAMPLE_COLUMNS, "scheduled_time")
        .toArrow()
        .to_pandas()
    )


def is_within_rank_error(
    estimate: float, values, quantile: float, relative_error: float
) -> bool:
    sorted_values = sorted(values.dropna())
    if not sorted_values:
        return estimate is None
    min_rank = math.floor((quantile - relative_error) * len(sorted_values))
    max_rank = math.ceil((quantile + relative_error) * len(sorted_values)) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def test_all_six_filters_apply_by_code_or_by_name(spark, tmp_path):
    non_matching_overrides = [
        {"month": 2},
        {"day_of_week": 2},
        {"airline": "BB"},
        {"origin_airport": "MTN"},
        {"destination_airport": "MTN"},
        {"scheduled_arrival": 1200},
        {"scheduled_arrival": None},
    ]
    data_dir = make_data_folder(
        tmp_path,
        flights=[
            make_flight(),
            make_flight(airline=" aa"),
            *(make_flight(**overrides) for overrides in non_matching_overrides),
        ],
    )
    flight_filter = Selection(
        [1], [1], ["Alpha Air"], ["HUB"], ['Seaside "Field"', "ECP"], ["Mañana"]
    )
    assert dashboard.kpi_summary(spark, data_dir, flight_filter).first().flights == 2


def test_empty_selection_warns_and_overwrites_published_rates(
    spark, odd_data, tmp_path, caplog
):
    unfiltered_pdf = dashboard.publish_dashboard(
        spark, odd_data, str(tmp_path)
    ).toPandas()
    assert (
        unfiltered_pdf[unfiltered_pdf.dimension != "period"]
        .groupby("dimension")
        .flights.sum()
        .nunique()
        == 1
    )
    assert dashboard.publish_dashboard(
        spark, odd_data, str(tmp_path), Selection(months=[])
    ).isEmpty()
    assert "no flight matches" in caplog.text


def test_minimum_volumes_are_inclusive(spark, tmp_path):
    volumes = {"HUB": 49, "MTN": 50, "ECP": 499, "SEA": 500}
    data_dir = make_data_folder(
        tmp_path,
        flights=[
            make_flight(destination_airport=airport)
            for airport, count in volumes.items()
            for _ in range(count)
        ],
    )
    assert sorted(
        row.flights for row in dashboard.route_stats(spark, data_dir).collect()
    ) == [50, 499, 500]
    assert [
        row.flights
        for row in dashboard.destination_delay_map(spark, data_dir).collect()
    ] == [500]
    assert rows(dashboard.route_distance_correlation(spark, data_dir)) == [(3, None)]


def test_means_round_half_to_even(spark, tmp_path):
    def make_delayed_flights(cause_column: str, extra_delay: float):
        return [
            make_flight(
                arrival_delay=20.0 + extra_delay * (index == 0), **{cause_column: 1.0}
            )
            for index in range(200)
        ]

    data_dir = make_data_folder(
        tmp_path,
        flights=make_delayed_flights("weather_delay", 1)
        + make_delayed_flights("security_delay", 3),
    )
    assert rows(dashboard.delay_reason_summary(spark, data_dir)) == [
        ("Clima", 200, 20.0),
        ("Seguridad", 200, 20.02),
    ]


def test_sample_is_representative_subset_of_valid_flights(spark, medium_data, valid):
    sample_pdf = dashboard.sample_flights(spark, medium_data).toArrow().to_pandas()
    assert len(sample_pdf) == 50_000 < len(valid)
    sample_counts, population_counts = (
        Counter(map(tuple, pdf[sample_pdf.columns].fillna(-999).to_numpy()))
        for pdf in (sample_pdf, valid)
    )
    assert sample_counts <= population_counts
    for column in ("month", "airline", "origin_airport"):
        distributions = [
            pdf[column].value_counts(normalize=True) for pdf in (sample_pdf, valid)
        ]
        assert distributions[0].sub(distributions[1], fill_value=0).abs().max() < 0.005

    rates_pdf = (
        dashboard.sampled_delay_rates(spark, medium_data)
        .toPandas()
        .set_index("month")
        .sort_index()
    )
    assert list(rates_pdf.flights) == list(valid.groupby("month").size())
    assert list(rates_pdf.sampled) == list(sample_pdf.groupby("month").size())
    expected_delay_rates = (
        (sample_pdf.arrival_delay > 15).groupby(sample_pdf.month).mean()
    )
    assert list(rates_pdf.pct_delayed) == pytest.approx(
        list(100 * expected_delay_rates)
    )


def test_monthly_rates_include_months_with_no_sampled_flights(spark, odd_data):
    rates_pdf = overview.sampled_monthly_rates(
        load_flights(spark, odd_data), size=3
    ).toPandas()
    assert (
        len(rates_pdf)
        == run_sql(odd_data, "SELECT DISTINCT month FROM flights").num_rows
    )
    assert rates_pdf.sampled.sum() == 3
    assert list(rates_pdf.pct_delayed.isna()) == list(rates_pdf.sampled == 0)


def test_approx_quantiles_are_within_rank_error(spark, medium_data, valid):
    non_null_pdf = valid.dropna(subset=["departure_delay", "arrival_delay"])
    estimates = dashboard.approx_delay_quantiles(spark, medium_data).collect()
    assert len(estimates) == 2 * (non_null_pdf.airline.nunique() + 1)
    for row in estimates:
        values = (
            non_null_pdf
            if row.airline == "(all)"
            else non_null_pdf[non_null_pdf.airline == row.airline]
        )[row.measure]
        assert row.flights == len(values)
        assert is_within_rank_error(
            row.p01, values, 0.01, 0.001
        ) and is_within_rank_error(row.p99, values, 0.99, 0.001)


def test_approx_route_medians_are_within_rank_error(spark, odd_data):
    route_groups = (
        load_flights(spark, odd_data)
        .toPandas()
        .groupby(["airline", "origin_airport", "destination_airport"])
    )
    estimates = dashboard.approx_route_reference(spark, odd_data).collect()
    assert len(estimates) == route_groups.ngroups
    for row in estimates:
        flights_pdf = route_groups.get_group(row[:3])
        assert (row.flights, row.mean_distance) == (
            len(flights_pdf),
            pytest.approx(flights_pdf.distance.mean()),
        )
        assert is_within_rank_error(
            row.median_scheduled_time, flights_pdf.scheduled_time, 0.5, 0.01
        )
        assert is_within_rank_error(
            row.median_scheduled_arrival, flights_pdf.scheduled_arrival, 0.5, 0.01
        )
