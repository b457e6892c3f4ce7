"""Dashboard queries. Each takes a ``Selection`` and covers all valid flights by default."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gatelag.curation.selection import ALL_FLIGHTS, Selection
from gatelag.plans.inputs import load_flights, load_with_catalogues
from gatelag.reports import airlines, airports, overview, punctuality, routes, timeline
from gatelag.sources.storage import resolve_output_folder
from gatelag.sources.tables import write_table

log = logging.getLogger(__name__)

# Preset dashboard filter: afternoon and evening arrivals, Monday to Friday, in the summer and December peaks.
PEAK_SEASON = Selection(
    months=(6, 7, 8, 12), weekdays=(1, 2, 3, 4, 5), periods=("Tarde", "Noche")
)


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = ALL_FLIGHTS,
) -> DataFrame:
    """Write delay rates for the selected flights by all six dimensions, overwriting the previous output."""
    flights_df = load_flights(
        spark,
        data_dir,
        selection,
        ("month", "day_of_week", "scheduled_arrival", "arrival_delay"),
    )
    folder = resolve_output_folder(spark, data_dir, output_dir)
    rates_df = write_table(
        overview.rates_by_dimension(flights_df), folder, "dashboard_rates"
    )
    if rates_df.isEmpty():
        log.warning("no flight matches %s", selection)
    return rates_df


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard with the ``PEAK_SEASON`` filter."""
    return publish_dashboard(spark, data_dir, output_dir, PEAK_SEASON)


def kpi_summary(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return KPIs for flight volume, delays and distance."""
    return overview.compute_kpis(load_flights(spark, data_dir, selection))


def status_breakdown_long(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Count on-time and delayed flights by airline, weekday and period, in long format for stacked bar charts."""
    return overview.status_breakdown(load_flights(spark, data_dir, selection))


def stacked_bar_captions(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return count and percentage labels for the stacked punctuality bars."""
    return overview.bar_captions(load_flights(spark, data_dir, selection))


def filter_options(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the sorted options for each of the six filters."""
    return overview.filter_choices(*load_with_catalogues(spark, data_dir, selection))


def first_and_last_flights(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the first 15 and last 5 flights of the year as a preview."""
    return overview.head_and_tail(load_flights(spark, data_dir, selection))


def sample_flights(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return a deterministic uniform sample of 50,000 flights."""
    return overview.sample(load_flights(spark, data_dir, selection))


def sampled_delay_rates(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Estimate monthly delay rates from the sample of 50,000 flights."""
    return overview.sampled_monthly_rates(load_flights(spark, data_dir, selection))


def punctuality_shares(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the shares of early, on-time and late arrivals under the strict and 15-minute rules."""
    return punctuality.status_shares(load_flights(spark, data_dir, selection))


def departure_arrival_status(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Count how often late departures arrive on time and on-time departures arrive late."""
    return punctuality.departure_arrival_counts(
        load_flights(spark, data_dir, selection)
    )


def delay_scatter_points(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return weighted scatter plot points of departure delay versus arrival delay over all flights."""
    return punctuality.scatter_points(load_flights(spark, data_dir, selection))


def delay_quantile_bounds(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the exact 1st and 99th percentiles of departure and arrival delay."""
    return punctuality.quantile_bounds(load_flights(spark, data_dir, selection))


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Estimate the 1st and 99th percentiles of both delays, per airline and overall, within a rank error of 0.001."""
    return punctuality.approx_quantiles(load_flights(spark, data_dir, selection))


def delay_histogram(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return a 50-bin histogram of arrival delays from -20 to 300 minutes."""
    return punctuality.histogram(load_flights(spark, data_dir, selection))


def near_schedule_share(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the share of arrivals within 15 minutes of schedule, excluding outliers."""
    return punctuality.near_schedule_rate(load_flights(spark, data_dir, selection))


def delay_reason_summary(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the delayed flight count and mean delay for each combination of causes."""
    return punctuality.delay_reason_stats(load_flights(spark, data_dir, selection))


def cause_count_summary(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Count late flights with zero, one or multiple reported causes."""
    return punctuality.cause_counts(load_flights(spark, data_dir, selection))


def monthly_delay_rate(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Compare each month's arrival delay rate with the overall rate."""
    return timeline.by_month(load_flights(spark, data_dir, selection))


def daily_delay_minutes(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the net arrival delay per day, in minutes."""
    return timeline.by_day(load_flights(spark, data_dir, selection))


def weekday_delay_rate(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return on-time performance by day of the week."""
    return timeline.by_weekday(load_flights(spark, data_dir, selection))


def month_weekday_delayed(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return delayed flights by month and weekday, each as a share of its parent group."""
    return timeline.delayed_by_month_and_weekday(
        load_flights(spark, data_dir, selection)
    )


def period_delay_rate(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return on-time performance for each of the four periods of the day."""
    return timeline.by_period(load_flights(spark, data_dir, selection))


def month_period_delay_rate(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the delay rate by month and period of the day."""
    return timeline.by_month_and_period(load_flights(spark, data_dir, selection))


def half_hour_delay_rate(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the delay rate by time of day, in half-hour buckets."""
    return timeline.by_half_hour(load_flights(spark, data_dir, selection))


def airline_delay_rate(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return each airline's flight volume and its on-time and delayed arrivals."""
    return airlines.rank_by_volume(*load_with_catalogues(spark, data_dir, selection))


def airline_rankings(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Rank airlines by the frequency and severity of their arrival delays."""
    return airlines.rank_by_delay(load_flights(spark, data_dir, selection))


def worst_airlines(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the airline whose delayed flights have the longest delays, for departures and for arrivals."""
    return airlines.worst(*load_with_catalogues(spark, data_dir, selection))


def airline_top_airports(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return each airline's top five origins and destinations by flight count."""
    return airports.busiest_airports_per_airline(
        *load_with_catalogues(spark, data_dir, selection)
    )


def busiest_airports(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the ten busiest origins and destinations."""
    return airports.busiest(*load_with_catalogues(spark, data_dir, selection))


def most_delayed_airports(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the top ten origins and destinations by delay rate, among those with at least 500 flights."""
    return airports.rank_by_delay_rate(
        *load_with_catalogues(spark, data_dir, selection)
    )


def destination_delay_map(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the coordinates, flight volume and delay rate of each high-traffic destination."""
    return airports.delay_map(*load_with_catalogues(spark, data_dir, selection))


def destinations_vs_mean(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Label each destination as worse or better than the mean across destinations."""
    return airports.compare_to_mean(load_flights(spark, data_dir, selection))


def destination_hour_heatmap(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return delay rates by arrival hour for the 15 busiest destinations."""
    return airports.hour_heatmap(*load_with_catalogues(spark, data_dir, selection))


def route_stats(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the distance, delay rate and mean delay of each route with at least 50 flights."""
    return routes.statistics(load_flights(spark, data_dir, selection))


def route_distance_correlation(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the correlation between route distance and delay rate."""
    return routes.distance_correlation(load_flights(spark, data_dir, selection))


def worst_route(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the route with the highest mean delay and its excess over the typical delay."""
    return routes.worst(*load_with_catalogues(spark, data_dir, selection))


def route_menu(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the trip planner's airline, origin and destination options."""
    return routes.menu(*load_with_catalogues(spark, data_dir, selection))


def airport_menu(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the trip planner's origin and destination options before an airline is selected."""
    return airports.menu(*load_with_catalogues(spark, data_dir, selection))


def approx_route_reference(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Return the trip planner's route lookup table, with approximate medians within a rank error of 0.01."""
    return routes.estimated_figures(load_flights(spark, data_dir, selection))


def route_reference_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trip planner's lookup table of typical distance, duration and arrival time per airline and route."""
    reference_df = routes.typical_figures(load_flights(spark, data_dir))
    return write_table(
        reference_df,
        resolve_output_folder(spark, data_dir, output_dir),
        "typical_routes",
    )
