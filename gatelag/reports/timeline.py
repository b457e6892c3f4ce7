"""Delays by month, weekday and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions import clock
from gatelag.functions.dates import month_name, weekday_name
from gatelag.functions.delays import is_delayed
from gatelag.functions.numbers import null_to_zero
from gatelag.operators.grouping import percent_of_total
from gatelag.reports.rates import delay_rate_by, with_overall_rate

_VALID_MONTH_FILTER = "month BETWEEN 1 AND 12"
_VALID_WEEKDAY_FILTER = "day_of_week BETWEEN 1 AND 7"


def by_month(flights: DataFrame) -> DataFrame:
    rates = with_overall_rate(delay_rate_by(flights, "month")).withColumn(
        "month_name", month_name("month")
    )
    return rates.select(
        "month",
        "month_name",
        "flights",
        "delayed",
        "pct_delayed",
        "pct_overall",
        "band",
    ).sort("month")


def by_day(flights: DataFrame) -> DataFrame:
    """Sum net arrival delay minutes per calendar day. Early arrivals reduce the total."""
    delay_minutes = null_to_zero(F.sum("arrival_delay"))
    return flights.groupBy("month", "day").agg(
        F.count("*").alias("flights"), delay_minutes.alias("delay_minutes")
    )


def by_weekday(flights: DataFrame) -> DataFrame:
    rates = delay_rate_by(flights.filter(_VALID_WEEKDAY_FILTER), "day_of_week")
    name = weekday_name("day_of_week").alias("weekday_name")
    return rates.select(
        "day_of_week", name, "flights", "delayed", "on_time", "pct_delayed"
    )


def delayed_by_month_and_weekday(flights: DataFrame) -> DataFrame:
    """Count delayed flights by month and weekday for a treemap. Weekday 0 is the monthly subtotal."""
    delayed = (
        flights.filter(is_delayed())
        .filter(_VALID_MONTH_FILTER)
        .filter(_VALID_WEEKDAY_FILTER)
    )
    counts = (
        delayed.groupingSets(
            [["month", "day_of_week"], ["month"]], "month", "day_of_week"
        )
        .agg(F.count("*").alias("delayed"))
        .withColumn("day_of_week", null_to_zero("day_of_week"))
    )
    parent_key = F.when(F.col("day_of_week") > 0, F.col("month"))
    return counts.withColumn("pct_of_parent", percent_of_total("delayed", parent_key))


def _by_arrival_period(flights: DataFrame, *keys: str) -> DataFrame:
    with_arrival_time = flights.filter("scheduled_arrival IS NOT NULL")
    rates = delay_rate_by(
        with_arrival_time,
        *keys,
        clock.period_number("scheduled_arrival").alias("sort_key"),
    )
    return rates.withColumn("period", clock.period_name("sort_key"))


def by_period(flights: DataFrame) -> DataFrame:
    rates = with_overall_rate(_by_arrival_period(flights))
    columns = (
        "period",
        "sort_key",
        "flights",
        "delayed",
        "on_time",
        "pct_delayed",
        "pct_overall",
        "band",
    )
    return rates.select(*columns).sort("sort_key")


def by_month_and_period(flights: DataFrame) -> DataFrame:
    rates = _by_arrival_period(flights.filter(_VALID_MONTH_FILTER), "month").withColumn(
        "month_name", month_name("month")
    )
    return rates.select(
        "month", "period", "month_name", "sort_key", "flights", "pct_delayed"
    )


def by_half_hour(flights: DataFrame) -> DataFrame:
    """Compute the delay rate per half-hour bucket of scheduled arrival, excluding flights with a missing delay."""
    bucket_start = clock.half_hour_start(
        clock.minute_of_day("scheduled_arrival")
    ).alias("start_minute")
    rates = delay_rate_by(
        flights.dropna(subset=["arrival_delay", "scheduled_arrival"]), bucket_start
    )
    return rates.select(
        "start_minute",
        clock.format_minute("start_minute").alias("clock"),
        "flights",
        "pct_delayed",
    )
