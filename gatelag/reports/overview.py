"""KPIs, breakdowns across all dimensions, and row previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.curation.catalogues import Catalogues
from gatelag.functions.clock import PERIODS, period_of
from gatelag.functions.delays import is_delayed
from gatelag.functions.numbers import null_to_zero, percent
from gatelag.functions.text import (
    format_count,
    format_count_with_percent,
    format_percent,
)
from gatelag.operators.columns import alias_columns, explode_records
from gatelag.operators.grouping import aggregate_by_dimension, rank_groups
from gatelag.operators.sampling import SEED, sample_exactly
from gatelag.reports.rates import delay_measures, delay_rate_by, mean_delay_when_delayed
from gatelag.sources.tables import materialize

DIMENSIONS = {
    "month": "month",
    "weekday": "day_of_week",
    "airline": "airline",
    "origin": "origin_airport",
    "destination": "destination_airport",
    "period": "period",
}
# Labels for the two segments of a stacked bar.
ON_TIME_LABEL = "A tiempo (≤ 15 min)"
DELAYED_LABEL = "Retrasados (> 15 min)"

PREVIEW_ORDER = (
    "month",
    "day",
    "scheduled_departure",
    "airline",
    "origin_airport",
    "destination_airport",
    "arrival_delay",
)
SAMPLE_SIZE = 50_000
SAMPLE_COLUMNS = (
    "month",
    "day",
    "day_of_week",
    "airline",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "scheduled_arrival",
    "departure_delay",
    "arrival_delay",
    "distance",
)


def compute_kpis(flights: DataFrame) -> DataFrame:
    """Return a single row of volume, delay and distance KPIs. Undefined values default to 0."""
    total = F.count("*")
    delayed_departures = F.count_if(is_delayed("departure_delay"))
    delayed_arrivals = F.count_if(is_delayed())
    kpis = {
        "flights": total,
        "delayed_departures": delayed_departures,
        "delayed_arrivals": delayed_arrivals,
        "pct_delayed_departures": percent(delayed_departures, total),
        "pct_delayed_arrivals": percent(delayed_arrivals, total),
        "mean_delay": mean_delay_when_delayed(),
        "max_delay": F.max("arrival_delay"),
        "mean_distance": F.avg("distance"),
    }
    return flights.agg(
        *alias_columns({name: null_to_zero(expr) for name, expr in kpis.items()})
    )


def _with_period(flights: DataFrame) -> DataFrame:
    return flights.withColumn("period", period_of("scheduled_arrival"))


def rates_by_dimension(flights: DataFrame) -> DataFrame:
    """Compute the delay rate for every member of the six dimensions, plus an ``all`` total, in a single scan."""
    measures = {
        **delay_measures(),
        "mean_delay": null_to_zero(mean_delay_when_delayed()),
    }
    return aggregate_by_dimension(
        _with_period(flights), DIMENSIONS, measures, total="all"
    ).drop("on_time")


def status_breakdown(flights: DataFrame) -> DataFrame:
    """Return one on-time row and one delayed row for each airline, weekday and period."""
    weekday = F.col("day_of_week")
    prepared_flights = _with_period(flights).withColumn(
        "day_of_week", F.when(weekday.between(1, 7), weekday)
    )
    rates = aggregate_by_dimension(
        prepared_flights,
        {name: DIMENSIONS[name] for name in ("airline", "weekday", "period")},
        delay_measures(),
    )
    statuses = explode_records(
        {"status": ON_TIME_LABEL, "flights": F.col("on_time")},
        {"status": DELAYED_LABEL, "flights": F.col("delayed")},
    )
    return (
        rates.withColumnRenamed("flights", "total")
        .select("dimension", "member", statuses, "total")
        .withColumns(
            {
                "pct": percent("flights", "total"),
                "flights_text": format_count("flights"),
            }
        )
    )


def bar_captions(flights: DataFrame) -> DataFrame:
    """Build bar captions for ``status_breakdown``. Airline captions omit the percentage because the bars are too narrow."""
    full_caption = format_count_with_percent("flights", "total")
    caption_columns = {
        "pct_text": format_percent("flights", "total"),
        "caption": F.when(
            F.col("dimension") == "airline", F.col("flights_text")
        ).otherwise(full_caption),
    }
    return status_breakdown(flights).select(
        "dimension", "member", "status", "flights", *alias_columns(caption_columns)
    )


def filter_choices(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Return the distinct values for each filter, in menu order. Airlines and airports are listed by name."""
    dimension = F.col("dimension")
    member = F.col("member")
    members = aggregate_by_dimension(_with_period(flights), DIMENSIONS, {}).withColumns(
        {
            "airline": F.when(dimension == "airline", member),
            "airport_code": F.when(dimension.isin("origin", "destination"), member),
        }
    )
    members = catalogues.attach(
        catalogues.with_airline(members), "airport_code", airport_name="airport"
    )
    choices = members.select(
        "dimension", F.coalesce("airline_name", "airport_name", member).alias("member")
    ).distinct()
    sort_key = F.when(dimension.isin("month", "weekday"), member.try_cast("long")).when(
        dimension == "period", F.array_position(F.lit(list(PERIODS)), member)
    )
    return choices.withColumn(
        "place", rank_groups(sort_key, member, within=["dimension"])
    )


def head_and_tail(flights: DataFrame, head: int = 15, tail: int = 5) -> DataFrame:
    """Return the earliest and latest flights, using a per-partition top-k to avoid a full sort."""
    preview_df = flights.select(*PREVIEW_ORDER)
    ascending = [F.asc_nulls_last(column) for column in PREVIEW_ORDER]
    head_df = (
        preview_df.orderBy(*ascending).limit(head).withColumn("side", F.lit("head"))
    )
    tail_df = (
        preview_df.orderBy(*map(F.desc_nulls_first, PREVIEW_ORDER))
        .limit(tail)
        .withColumn("side", F.lit("tail"))
    )
    return head_df.unionByName(tail_df).select(
        "side", rank_groups(*ascending, within=["side"]).alias("place"), *PREVIEW_ORDER
    )


def sample(flights: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Return a reproducible uniform sample, small enough for charts that plot individual flights."""
    return sample_exactly(flights.select(*SAMPLE_COLUMNS), size, flights.count(), seed)


def sampled_monthly_rates(
    flights: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return each month's total flight count, along with its flight count and delay rate in ``sample``."""
    monthly_counts = materialize(
        flights.groupBy("month").agg(F.count("*").alias("flights"))
    )
    population_size = monthly_counts.agg(null_to_zero(F.sum("flights"))).first()[0]
    sampled_flights = sample_exactly(
        flights.select(*SAMPLE_COLUMNS), size, population_size, seed
    )
    rates = delay_rate_by(sampled_flights, "month").select(
        "month", F.col("flights").alias("sampled"), "pct_delayed"
    )
    return monthly_counts.join(rates, "month", "left").withColumn(
        "sampled", null_to_zero("sampled")
    )
