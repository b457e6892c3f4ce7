"""Airline comparison reports. Ties are always broken by ascending airline code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.curation.catalogues import Catalogues
from gatelag.functions.numbers import null_to_zero
from gatelag.functions.text import chart_label
from gatelag.operators.grouping import aggregate_over_groups, rank_groups, top
from gatelag.reports.rates import delay_rate_by, mean_delay_when_delayed


def rank_by_volume(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Return each airline's flight count and punctuality, ranked by volume."""
    return catalogues.with_airline(delay_rate_by(flights, "airline")).select(
        "airline",
        "airline_name",
        chart_label("airline", "airline_name").alias("full_label"),
        "flights",
        "delayed",
        "on_time",
        "pct_delayed",
        rank_groups(F.desc("flights"), "airline").alias("place"),
    )


def rank_by_delay(flights: DataFrame) -> DataFrame:
    """Rank airlines by delay rate and, for those with delayed flights, by mean delay."""
    rates = delay_rate_by(
        flights, "airline", mean_delay=null_to_zero(mean_delay_when_delayed())
    )
    return rates.select(
        "airline",
        "flights",
        "pct_delayed",
        "mean_delay",
        rank_groups(F.desc("pct_delayed"), "airline").alias("place_by_pct"),
        F.when(
            F.col("delayed") > 0, rank_groups(F.desc("mean_delay"), "airline")
        ).alias("place_by_delay"),
    )


def worst(flights: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Return the airline with the highest mean delay among delayed flights, separately for departures and arrivals."""
    sides = ["departure", "arrival"]
    mean_delays = (
        flights.groupBy("airline")
        .agg(*(mean_delay_when_delayed(f"{side}_delay").alias(side) for side in sides))
        .unpivot("airline", sides, "side", "mean_delay")
        .filter("mean_delay IS NOT NULL")
        .withColumn(
            "mean_of_airlines", aggregate_over_groups(F.avg("mean_delay"), "side")
        )
    )
    worst_airlines = top(
        mean_delays, 1, F.desc("mean_delay"), "airline", within=["side"]
    )
    return catalogues.with_airline(worst_airlines).select(
        "side", "airline", "airline_name", "mean_delay", "mean_of_airlines"
    )
