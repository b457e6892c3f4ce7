"""Reports on delay distributions and causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.curation.derived import ensure_columns
from gatelag.functions import delays
from gatelag.functions.numbers import percent
from gatelag.functions.text import squeeze_white_space
from gatelag.operators.grouping import (
    aggregate_over_groups,
    aggregate_by_dimension,
    percent_of_total,
)
from gatelag.operators.quantiles import quantiles_of_counts

DELAY_COLUMNS = ("departure_delay", "arrival_delay")
TYPICAL_DELAY_RANGE = (-20, 300)
TAIL_QUANTILES = {"p01": 0.01, "p99": 0.99}
AXIS_MARGIN = 5
ALL_AIRLINES = "(all)"


def status_shares(flights: DataFrame) -> DataFrame:
    """Compute arrival counts and percentages by status under the ``strict`` and 15-minute (``rule15``) schemes."""
    classified = flights.select(
        delays.strict_status("arrival_delay").alias("strict"),
        delays.tolerant_status("arrival_delay").alias("rule15"),
    )
    counts = aggregate_by_dimension(
        classified, {"strict": "strict", "rule15": "rule15"}, {"flights": F.count("*")}
    )
    scheme = F.col("dimension")
    status_index = F.col("member").cast("int")
    status = F.when(
        scheme == "strict", delays.status_name(status_index, delays.STRICT_STATUSES)
    ).otherwise(delays.status_name(status_index, delays.TOLERANT_STATUSES))
    return counts.select(
        scheme.alias("scheme"),
        status.alias("status"),
        status_index.alias("sort_key"),
        "flights",
        percent_of_total("flights", scheme).alias("pct"),
    )


def departure_arrival_counts(flights: DataFrame) -> DataFrame:
    """Count flights by combined departure and arrival delay status, excluding those missing either delay."""
    status_index = delays.journey_status(*DELAY_COLUMNS).alias("position")
    counts = flights.dropna(subset=DELAY_COLUMNS).groupBy(status_index).count()
    status = delays.status_name("position", delays.JOURNEY_STATUSES)
    return counts.select(status.alias("status"), F.col("count").alias("flights"))


def scatter_points(flights: DataFrame) -> DataFrame:
    """Return each distinct pair of departure and arrival delays, with its status and flight count.

    Delays are in whole minutes, so cardinality stays low enough to plot regardless of the number of flights.
    """
    points = (
        flights.dropna(subset=DELAY_COLUMNS)
        .groupBy(*DELAY_COLUMNS)
        .agg(F.count("*").alias("flights"))
    )
    status = delays.status_name(
        delays.journey_status(*DELAY_COLUMNS), delays.JOURNEY_STATUSES
    )
    return points.select(*DELAY_COLUMNS, status.alias("status"), "flights")


def quantile_bounds(flights: DataFrame) -> DataFrame:
    """Compute the exact 1st and 99th percentiles of both delays, and padded chart axis limits."""
    values = flights.dropna(subset=DELAY_COLUMNS).unpivot(
        [], list(DELAY_COLUMNS), "measure", "value"
    )
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n"))
    bounds = quantiles_of_counts(
        counts, ["measure"], TAIL_QUANTILES, {"flights": F.sum("n")}
    )
    return bounds.withColumns(
        {
            "axis_low": F.col("p01") - AXIS_MARGIN,
            "axis_high": F.col("p99") + AXIS_MARGIN,
        }
    )


def approx_quantiles(flights: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 1st and 99th delay percentiles per airline and overall, using mergeable sketches in a single scan."""
    # Use a higher accuracy than requested to allow for the error added by merging sketches.
    accuracy = round(4 / rank_error)
    sketches = {
        c: F.percentile_approx(c, list(TAIL_QUANTILES.values()), accuracy)
        for c in DELAY_COLUMNS
    }
    aggregates = aggregate_by_dimension(
        flights.dropna(subset=DELAY_COLUMNS),
        {"airline": "airline"},
        {"flights": F.count("*"), **sketches},
        total=ALL_AIRLINES,
    )
    return aggregates.unpivot(
        ["member", "flights"], list(DELAY_COLUMNS), "measure", "points"
    ).select(
        F.col("member").alias("airline"),
        "measure",
        "flights",
        *(
            F.col("points")[index].alias(name)
            for index, name in enumerate(TAIL_QUANTILES)
        ),
    )


def histogram(
    flights: DataFrame, bounds: tuple[int, int] = TYPICAL_DELAY_RANGE, bins: int = 50
) -> DataFrame:
    """Count arrival delays in equal-width bins, including empty ones. The last bin includes its upper edge."""
    low, high = bounds
    delay = F.col("arrival_delay")
    # Multiplying before dividing keeps a delay that lies exactly on an edge in the upper bin.
    bin_index = F.least(
        F.floor((delay * bins - low * bins) / (high - low)), F.lit(bins - 1)
    )
    observed = flights.filter(delay.between(low, high)).select(
        bin_index.cast("int").alias("bin"), F.lit(1).alias("n")
    )
    all_bins = flights.sparkSession.range(0, bins, 1, 1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    counts = observed.union(all_bins).groupBy("bin").agg(F.sum("n").alias("flights"))

    def bin_edge(index: Column) -> Column:
        return (index * (high - low) + low * bins) / bins

    return counts.select(
        "bin",
        bin_edge(F.col("bin")).alias("low"),
        bin_edge(F.col("bin") + 1).alias("high"),
        "flights",
    )


def near_schedule_rate(
    flights: DataFrame, bounds: tuple[int, int] = TYPICAL_DELAY_RANGE
) -> DataFrame:
    """Compute the share of arrivals at most 15 minutes early or late, among those with a delay within ``bounds``."""
    delay = F.col("arrival_delay")
    near_schedule_count = F.count_if(F.abs(delay) <= delays.DELAY_THRESHOLD_MINUTES)
    return flights.filter(delay.between(*bounds)).agg(
        F.count("*").alias("flights"),
        near_schedule_count.alias("near_schedule"),
        percent(near_schedule_count, F.count("*")).alias("pct_near_schedule"),
    )


def delay_reason_stats(flights: DataFrame) -> DataFrame:
    """Compute the count and mean delay of delayed flights per combination of causes.

    Stored reasons that differ only in whitespace are merged after the initial aggregation.
    """
    delayed = ensure_columns(flights.filter(delays.is_delayed()), "motivo_retraso")
    raw_reason_totals = delayed.groupBy("motivo_retraso").agg(
        F.count("*").alias("n"), F.sum("arrival_delay").alias("minutes")
    )
    return raw_reason_totals.groupBy(
        squeeze_white_space("motivo_retraso").alias("reason")
    ).agg(
        F.sum("n").alias("flights"),
        F.bround(F.sum("minutes") / F.sum("n"), 2).alias("mean_delay"),
    )


def cause_counts(flights: DataFrame) -> DataFrame:
    """Count flights with any positive arrival delay by the number of reported causes."""
    late_flights = ensure_columns(
        flights.filter("arrival_delay > 0"), "cantidad_causas"
    )
    counts = late_flights.groupBy(F.col("cantidad_causas").alias("causes")).agg(
        F.count("*").alias("flights")
    )
    kind = (
        F.when(F.col("causes") == 0, "none")
        .when(F.col("causes") == 1, "single")
        .otherwise("multiple")
    )
    shares = counts.withColumns(
        {"pct": F.bround(percent_of_total("flights"), 2), "kind": kind}
    )
    return shares.withColumn(
        "kind_flights", aggregate_over_groups(F.sum("flights"), "kind")
    )
