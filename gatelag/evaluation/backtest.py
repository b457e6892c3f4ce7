"""Backtesting of logged predictions against actual flight outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.curation.validity import CODE_COLUMNS
from gatelag.functions.delays import is_delayed
from gatelag.functions.numbers import null_to_zero
from gatelag.functions.text import clean_code
from gatelag.operators.columns import alias_columns

JOIN_KEYS = (*CODE_COLUMNS, "month", "day_of_week")
_LOG_CODE_COLUMNS = dict(
    zip(CODE_COLUMNS, ("airline", "origin_code", "dest_code"), strict=True)
)


def backtest_by_month(predictions: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the mean predicted probability, observed delay rate and Brier score per source and travel month.

    Each prediction is matched to valid flights on airline, route, month and weekday. Given their delay
    rate r, its expected squared error is p^2 - 2 p r + r, which needs only the sums of p and p^2.
    Both sides can therefore be pre-aggregated by join key, so hot keys do not cause join fan-out.
    """
    p = F.col("prob_delay")
    rate = F.col("rate")
    n = F.col("n")
    cleaned_codes = {
        column: clean_code(log_column)
        for column, log_column in _LOG_CODE_COLUMNS.items()
    }
    prediction_stats = (
        predictions.filter(p.between(0, 1))
        .withColumns(cleaned_codes)
        .groupBy("source", *JOIN_KEYS)
    )
    prediction_stats = prediction_stats.agg(
        *alias_columns({"n": F.count("*"), "sum": F.sum(p), "squares": F.sum(p * p)})
    )
    observed_rates = flights.groupBy(*JOIN_KEYS).agg(
        (F.count_if(is_delayed()) / F.count("*")).alias("rate")
    )

    matched_count = F.sum(F.when(rate.isNotNull(), n))
    metrics = {
        "predictions": F.sum(n),
        "matched": null_to_zero(matched_count),
        "mean_prob_delay": F.sum(F.when(rate.isNotNull(), F.col("sum")))
        / matched_count,
        "observed_rate": F.sum(n * rate) / matched_count,
        "brier": F.sum(F.col("squares") + (n - 2 * F.col("sum")) * rate)
        / matched_count,
    }
    return (
        prediction_stats.join(observed_rates, list(JOIN_KEYS), "left")
        .groupBy("source", "month")
        .agg(*alias_columns(metrics))
    )
