"""Classification metrics over a fixed grid of thresholds.

Scores are aggregated once into the bins between thresholds, so a sweep takes a single scan at any
grid resolution, and no group has more rows than the grid has bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.evaluation.confusion import DEFAULT_RULE
from gatelag.evaluation.curves import compute_threshold_curve, concordant_pairs, roc_auc
from gatelag.evaluation.measures import (
    MODEL_COLUMN,
    best_point,
    class_counts,
    filter_valid_scores,
    with_classification_metrics,
)
from gatelag.operators.columns import alias_columns
from gatelag.operators.grouping import rank_groups
from gatelag.operators.ordering import with_bucket

FINE_GRID = tuple(step / 100 for step in range(5, 81))
COARSE_GRID = tuple(step / 1000 for step in range(100, 901, 25))
LOW_GRID = tuple(step / 100 for step in range(5, 51))
RECALL_GRID = tuple(step / 1000 for step in range(50, 401, 5))


def _bin_class_counts(scores: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Return one row per model and edge, with the class counts of every bin in ``cells``.

    A bin's index, ``reached``, is the number of edges at or below its scores.
    """
    counts = (
        with_bucket(filter_valid_scores(scores), "score", edges, "reached")
        .groupBy(MODEL_COLUMN, "reached")
        .agg(*class_counts())
    )
    return _explode_thresholds(counts, edges)


def _explode_thresholds(
    counts: DataFrame, edges: Sequence[float], *extra_aggs: Column
) -> DataFrame:
    per_model = counts.groupBy(MODEL_COLUMN).agg(
        F.collect_list(F.struct("reached", "pos", "neg")).alias("cells"), *extra_aggs
    )
    return per_model.select(
        "*", F.posexplode(F.lit(list(edges))).alias("index", "threshold")
    )


def _sum_bins(field: str, first_bin: Column | int, last_bin: Column | int) -> Column:
    selected_bins = F.filter(
        "cells", lambda x: x["reached"].between(first_bin, last_bin)
    )
    return F.aggregate(
        selected_bins, F.lit(0).cast("long"), lambda acc, x: acc + x[field]
    )


def sweep_thresholds(scores: DataFrame, grid: Sequence[float] = FINE_GRID) -> DataFrame:
    """Compute classification metrics per model at each inclusive threshold of an ascending grid."""
    return _metrics_at_thresholds(_bin_class_counts(scores, grid), len(grid))


def _metrics_at_thresholds(bin_counts: DataFrame, last_bin: int) -> DataFrame:
    first_flagged_bin = F.col("index") + 1
    counts = {
        "tp": _sum_bins("pos", first_flagged_bin, last_bin),
        "fp": _sum_bins("neg", first_flagged_bin, last_bin),
        "positives": _sum_bins("pos", 0, last_bin),
        "negatives": _sum_bins("neg", 0, last_bin),
    }
    return with_classification_metrics(
        bin_counts.withColumns(counts).drop("cells", "index")
    )


def sweep_with_best_f1_flag(
    scores: DataFrame, grid: Sequence[float] = FINE_GRID
) -> DataFrame:
    """Sweep the grid, adding the threshold as a percentage (``step``) and flagging each model's best F1."""
    return sweep_thresholds(scores, grid).select(
        MODEL_COLUMN,
        F.rint(F.col("threshold") * 100).cast("int").alias("step"),
        *("threshold", "tp", "fp", "fn", "precision", "recall", "f1"),
        (rank_groups(F.desc("f1"), "threshold", within=[MODEL_COLUMN]) == 1).alias(
            "is_best"
        ),
    )


def find_best_f1_threshold(
    scores: DataFrame, grid: Sequence[float] = FINE_GRID
) -> DataFrame:
    """Return each model's grid point with the highest F1, breaking ties by the lowest threshold."""
    return (
        sweep_thresholds(scores, grid)
        .groupBy(MODEL_COLUMN)
        .agg(best_point(F.col("f1")).alias("best"))
        .select(MODEL_COLUMN, "best.*")
    )


def find_best_recall_threshold(
    scores: DataFrame, min_precision: float = 0.6, grid: Sequence[float] = COARSE_GRID
) -> DataFrame:
    """Return each model's highest-recall grid point that meets ``min_precision``, or else the default threshold."""
    threshold = F.col("threshold")
    fallback = DEFAULT_RULE.threshold
    meets_precision = (F.col("precision") >= min_precision) & (
        (threshold != fallback) | F.lit(fallback in grid)
    )
    objective = (
        F.when(meets_precision, F.col("recall"))
        .when(threshold == fallback, -1.0)
        .otherwise(-2.0)
    )
    per_model = sweep_thresholds(scores, sorted({*grid, fallback})).groupBy(
        MODEL_COLUMN
    )
    per_model = per_model.agg(
        F.bool_or(meets_precision).alias("reached"), best_point(objective).alias("best")
    )
    return per_model.select(
        MODEL_COLUMN, "reached", "best.threshold", "best.precision", "best.recall"
    )


def find_thresholds_for_recall(
    scores: DataFrame,
    min_recall: float = 0.7,
    grid: Sequence[float] = RECALL_GRID,
    fallback_grid: Sequence[float] = LOW_GRID,
) -> DataFrame:
    """Return each model's metrics at the lowest threshold that meets ``min_recall``, plus the highest such threshold.

    If none in ``grid`` does, ``reached`` is false and the ``fallback_grid`` point with the best F1 is used.
    """
    threshold = F.col("threshold")
    qualifying_threshold = F.when(
        threshold.isin(*grid) & (F.col("recall") >= min_recall), threshold
    )
    sort_keys = (
        qualifying_threshold.asc_nulls_last(),
        F.when(threshold.isin(*fallback_grid), F.col("f1")).desc_nulls_last(),
        threshold,
    )
    max_threshold = F.max(qualifying_threshold).over(Window.partitionBy(MODEL_COLUMN))
    window_columns = {
        "highest_threshold": max_threshold,
        "reached": max_threshold.isNotNull(),
        "place": rank_groups(*sort_keys, within=[MODEL_COLUMN]),
    }
    return (
        sweep_thresholds(scores, sorted({*grid, *fallback_grid}))
        .withColumns(window_columns)
        .filter("place = 1")
        .drop("place")
    )


def compute_reliability_curve(scores: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the observed delay rate per equal-width score bin. Bins are right-open, so a score of 1 is excluded."""
    edges = [i / num_bins for i in range(num_bins + 1)]
    bin_number = F.col("index") + 1
    delayed = _sum_bins("pos", bin_number, bin_number)
    total = delayed + _sum_bins("neg", bin_number, bin_number)
    columns = {
        "bin": "index",
        "low": "threshold",
        "high": bin_number / num_bins,
        "cases": total,
    }
    binned = _bin_class_counts(scores, edges).filter(bin_number <= num_bins)
    return binned.select(
        MODEL_COLUMN,
        *alias_columns(columns),
        F.try_divide(delayed, total).alias("observed_rate"),
    )


def build_leaderboard(
    scores: DataFrame, grid: Sequence[float] = FINE_GRID
) -> DataFrame:
    """Return one row per model with its ROC AUC and best grid point, ranked by AUC and then F1.

    Both are derived from the model's threshold curve by aggregating its points into the grid's bins.
    """
    points = with_bucket(
        compute_threshold_curve(scores).withColumn("pairs", concordant_pairs()),
        "threshold",
        grid,
        "reached",
    )
    bins = points.groupBy(MODEL_COLUMN, "positives", "negatives", "reached")
    counts = bins.agg(*(F.sum(name).alias(name) for name in ("pos", "neg", "pairs")))
    grid_metrics = _metrics_at_thresholds(
        _explode_thresholds(counts, grid, roc_auc(F.col("pairs")).alias("roc_auc")),
        len(grid),
    )
    total = (F.col("positives") + F.col("negatives")).alias("cases")
    per_model = grid_metrics.groupBy(MODEL_COLUMN, total, "positives", "roc_auc").agg(
        best_point(F.col("f1")).alias("best")
    )
    per_model = per_model.select("*", "best.*").drop("best")
    return per_model.withColumn(
        "place", rank_groups(F.desc_nulls_last("roc_auc"), F.desc("f1"), MODEL_COLUMN)
    )
