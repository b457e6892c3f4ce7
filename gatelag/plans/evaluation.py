"""Evaluation of the stored hold-out scores of any number of models, and of logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelag.evaluation import backtest, calibration, confusion, curves, grids
from gatelag.evaluation.measures import MODEL_COLUMN
from gatelag.operators.lookup import Lookup
from gatelag.plans.inputs import load_flights
from gatelag.serving import logs
from gatelag.sources.storage import resolve_output_folder
from gatelag.sources.tables import read_table, write_table


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores", (MODEL_COLUMN, "y", "score"))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and classification metrics at the default, service and planner thresholds."""
    metrics = confusion.compute_metrics_by_rule(_load_scores(spark, data_dir))
    return metrics.select(
        MODEL_COLUMN,
        "rule",
        "threshold",
        "tn",
        "fp",
        "fn",
        "tp",
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class at threshold 0.5, with macro and weighted averages."""
    return confusion.report_by_class(_load_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve."""
    return curves.roc_points(_load_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve."""
    return curves.precision_recall_points(_load_scores(spark, data_dir))


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision, trapezoidal PR AUC and the no-skill baseline precision."""
    summary = curves.summarise_curves(_load_scores(spark, data_dir))
    return summary.select(
        MODEL_COLUMN,
        "cases",
        "positives",
        "no_skill",
        "roc_auc",
        "average_precision",
        "pr_auc_trapezoid",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002. Cheap enough for frequent checks."""
    return curves.estimate_roc_auc(_load_scores(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's F1, considering all of its scores as candidates."""
    summary = curves.summarise_curves(_load_scores(spark, data_dir))
    return summary.select(
        MODEL_COLUMN, "best.threshold", "best.precision", "best.recall", "best.f1"
    )


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operating thresholds based on 30% precision, 70% recall and the positive class's scores."""
    return curves.find_operating_points(_load_scores(spark, data_dir))


def f1_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics at each grid threshold from 0.05 to 0.80 and flag the best F1."""
    return grids.sweep_with_best_f1_flag(_load_scores(spark, data_dir))


def max_recall_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid threshold that maximises recall with at least 60% precision."""
    return grids.find_best_recall_threshold(_load_scores(spark, data_dir))


def grid_recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest grid threshold reaching 70% recall and its metrics, falling back to the best-F1 threshold."""
    return grids.find_thresholds_for_recall(_load_scores(spark, data_dir)).select(
        *(MODEL_COLUMN, "reached", "threshold", "highest_threshold"),
        *("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1"),
    )


def calibration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed delay rate in ten score bins to show how well the scores are calibrated."""
    return grids.compute_reliability_curve(_load_scores(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by ROC AUC, then by best F1."""
    leaderboard = grids.build_leaderboard(_load_scores(spark, data_dir))
    return leaderboard.select(
        MODEL_COLUMN,
        "cases",
        "roc_auc",
        "threshold",
        "f1",
        "accuracy",
        "precision",
        "recall",
        "place",
    )


def calibrate_sigmoid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each model's calibration curve, and write the curves and every row's calibrated probability."""
    folder = resolve_output_folder(spark, data_dir, output_dir)
    scores = _load_scores(spark, data_dir)
    sigmoids = Lookup.written(
        calibration.fit_sigmoids(scores), folder, "calibration_curves"
    )
    write_table(
        calibration.apply_sigmoids(scores, sigmoids), folder, "calibrated_scores"
    )
    return sigmoids.table


def backtest_prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged probabilities with the observed delay rates of matching flights, by source and travel month."""
    predictions = logs.combine(
        read_table(spark, data_dir, "api_log"),
        read_table(spark, data_dir, "dashboard_log"),
    )
    return backtest.backtest_by_month(
        predictions,
        load_flights(spark, data_dir, needed=(*backtest.JOIN_KEYS, "arrival_delay")),
    )
