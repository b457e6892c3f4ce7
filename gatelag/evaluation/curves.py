"""ROC and precision-recall curves over all distinct scores, and the metrics derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.evaluation.confusion import DecisionRule, compute_metrics_by_rule
from gatelag.evaluation.measures import (
    MODEL_COLUMN,
    best_point,
    class_counts,
    filter_valid_scores,
    with_classification_metrics,
)
from gatelag.functions.numbers import null_to_zero
from gatelag.operators.columns import alias_columns
from gatelag.operators.lookup import Lookup
from gatelag.operators.ordering import running_totals, compute_slice_edges
from gatelag.operators.quantiles import quantile_of_runs

AUC_ESTIMATE_BINS = 4096


def compute_threshold_curve(scores: DataFrame) -> DataFrame:
    """Compute classification metrics per model, using each distinct score as an inclusive threshold.

    Tied scores are aggregated before the first shuffle and running totals are computed in range
    slices, so neither a large model nor a heavily skewed score ends up in a single task.
    """
    valid_scores = filter_valid_scores(scores)
    score_counts = valid_scores.groupBy(
        MODEL_COLUMN, F.col("score").alias("threshold")
    ).agg(*class_counts())
    return threshold_curve_from_counts(
        score_counts, compute_slice_edges(valid_scores, "score")
    )


def threshold_curve_from_counts(
    score_counts: DataFrame, edges: Sequence[float]
) -> DataFrame:
    """Build the threshold curve from ``pos`` and ``neg`` class counts per model and distinct score (``threshold``)."""
    cumulative = running_totals(
        score_counts,
        [MODEL_COLUMN],
        "threshold",
        ["pos", "neg"],
        edges,
        descending=True,
    )
    renames = {
        "pos_running": "tp",
        "neg_running": "fp",
        "pos_total": "positives",
        "neg_total": "negatives",
    }
    return with_classification_metrics(cumulative.withColumnsRenamed(renames))


def roc_points(scores: DataFrame) -> DataFrame:
    rates = {
        "tpr": F.try_divide("tp", "positives"),
        "fpr": F.try_divide("fp", "negatives"),
    }
    return compute_threshold_curve(scores).select(
        MODEL_COLUMN, "threshold", "tp", "fp", *alias_columns(rates)
    )


def precision_recall_points(scores: DataFrame) -> DataFrame:
    return compute_threshold_curve(scores).select(
        MODEL_COLUMN, "threshold", "flagged", "precision", "recall"
    )


def _pair_fraction(pairs: Column) -> Column:
    """Aggregate ``pairs`` as a fraction of all positive-negative pairs, using a double to avoid 64-bit overflow."""
    return F.try_divide(F.sum(pairs), F.sum("pos").cast("double") * F.sum("neg"))


def concordant_pairs() -> Column:
    """Count the pairs at a curve point in which a positive outranks one of its negatives; ties count as half."""
    return F.col("neg") * (F.col("tp") - F.col("pos") / 2)


def roc_auc(pairs: Column) -> Column:
    """Aggregate a curve's ``concordant_pairs`` into its ROC AUC.

    Using both class totals keeps the two branches of the running totals alike, so that they share one scan.
    """
    return F.try_divide(
        F.sum(pairs), F.max("positives").cast("double") * F.max("negatives")
    )


def _ranking_metrics() -> dict[str, Column]:
    """Return aggregate expressions for the row count, positive count and ROC AUC of a curve."""
    pos, neg = F.col("pos"), F.col("neg")
    return {
        "cases": F.sum(pos + neg),
        "positives": F.sum(pos),
        "roc_auc": _pair_fraction(concordant_pairs()),
    }


def summarise_curves(scores: DataFrame) -> DataFrame:
    """Return one row per model with its ROC and PR AUCs and, in ``best``, the point with the highest F1."""
    pos, precision = F.col("pos"), F.col("precision")
    # Derive the previous point by subtracting this point's own counts; the curve starts at precision 1.
    prev_precision = F.coalesce(
        F.try_divide(F.col("tp") - pos, F.col("flagged") - pos - F.col("neg")),
        F.lit(1.0),
    )
    metrics = {
        **_ranking_metrics(),
        "no_skill": F.sum(pos) / F.sum(pos + F.col("neg")),
        "average_precision": F.try_divide(F.sum(pos * precision), F.sum(pos)),
        "pr_auc_trapezoid": F.try_divide(
            F.sum(pos * (prev_precision + precision) / 2), F.sum(pos)
        ),
        "best": best_point(F.col("f1")),
    }
    return (
        compute_threshold_curve(scores)
        .groupBy(MODEL_COLUMN)
        .agg(*alias_columns(metrics))
    )


def find_operating_points(
    scores: DataFrame,
    min_precision: float = 0.3,
    min_recall: float = 0.7,
    quantile: float = 0.7,
) -> DataFrame:
    """Return three operating thresholds per model with their metrics, or nulls where no threshold qualifies.

    The thresholds are the lowest score that meets ``min_precision``, the highest that meets
    ``min_recall``, and the given quantile of the positive-class scores.
    """
    threshold = F.col("threshold")
    positives = F.col("positives")
    threshold_aggs = {
        f"precision_{min_precision * 100:.0f}": F.min(
            F.when(F.col("precision") >= min_precision, threshold)
        ),
        f"recall_{min_recall * 100:.0f}": F.max(
            F.when(F.col("recall") >= min_recall, threshold)
        ),
        f"positive_q{quantile * 100:.0f}": quantile_of_runs(
            threshold, positives - F.col("tp"), F.col("pos"), positives, quantile
        ),
    }
    threshold_lookup = Lookup.of(
        compute_threshold_curve(scores)
        .groupBy(MODEL_COLUMN)
        .agg(*alias_columns(threshold_aggs))
    )
    points = compute_metrics_by_rule(
        threshold_lookup.join(scores, [MODEL_COLUMN]),
        {name: DecisionRule(F.col(name)) for name in threshold_aggs},
    )
    metrics = {
        name: F.when(threshold.isNotNull(), F.col(name))
        for name in ("flagged", "precision", "recall")
    }
    return points.select(MODEL_COLUMN, "rule", "threshold", *alias_columns(metrics))


def binned_roc_auc(scores: DataFrame) -> DataFrame:
    """Approximate each model's ROC AUC from fixed-width score bins, with one scan and a small shuffle.

    Only pairs within the same bin can be miscounted, each by one half, which gives the ``max_error`` bound.
    """
    bins = filter_valid_scores(scores).groupBy(
        MODEL_COLUMN, F.floor(F.col("score") * AUC_ESTIMATE_BINS).alias("bin")
    )
    return roc_auc_from_bins(
        bins.agg(*class_counts(), (F.min("score") < F.max("score")).alias("mixed"))
    )


def roc_auc_from_bins(bins: DataFrame) -> DataFrame:
    """Compute ``binned_roc_auc`` from class counts per ``bin``; ``mixed`` marks bins with several distinct scores."""
    cumulative = bins.withColumn(
        "tp", F.sum("pos").over(Window.partitionBy(MODEL_COLUMN).orderBy(F.desc("bin")))
    )
    max_error = null_to_zero(
        _pair_fraction(F.when(F.col("mixed"), F.col("pos") / 2 * F.col("neg")))
    )
    return cumulative.groupBy(MODEL_COLUMN).agg(
        *alias_columns({**_ranking_metrics(), "max_error": max_error})
    )


def roc_auc_from_slices(slices: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC from the class counts and concordant ``pairs`` of each score ``slice``."""
    cumulative = slices.withColumn(
        "tp",
        F.sum("pos").over(Window.partitionBy(MODEL_COLUMN).orderBy(F.desc("slice"))),
    )
    cross_slice_pairs = F.col("neg").cast("double") * (F.col("tp") - F.col("pos"))
    return cumulative.groupBy(MODEL_COLUMN).agg(
        _pair_fraction(F.col("pairs") + cross_slice_pairs).alias("roc_auc")
    )


def estimate_roc_auc(scores: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Estimate each model's ROC AUC from bins, falling back to the exact value if the error may exceed ``tolerance``."""
    estimates = Lookup.of(binned_roc_auc(scores))
    within_tolerance = estimates.table.filter(F.col("max_error") <= tolerance).drop(
        "max_error"
    )
    over_tolerance = estimates.view(
        lambda table: table.filter(F.col("max_error") > tolerance).select(MODEL_COLUMN)
    )
    if over_tolerance.table.isEmpty():
        return within_tolerance
    return within_tolerance.unionByName(
        summarise_curves(
            over_tolerance.join(scores, [MODEL_COLUMN], "left_semi")
        ).select(*within_tolerance.columns)
    )
