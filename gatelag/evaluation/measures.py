"""Input preparation and per-threshold classification metrics for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.numbers import ratio_or_zero

MODEL_COLUMN = "model_name"


def to_scores(
    predictions: DataFrame, model_name: str = "model", score_column: str = "prob_delay"
) -> DataFrame:
    """Project labelled predictions onto the evaluation schema: model name, ``y`` and ``score``."""
    return predictions.select(
        F.lit(model_name).alias(MODEL_COLUMN),
        F.col("delayed").alias("y"),
        F.col(score_column).alias("score"),
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a model name, a binary label and a score within [0, 1]."""
    return scores.filter(
        f"{MODEL_COLUMN} IS NOT NULL AND y IN (0, 1) AND score >= 0 AND score <= 1"
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that count positive (``pos``) and negative (``neg``) rows."""
    return [
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if(F.col("y") == 0).alias("neg"),
    ]


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add the remaining confusion counts, plus accuracy, precision, recall and F1 (0 where undefined).

    ``counts`` must contain the true and false positives, ``tp`` and ``fp``, and the class totals,
    ``positives`` and ``negatives``.
    """
    tp, fp, positives, negatives = map(F.col, ("tp", "fp", "positives", "negatives"))
    return counts.withColumns(
        {
            "fn": positives - tp,
            "tn": negatives - fp,
            "flagged": tp + fp,
            "accuracy": ratio_or_zero(tp + negatives - fp, positives + negatives),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, positives),
            "f1": ratio_or_zero(tp * 2, tp + fp + positives),
        }
    )


def best_point(objective: Column) -> Column:
    """Aggregate ``with_classification_metrics`` rows to the point that maximises ``objective``.

    Ties are broken by the lowest threshold.
    """
    point = F.struct("threshold", "tp", "fp", "accuracy", "precision", "recall", "f1")
    return F.max_by(point, F.struct(objective, -F.col("threshold")))
