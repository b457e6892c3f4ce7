"""Confusion counts and classification metrics at fixed decision thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.evaluation.measures import (
    MODEL_COLUMN,
    filter_valid_scores,
    with_classification_metrics,
)
from gatelag.functions import ColumnOrName, as_column
from gatelag.functions.numbers import ratio_or_zero
from gatelag.operators.columns import alias_columns, explode_records


@dataclass(frozen=True)
class DecisionRule:
    """Classifies a score as positive if it exceeds the threshold, or equals it when ``inclusive``."""

    threshold: float | Column
    inclusive: bool = True

    def flags(self, score: ColumnOrName) -> Column:
        return (
            as_column(score) >= self.threshold
            if self.inclusive
            else as_column(score) > self.threshold
        )


# The standard 0.5 threshold, plus those used by the prediction service and the trip planner.
DEFAULT_RULE = DecisionRule(0.5)
SERVICE_RULE = DecisionRule(0.4027, inclusive=False)
PLANNER_RULE = DecisionRule(0.423, inclusive=False)
DECISION_RULES = {
    "default": DEFAULT_RULE,
    "service": SERVICE_RULE,
    "planner": PLANNER_RULE,
}


def compute_metrics_by_rule(
    scores: DataFrame, rules: Mapping[str, DecisionRule] = DECISION_RULES
) -> DataFrame:
    """Compute confusion counts and metrics per model and ``rule`` in a single scan."""
    is_positive = F.col("y") == 1
    class_totals = {
        "positives": F.count_if(is_positive),
        "negatives": F.count_if(~is_positive),
    }

    def aggregate_rule(name: str, rule: DecisionRule) -> Column:
        is_flagged = rule.flags("score")
        counts = {
            "tp": F.count_if(is_flagged & is_positive),
            "fp": F.count_if(is_flagged & ~is_positive),
        }
        return F.struct(
            *alias_columns(
                {
                    "rule": F.lit(name),
                    "threshold": F.max(F.lit(rule.threshold)),
                    **counts,
                }
            )
        )

    points = F.array(*(aggregate_rule(name, rule) for name, rule in rules.items()))
    per_model = (
        filter_valid_scores(scores)
        .groupBy(MODEL_COLUMN)
        .agg(*alias_columns({**class_totals, "points": points}))
    )
    return with_classification_metrics(
        per_model.select(MODEL_COLUMN, F.inline("points"), *class_totals)
    )


def report_by_class(scores: DataFrame, rule: DecisionRule = DEFAULT_RULE) -> DataFrame:
    """Return per-class precision, recall and F1, with their macro and support-weighted averages."""
    tn, fn, positives, negatives = map(F.col, ("tn", "fn", "positives", "negatives"))
    total = positives + negatives
    on_time = {
        "precision": ratio_or_zero(tn, tn + fn),
        "recall": ratio_or_zero(tn, negatives),
        "f1": ratio_or_zero(tn * 2, tn + fn + negatives),
    }
    delayed = {metric: F.col(metric) for metric in on_time}
    macro = {m: (on_time[m] + delayed[m]) / 2 for m in on_time}
    weighted = {
        m: (on_time[m] * negatives + delayed[m] * positives) / total for m in on_time
    }
    report_rows = explode_records(
        {"label": "0", **on_time, "support": negatives},
        {"label": "1", **delayed, "support": positives},
        {"label": "macro avg", **macro, "support": total},
        {"label": "weighted avg", **weighted, "support": total},
    )
    return compute_metrics_by_rule(scores, {"report": rule}).select(
        MODEL_COLUMN, report_rows
    )
