"""Platt scaling: fit a sigmoid that maps a model's scores to calibrated probabilities.

The fit minimises log loss against smoothed labels (Platt, 1999) using Newton's method with
step halving. A histogram of the scores provides a close initial estimate, so about two passes
over the full data are enough. All models are fitted in the same passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.errors import NotConvergedError
from gatelag.evaluation.measures import MODEL_COLUMN, class_counts, filter_valid_scores
from gatelag.functions import ColumnOrName, as_column
from gatelag.functions.numbers import ratio_or_zero
from gatelag.operators.columns import alias_columns
from gatelag.operators.lookup import Lookup

INITIAL_FIT_BINS = 4096
MAX_ITERATIONS = 100
# A fit has converged once the predicted loss reduction of the next step is below this.
TOLERANCE = 1e-18
# Allowed increase in loss, since floating-point sums depend on summation order.
LOSS_TOLERANCE = 1e-12

# During fitting, the logit is gain * x + level with x = (score - centre) / spread, which keeps the
# equations well conditioned. The kept_* columns hold the best parameters and loss so far.
_STATE_SCHEMA = (
    f"{MODEL_COLUMN} string, cases bigint, target_pos double, target_neg double, centre double, spread double, "
    "gain double, level double, kept_gain double, kept_level double, kept_loss double"
)


def sigmoid(
    score: ColumnOrName, slope: Column | float, intercept: Column | float
) -> Column:
    return 1 / (1 + F.exp(-(as_column(score) * slope + intercept)))


def fit_sigmoids(scores: DataFrame) -> DataFrame:
    """Return ``slope``, ``intercept`` and fit metrics for each model with both classes and at least two distinct scores."""
    valid_scores = filter_valid_scores(scores).select(MODEL_COLUMN, "y", "score")
    state = Lookup.of(_fit_initial_estimate(valid_scores))
    for _ in range(MAX_ITERATIONS):
        state = Lookup.of(_newton_step(valid_scores, state))
        if state.table.where("NOT done").isEmpty():
            break
    else:
        raise NotConvergedError(
            f"a calibration curve has not settled after {MAX_ITERATIONS} passes"
        )
    slope = F.col("gain") / F.col("spread")
    fit_columns = {
        "slope": slope,
        "intercept": F.col("level") - slope * F.col("centre"),
        "loss": "kept_loss",
    }
    return state.table.select(
        MODEL_COLUMN, "cases", *alias_columns(fit_columns), "mean_calibrated"
    )


def apply_sigmoids(scores: DataFrame, sigmoid_params: Lookup) -> DataFrame:
    """Add a ``calibrated`` probability, keeping only the valid rows of models that have a fitted sigmoid."""
    joined_df = sigmoid_params.view(
        lambda table: table.select(MODEL_COLUMN, "slope", "intercept")
    ).join(filter_valid_scores(scores), [MODEL_COLUMN], "inner")
    return joined_df.select(
        *scores.columns,
        sigmoid("score", F.col("slope"), F.col("intercept")).alias("calibrated"),
    )


def _fit_initial_estimate(scores: DataFrame) -> DataFrame:
    """Fit each model on its score histogram, which has at most ``INITIAL_FIT_BINS + 1`` rows."""

    def fit_histogram(bins: pd.DataFrame) -> pd.DataFrame:
        positives = bins["pos"].sum()
        negatives = bins["neg"].sum()
        score_range = bins["high"].max() - bins["low"].min()
        if not (positives and negatives and score_range):
            return pd.DataFrame()
        n_samples = positives + negatives
        targets = ((positives + 1) / (positives + 2), 1 / (negatives + 2))
        weights = (bins["pos"] + bins["neg"]).to_numpy() / n_samples
        weighted_targets = (
            bins["pos"] * targets[0] + bins["neg"] * targets[1]
        ).to_numpy() / n_samples
        mean_score = weights @ bins["score"]
        design_matrix = np.column_stack(
            [(bins["score"] - mean_score) / score_range, np.ones(len(bins))]
        )

        def log_loss(params: np.ndarray) -> float:
            return (
                weights @ np.logaddexp(0, design_matrix @ params)
                - weighted_targets @ design_matrix @ params
            )

        params = baseline_params = np.array(
            [0.0, np.log(weighted_targets.sum() / (1 - weighted_targets.sum()))]
        )
        for _ in range(MAX_ITERATIONS):
            p = np.exp(-np.logaddexp(0, -design_matrix @ params))
            gradient = design_matrix.T @ (weights * p - weighted_targets)
            step = np.linalg.lstsq(
                (design_matrix.T * weights * p * (1 - p)) @ design_matrix, gradient
            )[0]
            while log_loss(params - step) > log_loss(params) + LOSS_TOLERANCE:
                step /= 2
            params = params - step
            if gradient @ step < TOLERANCE:
                break
        return pd.DataFrame(
            [
                (
                    bins[MODEL_COLUMN].iloc[0],
                    n_samples,
                    *targets,
                    mean_score,
                    score_range,
                    *params,
                    *baseline_params,
                    log_loss(baseline_params),
                )
            ]
        )

    histogram = scores.groupBy(
        MODEL_COLUMN, F.floor(F.col("score") * INITIAL_FIT_BINS).alias("bin")
    ).agg(
        *class_counts(),
        F.avg("score").alias("score"),
        F.min("score").alias("low"),
        F.max("score").alias("high"),
    )
    return histogram.groupBy(MODEL_COLUMN).applyInPandas(fit_histogram, _STATE_SCHEMA)


def _newton_step(scores: DataFrame, state: Lookup) -> DataFrame:
    """Evaluate each model's parameters on all rows, then take a Newton step, or backtrack halfway if the loss rose."""
    state_columns = [column.split()[0] for column in _STATE_SCHEMA.split(",")][1:]
    x = (F.col("score") - F.col("centre")) / F.col("spread")
    z = F.col("gain") * x + F.col("level")
    p = 1 / (1 + F.exp(-z))
    target = F.when(F.col("y") == 1, F.col("target_pos")).otherwise(F.col("target_neg"))
    residual, curvature = p - target, p * (1 - p)
    terms = {
        "loss": F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - target * z,
        "mean_calibrated": p,
        "g_gain": residual * x,
        "g_level": residual,
        "h_gain": curvature * x * x,
        "h_both": curvature * x,
        "h_level": curvature,
    }
    means_df = (
        state.join(scores, [MODEL_COLUMN], "inner")
        .groupBy(MODEL_COLUMN)
        .agg(
            *(F.first(name).alias(name) for name in state_columns),
            *(F.avg(term).alias(name) for name, term in terms.items()),
        )
    )

    g_gain, g_level, h_gain, h_both, h_level = map(
        F.col, ("g_gain", "g_level", "h_gain", "h_both", "h_level")
    )
    determinant = h_gain * h_level - h_both * h_both
    steps = {
        "gain": ratio_or_zero(h_level * g_gain - h_both * g_level, determinant),
        "level": ratio_or_zero(h_gain * g_level - h_both * g_gain, determinant),
    }
    is_accepted = F.col("loss") <= F.col("kept_loss") + LOSS_TOLERANCE
    updates = {
        "done": is_accepted
        & (g_gain * steps["gain"] + g_level * steps["level"] < TOLERANCE)
    }
    for name in ("gain", "level", "loss"):
        updates[f"kept_{name}"] = F.when(is_accepted, F.col(name)).otherwise(
            F.col(f"kept_{name}")
        )
    for name, step in steps.items():
        updates[name] = F.when(is_accepted, F.col(name) - step).otherwise(
            (F.col(name) + F.col(f"kept_{name}")) / 2
        )
    return means_df.withColumns(updates).select(
        MODEL_COLUMN, *state_columns, "mean_calibrated", "done"
    )
