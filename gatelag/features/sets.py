"""Named feature sets, each defining a model's preprocessing steps and feature order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.curation.validity import CODE_COLUMNS
from gatelag.features import out_of_fold
from gatelag.features.history import (
    ENCODED_FEATURES,
    DelayCounts,
    EncodedHistory,
    HistoryTables,
    TargetEncoder,
    rate_features,
)
from gatelag.features.label_codes import INDEX_FEATURES, LabelCodes
from gatelag.features.scaler import Scaler
from gatelag.features.schedule import (
    BASE_FEATURES,
    SCHEDULE_FEATURES,
    BaseFeatures,
    DepartureDelay,
    ScheduleCycles,
)
from gatelag.features.step import Step
from gatelag.functions.numbers import finite_or_null
from gatelag.operators.columns import require_columns
from gatelag.operators.concurrency import run_in_parallel, map_in_parallel
from gatelag.sources import storage

# Raw input columns required for scoring.
LEG_INPUTS = ("month", "day_of_week", *CODE_COLUMNS, "scheduled_departure")
REQUEST_INPUTS = (*LEG_INPUTS, "scheduled_arrival", "scheduled_time", "distance")

BASELINE_FEATURES = (
    *(INDEX_FEATURES[c] for c in CODE_COLUMNS),
    "month",
    "day_of_week",
    "salida_sin",
    "salida_cos",
)
SCALED_FEATURES = tuple(f"z_{name}" for name in SCHEDULE_FEATURES)
PRODUCTION_FEATURES = (*INDEX_FEATURES.values(), *SCALED_FEATURES)
LABEL_FEATURES = (*INDEX_FEATURES.values(), *SCHEDULE_FEATURES)
HISTORY_FEATURES = (*BASE_FEATURES, *ENCODED_FEATURES, *rate_features())
TARGET_ENCODED_FEATURES = (
    *(name for name in BASE_FEATURES if name != "hora_salida"),
    *ENCODED_FEATURES,
)

HISTORY_SMOOTHING = 200
RAW_HISTORY_KEY_SETS = ("AIR", "ORI", "DES", "RUTA_HORA")

_MANIFEST_FILE = "feature_set.json"
_STEP_CLASSES = {
    step_class.__name__: step_class for step_class in Step.__subclasses__()
}
SomeStep = TypeVar("SomeStep", bound=Step)


def assemble_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Assemble the features, in order, into a 32-bit float array, using 0 for absent, null or non-finite values."""
    available_columns = set(df.columns)
    values = (
        (F.col(name) if name in available_columns else F.lit(0)).cast("float")
        for name in features
    )
    # Per-column expressions use codegen, whereas a higher-order function over the array would be interpreted.
    return F.array(
        *(F.coalesce(finite_or_null(value), F.lit(0).cast("float")) for value in values)
    )


@dataclass(frozen=True)
class FeatureSet:
    """A fitted preprocessing pipeline whose ``steps`` turn the required ``inputs`` into ``features``."""

    inputs: tuple[str, ...]
    steps: tuple[Step, ...]
    features: tuple[str, ...]

    def apply(self, df: DataFrame) -> DataFrame:
        require_columns(df.columns, self.inputs, "the input of the model")
        for step in self.steps:
            df = step.apply(df)
        return df

    def with_departure_delay(self) -> FeatureSet:
        return FeatureSet(
            self.inputs,
            (*self.steps, DepartureDelay()),
            (*self.features, "departure_delay"),
        )

    def step(self, step_class: type[SomeStep]) -> SomeStep | None:
        return next((step for step in self.steps if isinstance(step, step_class)), None)

    @property
    def categories(self) -> dict[str, int]:
        """Cardinality of the label-encoded airline and airport features, including the unknown category.

        The route is never treated as categorical, as there may be one per airport pair. Its index is
        split on thresholds instead, which keeps routes with the same origin together.
        """
        encoder = self.step(LabelCodes)
        return (
            {
                INDEX_FEATURES[column]: encoder.sizes[column] + 1
                for column in CODE_COLUMNS
            }
            if encoder
            else {}
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write each step's tables, then the manifest, so the feature set is only loadable once complete."""
        steps = map_in_parallel(
            lambda step: {
                "kind": type(step).__name__,
                "settings": step.save(directory),
            },
            self.steps,
        )
        manifest = {"inputs": self.inputs, "features": self.features, "steps": steps}
        storage.write_json(
            spark, storage.join_path(directory, _MANIFEST_FILE), manifest
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        manifest = storage.read_json(
            spark,
            storage.join_path(directory, _MANIFEST_FILE),
            "the saved preprocessors",
        )
        steps = (
            _STEP_CLASSES[step["kind"]].load(spark, directory, step["settings"])
            for step in manifest["steps"]
        )
        return cls(tuple(manifest["inputs"]), tuple(steps), tuple(manifest["features"]))


def fit_scaler(train: DataFrame) -> Scaler:
    return Scaler.fit(ScheduleCycles().apply(train), SCHEDULE_FEATURES)


def production(train: DataFrame) -> FeatureSet:
    """Fit four label-encoded and ten standardised features, all available at booking time."""
    encoder, scaler = run_in_parallel(
        lambda: LabelCodes.fit(train), lambda: fit_scaler(train)
    )
    return FeatureSet(
        REQUEST_INPUTS, (encoder, ScheduleCycles(), scaler), PRODUCTION_FEATURES
    )


def fit_departure_aware_features(train: DataFrame) -> FeatureSet:
    """Fit the production features without scaling, plus the departure delay."""
    return FeatureSet(
        REQUEST_INPUTS, (LabelCodes.fit(train), ScheduleCycles()), LABEL_FEATURES
    ).with_departure_delay()


def fit_baseline_features(flights: DataFrame) -> FeatureSet:
    """Fit seven baseline features: label-encoded airline and airports, month, weekday and cyclical departure time."""
    return FeatureSet(
        LEG_INPUTS,
        (LabelCodes.fit(flights, CODE_COLUMNS), BaseFeatures()),
        BASELINE_FEATURES,
    )


def with_history(train: DataFrame) -> FeatureSet:
    """Fit 23 features: the base features, target encodings, and historical delay rates and flight counts."""
    counts = DelayCounts.of(train)
    # Join history first: after nulls are filled with 0, a missing hour would be treated as midnight.
    steps = (
        EncodedHistory(
            TargetEncoder.of(counts, HISTORY_SMOOTHING), HistoryTables.of(counts)
        ),
        BaseFeatures(),
    )
    return FeatureSet(LEG_INPUTS, steps, HISTORY_FEATURES)


def fit_target_encoded_features(train: DataFrame) -> FeatureSet:
    """Fit base features and target encodings for a model trained on out-of-fold encodings."""
    encoder = TargetEncoder.of(DelayCounts.of(train), out_of_fold.SMOOTHING)
    return FeatureSet(LEG_INPUTS, (encoder, BaseFeatures()), TARGET_ENCODED_FEATURES)


def fit_encoding_variants(train: DataFrame) -> dict[str, FeatureSet]:
    """Fit three feature sets that share the ten schedule features but differ in categorical encoding."""
    label_encoder, counts = run_in_parallel(
        lambda: LabelCodes.fit(train), lambda: DelayCounts.of(train)
    )
    target_steps = (TargetEncoder.of(counts, out_of_fold.SMOOTHING), ScheduleCycles())
    history = HistoryTables.of(counts, RAW_HISTORY_KEY_SETS, "raw_rate")
    features = (*SCHEDULE_FEATURES, *ENCODED_FEATURES)
    return {
        "label": FeatureSet(
            REQUEST_INPUTS, (label_encoder, ScheduleCycles()), LABEL_FEATURES
        ),
        "target": FeatureSet(REQUEST_INPUTS, target_steps, features),
        "target_history": FeatureSet(
            REQUEST_INPUTS,
            (*target_steps, history),
            (*features, *rate_features(RAW_HISTORY_KEY_SETS)),
        ),
    }
