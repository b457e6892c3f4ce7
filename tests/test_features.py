"""Test splits and encoders that depend on random folds, and feature set persistence."""

import math
import random

import numpy as np
import pytest

from gatelag.features import sets, splits
from gatelag.features.label_codes import LabelCodes, to_numeric
from gatelag.features.schedule import DepartureDelay, with_leg_features
from gatelag.features.sets import FeatureSet
from gatelag.operators.columns import literal_table
from gatelag.plans import features
from gatelag.plans.inputs import load_flights, load_with_coordinates
from tests.building import make_data_folder, make_edge_case_flights, write
from tests.comparing import assert_same_rows, rows


def assert_class_proportions(counts, expected_fraction: float) -> None:
    """Assert that each count is within five standard deviations of the expected fraction of its class."""
    class_sizes = counts.groupby(level=0).transform("sum")
    assert (
        (counts - class_sizes * expected_fraction).abs() <= 2 * np.sqrt(class_sizes) + 1
    ).all()


def test_stratified_split_preserves_rows_and_class_proportions(spark, odd_data):
    split_df = features.stratified_split(spark, odd_data)
    assert_same_rows(
        split_df.drop("split"),
        splits.with_label(load_flights(spark, odd_data)).select(*split_df.columns[:-1]),
    )
    split_pdf = split_df.toPandas()
    for column in ("delayed", "month", "airline"):
        test_counts = (
            (split_pdf.split == "test").groupby(split_pdf[column]).agg(["sum", "size"])
        )
        assert (
            (test_counts["sum"] - test_counts["size"] / 5).abs()
            <= 2 * np.sqrt(test_counts["size"]) + 1
        ).all()


def test_splits_and_folds_are_independent_of_row_order_and_partitioning(
    spark, odd_data, tmp_path
):
    flights = make_edge_case_flights()
    random.Random(0).shuffle(flights)
    for part in range(3):
        write(
            make_data_folder(tmp_path), "flights", flights[part::3], part=f"part-{part}"
        )
    for job in (features.stratified_split, features.out_of_fold_target_encoding):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, odd_data))


@pytest.mark.parametrize("fit", [sets.production, sets.with_history])
def test_reloaded_feature_set_produces_same_features(spark, odd_data, tmp_path, fit):
    flights_df = load_with_coordinates(spark, odd_data)
    fitted = fit(splits.filter_by_split(flights_df, "train"))
    fitted.save(spark, str(tmp_path))
    reloaded = FeatureSet.load(spark, str(tmp_path))
    assert (reloaded.inputs, reloaded.features) == (fitted.inputs, fitted.features)
    assert_same_rows(
        *(
            feature_set.apply(flights_df).select(*feature_set.features)
            for feature_set in (reloaded, fitted)
        )
    )


def test_saved_label_encoder_reserves_code_for_unknown_values(
    spark, odd_data, tmp_path
):
    features.label_encoder_classes(spark, odd_data, str(tmp_path))
    encoder = FeatureSet.load(spark, str(tmp_path / "label_encoder")).step(LabelCodes)
    airline_classes_df = encoder.classes.table.where("feature = 'airline'").select(
        "code", "category"
    )
    assert rows(airline_classes_df) == [
        (0, "AA"),
        (1, "BB"),
        (2, "CC"),
        (3, "<unknown>"),
    ]


def test_assemble_features_orders_columns_fills_missing_and_drops_extra(spark):
    df = literal_table(
        spark,
        [(1, math.nan, 9), (None, 1e300, 9), (2, 0.5, 9)],
        "a int, b double, extra int",
    )
    vectors = [
        vector
        for (vector,) in rows(
            df.select(sets.assemble_features(df, ["b", "absent", "a"]))
        )
    ]
    assert vectors == [[0, 0, 0], [0, 0, 1], [0.5, 0, 2]]


def test_assemble_features_uses_whole_stage_codegen(spark, capsys):
    df = spark.range(3)
    df.select(sets.assemble_features(df, ["id", "absent"])).explain()
    assert "*(1) Project" in capsys.readouterr().out


def test_missing_inputs_default_to_zero_and_existing_features_are_preserved(spark):
    schema = "month int, day_of_week int, origin_airport string, destination_airport string, minuto_dia_salida int"
    legs_df = literal_table(
        spark, [(3, None, "A", "B", 720, 0.25)], schema + ", month_sin double"
    )
    leg = DepartureDelay().apply(with_leg_features(legs_df)).first()
    assert (leg.month_sin, leg.salida_cos, leg.hora_salida) == (0.25, -1, 12)
    assert (
        leg.day_of_week,
        leg.distancia_hav,
        leg.distance_unit,
        leg.departure_delay,
    ) == (0, 0, "none", 0)


def test_to_numeric_encodes_booleans_and_strings(spark):
    df = literal_table(
        spark, [(True, "b"), (False, ""), (None, None)], "flag boolean, text string"
    )
    assert rows(to_numeric(df)) == [(0, 0), (1, 1), (None, -1)]
