"""Splits, encoders and feature matrices, each as a table that can be inspected or passed to other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelag.curation.derived import ensure_columns
from gatelag.curation.validity import CODE_COLUMNS
from gatelag.features import label_codes, schedule, sets, splits
from gatelag.features.history import (
    ENCODED_FEATURES,
    DelayCounts,
    HistoryTables,
    TargetEncoder,
    rate_features,
)
from gatelag.features.out_of_fold import SMOOTHING, encode_out_of_fold
from gatelag.features.route_hours import (
    ROUTE_HOUR_FEATURES,
    compute_route_hour_history,
    with_route_hour_history,
)
from gatelag.features.sets import FeatureSet
from gatelag.features.splits import LABEL_COLUMN
from gatelag.operators.lookup import Lookup
from gatelag.plans.inputs import load_flights, load_with_coordinates
from gatelag.serving import requests
from gatelag.sources.storage import join_path, resolve_output_folder
from gatelag.sources.tables import read_table, write_table

FLIGHT_KEY_COLUMNS = ("month", "day", *CODE_COLUMNS, "scheduled_departure")
RAW_NUMERIC_COLUMNS = tuple(
    name for name in sets.REQUEST_INPUTS if name not in CODE_COLUMNS
)


def _load_training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.filter_by_split(load_flights(spark, data_dir), "train")


def temporal_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labelled flights partitioned by split (months 1-9 and 10-12), and return each split's size and delay rate."""
    flights = splits.split_by_month(load_flights(spark, data_dir))
    output_df = flights.select(
        *dict.fromkeys((*FLIGHT_KEY_COLUMNS, *sets.REQUEST_INPUTS)),
        "departure_delay",
        LABEL_COLUMN,
        "split",
    )
    written_df = write_table(
        output_df,
        resolve_output_folder(spark, data_dir, output_dir),
        "flights_by_split",
        partition_by=["split"],
    )
    return splits.compute_split_sizes(written_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight to a reproducible 80/20 split, stratified by the delay label."""
    return splits.split_at_random(
        splits.with_label(load_flights(spark, data_dir)).select(
            *FLIGHT_KEY_COLUMNS, LABEL_COLUMN
        )
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and the resulting class weights used in training."""
    return splits.compute_class_weights(load_flights(spark, data_dir))


def numeric_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all columns of the upcoming flights as numbers, for estimators that require numeric input."""
    return label_codes.to_numeric(
        read_table(spark, data_dir, "upcoming_flights", ["leg_id"])
    )


def complete_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build base features for upcoming flights, imputing missing values so that every flight can be scored."""
    legs = schedule.with_leg_features(
        read_table(spark, data_dir, "upcoming_flights", ["leg_id"])
    )
    return legs.select(
        "leg_id", "ruta", *schedule.BASE_FEATURES, "best_distance", "distance_unit"
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's great-circle distance, scheduled speed, absolute departure delay and half-hour buckets."""
    return ensure_columns(
        load_with_coordinates(spark, data_dir), *schedule.INTERACTION_FEATURES
    ).select(
        *(
            "origin_airport",
            "destination_airport",
            "bucket_30_salida",
            "bucket_30_llegada",
        ),
        *(
            "scheduled_time",
            "departure_delay",
            "distancia_hav",
            "dist_t_p",
            "abs_dep_delay",
        ),
    )


def label_encoder_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode airlines, airports and routes, and save the training split's encoder for scoring."""
    classes = Lookup.of(
        label_codes.index_categories_by_split(
            splits.split_by_month(load_flights(spark, data_dir))
        )
    )
    encoder = FeatureSet(
        CODE_COLUMNS,
        (label_codes.build_training_encoder(classes),),
        (*label_codes.INDEX_FEATURES.values(),),
    )
    encoder.save(
        spark,
        join_path(resolve_output_folder(spark, data_dir, output_dir), "label_encoder"),
    )
    return classes.table


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the mean and standard deviation of the production model's ten numeric features."""
    folder = join_path(resolve_output_folder(spark, data_dir, output_dir), "scaler")
    scaler = sets.fit_scaler(_load_training_flights(spark, data_dir))
    FeatureSet(
        RAW_NUMERIC_COLUMNS, (schedule.ScheduleCycles(), scaler), sets.SCALED_FEATURES
    ).save(spark, folder)
    return write_table(scaler.as_table(spark), folder, "statistics")


def production_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production model's 14 features for training and validation flights, fitting on the training split only."""
    flights = splits.split_by_month(load_flights(spark, data_dir))
    feature_set = sets.production(splits.filter_by_split(flights, "train"))
    return feature_set.apply(flights).select(
        "split", LABEL_COLUMN, *RAW_NUMERIC_COLUMNS, *feature_set.features
    )


def request_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build the production model's features for accepted requests using the saved encoders and scaler.

    If ``model_dir`` is omitted, the encoders and scaler are first fitted on the training months and saved.
    """
    if model_dir is None:
        model_dir = join_path(
            resolve_output_folder(spark, data_dir, output_dir), "production_features"
        )
        sets.production(_load_training_flights(spark, data_dir)).save(spark, model_dir)
    feature_set = FeatureSet.load(spark, model_dir)
    deduplicated_requests = requests.once_each(
        requests.check_requests(read_table(spark, data_dir, "api_requests"))
    )
    return feature_set.apply(requests.accepted_requests(deduplicated_requests)).select(
        "request_id", *feature_set.features
    )


def target_encoding_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save smoothed delay rates per airline, airport and route, with a default for unseen categories."""
    encoder = TargetEncoder.of(
        DelayCounts.of(_load_training_flights(spark, data_dir)), SMOOTHING
    )
    return encoder.write_maps(resolve_output_folder(spark, data_dir, output_dir))


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each flight's codes with out-of-fold delay rates to prevent label leakage."""
    flights = splits.with_label(load_flights(spark, data_dir)).select(
        *FLIGHT_KEY_COLUMNS, LABEL_COLUMN
    )
    return encode_out_of_fold(flights).select(
        *flights.columns, "fold", *ENCODED_FEATURES
    )


def history_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the five tables of historical delay rate and volume, then reload and return them."""
    folder = join_path(resolve_output_folder(spark, data_dir, output_dir), "history")
    history = HistoryTables.of(DelayCounts.of(_load_training_flights(spark, data_dir)))
    FeatureSet(
        (*CODE_COLUMNS, "scheduled_departure"), (history,), rate_features()
    ).save(spark, folder)
    return FeatureSet.load(spark, folder).step(HistoryTables).as_table()


def route_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the historical delay rate, volume and mean delay for each upcoming flight's route and hour."""
    history = Lookup.of(
        compute_route_hour_history(_load_training_flights(spark, data_dir))
    )
    legs = with_route_hour_history(
        read_table(spark, data_dir, "upcoming_flights", ["leg_id"]), history
    )
    return legs.select("leg_id", *ROUTE_HOUR_FEATURES)


def history_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history model's 23 features for training and validation flights."""
    flights = splits.split_by_month(load_with_coordinates(spark, data_dir))
    feature_set = sets.with_history(splits.filter_by_split(flights, "train"))
    return feature_set.apply(flights).select(
        "split", *CODE_COLUMNS, LABEL_COLUMN, *feature_set.features
    )
