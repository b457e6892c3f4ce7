"""The target label and the train/holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.curation.derived import ensure_columns
from gatelag.operators.columns import alias_columns, explode_records
from gatelag.operators.grouping import aggregate_over_groups, percent_of_total
from gatelag.operators.sampling import SEED, assign_folds

LABEL_COLUMN = "delayed"
SPLIT_MONTHS = {"train": (1, 9), "valid": (10, 12)}
TEST_SPLIT_MODULUS = 5


def with_label(flights: DataFrame) -> DataFrame:
    """Add the label: 1 for an arrival more than 15 minutes late, else 0."""
    return ensure_columns(flights, LABEL_COLUMN)


def filter_by_split(flights: DataFrame, split: str) -> DataFrame:
    """Return the flights in the ``train`` or ``valid`` split, filtering on month to allow predicate pushdown."""
    return flights.filter(F.col("month").between(*SPLIT_MONTHS[split]))


def split_by_month(flights: DataFrame) -> DataFrame:
    """Label the flights and assign each to ``train`` or ``valid``, so that models are validated on later flights."""
    month = F.col("month")
    in_range_df = flights.filter(
        month.between(SPLIT_MONTHS["train"][0], SPLIT_MONTHS["valid"][1])
    )
    split = F.when(month.between(*SPLIT_MONTHS["train"]), "train").otherwise("valid")
    return with_label(in_range_df).withColumn("split", split)


def split_at_random(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign a fifth of the rows to ``test`` and the rest to ``train`` in a reproducible, stratified split."""
    folds_df = assign_folds(df, TEST_SPLIT_MODULUS, seed)
    return folds_df.select(
        *df.columns,
        F.when(F.col("fold") == 0, "test").otherwise("train").alias("split"),
    )


def compute_split_sizes(flights: DataFrame) -> DataFrame:
    """Return the size and delay rate of each ``split_by_month`` split; there are two rows even for empty input."""

    def aggregate_split(name: str) -> Column:
        in_split = F.col("split") == name
        counts = {
            "flights": F.count_if(in_split),
            LABEL_COLUMN: F.count_if(in_split & (F.col(LABEL_COLUMN) == 1)),
        }
        return F.struct(*alias_columns({"split": F.lit(name), **counts}))

    split_counts = flights.agg(
        F.array(*map(aggregate_split, SPLIT_MONTHS)).alias("sides")
    ).select(F.inline("sides"))
    return split_counts.withColumn("delay_rate", F.try_divide(LABEL_COLUMN, "flights"))


def compute_class_weights(flights: DataFrame) -> DataFrame:
    """Compute class sizes and class-balancing weights for ``all`` flights and for the ``train`` split."""
    class_size = F.col("flights")
    is_train = F.col("month").between(*SPLIT_MONTHS["train"])
    count_aggs = {"everywhere": F.count("*"), "train": F.count_if(is_train)}
    class_counts = (
        with_label(flights).groupBy(LABEL_COLUMN).agg(*alias_columns(count_aggs))
    )
    populations = explode_records(
        {"population": "all", "flights": F.col("everywhere")},
        {"population": "train", "flights": F.col("train")},
    )
    total = aggregate_over_groups(F.sum(class_size), "population")
    weights = {
        "pct": F.bround(percent_of_total("flights", "population"), 2),
        "balanced_weight": total / (class_size * 2),
        "ratio_weight": F.greatest(
            F.col(LABEL_COLUMN) * (total - class_size) / class_size, F.lit(1.0)
        ),
    }
    return (
        class_counts.select(LABEL_COLUMN, populations)
        .filter(class_size > 0)
        .select("population", LABEL_COLUMN, "flights", *alias_columns(weights))
    )
