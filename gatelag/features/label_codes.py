"""Label encoding of categorical columns in Unicode code point order.

Unlike with ``StringIndexer``, the mapping stays in a DataFrame, so it scales to any cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.curation.derived import ensure_columns
from gatelag.curation.validity import CODE_COLUMNS
from gatelag.features.step import Step
from gatelag.functions.numbers import nan_to_null
from gatelag.operators.columns import FLOATING_TYPES, literal_table, alias_columns
from gatelag.operators.lookup import Lookup
from gatelag.operators.ordering import running_totals_by_text
from gatelag.sources.tables import write_table

# Maps each categorical column to its label-encoded feature column.
INDEX_FEATURES = {
    "airline": "airline_index",
    "origin_airport": "origin_index",
    "destination_airport": "destination_index",
    "ruta": "ruta_index",
}
UNKNOWN_CATEGORY = "<unknown>"
_CLASSES_TABLE = "label_classes"
_CLASSES_SCHEMA = "feature string, category string, code int"


def _index_categories(df: DataFrame, columns: Sequence[str]) -> Lookup:
    """Build a lookup from each ``feature`` and distinct non-null ``category`` to its zero-based ``code``."""
    categories = (
        df.unpivot([], list(columns), "feature", "category")
        .filter("category IS NOT NULL")
        .distinct()
    )
    ranked = running_totals_by_text(
        categories.withColumn("one", F.lit(1)), ["feature"], "category", ["one"]
    )
    return Lookup.of(
        ranked.select(
            "feature", "category", (F.col("one_running") - 1).cast("int").alias("code")
        )
    )


def _encode_column(
    df: DataFrame, classes: Lookup, input_column: str, output_column: str, default: int
) -> DataFrame:
    lookup_columns = alias_columns({input_column: "category", "_code": "code"})
    codes = classes.view(
        lambda table: table.filter(F.col("feature") == input_column).select(
            *lookup_columns
        )
    )
    return (
        codes.join(df, [input_column])
        .withColumn(output_column, F.coalesce("_code", F.lit(default)))
        .drop("_code")
    )


@dataclass(frozen=True)
class LabelCodes(Step):
    """Label encoder that maps each column's n known categories to 0..n-1, and unseen or null values to n."""

    classes: Lookup
    sizes: Mapping[str, int]

    @classmethod
    def fit(
        cls, flights: DataFrame, columns: Sequence[str] = tuple(INDEX_FEATURES)
    ) -> Self:
        return cls.of(
            _index_categories(
                ensure_columns(flights.select(*CODE_COLUMNS).distinct(), "ruta"),
                columns,
            ),
            columns,
        )

    @classmethod
    def of(cls, classes: Lookup, columns: Sequence[str]) -> Self:
        cardinalities = dict(
            classes.table.groupBy("feature").count().take(len(columns))
        )
        return cls(
            classes, {column: cardinalities.get(column, 0) for column in columns}
        )

    def apply(self, df: DataFrame) -> DataFrame:
        df = ensure_columns(df, *self.sizes)
        for column, size in self.sizes.items():
            df = _encode_column(df, self.classes, column, INDEX_FEATURES[column], size)
        return df

    def save(self, directory: str) -> dict[str, Any]:
        known_df = self.classes.table.filter(F.col("category") != UNKNOWN_CATEGORY)
        unknown_rows = [
            (column, UNKNOWN_CATEGORY, size) for column, size in self.sizes.items()
        ]
        write_table(
            known_df.unionByName(
                literal_table(known_df.sparkSession, unknown_rows, _CLASSES_SCHEMA)
            ),
            directory,
            _CLASSES_TABLE,
        )
        return {"sizes": dict(self.sizes)}

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, settings: dict[str, Any]
    ) -> Self:
        return cls(
            Lookup.read(spark, directory, _CLASSES_TABLE, _CLASSES_SCHEMA), **settings
        )


def index_categories_by_split(flights: DataFrame) -> DataFrame:
    """Assign two indices to every category in ``flights``, which must have a ``split`` column.

    ``train_code`` indexes the training categories only, matching ``LabelCodes`` fitted on that split.
    ``shared_code`` indexes the categories of both splits.
    """
    legs = flights.groupBy(*CODE_COLUMNS).agg(
        F.max((F.col("split") == "train").cast("int")).alias("seen")
    )
    unpivoted = ensure_columns(legs, "ruta").unpivot(
        "seen", list(INDEX_FEATURES), "feature", "category"
    )
    categories = unpivoted.groupBy("feature", "category").agg(
        F.max("seen").alias("seen"), F.lit(1).alias("one")
    )
    seen_in_train = F.col("seen") == 1
    return running_totals_by_text(
        categories, ["feature"], "category", ["seen", "one"]
    ).select(
        "feature",
        "category",
        seen_in_train.alias("seen_in_train"),
        F.when(seen_in_train, F.col("seen_running") - 1)
        .otherwise(F.col("seen_total"))
        .cast("int")
        .alias("train_code"),
        (F.col("one_running") - 1).cast("int").alias("shared_code"),
    )


def build_training_encoder(classes: Lookup) -> LabelCodes:
    """Build a label encoder from the training categories in the output of ``index_categories_by_split``."""
    columns = ("feature", "category", F.col("train_code").alias("code"))
    train_classes = classes.view(
        lambda table: table.filter("seen_in_train").select(*columns)
    )
    return LabelCodes.of(train_classes, tuple(INDEX_FEATURES))


def to_numeric(df: DataFrame) -> DataFrame:
    """Convert columns to compact numeric types, preserving their names and order.

    Strings are label-encoded, with -1 for null; booleans become 0 or 1;
    floating-point values are cast to 32 bits, with NaN replaced by null.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    numeric_df = df.withColumns(
        {
            **{
                name: nan_to_null(name).cast("float")
                for name, dtype in df.dtypes
                if dtype in FLOATING_TYPES
            },
            **{
                name: F.col(name).cast("int")
                for name, dtype in df.dtypes
                if dtype == "boolean"
            },
        }
    )
    classes = _index_categories(df, string_columns) if string_columns else None
    for name in string_columns:
        numeric_df = _encode_column(numeric_df, classes, name, name, -1)
    return numeric_df.select(*df.columns)
