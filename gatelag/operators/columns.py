"""Column validation and transformation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelag.errors import DuplicateKeyError, MissingColumnsError
from gatelag.functions import ColumnOrName, as_column
from gatelag.functions.numbers import nan_to_null

FLOATING_TYPES = ("float", "double")
MAX_DUPLICATES_SHOWN = 5


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing all missing columns, before any data is read."""
    available = set(available)
    missing = [column for column in dict.fromkeys(required) if column not in available]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )


def require_unique(df: DataFrame, message: str) -> None:
    """Raise ``DuplicateKeyError`` on duplicate rows, which would cause fan-out when used as join keys."""
    duplicates_df = df.groupBy(*df.columns).count().where("count > 1").drop("count")
    examples = duplicates_df.orderBy(*df.columns).take(MAX_DUPLICATES_SHOWN)
    if examples:
        raise DuplicateKeyError(
            f"{message}: {', '.join(' '.join(map(str, row)) for row in examples)}"
        )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in FLOATING_TYPES
        }
    )


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so that Spark cannot inline its expression into downstream filters."""
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def explode_records(*records: Mapping[str, object]) -> Column:
    """Return a generator column that expands each row into one row per record. Plain values become literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(v).alias(k) for k, v in record.items()))
                for record in records
            )
        )
    )


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow so that executors need no Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, r, strict=True)) for r in records],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)
