"""Data profiling: non-null counts, numeric ranges and type downcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.numbers import null_to_zero
from gatelag.operators.columns import explode_records, without_nan

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its data type and count of non-null, non-NaN values, in a single scan."""
    counts_df = without_nan(df).agg(
        F.count("*").alias("row_count"),
        F.array(*(F.count(name) for name in df.columns)).alias("filled"),
    )
    position = F.col("position")
    return counts_df.select(
        "row_count", F.posexplode("filled").alias("position", "non_null")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(df.columns)[position].alias("column_name"),
        (position + 1).alias("ordinal"),
        F.lit([dtype for _, dtype in df.dtypes])[position].alias("data_type"),
        "row_count",
        "non_null",
    )


def numeric_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its non-null count, range and ``narrow_type``, in a single scan."""
    dtypes = dict(df.dtypes)
    ranges_df = df.agg(
        *(
            F.struct(
                F.count(c).alias("n"), F.min(c).alias("low"), F.max(c).alias("high")
            ).alias(c)
            for c in columns
        )
    )

    def build_record(name: str) -> dict[str, object]:
        low = F.col(f"{name}.low")
        high = F.col(f"{name}.high")
        return {
            "column_name": name,
            "non_null": F.col(f"{name}.n"),
            "min_value": low.cast("double"),
            "max_value": high.cast("double"),
            "narrow_type": (
                _narrowest_integer_type(null_to_zero(low), null_to_zero(high))
                if dtypes[name] in INTEGER_BITS
                else "float"
            ),
        }

    return ranges_df.select(explode_records(*map(build_record, columns)))


def _narrowest_integer_type(low: Column, high: Column) -> Column:
    max_values = {dtype: 2 ** (bits - 1) - 1 for dtype, bits in INTEGER_BITS.items()}
    return F.coalesce(
        *(
            F.when((low >= -limit - 1) & (high <= limit), dtype)
            for dtype, limit in max_values.items()
        )
    )


def downcast_types(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Downcast columns to the types chosen by ``numeric_ranges``. Integer casts are lossless."""
    target_types = dict(
        ranges_df.select("column_name", "narrow_type").take(len(df.columns))
    )
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in target_types.items()}
    )
