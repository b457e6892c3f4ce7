"""Schema inference for CSV files: every column is kept and given the narrowest type that fits all its values.

The input has one row per text line, as in ``extracts``. Lines are parsed within their existing partitions, and each
task pre-aggregates to one row per file and column, so no single task has to process a whole large or wide file.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gatelag.curation.extracts import extract_headers, split_fields
from gatelag.errors import MissingInputError
from gatelag.functions.numbers import null_to_zero, parse_number
from gatelag.operators.columns import with_column_computed_once
from gatelag.operators.concurrency import map_in_parallel
from gatelag.operators.lookup import Lookup
from gatelag.operators.ordering import running_totals, compute_slice_edges
from gatelag.sources import storage
from gatelag.sources.tables import materialize, write_table

# Cell values that are parsed as null.
NULL_MARKERS = ("", "NaN", "nan", "NA", "N/A", "n/a", "NULL", "null", "None")
# Candidate types, ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_MAX_NAME_CHARS = 100
_SCAN_LIMIT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class UntypedFiles:
    """Materialized CSV ``lines``, split into cells, and a schema ``report`` with one row per file and column.

    A valid row is a non-empty line after the header that has no unclosed quotes and the same field count
    as the header. Any other non-empty data line is malformed and has null ``cells``.
    """

    lines: DataFrame
    report: DataFrame

    @classmethod
    def load(cls, lines: DataFrame, max_rows: int | None = None) -> Self:
        """Parse all lines once. If ``max_rows`` is set, stop early after that many valid rows per file."""
        headers, parsed_df = (
            _split(lines) if max_rows is None else _split_first_rows(lines, max_rows)
        )
        scratch_dir = storage.new_scratch_folder(lines.sparkSession, "cells")
        stored_df = write_table(
            parsed_df.withColumn("file", _file_key(F.col("file_name"))),
            scratch_dir,
            "lines",
            ["file"],
        )
        return cls(
            stored_df, materialize(_build_schema_report(stored_df, headers.table))
        )

    def table(self, file_name: str) -> DataFrame:
        """Return a file's rows with the inferred schema. Empty or duplicate column names get an ordinal suffix."""
        file_schema = next(
            _iter_layouts(self.report.filter(F.col("file_name") == file_name)), None
        )
        if file_schema is None:
            raise MissingInputError(f"no file {file_name} was loaded")
        return self._typed(file_schema)

    def write_tables(self, output_dir: str) -> None:
        """Write each file as a separate table named by ``to_table_name``. Each write reads only that file's partition."""
        map_in_parallel(
            lambda file_schema: write_table(
                self._typed(file_schema),
                output_dir,
                to_table_name(file_schema.file_name),
            ),
            _iter_layouts(self.report),
        )

    def _typed(self, file_schema: Row) -> DataFrame:
        valid_df = self.lines.filter(
            (F.col("file") == _file_key(F.lit(file_schema.file_name)))
            & F.isnotnull("cells")
        )
        cast_exprs = (
            f"CAST(cells[{index}] AS {column.data_type})"
            for index, column in enumerate(file_schema.layout)
        )
        return valid_df.selectExpr(*cast_exprs).toDF(
            *_deduplicate_column_names(
                [column.column_name for column in file_schema.layout]
            )
        )


def to_table_name(file_name: str) -> str:
    """Strip ``.csv`` from a file name. Names unsafe for a directory are sanitised and hash-suffixed to avoid collisions."""
    sanitised = re.sub(r"[^A-Za-z0-9_-]+", "_", file_name.removesuffix(".csv")).lstrip(
        "_"
    )[:_MAX_NAME_CHARS]
    is_lossless = sanitised and file_name == f"{sanitised}.csv"
    return (
        sanitised
        if is_lossless
        else f"{sanitised}-{hashlib.sha256(file_name.encode()).hexdigest()[:12]}"
    )


def _file_key(file_name: Column) -> Column:
    return F.sha2(file_name, 256)


def _split(lines: DataFrame) -> tuple[Lookup, DataFrame]:
    """Return the file headers and the non-empty data lines parsed into ``cells`` (null for malformed lines)."""
    headers = Lookup.of(
        extract_headers(lines).select("file_name", "header_line_no", "names")
    )
    field_counts = headers.view(
        lambda table: table.withColumn("width", F.array_size("names")).drop("names")
    )
    data_lines = field_counts.join(lines, ["file_name"], "inner").filter(
        "line_no > header_line_no AND line != ''"
    )
    cells = F.transform(
        "fields", lambda field: F.when(~field.isin(*NULL_MARKERS), field)
    )
    return headers, with_column_computed_once(
        data_lines, "fields", split_fields(F.col("line"))
    ).select(
        "file_name",
        "line_no",
        F.when(F.array_size("fields") == F.col("width"), cells).alias("cells"),
    )


def _split_first_rows(lines: DataFrame, max_rows: int) -> tuple[Lookup, DataFrame]:
    """Like ``_split``, but limited to ``max_rows`` valid rows per file.

    Past a file's scan limit (the ``reach`` column), only line numbers are needed. The limit starts at twice
    ``max_rows`` and grows only for files where malformed lines or numbering gaps leave too few valid rows.
    """
    line_ranges = lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_no"), F.max("line_no").alias("last_no")
    )
    scan_limits = Lookup.of(
        line_ranges.withColumn(
            "reach", F.try_multiply(F.lit(max(max_rows, 1)).cast("bigint"), F.lit(2))
        )
    )
    max_line_no = F.least(F.try_add("first_no", "reach"), "last_no")
    while True:
        # Filter on the overall maximum as a literal so that predicate pushdown can skip whole row groups.
        pruned_df = lines.filter(
            F.col("line_no") <= scan_limits.table.agg(F.max(max_line_no)).first()[0]
        )
        in_range_df = scan_limits.join(pruned_df, ["file_name"], "inner").filter(
            F.col("line_no") <= max_line_no
        )
        headers, parsed_df = _split(materialize(in_range_df.select(*lines.columns)))
        parsed_df = materialize(parsed_df)
        row_counts = scan_limits.table.join(
            parsed_df.groupBy("file_name").agg(F.count("cells").alias("rows")),
            "file_name",
            "left",
        )
        needs_more_rows = (null_to_zero("rows") < max_rows) & (
            max_line_no < F.col("last_no")
        )
        if row_counts.filter(needs_more_rows).isEmpty():
            return headers, _limit_rows_per_file(parsed_df, max_rows)
        next_limit = F.try_multiply(
            "reach", F.when(needs_more_rows, _SCAN_LIMIT_GROWTH_FACTOR).otherwise(1)
        )
        scan_limits = Lookup.of(row_counts.withColumn("reach", next_limit).drop("rows"))


def _limit_rows_per_file(parsed_df: DataFrame, max_rows: int) -> DataFrame:
    flagged_df = parsed_df.withColumn("rows", F.isnotnull("cells").cast("int"))
    numbered_df = running_totals(
        flagged_df,
        ["file_name"],
        "line_no",
        ["rows"],
        compute_slice_edges(parsed_df, "line_no"),
    )
    return numbered_df.filter(F.col("rows_running") - F.col("rows") < max_rows).select(
        *parsed_df.columns
    )


def _build_schema_report(lines: DataFrame, headers: DataFrame) -> DataFrame:
    cell, number = F.col("cell"), F.col("number")
    cells_df = lines.select(
        "file_name", F.posexplode("cells").alias("place", "cell")
    ).filter(cell.isNotNull())
    is_integer = cell.rlike(_INTEGER_PATTERN) & cell.try_cast("bigint").isNotNull()
    type_index = (
        F.when(number.isNull(), INFERRED_TYPES.index("string"))
        .when(~is_integer, INFERRED_TYPES.index("double"))
        .otherwise(0)
    )
    column_stats = (
        cells_df.withColumn("number", parse_number(cell) + 0.0)
        .groupBy("file_name", "place")
        .agg(
            F.count("*").alias("non_null"),
            F.lit(list(INFERRED_TYPES))[F.max(type_index)].alias("data_type"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )
    line_counts = lines.groupBy("file_name").agg(
        F.count("cells").alias("good"), F.count_if(F.isnull("cells")).alias("bad")
    )
    columns_df = headers.join(line_counts, "file_name", "left").select(
        "*", F.posexplode("names").alias("place", "column_name")
    )
    return columns_df.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (F.col("place") + 1).alias("ordinal"),
        "column_name",
        F.coalesce("data_type", F.lit("string")).alias("data_type"),
        null_to_zero("good").alias("row_count"),
        null_to_zero("bad").alias("bad_lines"),
        null_to_zero("non_null").alias("non_null"),
        *(
            F.when(F.col("data_type") != "string", F.col(stat)).alias(stat)
            for stat in ("min_value", "max_value")
        ),
    )


def _iter_layouts(report: DataFrame) -> Iterator[Row]:
    layout = F.sort_array(
        F.collect_list(F.struct("ordinal", "column_name", "data_type"))
    ).alias("layout")
    return report.groupBy("file_name").agg(layout).toLocalIterator()


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append the ordinal to empty or duplicate names. The comparison is case-insensitive, as in Spark."""
    seen: dict[str, str] = {}
    for ordinal, name in enumerate(names, start=1):
        while not name or name.lower() in seen:
            name = f"{name}_{ordinal}"
        seen[name.lower()] = name
    return list(seen.values())
