"""Parsing of CSV extracts whose headers vary between files.

The input has one row per text line: ``file_name``, ``line_no`` and ``line``. Headers are aggregated
into a lookup table with one row per file, so even the largest file is parsed in parallel within
its existing partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.dates import month_of_date
from gatelag.functions.numbers import parse_number
from gatelag.operators.columns import alias_columns, with_column_computed_once
from gatelag.operators.lookup import Lookup
from gatelag.sources.schemas import FLIGHTS

# The columns to load, and the subset a file must have to be usable for training.
SELECTED_COLUMNS = (
    "MONTH",
    "DAY_OF_WEEK",
    "AIRLINE",
    "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE",
    "SCHEDULED_ARRIVAL",
    "SCHEDULED_TIME",
    "DISTANCE",
    "DEPARTURE_DELAY",
    "ARRIVAL_DELAY",
)
REQUIRED_COLUMNS = (
    "MONTH",
    "AIRLINE",
    "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE",
    "ARRIVAL_DELAY",
)
# Fallback used to derive the month when MONTH is missing.
DATE_COLUMN = "FL_DATE"

# Match one field and its trailing comma. A quote is only special at the start of a field. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of line length.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'({_QUOTED_PATTERN}[^,]*+|(?!")[^,]*+),'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})++\z"
_QUOTED_FIELD_PATTERN = rf"(?s)\A{_QUOTED_PATTERN}(.*)"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; null on an unclosed quote. Most lines have no quotes and take a fast path."""
    terminated_line = F.concat(line, F.lit(","))
    parsed_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN), 1), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(_VALID_LINE_PATTERN), parsed_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(field)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` (its lowest-numbered line), column ``names`` and non-empty line count."""
    header = F.col("header")
    files_df = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        F.min_by("line", "line_no").alias("header"),
        F.count_if(F.col("line") != "").alias("filled_lines"),
    )
    # After an unclosed quote, the rest of the header is treated as a single column name.
    return files_df.withColumn(
        "names",
        F.coalesce(split_fields(header), split_fields(F.concat(header, F.lit('"')))),
    )


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file with its present and missing columns and the index of each column."""
    header, names = F.col("header"), F.col("names")
    available = F.when(
        F.array_contains(names, DATE_COLUMN), F.array_append(names, "MONTH")
    ).otherwise(names)
    missing_required = F.array_except(F.lit(list(REQUIRED_COLUMNS)), available)
    return extract_headers(lines).select(
        "file_name",
        "header_line_no",
        F.size(names).alias("header_fields"),
        (F.col("filled_lines") - (header != "").cast("int")).alias("data_lines"),
        F.array_join(
            F.array_intersect(F.lit(list(SELECTED_COLUMNS)), names), ","
        ).alias("present"),
        F.array_join(F.array_except(F.lit(list(SELECTED_COLUMNS)), names), ",").alias(
            "missing"
        ),
        F.array_join(missing_required, ",").alias("missing_required"),
        (F.size(missing_required) == 0).alias("usable"),
        *(
            (F.array_position(names, name) - 1)
            .cast("int")
            .alias(_index_column_name(name))
            for name in (*SELECTED_COLUMNS, DATE_COLUMN)
        ),
    )


def _index_column_name(header_name: str) -> str:
    return f"{header_name.lower()}_at"


def split_lines(lines: DataFrame, layouts: Lookup) -> DataFrame:
    """Split the data lines of usable files into ``fields``, recording any parse error in ``problem``."""
    line, fields = F.col("line"), F.col("fields")
    usable_layouts = layouts.view(
        lambda table: table.filter("usable").drop(
            "present", "missing", "missing_required"
        )
    )
    parse_error = (
        F.when(line == "", "empty line")
        .when(fields.isNull(), "unclosed quote")
        .when(F.size(fields) < F.col("header_fields"), "too few fields")
        .when(F.size(fields) > F.col("header_fields"), "too many fields")
    )
    data_lines = usable_layouts.join(lines, ["file_name"], "inner").filter(
        "line_no > header_line_no"
    )
    return with_column_computed_once(
        data_lines, "fields", split_fields(line)
    ).withColumn("problem", parse_error)


def typed_columns() -> list[Column]:
    """Return expressions that cast the selected fields of a well-formed ``split_lines`` row to their schema types."""

    def get_field(header_name: str) -> Column:
        return F.get("fields", _index_column_name(header_name))

    def cast_field(header_name: str) -> Column:
        field = get_field(header_name)
        data_type = FLIGHTS[header_name.lower()]
        return (
            F.when(field != "", field)
            if data_type == "string"
            else parse_number(field, data_type)
        )

    columns = {name.lower(): cast_field(name) for name in SELECTED_COLUMNS}
    has_month = F.col(_index_column_name("MONTH")) >= 0
    return alias_columns(
        {
            **columns,
            "month": F.when(has_month, columns["month"]).otherwise(
                month_of_date(get_field(DATE_COLUMN))
            ),
        }
    )
