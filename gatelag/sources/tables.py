"""Read and write Parquet and CSV tables.

Table ``name`` is stored in its folder as ``name.parquet`` or ``name.csv``, either a file or a folder of
files. Jobs write in the same layout, so one job's output folder can be the next one's input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gatelag.errors import InputError, MissingInputError
from gatelag.functions.numbers import parse_number
from gatelag.operators.columns import require_columns
from gatelag.sources import storage
from gatelag.sources.manifest import ADDED_BY_COLUMN, Manifest
from gatelag.sources.schemas import TABLES, Schema, to_ddl

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
# Spark would otherwise match the columns of later files by position, and pad or truncate malformed rows.
STRICT_CSV_OPTIONS = {
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "columnPruning": "false",
}
# CSV files with line breaks in quoted fields are not splittable, so multiline parsing is enabled only for the
# small catalogues, for exports (which span many files and have a marker file), and when this setting is true.
MULTILINE_SETTING = "spark.gatelag.csv.multiLine"
MULTILINE_TABLES = ("airlines.csv", "airports.csv")
_EXPORT_MARKER = "_MULTILINE"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task falls back to sorting at this many open files. The curated table needs one per month, two when streaming.
MAX_OPEN_FILES = 32
# Each open file buffers one row group in memory.
ROW_GROUP_BYTES = 16 * 2**20


def table_path(folder: str, name: str, extension: str = "parquet") -> str:
    return storage.join_path(folder, f"{name}.{extension}")


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    candidates = (
        table_path(folder, name, extension) for extension in ("parquet", "csv")
    )
    return next((path for path in candidates if storage.exists(spark, path)), None)


def locate_table(spark: SparkSession, folder: str, name: str) -> str:
    path = find_table(spark, folder, name)
    if path is None:
        raise MissingInputError(
            f"table '{name}' not found: {folder} holds neither {name}.parquet nor {name}.csv"
        )
    return path


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    required: Iterable[str] | None = None,
    first_rows: int | None = None,
) -> DataFrame:
    """Read a table, casting columns to their declared types and lowercasing their names.

    Raises if any ``required`` column (by default, any declared column) is missing. Undeclared
    columns keep their stored types. CSV reads fail on mismatched file headers and on rows
    with too few or too many fields.

    ``first_rows`` limits a CSV read to that many rows, taking the files in name order.
    """
    path = locate_table(spark, folder, name)
    if first_rows is not None:
        return _cast_to_schema(
            _read_first_rows(spark, path, name, required, first_rows), TABLES[name]
        )
    df, read_schema = _inspect_schema(spark, path, name, required)
    if df is None or df.dtypes != list(read_schema.items()):
        df = _load_table(spark.read, path, read_schema)
    return _cast_to_schema(
        df.drop(ADDED_BY_COLUMN) if ADDED_BY_COLUMN in read_schema else df, TABLES[name]
    )


def _read_first_rows(
    spark: SparkSession,
    path: str,
    name: str,
    required: Iterable[str] | None,
    limit: int,
) -> DataFrame:
    """Read the first ``limit`` rows, scanning each file's splits in order in one task. Later files are not opened."""
    if limit < 0 or not path.endswith(".csv"):
        raise InputError(
            f"cannot read the first {limit} rows of {path}: that takes a CSV table and a count from 0 up"
        )
    is_folder = storage.is_folder(spark, path)
    files = (
        [storage.join_path(path, file) for file in storage.list_names(spark, path)]
        if is_folder
        else [path]
    )
    read_schema, dfs = None, []
    for file in filter(lambda file: storage.size_in_bytes(spark, file), files):
        read_schema = (
            read_schema or _inspect_schema(spark, path, name, required, file)[1]
        )
        dfs.append(
            materialize(
                _load_table(spark.read, path, read_schema, file)
                .coalesce(1)
                .limit(limit)
            )
        )
        limit -= dfs[-1].count()
        if not limit:
            break
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else _load_table(spark.read, path, TABLES[name])
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    required: Iterable[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, with the same validation and types as ``read_table``."""
    path = locate_table(spark, folder, name)
    if Manifest.read(spark, path).number:
        raise InputError(
            f"{path} is a log whose files get merged, so following those would repeat its rows"
        )
    _, read_schema = _inspect_schema(spark, path, name, required)
    if not storage.is_folder(spark, path):
        # The file source requires a folder or a glob; braces turn a single file name into a glob.
        path = table_path(folder, f"{{{name}}}", path.rpartition(".")[2])
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return _cast_to_schema(_load_table(reader, path, read_schema), TABLES[name])


def _inspect_schema(
    spark: SparkSession,
    path: str,
    name: str,
    required: Iterable[str] | None,
    file: str | None = None,
) -> tuple[DataFrame | None, Schema]:
    """Return the table as inferred from a Parquet footer or CSV header (``None`` without files) and its read schema.

    Timestamps are stored without a time zone. Reading them as ``timestamp`` interprets them as UTC, whereas
    a later cast would use the session time zone.
    """
    declared_schema = TABLES[name]
    try:
        df = _load_table(spark.read, path, file=file)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None, declared_schema
        raise
    stored_schema = {column.lower(): dtype for column, dtype in df.dtypes}
    require_columns(
        stored_schema,
        declared_schema if required is None else required,
        f"table '{name}' at {path}",
    )
    return df, stored_schema | {
        column: "timestamp"
        for column in stored_schema
        if declared_schema.get(column) == "timestamp"
    }


def _load_table(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: Schema | None = None,
    file: str | None = None,
) -> DataFrame:
    """Load the table at ``path``, or a single CSV ``file`` of it. For a log, load only the files in its manifest."""
    reader = reader.schema(to_ddl(schema)) if schema else reader
    if path.endswith(".csv"):
        return reader.options(
            **CSV_OPTIONS, **STRICT_CSV_OPTIONS, multiLine=_is_multiline_csv(path)
        ).csv(file or path)
    manifest = Manifest.read(SparkSession.active(), path)
    return reader.parquet(
        *(
            [log_file.path(path) for log_file in manifest.files]
            if manifest.number
            else [path]
        )
    )


def _is_multiline_csv(path: str) -> bool:
    spark = SparkSession.active()
    is_enabled = spark.conf.get(MULTILINE_SETTING, "false").lower() == "true"
    is_export = storage.exists(spark, storage.join_path(path, _EXPORT_MARKER))
    return is_enabled or is_export or path.rpartition("/")[2] in MULTILINE_TABLES


def _cast_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns whose type differs from ``schema``. The string "930.0" is a valid int; bad values become null."""
    casts = {
        column: (
            parse_number(column, schema[column])
            if dtype == "string"
            else F.col(column).try_cast(schema[column])
        )
        for column, dtype in rows.dtypes
        if schema.get(column, dtype) != dtype
    }
    return rows.withColumns(casts) if casts else rows


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing version, and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    if partition_by:
        write_partitioned(rows, path, partition_by, "overwrite")
    else:
        rows.write.parquet(path, "overwrite")
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_partitioned(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str = "error"
) -> None:
    """Write Parquet partitioned by low-cardinality columns, using concurrent file writers to avoid a sort.

    By default Spark keeps one file open and first sorts all rows of a task, which takes many times the size
    of the task's input in memory. If the session has no concurrent writer limit, one is set for this write only.
    """
    conf = rows.sparkSession.conf
    configured_limit = conf.get(MAX_OPEN_FILES_SETTING, None)
    if configured_limit is None:
        conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        writer = rows.write.option("partitionOverwriteMode", "static").option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer.parquet(path, mode, list(partition_by))
    finally:
        if configured_limit is None:
            conf.unset(MAX_OPEN_FILES_SETTING)


def export_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write a table as UTF-8 CSV files with headers, overwriting any existing export."""
    path = table_path(folder, name, "csv")
    rows.write.options(**CSV_OPTIONS).csv(
        path, mode="overwrite", timestampFormat=CSV_TIMESTAMP_FORMAT
    )
    storage.write_text(rows.sparkSession, storage.join_path(path, _EXPORT_MARKER))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it as a scratch table in the shared folder, so it survives executor loss."""
    return write_table(
        rows, storage.new_scratch_folder(rows.sparkSession, "scratch"), "rows"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block so that several outputs can reuse it."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
