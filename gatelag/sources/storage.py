"""Utilities for Hadoop-compatible file systems and the scratch folder shared by all executors."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from gatelag.errors import InputError, MissingInputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Paths created and exclusively owned by this run. No other path is ever deleted.
_owned_paths: set[str] = set()
_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def _is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    resolved = (_resolve_path(spark, path) for path in (first, second))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(("_", "."))
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or a folder to a path that does not exist yet."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_resolve_path(spark, source),
        *_resolve_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or a folder. Folder moves are not atomic on object stores; a retry moves the remaining files."""
    fs, hadoop_path = _resolve_path(spark, target)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(_resolve_path(spark, source)[1], hadoop_path):
            raise OSError(f"could not move {source} to {target}")
    elif is_folder(spark, source):
        for name in list_names(spark, source):
            move(spark, join_path(source, name), join_path(target, name))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as a marker or a manifest."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> bool:
    """Create a JSON file atomically by renaming a hidden temporary file. Return False if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    temp_path = join_path(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    write_json(spark, temp_path, content)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_path(spark, temp_path)[1], hadoop_path
    ):
        return False
    _owned_paths.add(path)
    return True


def read_json(spark: SparkSession, path: str, what: str) -> Any:
    require_path(spark, path, what)
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return the path, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found at {path}")
    return path


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Without that setting, a session on one machine gets a temporary folder. A cluster falls back to its
    warehouse, unless that lies on one machine's disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _fallback_folder(spark)
        )
    return sc.getCheckpointDir()


def _fallback_folder(spark: SparkSession) -> str:
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.mkdtemp(prefix="gatelag-")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse or warehouse.startswith("file:"):
        raise MissingInputError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return join_path(warehouse, "gatelag-scratch")


def new_owned_path(parent: str, purpose: str) -> str:
    """Return a unique path, registered as owned by this run so that ``delete_if_owned`` can delete it."""
    path = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")
    _owned_paths.add(path)
    return path


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new path in the shared folder. It is deleted when the enclosing ``scratch_space``, if any, exits."""
    path = new_owned_path(shared_folder(spark), purpose)
    if (tracked_paths := _scratch_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def delete_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder or a published file if this run owns it. Other paths are ignored."""
    if path in _owned_paths:
        _owned_paths.discard(path)
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this thread creates inside the block and delete them on exit."""
    tracked_paths: list[str] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in tracked_paths:
            delete_if_owned(spark, path)


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder.

    The data folder is rejected because an output could overwrite an input of the same name.
    """
    if not output_dir:
        return new_scratch_folder(spark, "output")
    if _is_same_path(spark, data_dir, output_dir):
        raise InputError(f"the output folder must not be the data folder {data_dir}")
    return str(output_dir)


def claim_checkpoint_folder(rdd: JavaObject) -> str:
    """Return the folder of this run's Java RDD checkpoint, registered so that ``delete_if_owned`` can delete it."""
    path = rdd.getCheckpointFile().get()
    _owned_paths.add(path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, which preserves partitions and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
