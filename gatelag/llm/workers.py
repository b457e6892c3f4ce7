"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.sources import storage

# Large batches amortize work done once per distinct word; other work is faster when it fits in the CPU cache.
BATCH_BYTES = 4 * 2**20
CACHE_BYTES = 2**19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_SHIP_PACKAGE_LOCK = threading.Lock()

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], pa.Array]
ColumnFunction = Callable[[Column | str], Column]


@cache
def _ship_package(application_id: str) -> None:
    """Ship the package to executors once per application. A package imported from a zip is already shipped."""
    if not _PACKAGE_DIR.is_dir():
        return
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = storage.join_path(
        storage.shared_folder(spark), f"{_PACKAGE_DIR.name}-{application_id}.zip"
    )
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def prepare_executors() -> None:
    """Make this package importable on executors and set the Arrow batch size limit if it is unset."""
    spark = SparkSession.active()
    with _SHIP_PACKAGE_LOCK:
        _ship_package(spark.sparkContext.applicationId)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string array into contiguous slices that exceed ``slice_bytes`` by less than one element."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_arrow_udf(kernel: Kernel, returns: str) -> ColumnFunction:
    """Create a UDF that applies ``kernel`` to Arrow batches.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it in a downstream filter.
    """

    def apply_kernel(values: pa.Array) -> pa.Array:
        return kernel(values)

    prepare_executors()
    return F.arrow_udf(apply_kernel, returns).asNondeterministic()


def make_text_udf(
    kernel: Kernel, returns: str, slice_bytes: int = BATCH_BYTES
) -> ColumnFunction:
    """Create a text UDF, broadcasting the kernel and its model so that each executor receives them once."""
    return _make_sliced_udf(
        SparkSession.active().sparkContext.broadcast(kernel), returns, slice_bytes
    )


@contextmanager
def borrowed_text_function(
    kernel: Kernel, returns: str, slice_bytes: int
) -> Iterator[ColumnFunction]:
    """Yield a UDF like ``make_text_udf`` and destroy its broadcast on exit to free executor memory."""
    broadcast_kernel = SparkSession.active().sparkContext.broadcast(kernel)
    try:
        yield _make_sliced_udf(broadcast_kernel, returns, slice_bytes)
    finally:
        broadcast_kernel.destroy()


def _make_sliced_udf(
    broadcast_kernel: Broadcast, returns: str, slice_bytes: int
) -> ColumnFunction:
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_kernel.value(texts[part])
                for part in slice_by_bytes(texts, slice_bytes)
            ]
        )

    return make_arrow_udf(apply_in_slices, returns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], returns: str
) -> DataFrame:
    prepare_executors()
    return df.mapInArrow(func, returns)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by ``key`` so that no group spans batches, yielding each batch with its group slices."""

    def concat_with_group_slices(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[slice]]:
        combined = pa.concat_batches(parts)
        group_ends = pc.run_end_encode(combined[key]).run_ends.to_pylist()
        return combined, [
            slice(start, end) for start, end in pairwise([0, *group_ends])
        ]

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield concat_with_group_slices([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_with_group_slices(pending)
