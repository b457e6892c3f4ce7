"""Shared utilities for blockwise top-k search over stored vectors.

The vectors are never shuffled. Queries are broadcast in blocks of bounded size, and each task scans its
vectors shard by shard while keeping a running top k per query. A task therefore holds one block and
one shard in memory, and emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelag.llm import workers
from gatelag.sources.tables import materialize

# Maximum number of values in a query block or a vector shard. As doubles, each takes 32 MB.
MAX_BLOCK_VALUES = 2**22

SearchFunction = Callable[[pa.Table, Iterator[pa.Table]], pa.RecordBatch]


def blockwise_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    search_fn: SearchFunction,
    k: int,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` results across all tasks as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be materialized and deduplicated. ``search_fn`` receives a block of queries and
    one task's shards, each of about ``block_rows`` rows.
    """
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    merit_rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("merit"), "vec_id")
    )
    score_rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    schema = f"query_id bigint, vec_id bigint, merit {score_type}, score {score_type}"

    def search_block(block_id: int) -> DataFrame:
        query_block = queries.filter(
            F.pmod(F.xxhash64(*queries.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_block)

        def search_partition(batches: workers.Batches) -> workers.Batches:
            if len(broadcast_queries.value):
                yield search_fn(broadcast_queries.value, _rebatch(batches, block_rows))

        try:
            top_k = (
                workers.map_batches(vectors, search_partition, schema)
                .withColumn("rank", merit_rank)
                .filter(F.col("rank") <= k)
            )
            return materialize(
                top_k.select("query_id", score_rank.alias("rank"), "vec_id", "score")
            )
        finally:
            broadcast_queries.destroy()

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def rows_per_block(width: int, k: int) -> int:
    """Return how many vectors of this width, each with ``k`` results, fit within ``MAX_BLOCK_VALUES``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return max(MAX_BLOCK_VALUES // max(width, 3 * k, 64), 1)


def _rebatch(batches: workers.Batches, batch_size: int) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        buffered = pa.Table.from_batches([*pending, batch])
        while len(buffered) >= batch_size:
            yield buffered[:batch_size]
            buffered = buffered[batch_size:]
        pending = list(filter(len, buffered.to_batches()))
    if pending:
        yield pa.Table.from_batches(pending)


def max_list_length(lists: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert lists of at most ``width`` elements to zero-padded matrix rows. Null elements become zeros."""
    matrix = np.zeros((len(lists), width), dtype=dtype)
    mask = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(lists).fill_null(0).to_numpy()
    return matrix


class TopKAccumulator:
    """Running top ``k`` vectors per query, in descending order of merit (the ranking key). Ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, min_merit: float) -> None:
        self.query_ids, self.k = query_ids, k
        self.merits, self.scores = np.full((2, len(query_ids), k), min_merit)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)
        self.offered = np.zeros(len(query_ids), dtype=np.int64)

    @property
    def bars(self) -> np.ndarray:
        """The per-query merit threshold below which a vector cannot enter the top k."""
        return self.merits[:, -1]

    def offer(
        self,
        query_rows: np.ndarray,
        ids: np.ndarray,
        merits: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge candidates into the top k of the queries indexed by ``query_rows``, skipping self-matches.

        Each vector must be offered at most once per query.
        """
        eligible = (merits >= self.bars[query_rows]) & (
            ids != self.query_ids[query_rows]
        )
        updated_rows, counts = np.unique(query_rows[eligible], return_counts=True)
        self.offered[updated_rows] += counts
        rows = np.append(np.repeat(updated_rows, self.k), query_rows[eligible])
        buffers = (self.ids, self.merits, self.scores)
        merged = [
            np.append(old[updated_rows], new[eligible])
            for old, new in zip(buffers, (ids, merits, scores), strict=True)
        ]
        order = np.lexsort((~merged[0], merged[1], rows))
        top_indices = order[np.cumsum(counts + self.k)[:, None] - 1 - np.arange(self.k)]
        for buffer, values in zip(buffers, merged, strict=True):
            buffer[updated_rows] = values[top_indices]

    def as_batch(self) -> pa.RecordBatch:
        filled = np.arange(self.k) < self.offered[:, None]
        columns = [
            np.repeat(self.query_ids, filled.sum(axis=1)),
            self.ids[filled],
            self.merits[filled],
            self.scores[filled],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "merit", "score"])
