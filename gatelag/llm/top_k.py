"""Exact top-k inner product search using no-random-access (NRA) aggregation of sorted lists.

Vectors are shuffled once, and each block of queries scans them shard by shard. Within a shard, each
dimension is a list sorted by value and scanned from both ends, since query weights can be positive or
negative. Unread values lie between the two cursors, which gives a lower and an upper bound for every
score. A query terminates early once no vector outside its top k has an upper bound that reaches the top-k
lower bounds or the k-th score from previous shards. Exact scores are computed only for the remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.llm import searching
from gatelag.llm.arrays import steps
from gatelag.llm.searching import TopKAccumulator
from gatelag.operators.concurrency import map_in_parallel
from gatelag.sources.tables import materialize

_PAIRS_PER_BATCH = 2**19
# Shards are sorted in chunks of this many vectors so that the lists and bounds fit in the CPU cache.
_SORTED_LIST_ROWS = 8192


def quantise(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantised to an integer ``vector`` as floor(scale * x).

    Rows are dropped if the embedding is null or has a null or non-finite component. A finite
    component that overflows 64 bits after scaling raises an error.
    """
    overflow_error = F.raise_error(
        F.format_string("embedding %s does not fit 64 bits once it is scaled", "vec_id")
    )

    def quantise_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(
            (value >= -(2.0**63)) & (value < 2.0**63), F.floor(value)
        ).otherwise(overflow_error)

    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return embeddings_df.filter(is_finite).select(
        "vec_id", F.transform("embedding", quantise_component).alias("vector")
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by ``quantise``. Self-matches (same
    id) are excluded, and ties go to the smaller id. Rows with a null id or vector are dropped, duplicate
    rows are removed, extra columns are ignored, and shorter vectors are zero-padded. The result is empty
    if either input is empty. A top score that overflows 64 bits raises an error. ``block_rows`` only
    affects performance, not the result.
    """

    def prepare_input(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
        )
        return materialize(typed_df.distinct()).dropna()

    queries_df, candidates_df = map_in_parallel(prepare_input, (queries, vectors))
    width = (
        queries_df.union(candidates_df)
        .agg(F.greatest(F.max(F.array_size("vector")), F.lit(1)))
        .first()[0]
    )
    default_block_rows = searching.rows_per_block(width, k)
    return searching.blockwise_top_k(
        queries_df,
        candidates_df,
        partial(_search_partition, width, k),
        k,
        "bigint",
        block_rows or default_block_rows,
    )


class SortedLists:
    """Per-dimension lists of all vectors, sorted by descending value, along with their scan state."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.rows = np.argsort(-vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.known = np.zeros_like(vectors)
        self.unread = np.ones_like(vectors)
        self.top, self.bottom = 0, len(vectors)

    def read_on(self) -> None:
        """Advance both cursors, reading two thirds of the unread entries in every list."""
        step = math.ceil((self.bottom - self.top) / 3)
        dimensions = np.arange(self.rows.shape[1])
        for entries in (
            slice(self.top, self.top + step),
            slice(self.bottom - step, self.bottom),
        ):
            self.known[self.rows[entries], dimensions] = self.values[entries]
            self.unread[self.rows[entries], dimensions] = 0
        self.top, self.bottom = self.top + step, max(
            self.bottom - step, self.top + step
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query-vector pair."""
        partial_scores = queries @ self.known.T
        if self.top == self.bottom:
            return partial_scores, partial_scores.copy()
        cursor_products = (
            queries * self.values[self.top],
            queries * self.values[self.bottom - 1],
        )
        return (
            partial_scores + np.minimum(*cursor_products) @ self.unread.T,
            partial_scores + np.maximum(*cursor_products) @ self.unread.T,
        )

    def complete(self, rows: np.ndarray) -> np.ndarray:
        """Fill in the unread values of ``rows`` in one sequential scan and return the matrix of known values."""
        is_requested = np.zeros(len(self.rows), dtype=bool)
        is_requested[rows] = True
        entries, dimensions = np.nonzero(
            is_requested[self.rows[self.top : self.bottom]]
        )
        self.known[self.rows[self.top + entries, dimensions], dimensions] = self.values[
            self.top + entries, dimensions
        ]
        return self.known


def find_top_k_candidates(
    lists: SortedLists,
    queries: np.ndarray,
    k: int,
    thresholds: np.ndarray | None = None,
) -> np.ndarray:
    """Return ``k`` row indices per query, including every top-k vector that scores at least the query's threshold.

    Ties go to the lower row index.
    """
    num_vectors = len(lists.rows)
    # Scale scores by the number of vectors so that subtracting the row index breaks ties and makes them unique.
    queries, tie_break = queries * num_vectors, np.arange(num_vectors).astype(
        queries.dtype
    )
    top_rows = np.empty((len(queries), k), dtype=np.intp)
    is_resolved = np.zeros(len(queries), dtype=bool)
    while not is_resolved.all():
        lists.read_on()
        pending = np.flatnonzero(~is_resolved)
        for batch in (
            pending[chunk]
            for chunk in steps(len(pending), _PAIRS_PER_BATCH // num_vectors)
        ):
            lower, upper = (bound - tie_break for bound in lists.bounds(queries[batch]))
            is_candidate = (
                upper
                >= np.partition(lower, num_vectors - k, axis=1)[
                    :, num_vectors - k, None
                ]
            )
            if thresholds is not None:
                is_candidate &= (
                    upper
                    > (thresholds[batch, None].astype(queries.dtype) - 1) * num_vectors
                )
            is_resolved[batch] = done = is_candidate.sum(axis=1) <= k
            top_rows[batch[done]] = np.sort(
                np.argpartition(upper[done], num_vectors - k, axis=1)[
                    :, num_vectors - k :
                ]
            )
    return top_rows


def _search_partition(
    width: int, k: int, asked: pa.Table, shards: Iterator[pa.Table]
) -> pa.RecordBatch:
    query_matrix = searching.to_padded_matrix(asked["vector"], width, np.int64)
    accumulator = TopKAccumulator(asked["vec_id"].to_numpy(), k, np.iinfo(np.int64).min)
    for batch in (
        shard[chunk].sort_by("vec_id")
        for shard in shards
        for chunk in steps(len(shard), _SORTED_LIST_ROWS)
    ):
        queries, vectors = _to_exact_dtype(
            query_matrix, searching.to_padded_matrix(batch["vector"], width, np.int64)
        )
        lists = SortedLists(vectors)
        # Fetch k + 1 candidates, since one of them may be a self-match.
        top_rows = find_top_k_candidates(
            lists, queries, min(k + 1, len(vectors)), accumulator.bars
        )
        known_values = lists.complete(top_rows)
        scores = np.concatenate(
            [(known_values[rows] * queries).sum(axis=1) for rows in top_rows.T]
        ).astype(np.int64)
        query_indices = np.tile(np.arange(len(queries)), top_rows.shape[1])
        accumulator.offer(
            query_indices,
            batch["vec_id"].to_numpy()[top_rows.T.ravel()],
            scores,
            scores,
        )
    return accumulator.as_batch()


def _to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to float64 (fastest to multiply) if all sums stay exact, otherwise to Python integers."""
    max_product = math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in (queries, vectors)
    )
    dtype = (
        np.float64
        if (max_product * vectors.shape[1] + 1) * len(vectors) < 2**53
        else object
    )
    return queries.astype(dtype), vectors.astype(dtype)
