"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Each vector is stored with its binary code. A search probes each shard's hash tables for all codes within
a Hamming radius of the query's code, then reranks the candidates by the cosine of the original vectors.

The radius needs no tuning. The Hamming distance between two codes gives a high-probability upper bound on
the cosine of their vectors, so a query's radius is the largest distance whose bound still reaches its
current k-th best score. It shrinks as the search progresses and is small when neighbours are close.
Candidates are selected by the minimum of their cosine and their upper bound, so the result depends neither
on the radius at the time they were retrieved nor on how the table is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.errors import MissingInputError
from gatelag.llm import searching, workers
from gatelag.llm.arrays import RaggedArray, steps
from gatelag.llm.binary_codes import BinaryEncoder, MultiIndex, min_angle_bounds
from gatelag.llm.searching import TopKAccumulator
from gatelag.operators.lookup import Lookup
from gatelag.sources import storage
from gatelag.sources.commits import CommitLog
from gatelag.sources.tables import materialize, table_path, write_table

CODE_BITS = 128
MISS_PROBABILITY = 0.02
SAMPLE_ROWS = 4096

_SAMPLING_RANGE = 2**40
_PAIR_BATCH_SIZE = 2**21
_VALUE_BATCH_SIZE = 2**17
_ROUNDING_TOLERANCE = 1e-9
_VERSIONS, _TABLE = "versions", "coded_vectors"


@dataclass(frozen=True)
class NeighbourIndex:
    """A binary encoder and a materialized ``table`` of ``vec_id``, ``embedding`` and ``code``.

    Both indexing and search skip rows with a null id, and vectors that are null, empty, all zero or contain
    a null or non-finite component. Duplicate rows count once, shorter vectors are zero-padded, and other
    columns are ignored.
    """

    coder: BinaryEncoder
    table: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        bits: int = CODE_BITS,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 42,
    ) -> Self:
        """Fit the rotation on at most ``sample_rows`` vectors, sampled by id hash, then index all vectors."""
        vectors = _filter_valid_embeddings(embeddings)
        count, dim = vectors.agg(
            F.count("*"), F.greatest(F.max(F.array_size("embedding")), F.lit(1))
        ).first()
        sample_size = min(sample_rows, searching.rows_per_block(dim, 1))
        id_hash = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(_SAMPLING_RANGE))
        # Prefilter to about twice the sample size so that only a few rows need to be collected and sorted.
        sample = (
            vectors.filter(id_hash < 2 * _SAMPLING_RANGE * sample_size / max(count, 1))
            .orderBy(id_hash, "vec_id")
            .limit(sample_size)
            .toArrow()
        )
        coder = BinaryEncoder.fit(
            _ScaledVectors.of(sample["embedding"], dim).units, bits, seed
        )
        return cls(coder, _with_binary_codes(vectors, coder))

    def updated(self, embeddings: DataFrame) -> Self:
        """Return a new index with these rows upserted by ``vec_id``. An invalid vector deletes its id.

        Only these rows are encoded and materialized, using the existing rotation. If their distribution has
        drifted, searches probe more buckets until the index is rebuilt. Empty input is a no-op.
        """
        changed_ids = Lookup.of(
            embeddings.select(F.col("vec_id").cast("bigint")).distinct()
        )
        vectors = _filter_valid_embeddings(embeddings)
        coder = self.coder.widened(_embedding_dimension(vectors))
        return type(self)(
            coder,
            changed_ids.join(self.table, ["vec_id"], "left_anti").unionByName(
                _with_binary_codes(vectors, coder)
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        miss_prob: float = MISS_PROBABILITY,
        block_rows: int | None = None,
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the cosine in double precision, and ties are broken by the smaller id. The vector with the
        query's own id is excluded. A true neighbour is missed with probability at most about ``miss_prob``; 0
        makes the search exhaustive. The result is empty if there are no queries or no indexed vectors.
        ``block_rows`` only affects performance.
        """
        if not 0 <= miss_prob < 0.5:
            raise ValueError(
                "the chance of a miss must be at least 0 and below one half"
            )
        valid_queries = materialize(_filter_valid_embeddings(queries).distinct())
        coder = self.coder.widened(_embedding_dimension(valid_queries))
        default_block_rows = searching.rows_per_block(coder.width, k)
        search_fn = partial(
            _search, coder, np.cos(min_angle_bounds(coder.bits, miss_prob)), k
        )
        return searching.blockwise_top_k(
            valid_queries,
            self.table,
            search_fn,
            k,
            "double",
            block_rows or default_block_rows,
        )

    def recall(
        self, queries: DataFrame, k: int, miss_prob: float = MISS_PROBABILITY
    ) -> float:
        """Return recall@k against an exhaustive search, or 1 if the queries have no neighbours."""
        exact, approximate = (
            self.search(queries, k, prob).select("query_id", "vec_id")
            for prob in (0.0, miss_prob)
        )
        return 1 - exact.exceptAll(approximate).count() / max(exact.count(), 1)

    def save(self, folder: str) -> None:
        """Save the index as a new version in ``folder``, which may be the folder it was loaded from.

        Codes are only valid with their rotation, so a single record commits both atomically. Before the commit,
        or if the save crashes, the previous version is loaded. Old versions are retained for in-flight searches.
        """
        commit_log = CommitLog(
            self.table.sparkSession, storage.join_path(folder, _VERSIONS)
        )
        previous_version = commit_log.latest().number
        version_path = storage.new_owned_path(folder, "index")
        write_table(self.table, version_path, _TABLE)
        encoder_params = {
            "centre": self.coder.centre.tolist(),
            "rotation": self.coder.rotation.tolist(),
        }
        commit_log.add(
            {"name": version_path.rpartition("/")[2], **encoder_params},
            after=previous_version,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest committed version of the index."""
        version, metadata = CommitLog(
            spark, storage.join_path(folder, _VERSIONS)
        ).latest()
        if not version:
            raise MissingInputError(f"no index has been saved at {folder}")
        coder = BinaryEncoder(
            np.array(metadata["centre"]), np.array(metadata["rotation"])
        )
        return cls(
            coder,
            spark.read.parquet(
                table_path(storage.join_path(folder, metadata["name"]), _TABLE)
            ),
        )


def _embedding_dimension(vectors: DataFrame) -> int:
    return vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 0


def _with_binary_codes(vectors: DataFrame, coder: BinaryEncoder) -> DataFrame:
    encode_udf = workers.make_arrow_udf(partial(_encode, coder), "binary")
    return materialize(vectors.distinct().withColumn("code", encode_udf("embedding")))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


@dataclass(frozen=True)
class _ScaledVectors:
    """Vectors each scaled by a power of two, which preserves cosines and avoids overflow or underflow in norms."""

    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray, width: int) -> Self:
        matrix = searching.to_padded_matrix(vectors, width, np.float64)
        np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
        )
        return cls(matrix, np.sqrt(np.square(matrix).sum(axis=1)))

    @property
    def units(self) -> np.ndarray:
        return self.matrix / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: _ScaledVectors, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the cosine of each row pair, summed independently in a fixed order so equal vectors tie exactly."""
        dot_products = [
            (self.matrix[rows[batch]] * other.matrix[other_rows[batch]]).sum(axis=1)
            for batch in steps(len(rows), _VALUE_BATCH_SIZE // self.matrix.shape[1])
        ]
        return np.concatenate(dot_products) / (
            self.norms[rows] * other.norms[other_rows]
        )


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    ).to_binary()


def _encode(coder: BinaryEncoder, embeddings: pa.Array) -> pa.Array:
    return _as_binary(
        coder.encode(_ScaledVectors.of(embeddings, coder.width).units)
    ).cast(pa.binary())


def _limit_duplicate_vectors(shard: pa.Table, width: int, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` smallest ids per distinct vector. Ties go to smaller ids, so the rest cannot rank."""
    shard = shard.sort_by("vec_id")
    group_ids = (
        _as_binary(searching.to_padded_matrix(shard["embedding"], width, np.float64))
        .dictionary_encode()
        .indices
    )
    order = np.argsort(group_ids, kind="stable")
    sorted_group_ids = group_ids.to_numpy()[order]
    return shard.take(
        order[
            np.arange(len(order)) - np.searchsorted(sorted_group_ids, sorted_group_ids)
            < max_copies
        ]
    )


def _cosine_upper_bound(
    dist_a: np.ndarray, dist_b: np.ndarray, cos_angle: np.ndarray
) -> np.ndarray:
    """Bound the cosine of two unit vectors, given their distances from the centre and the cosine of their angle there."""
    return (
        1
        + _ROUNDING_TOLERANCE
        - (dist_a**2 + dist_b**2) / 2
        + dist_a * dist_b * cos_angle
    )


def _search(
    coder: BinaryEncoder,
    alignments: np.ndarray,
    k: int,
    asked: pa.Table,
    shards: Iterator[pa.Table],
) -> pa.RecordBatch:
    """Find the top ``k`` per query. ``alignments`` maps each Hamming distance to the cosine of its minimum angle."""
    queries = _ScaledVectors.of(asked["embedding"], coder.width)
    query_codes = coder.encode(queries.units)
    query_centre_dists = coder.spreads(queries.units)
    top_k = TopKAccumulator(asked["vec_id"].to_numpy(), k, -np.inf)
    for shard in shards:
        # Keep k + 1 copies because one of them may be the query's own vector.
        shard = _limit_duplicate_vectors(shard, coder.width, k + 1)
        ids = shard["vec_id"].to_numpy()
        vectors = _ScaledVectors.of(shard["embedding"], coder.width)
        centre_dists = coder.spreads(vectors.units)
        index = MultiIndex(
            RaggedArray.of_binary(
                shard["code"].combine_chunks(), np.uint64
            ).values.reshape(len(ids), -1)
        )
        for batch in steps(
            len(asked), _PAIR_BATCH_SIZE // max(len(ids), len(alignments))
        ):
            batch_dists = query_centre_dists[batch, None]
            # The largest upper bound any vector in this shard can have, per query and Hamming distance.
            max_bounds = (
                _cosine_upper_bound(
                    batch_dists,
                    np.clip(
                        batch_dists * alignments, centre_dists.min(), centre_dists.max()
                    ),
                    alignments,
                )
                + _ROUNDING_TOLERANCE
            )
            radii = (max_bounds >= top_k.bars[batch, None]).sum(axis=1) - 1
            for query_rows, rows, hamming_dists in index.within(
                query_codes[batch], radii
            ):
                query_rows += batch.start
                scores = queries.cosines(query_rows, vectors, rows)
                upper_bounds = _cosine_upper_bound(
                    query_centre_dists[query_rows],
                    centre_dists[rows],
                    alignments[hamming_dists],
                )
                top_k.offer(
                    query_rows, ids[rows], np.minimum(scores, upper_bounds), scores
                )
                radii[:] = (max_bounds >= top_k.bars[batch, None]).sum(axis=1) - 1
    return top_k.as_batch()
