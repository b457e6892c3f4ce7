"""Binary codes for unit vectors, learned by iterative quantisation (ITQ) and searched by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist
from typing import Self

import numpy as np

from gatelag.llm.arrays import RaggedArray, lengths_to_offsets

WORD_BITS = 64
_ITERATIONS = 25


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a unit vector as its sign bits after subtracting ``centre`` and applying ``rotation``."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, bits: int, seed: int) -> Self:
        """Fit by alternately updating the codes and their best-fit rotation, starting from a random rotation."""
        if bits < WORD_BITS or bits % WORD_BITS:
            raise ValueError(f"a code takes a multiple of {WORD_BITS} bits")
        # Duplicates would bias the centre and the hyperplanes.
        unit_vectors = np.unique(unit_vectors, axis=0)
        centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        centred = unit_vectors - centre
        initial_rotation = rotation = _nearest_rotation(
            np.random.default_rng(seed).standard_normal((len(centre), bits))
        )
        for _ in range(_ITERATIONS):
            # The initial rotation regularises directions that a small sample leaves unconstrained.
            rotation = _nearest_rotation(
                centred.T @ np.sign(centred @ rotation) + initial_rotation
            )
        return cls(centre, rotation)

    @property
    def width(self) -> int:
        return len(self.centre)

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def widened(self, width: int) -> BinaryEncoder:
        """Return an encoder zero-padded to ``width`` dimensions, so the extra components are ignored."""
        padding = max(width - self.width, 0)
        return BinaryEncoder(
            np.pad(self.centre, (0, padding)),
            np.pad(self.rotation, ((0, padding), (0, 0))),
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        return np.packbits(
            (unit_vectors - self.centre) @ self.rotation > 0, axis=1
        ).view(np.uint64)

    def spreads(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Euclidean distance from the centre."""
        return np.linalg.norm(unit_vectors - self.centre, axis=1)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def min_angle_bounds(bits: int, miss_probability: float) -> np.ndarray:
    """Return a lower bound on the angle for each Hamming distance, at confidence ``1 - miss_probability``.

    A hyperplane separates two vectors with probability ``angle / pi``. The bound is the lower end of the Wilson
    score interval for that probability, discounting one differing bit because the interval is too narrow near zero.
    """
    if not miss_probability:
        return np.zeros(bits + 1)
    z = NormalDist().inv_cdf(1 - miss_probability)
    distances = np.maximum(np.arange(bits + 1) - 1, 0)
    margin = z * np.sqrt(distances * (bits - distances) / bits + z**2 / 4)
    return np.pi * np.maximum(distances + z**2 / 2 - margin, 0) / (bits + z**2)


class MultiIndex:
    """Multi-index hashing: splits codes into substrings and builds one hash table per substring.

    Search step ``t`` probes table ``t % tables`` for keys at Hamming distance ``t // tables`` from the
    query's key. Each step that misses a code implies one more differing bit, so by the pigeonhole
    principle the steps up to ``t`` retrieve every code within radius ``t``.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.words = np.ascontiguousarray(codes.T)
        # Size the keys so that each bucket holds only a few codes.
        self.key_bits = int(np.clip(len(codes).bit_length() - 3, 4, 16))
        self.tables = [
            RaggedArray(
                np.argsort(keys, kind="stable"),
                lengths_to_offsets(np.bincount(keys, minlength=2**self.key_bits)),
            )
            for keys in self._substrings(codes)
        ]

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        """Return one row of keys per table. Leftover bits are not indexed but still count towards the distance."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        num_tables = bits.shape[1] // self.key_bits
        substrings = bits[:, : num_tables * self.key_bits].reshape(
            len(codes), num_tables, self.key_bits
        )
        return (substrings @ (1 << np.arange(self.key_bits, dtype=np.uint16))).T

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, code indices and Hamming distances, once for each code within a query's radius.

        Results are batched by search step, and the caller may shrink ``radii`` in place between steps.
        """
        num_codes = self.words.shape[1]
        keys = self._substrings(queries).astype(np.intp)
        unseen = np.ones(len(queries) * num_codes, dtype=bool)
        step = 0
        while len(active_queries := np.flatnonzero(radii >= step)):
            flips, table_idx = divmod(step, len(self.tables))
            masks = _bit_flip_masks(self.key_bits, flips)
            hits = self.tables[table_idx].take(
                (keys[table_idx, active_queries, None] ^ masks).ravel()
            )
            query_idx = np.repeat(
                active_queries,
                np.diff(hits.offsets[np.arange(len(active_queries) + 1) * len(masks)]),
            )
            pair_ids = query_idx * num_codes + hits.values
            new_hits = np.flatnonzero(unseen.take(pair_ids))
            unseen[pair_ids.take(new_hits)] = False
            query_idx = query_idx.take(new_hits)
            code_idx = hits.values.take(new_hits)
            distances = np.zeros(len(new_hits), dtype=np.int16)
            for query_words, code_words in zip(queries.T, self.words, strict=True):
                distances += np.bitwise_count(
                    query_words.take(query_idx) ^ code_words.take(code_idx)
                )
            matches = np.flatnonzero(distances <= radii.take(query_idx))
            if len(matches):
                yield query_idx[matches], code_idx[matches], distances[matches]
            step += 1


@cache
def _bit_flip_masks(bits: int, flips: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(2**bits)) == flips)
