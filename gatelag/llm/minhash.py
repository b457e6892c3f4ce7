"""Shingling, b-bit MinHash signatures and locality-sensitive hashing (LSH) band keys."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gatelag.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    struct_array,
)

NUM_PERMUTATIONS = 256
BITS_PER_HASH = 2
ROWS_PER_BAND = 5
SIGNATURE_WORDS = NUM_PERMUTATIONS * BITS_PER_HASH // 64
# Probability that two different MinHash values are equal after truncation to BITS_PER_HASH bits.
COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH

_LOW_BITS_MASK = np.uint64(sum(1 << shift for shift in range(0, 64, BITS_PER_HASH)))
_PERMUTATION_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
        np.uint32
    )
    | 1
)
# Sized so that a batch of shingles stays in the CPU cache while all permutations are applied.
_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats texts as near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split into words on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle, and a text with no words yields none. For a pair exactly
    at the threshold, ``miss`` bounds the probability of each kind of false negative: sharing no LSH band,
    or being rejected because the signatures underestimate its similarity.
    """

    percent: int = 80
    shingle_words: int = 5
    miss: float = 1e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.bands * self.band_rows > NUM_PERMUTATIONS
        ):
            raise ValueError(
                f"{NUM_PERMUTATIONS} minima cannot find a similarity of {self.percent}% reliably"
            )

    def _bands_for(self, rows_per_band: int) -> int:
        band_match_prob = (self.percent / 100) ** rows_per_band
        return (
            1
            if band_match_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-band_match_prob))
        )

    @property
    def band_rows(self) -> int:
        """Number of MinHash values per band. Low thresholds need shorter bands to fit within ``NUM_PERMUTATIONS``."""
        return next(
            (
                rows
                for rows in range(ROWS_PER_BAND, 1, -1)
                if rows * self._bands_for(rows) <= NUM_PERMUTATIONS
            ),
            1,
        )

    @property
    def bands(self) -> int:
        return self._bands_for(self.band_rows)

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for verifying a candidate pair: the binomial ``miss`` quantile at the threshold."""
        match_prob = (
            COLLISION_PROBABILITY + (1 - COLLISION_PROBABILITY) * self.percent / 100
        )
        pmf = [
            math.comb(NUM_PERMUTATIONS, n)
            * match_prob**n
            * (1 - match_prob) ** (NUM_PERMUTATIONS - n)
            for n in range(NUM_PERMUTATIONS + 1)
        ]
        return _jaccard_from_matches(np.searchsorted(np.cumsum(pmf), self.miss) - 0.5)

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = _hash_words(texts)
        shingle_size = self.shingle_words
        shingle_counts = np.where(
            words.lengths > 0, np.maximum(words.lengths - shingle_size + 1, 1), 0
        )
        # Zero-pad each text so that a short one still fills a whole shingle.
        starts = words.offsets[:-1] + shingle_size * np.arange(len(words))
        padded = np.zeros(
            len(words.values) + shingle_size * (len(words) + 1), dtype=np.uint64
        )
        padded[concat_ranges(starts, words.lengths)] = words.values
        hashes = np.zeros(len(padded) - shingle_size, dtype=np.uint64)
        for offset in range(shingle_size):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        shingle_hashes = RaggedArray(
            mix64(hashes[concat_ranges(starts, shingle_counts)]),
            lengths_to_offsets(shingle_counts),
        )
        for row in np.flatnonzero(shingle_counts > 1):
            shingle_hashes[row].sort()
        is_first_occurrence = np.append(
            np.diff(shingle_hashes.values, prepend=shingle_hashes.values[:1]) != 0, True
        )
        is_first_occurrence[shingle_hashes.offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence)
        return RaggedArray(
            shingle_hashes.values[distinct_indices[:-1]],
            np.searchsorted(distinct_indices, shingle_hashes.offsets),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle count, 128-bit shingle set digest, band keys and signature."""
        shingle_sets = self.shingles(texts)
        minhashes = mix64(
            _compute_minhashes(shingle_sets)
            + (np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32)
        )
        band_keys = (
            minhashes[:, : self.bands * self.band_rows]
            .reshape(len(shingle_sets), self.bands, self.band_rows)
            .sum(axis=2)
        )
        low_bits = (minhashes & 2**BITS_PER_HASH - 1).reshape(
            -1, 64 // BITS_PER_HASH
        ) << np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64)
        digests = np.column_stack(
            [
                shingle_sets.reduce(np.add, shingle_sets.values),
                shingle_sets.reduce(np.add, mix64(shingle_sets.values)),
            ]
        )
        row_offsets = np.arange(len(shingle_sets) + 1)
        return struct_array(
            n_shingles=shingle_sets.lengths,
            digest=RaggedArray(digests.ravel(), 2 * row_offsets)
            .to_binary()
            .cast(pa.binary()),
            bands=RaggedArray(
                band_keys.view(np.int64).ravel(), self.bands * row_offsets
            ).to_lists(),
            signature=RaggedArray(low_bits.sum(axis=1), SIGNATURE_WORDS * row_offsets)
            .to_binary()
            .cast(pa.binary()),
        )


SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, signature binary"
)


def unpack_signatures(signatures: pa.Array) -> np.ndarray:
    return RaggedArray.of_binary(signatures, np.uint64).values.reshape(
        -1, SIGNATURE_WORDS
    )


def estimate_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the pairwise Jaccard similarities between the signatures in ``left`` and ``right``."""
    mismatches = np.zeros((len(left), len(right)), dtype=np.uint16)
    for word_index in range(SIGNATURE_WORDS):
        diff_bits = left[:, word_index, None] ^ right[:, word_index]
        for _ in range(BITS_PER_HASH - 1):
            diff_bits |= diff_bits >> 1
        mismatches += np.bitwise_count(diff_bits & _LOW_BITS_MASK)
    return _jaccard_from_matches(NUM_PERMUTATIONS - mismatches)


def _jaccard_from_matches(num_matches: np.ndarray | float) -> np.ndarray | float:
    return (num_matches / NUM_PERMUTATIONS - COLLISION_PROBABILITY) / (
        1 - COLLISION_PROBABILITY
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    text_bytes = RaggedArray.of_binary(texts)
    delimited = np.insert(text_bytes.values, text_bytes.offsets[1:], ord(" "))
    lowercased = np.frombuffer(delimited.tobytes().lower(), np.uint8)
    is_word_byte = (lowercased != ord(" ")) & (
        (lowercased < ord("\t")) | (lowercased > ord("\r"))
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    offsets = np.searchsorted(
        starts, text_bytes.offsets + np.arange(len(text_bytes) + 1)
    )
    return RaggedArray(hash_spans(lowercased, starts, ends - starts), offsets)


def _compute_minhashes(shingle_sets: RaggedArray) -> np.ndarray:
    """Compute each set's minimum hash per permutation. A permutation multiplies the 32-bit hashes by an odd constant."""
    minhashes = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), dtype=np.uint32)
    non_empty_rows = np.flatnonzero(shingle_sets.lengths)
    for rows in np.split(
        non_empty_rows,
        np.flatnonzero(
            np.diff(
                shingle_sets.offsets[non_empty_rows] // _SHINGLE_BATCH_SIZE, prepend=-1
            )
        ),
    )[1:]:
        starts = shingle_sets.offsets[rows] - shingle_sets.offsets[rows[0]]
        hashes = shingle_sets.values[
            shingle_sets.offsets[rows[0]] : shingle_sets.offsets[rows[-1] + 1]
        ].astype(np.uint32)
        minhashes[rows] = np.transpose(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in _PERMUTATION_MULTIPLIERS
            ]
        )
    return minhashes
