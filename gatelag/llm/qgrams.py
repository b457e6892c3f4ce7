"""Approximate string matching of passages in texts, using q-gram filtering and banded alignment.

If a passage of m characters occurs with at most k edits, at least m + 1 - q (k + 1) of its q-grams
are preserved, and they lie on at most k + 1 adjacent diagonals. Hits are therefore counted in bands of
diagonals that overlap by half, and only bands that reach this threshold are aligned. The filter has no
false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gatelag.llm.arrays import (
    RaggedArray,
    group_into_lists,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from gatelag.llm.words import SPACE, fold_case

MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)

# Padding between texts. It never matches a character of a passage.
_SEPARATOR = 0
_HASH_BASE = np.uint32(0x9E3779B1)
# Memory limits: the number of hits sorted, and of bands aligned, per batch.
_HITS_AT_ONCE = 2**20
_BANDS_PER_BATCH = 2**12


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching an item. Case is ignored, and runs of punctuation and whitespace collapse to one space.

    An item is split into passages of ``passage_chars``, one every ``step_chars`` plus one at its end; a
    shorter item is a single passage. A text matches the item if it has a substring within
    ``error_percent`` edits of a passage. Items shorter than ``exact_below`` characters must match
    exactly. Items without a letter or digit have no passages.
    """

    passage_chars: int = 80
    step_chars: int = 20
    error_percent: int = 10
    exact_below: int = 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.error_percent <= 25
            and self.passage_chars >= 1
            and self.step_chars >= 1
        ):
            raise ValueError(f"not a usable tolerance: {self}")

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        return length * self.error_percent // 100 * (length >= self.exact_below)

    def gram(self, length: np.ndarray) -> np.ndarray:
        """Return the largest q, up to 8, for which a match preserves at least a tenth of ``length`` q-grams."""
        return np.minimum(
            (length + 1 - np.maximum(length // 10, 1)) // (self.edits(length) + 1), 8
        )


def normalise_texts(
    texts: pa.Array, gap: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Case-fold the texts, collapse spaces between words and append ``gap`` separators to each text.

    Also return each character's position and each text's start offset before spaces were collapsed.
    """
    folded = fold_case(texts, gap)
    chars = folded.values
    chars[concat_ranges(folded.offsets[1:] - gap, np.full(len(folded), gap))] = (
        _SEPARATOR
    )
    keep_mask = chars != SPACE
    keep_mask[1:] |= chars[:-1] > SPACE
    source_positions = np.flatnonzero(keep_mask)
    return (
        RaggedArray(
            chars[source_positions], np.searchsorted(source_positions, folded.offsets)
        ),
        source_positions,
        folded.offsets,
    )


class PassageIndex:
    """Index of item passages, with one q-gram index for each q that the passage lengths require."""

    def __init__(
        self, item_ids: np.ndarray, texts: pa.Array, config: MatchConfig
    ) -> None:
        self.item_ids = item_ids
        # The gap exceeds the maximum edit distance, so no alignment can cross it.
        self.gap = config.edits(config.passage_chars) + 1
        self.items = normalise_texts(texts, 1)[0]
        sizes = self.items.lengths - 1
        sizes -= self.items.values[np.maximum(self.items.offsets[1:] - 2, 0)] == SPACE
        max_offsets = np.maximum(sizes - config.passage_chars, 0)
        counts = np.where(sizes > 0, -(-max_offsets // config.step_chars) + 1, 0)
        offsets = np.minimum(
            concat_ranges(0, counts) * config.step_chars, np.repeat(max_offsets, counts)
        )
        starts = np.repeat(self.items.offsets[:-1], counts) + offsets
        lengths = np.repeat(sizes - max_offsets, counts)
        gram_sizes = config.gram(lengths)
        self.tables = [
            _QGramIndex(
                self.items.values,
                starts[gram_sizes == q],
                lengths[gram_sizes == q],
                q,
                config,
            )
            for q in np.unique(gram_sizes).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans that match an item, with the minimum ``edits`` of any passage in the span.

        Overlapping or adjacent matches of the same item are merged into one span.
        """
        normalised, source_positions, text_starts = normalise_texts(texts, self.gap)
        matches = [
            np.empty((4, 0), np.int64),
            *(
                batch
                for index in self.tables
                for batch in index.search(normalised.values)
            ),
        ]
        passage_starts, starts, ends, edits = np.concatenate(matches, axis=1)
        rows = normalised.rows_at((starts + ends) // 2)
        starts, ends = np.maximum(starts, normalised.offsets[rows]), np.minimum(
            ends, normalised.offsets[rows + 1] - self.gap
        )

        items = self.items.rows_at(passage_starts)
        order = np.lexsort((starts, items, rows))
        rows, items, starts, ends, edits = (
            values[order] for values in (rows, items, starts, ends, edits)
        )
        group_offsets = np.cumsum(
            np.diff(rows * len(self.items) + items, prepend=-1) != 0
        ) * (len(source_positions) + 1)
        prev_max_end = np.maximum.accumulate(np.append(0, group_offsets + ends))[:-1]
        first_in_span = np.flatnonzero(group_offsets + starts > prev_max_end)
        rows = rows[first_in_span]
        spans = struct_array(
            item_id=self.item_ids[items[first_in_span]],
            start=source_positions[starts[first_in_span]] - text_starts[rows],
            end=source_positions[np.maximum.reduceat(ends, first_in_span) - 1]
            + 1
            - text_starts[rows],
            edits=np.minimum.reduceat(edits, first_in_span),
        )
        return group_into_lists(rows, len(texts), spans)


class _QGramIndex:
    """Inverted index from q-gram hash to positions in the passages. Hash collisions only add candidate hits."""

    def __init__(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        q: int,
        config: MatchConfig,
    ):
        self.letters = chars
        self.starts = starts
        self.lengths = lengths
        self.q = q
        self.budgets = config.edits(lengths)
        self.needed = lengths + 1 - q * (self.budgets + 1)
        self.half_band = int(self.budgets.max()) + 1
        coverage_deltas = np.zeros(len(chars) + 1, dtype=np.int32)
        np.add.at(coverage_deltas, starts, 1)
        np.add.at(coverage_deltas, starts + lengths - q + 1, -1)
        positions = np.flatnonzero(np.cumsum(coverage_deltas)).astype(np.int32)
        self.bits = min(len(positions).bit_length() + 4, 24)
        buckets = self._slots(chars)[positions]
        counts = np.bincount(buckets, minlength=2**self.bits)
        self.occupied = counts > 0
        self.positions = RaggedArray(
            positions[np.argsort(buckets, kind="stable")],
            lengths_to_offsets(counts).astype(np.int32),
        )

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(chars) - self.q + 1, 0), dtype=np.uint32)
        for i in range(self.q):
            hashes += chars[i : i + len(hashes)]
            hashes *= _HASH_BASE
        return hashes >> 32 - self.bits

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of matches as four rows: passage position, match start, match end and edit distance."""
        for diagonals, passages in self._filter(text, 0):
            for length in np.unique(self.lengths[passages]).tolist():
                same_length = np.flatnonzero(self.lengths[passages] == length)
                for batch in np.array_split(
                    same_length, -(-len(same_length) // _BANDS_PER_BATCH)
                ):
                    yield self._align(text, diagonals[batch], passages[batch], length)

    def _filter(
        self, text: np.ndarray, text_offset: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the first diagonal and the passage index for each band in which a passage has enough hits."""
        buckets = self._slots(text)
        hit_positions = np.flatnonzero(self.occupied.take(buckets))
        buckets = buckets[hit_positions].astype(np.intp)
        overlap = int(self.lengths.max()) + self.half_band
        num_hits = (
            self.positions.offsets[buckets + 1] - self.positions.offsets[buckets]
        ).sum()
        if num_hits > _HITS_AT_ONCE and len(text) > 3 * overlap:
            middle = len(text) // 2
            yield from self._filter(text[: middle + overlap], text_offset)
            yield from self._filter(text[middle:], text_offset + middle)
            return

        # A key packs a hit's band (high 32 bits) and its position in the items (low 32 bits). Each hit is in two bands.
        hits = self.positions.take(buckets)
        min_diagonal = -len(self.letters) - self.half_band
        keys = (
            np.repeat(hit_positions - min_diagonal, hits.lengths) - hits.values
        ) // self.half_band << 32 | hits.values
        keys = np.sort(np.concatenate([keys, keys - (1 << 32)]))
        lead_keys = keys[self.needed.min() - 1 :]
        dense_keys = keys[: len(lead_keys)][
            lead_keys - keys[: len(lead_keys)] <= self.lengths.max() - self.q
        ]

        # Exact counts are only needed for passages that contain the first hit of a dense run.
        last_grams = self.starts + self.lengths - self.q
        first_passages = np.searchsorted(last_grams, dense_keys & 0xFFFFFFFF)
        counts = (
            np.searchsorted(self.starts, dense_keys & 0xFFFFFFFF, side="right")
            - first_passages
        )
        candidates = np.unique(
            np.repeat(dense_keys >> 32 << 32, counts)
            | concat_ranges(first_passages, counts)
        )
        bands = candidates >> 32
        passages = candidates & 0xFFFFFFFF
        first_hits = np.searchsorted(keys, bands << 32 | self.starts[passages])
        has_min_hits = (
            np.searchsorted(keys, bands << 32 | last_grams[passages], "right")
            - first_hits
            >= self.needed[passages]
        )
        yield bands[
            has_min_hits
        ] * self.half_band + min_diagonal + text_offset, passages[has_min_hits]

    def _align(
        self, text: np.ndarray, diagonals: np.ndarray, passages: np.ndarray, length: int
    ) -> np.ndarray:
        """Compute the semi-global edit distance (free ends in the text) in each band, widened by the edit budget.

        Each DP cell stores ``edits * width + starting diagonal``, so taking a minimum tracks both.
        """
        width = 4 * self.half_band
        passage_starts = self.starts[passages]
        window_starts = passage_starts + diagonals - self.half_band
        indices = window_starts + np.arange(length + width)[:, None]
        windows = np.where(
            (indices >= 0) & (indices < len(text)),
            text.take(indices, mode="clip"),
            _SEPARATOR,
        )
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        costs = np.repeat(band_offsets, len(passages), axis=1)
        for i in range(length):
            next_costs = costs + (
                windows[i : i + width] != self.letters[passage_starts + i]
            ) * np.int32(width)
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            costs = (
                np.minimum.accumulate(next_costs - band_offsets * width)
                + band_offsets * width
            )
        edits, start_offsets = np.divmod(costs.min(axis=0), width)
        alignments = np.stack(
            [
                passage_starts,
                window_starts + start_offsets,
                window_starts + length + costs.argmin(axis=0),
                edits,
            ]
        )
        return alignments[:, edits <= self.budgets[passages]]
