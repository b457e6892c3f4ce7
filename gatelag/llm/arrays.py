"""Ragged arrays (variable-length sequences in one flat buffer) and vectorised hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def steps(total: int, batch_size: int) -> Iterator[slice]:
    """Yield slices covering ``total`` items in batches of at most ``batch_size``, which is clamped to at least 1."""
    batch_size = max(batch_size, 1)
    return (
        slice(start, min(start + batch_size, total))
        for start in range(0, total, batch_size)
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Deduplicate values by sorting, which for integers takes less time and memory than ``np.unique``."""
    sorted_values = np.sort(values, axis=None)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    if not len(keys):
        return np.zeros(queries.shape, dtype=np.int64)
    positions = np.searchsorted(keys, queries)
    return np.where(keys.take(positions, mode="clip") == queries, positions, len(keys))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: type = np.uint8) -> Self:
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def joined(cls, parts: Sequence[RaggedArray]) -> Self:
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``values`` to their row indices."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per row, using this array's offsets. Empty rows reduce to zero."""
        non_empty = self.offsets[1:] > self.offsets[:-1]
        reduced = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        result = np.zeros((len(self), *values.shape[1:]), dtype=reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            RaggedArray.of_binary(encoded.dictionary, self.values.dtype.type),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(word_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    valid_bytes = np.minimum(
        np.repeat(lengths[long_spans], tail_counts) - byte_offsets, 8
    )
    tail_words = (
        word_view[np.repeat(starts[long_spans], tail_counts) + byte_offsets]
        & _BYTE_MASKS[valid_bytes]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_words + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    row_indices: np.ndarray, row_count: int, items: pa.Array
) -> pa.Array:
    """Group items into one list per row. The items must be sorted by row index."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row_indices, np.arange(row_count + 1)), pa.int32()),
        items,
    )
