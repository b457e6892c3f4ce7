"""Load a SentencePiece vocabulary and build segmentation lattices for words.

All operations work on UTF-8 bytes, with the word boundary marker replaced by a plain space. Every byte
maps to a regular piece or, failing that, its byte-fallback piece, so every word can be segmented.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from gatelag.errors import InputError, MissingInputError
from gatelag.llm.arrays import GOLDEN_RATIO_64, RaggedArray

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"
# A model that round-trips this text neither normalises characters nor strips whitespace.
_NORMALISATION_PROBE = " ﬁ  Å\tＡ "
_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, with a prefix trie stored as sorted prefix hashes in ``keys``.

    For each key, ``parents`` holds the index of the prefix that is one byte shorter, and ``ids`` holds
    the matching piece id, or the sentinel ``size`` if the prefix is not itself a piece.
    """

    pieces: pa.Array
    scores: np.ndarray
    is_fallback: np.ndarray
    adds_space: bool
    keys: np.ndarray
    parents: np.ndarray
    ids: np.ndarray

    @property
    def size(self) -> int:
        return len(self.pieces)

    def lattices(
        self, words: RaggedArray, lattice_bytes: int = _LATTICE_BYTES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split all words into batches of equal length and yield each batch's word indices and lattice.

        ``lattice[i, j, w]`` is the id of the piece that ends at byte ``i`` of word ``w`` and is ``width - j``
        bytes long, where ``width`` is the length of the second axis.
        """
        lengths = words.lengths
        order = np.argsort(lengths, kind="stable")
        for length_group in np.split(
            order, np.flatnonzero(np.diff(lengths[order], prepend=0))
        )[1:]:
            length = lengths[length_group[0]]
            batch_size = max(lattice_bytes // length, 1)
            for start in range(0, len(length_group), batch_size):
                rows = length_group[start : start + batch_size]
                yield rows, self._lattice(
                    words.values[words.offsets[rows] + np.arange(length)[:, None]]
                )

    def _lattice(self, word_bytes: np.ndarray) -> np.ndarray:
        """Build the lattice by extending every substring one byte at a time while it is a prefix of some piece.

        Each match must be a child of the previous match, so hash collisions cannot cause false positives.
        """
        length, num_words = word_bytes.shape
        flat_bytes = word_bytes.ravel().astype(np.uint64)
        positions = np.arange(flat_bytes.size)
        hashes = np.zeros(flat_bytes.size, np.uint64)
        nodes = np.full(flat_bytes.size, -1)
        matches = []
        while len(positions):
            hashes = _extend_hashes(hashes, flat_bytes[positions])
            candidates = np.minimum(
                np.searchsorted(self.keys, hashes), len(self.keys) - 1
            )
            is_match = (self.keys[candidates] == hashes) & (
                self.parents[candidates] == nodes
            )
            positions = positions[is_match]
            hashes = hashes[is_match]
            nodes = candidates[is_match]
            matches.append((positions, self.ids[nodes]))
            num_extendable = np.searchsorted(positions, flat_bytes.size - num_words)
            positions = positions[:num_extendable] + num_words
            hashes = hashes[:num_extendable]
            nodes = nodes[:num_extendable]
        while np.all(matches[-1][1] == self.size):
            matches.pop()
        lattice = np.full((len(matches), flat_bytes.size), self.size, dtype=np.int32)
        for row, (positions, ids) in zip(lattice[::-1], matches, strict=True):
            row[positions] = ids
        return lattice.reshape(len(matches), length, num_words).swapaxes(0, 1)


def _extend_hashes(hashes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return hashes * GOLDEN_RATIO_64 + next_bytes + np.uint64(1)


def with_leading_space(texts: pa.Array) -> RaggedArray:
    """Return the texts as bytes, with a space prepended to each non-empty text."""
    texts = texts.cast(pa.large_binary())
    return RaggedArray.of_binary(
        pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
        )
    )


def resolve_model_path(path: str | None = None) -> str:
    """Return the path of an existing model file: ``path`` if given, otherwise the default model in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            "name a SentencePiece model file, or set TOKENIZER_DIR to the folder of tokenizers"
        )
    model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if not model_path.is_file():
        raise MissingInputError(f"SentencePiece model not found at {model_path}")
    return str(model_path)


@cache
def read_vocabulary(path: str) -> Vocabulary:
    """Load a model's vocabulary. The model must have byte fallback and no normalisation so that texts round-trip."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    is_fallback = np.array([model.is_byte(piece_id) for piece_id in piece_ids])
    if (
        is_fallback.sum() != 256
        or model.decode(model.encode(_NORMALISATION_PROBE)) != _NORMALISATION_PROBE
    ):
        raise InputError(
            f"the SentencePiece model at {path} lacks byte fallback or normalises its input"
        )

    def decode_piece(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if is_fallback[piece_id]:
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return (
            b""
            if model.is_control(piece_id) or model.is_unknown(piece_id)
            else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )

    pieces = [decode_piece(piece_id) for piece_id in piece_ids]
    fallback_first = np.argsort(~is_fallback, kind="stable").tolist()
    return Vocabulary(
        pa.array(pieces, pa.large_binary()),
        np.array([model.get_score(piece_id) for piece_id in piece_ids]),
        is_fallback,
        model.encode("a", out_type=str)[0].startswith(WORD_BOUNDARY_MARKER),
        *_build_prefix_index(
            {pieces[piece_id]: piece_id for piece_id in fallback_first}, len(pieces)
        ),
    )


def _build_prefix_index(
    piece_to_id: dict[bytes, int], sentinel_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefixes = sorted(
        {piece[:end] for piece in piece_to_id for end in range(1, len(piece) + 1)}
    )
    prefix_bytes = RaggedArray.of_binary(pa.array(prefixes))
    hashes = np.zeros(len(prefixes), np.uint64)
    for position in range(prefix_bytes.lengths.max()):
        active_rows = np.flatnonzero(prefix_bytes.lengths > position)
        hashes[active_rows] = _extend_hashes(
            hashes[active_rows],
            prefix_bytes.values[prefix_bytes.offsets[active_rows] + position],
        )
    if len(np.unique(hashes)) < len(hashes):
        raise InputError("two pieces of the vocabulary have the same hash")
    prefix_to_node = {
        prefixes[row]: node for node, row in enumerate(np.argsort(hashes))
    }
    parents = np.array(
        [prefix_to_node.get(prefix[:-1], -1) for prefix in prefix_to_node],
        dtype=np.int32,
    )
    return (
        np.sort(hashes),
        parents,
        np.array(
            [piece_to_id.get(prefix, sentinel_id) for prefix in prefix_to_node],
            dtype=np.int32,
        ),
    )
