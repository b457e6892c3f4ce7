"""Valid transitions between the pieces of a byte-pair encoding (BPE) vocabulary.

A BPE model has no piece probabilities to maximise; it merges adjacent symbols in rank order. However,
a sequence of pieces is the BPE output if and only if every adjacent pair, when concatenated and
re-encoded in isolation, yields the same two pieces. Using this as the transition constraint lets a
Viterbi search reproduce the model's segmentation.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from gatelag.llm.arrays import GOLDEN_RATIO_64, find_sorted
from gatelag.llm.pieces import Vocabulary

_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 20


class MergeRule:
    """Validates BPE transitions using the merge stages that build each piece from its characters.

    Each stage records the current first and last symbols and the rank of the next merge.
    ``reachable`` is false for a piece that cannot be produced by merging its own characters.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        indexed_pieces = enumerate(vocabulary.pieces.to_pylist())
        piece_to_id = {
            piece.decode(): piece_id
            for piece_id, piece in indexed_pieces
            if piece and not vocabulary.is_fallback[piece_id]
        }
        id_to_piece = {piece_id: piece for piece, piece_id in piece_to_id.items()}
        ranks = np.unique(-vocabulary.scores, return_inverse=True)[1].tolist()
        merges = {
            (piece_to_id[piece[:split]], piece_to_id[piece[split:]]): (
                ranks[piece_id],
                piece_id,
            )
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        stages_by_piece = [
            _compute_merge_stages(
                (
                    [piece_to_id[char] for char in id_to_piece[piece_id]]
                    if piece_id in id_to_piece
                    else [piece_id]
                ),
                merges,
            )
            for piece_id in range(vocabulary.size)
        ]
        self.size = vocabulary.size
        self.reachable = np.array(
            [
                stages[-1][0] == piece_id
                for piece_id, stages in enumerate(stages_by_piece)
            ]
        )
        self._starts = np.cumsum([0, *map(len, stages_by_piece)])
        self._first, self._last, self._next_rank = np.concatenate(
            stages_by_piece, dtype=np.int32
        ).T.copy()
        pairs = sorted(merges)
        self._pairs = np.array(
            [left * self.size + right for left, right in pairs], dtype=np.int64
        )
        self._pair_ranks = np.array(
            [*(merges[pair][0] for pair in pairs), _NO_MERGE_RANK], dtype=np.int32
        )
        self._memory: np.ndarray | None = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right piece can follow its left piece, using a fixed-size cache of recent results."""
        if self._memory is None:
            self._memory = np.full(2**_CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) * self.size + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._memory[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            entries[cache_misses] = 2 * pair_keys[cache_misses] + self._stay_apart(
                left[cache_misses], right[cache_misses]
            )
            self._memory[slots[cache_misses]] = entries[cache_misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order and return true where no merge crosses the boundary between them."""
        is_valid = np.ones(len(left), dtype=bool)
        pending = np.arange(len(left))
        left = self._starts[left]
        right = self._starts[right]
        while len(pending):
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            boundary_keys = (
                self._last[left].astype(np.int64) * self.size + self._first[right]
            )
            boundary_rank = self._pair_ranks[find_sorted(self._pairs, boundary_keys)]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            advance_left = left_rank <= right_rank
            pending = pending[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_valid


def _compute_merge_stages(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[tuple[int, int, int]]:
    stages = []
    while True:
        candidates = enumerate(
            merges.get(pair, (_NO_MERGE_RANK, 0)) for pair in pairwise(symbols)
        )
        rank, pos, merged_id = min(
            ((rank, pos, merged_id) for pos, (rank, merged_id) in candidates),
            default=(_NO_MERGE_RANK, 0, 0),
        )
        stages.append((symbols[0], symbols[-1], rank))
        if rank == _NO_MERGE_RANK:
            return stages
        symbols[pos : pos + 2] = [merged_id]
