"""SentencePiece encoding (using batched Viterbi search) and decoding.

Token ids match the SentencePiece library, with one exception that keeps the round trip lossless:
a literal U+2581, which the library would decode as a space, is encoded with byte fallback.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm import workers
from gatelag.llm.arrays import RaggedArray, lengths_to_offsets, struct_array
from gatelag.llm.merges import MergeRule
from gatelag.llm.pieces import (
    Vocabulary,
    resolve_model_path,
    read_vocabulary,
    with_leading_space,
)

# Byte-fallback tokens score this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    ids_col: str = "token_ids",
    round_trip_col: str = "round_trip",
) -> DataFrame:
    """Add the token ids and a round-trip flag that is true if they decode to the original text byte for byte.

    An empty text gives an empty array and a null text gives null; both pass the round-trip check. Ties between
    segmentations go to the one with the longer last piece. There is no limit on text or word length, but an
    unbroken word takes one Viterbi step per byte. Rows are encoded independently, including duplicates, and
    other columns are preserved unless they share an output column's name. Empty input gives empty output.
    No shuffle is required.
    """
    return_type = "token_ids array<int>, round_trip boolean"
    encoded = workers.make_text_udf(
        load_tokenizer(resolve_model_path(model_path)).encode_checked, return_type
    )("text")
    output_cols = {
        ids_col: F.col(ids_col)["token_ids"],
        round_trip_col: F.col(ids_col)["round_trip"],
    }
    return docs.withColumn(ids_col, encoded).withColumns(output_cols)


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null array decodes to null.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        read_vocabulary(resolve_model_path(model_path))
    )
    decoded = workers.make_arrow_udf(
        lambda ids: _decode_tokens(broadcast_vocab.value, ids).cast(pa.binary()),
        "binary",
    )("token_ids")
    return df.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


@cache
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer(read_vocabulary(path))


class Tokenizer:
    """Viterbi tokenizer for a SentencePiece vocabulary.

    Unigram scores are log probabilities, which the search maximises. BPE scores are integer merge
    ranks; for those models all pieces get the same score and ``MergeRule`` determines the path.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.rule = (
            MergeRule(vocabulary) if np.all(vocabulary.scores % 1 == 0) else None
        )
        scores = (
            vocabulary.scores
            if self.rule is None
            else np.where(self.rule.reachable, 0.0, -np.inf)
        )
        fallback_score = scores[np.isfinite(scores)].min() - FALLBACK_PENALTY
        self.scores = np.append(
            np.where(vocabulary.is_fallback, fallback_score, scores), -np.inf
        )

        pieces = RaggedArray.of_binary(vocabulary.pieces)
        piece_ids = np.repeat(np.arange(len(pieces)), pieces.lengths)
        self.separates = np.ones(2**16, dtype=bool)
        self.separates[_byte_pairs(pieces.values)[piece_ids[1:] == piece_ids[:-1]]] = (
            False
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts by splitting at byte pairs that occur in no piece and segmenting each distinct word once."""
        text_bytes = (
            with_leading_space(texts)
            if self.vocabulary.adds_space
            else RaggedArray.of_binary(texts)
        )
        is_boundary = np.zeros(len(text_bytes.values) + 1, dtype=bool)
        is_boundary[1:-1] = self.separates.take(_byte_pairs(text_bytes.values))
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_indices = RaggedArray(text_bytes.values, boundaries).distinct()
        ids = self._segment(words).take(word_indices)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def encode_checked(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts).to_lists()
        is_lossless = pc.equal(
            _decode_tokens(self.vocabulary, ids), texts.cast(pa.large_binary())
        ).fill_null(True)
        ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
        return struct_array(token_ids=ids, round_trip=is_lossless)

    def _segment(self, words: RaggedArray) -> RaggedArray:
        piece_ending_at = np.full(len(words.values), -1, dtype=np.int32)
        for rows, lattice in self.vocabulary.lattices(words):
            pieces, lengths = self._viterbi(lattice)
            columns = np.arange(len(rows))
            ends = np.full(len(rows), len(lattice) - 1)
            while len(columns):
                piece_ending_at[words.offsets[rows[columns]] + ends] = pieces[
                    ends, columns
                ]
                ends = ends - lengths[ends, columns]
                columns = columns[ends >= 0]
                ends = ends[ends >= 0]
        is_piece_end = piece_ending_at >= 0
        return RaggedArray(
            piece_ending_at[is_piece_end],
            lengths_to_offsets(is_piece_end)[words.offsets],
        )

    def _viterbi(self, lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and length of the last piece in the best segmentation of every prefix of every word."""
        length, width, num_words = lattice.shape
        columns = np.arange(num_words)
        # Row ``width - 1 + i`` holds the ``i``-byte prefix, so a position's predecessors form a contiguous slice.
        best_scores = np.zeros((width + length, num_words))
        last_pieces = np.full((width + length, num_words), -1, dtype=np.int32)
        piece_lengths = np.empty((length, num_words), dtype=np.int32)
        for end, pieces in enumerate(lattice):
            path_scores = best_scores[end : end + width] + self.scores[pieces]
            if self.rule is not None:
                prev_pieces = last_pieces[end : end + width]
                transitions = np.nonzero((path_scores > -np.inf) & (prev_pieces >= 0))
                path_scores[transitions] = np.where(
                    self.rule.allows(prev_pieces[transitions], pieces[transitions]),
                    path_scores[transitions],
                    -np.inf,
                )
            best_indices = path_scores.argmax(axis=0)
            best_scores[width + end], last_pieces[width + end] = (
                path_scores[best_indices, columns],
                pieces[best_indices, columns],
            )
            piece_lengths[end] = width - best_indices
        return last_pieces[width:], piece_lengths


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _decode_tokens(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < vocabulary.size)
    row_offsets = lengths_to_offsets(in_vocab)[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    pieces = RaggedArray.of_binary(vocabulary.pieces.take(ids[in_vocab]))
    texts = RaggedArray(pieces.values, pieces.offsets[row_offsets]).to_binary()
    if vocabulary.adds_space:
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
    return pc.if_else(id_lists.is_valid(), texts, None)
