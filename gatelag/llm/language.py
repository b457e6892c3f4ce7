"""Language identification using unigram models over a fixed vocabulary of word pieces.

Each language assigns a probability to every piece. A word's probability is the sum over all of its
segmentations, computed with the forward algorithm. A text's probability is the product over its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.errors import InputError
from gatelag.llm import workers
from gatelag.llm.arrays import struct_array
from gatelag.llm.pieces import (
    Vocabulary,
    resolve_model_path,
    read_vocabulary,
    with_leading_space,
)
from gatelag.llm.words import TokenizedTexts
from gatelag.sources.tables import materialize

UNDETERMINED = "und"
# Limits the size of the broadcast model, which stores one value per language and piece.
MAX_LANGUAGES = 500
# Interpolation weights for the mean distribution across languages and for the uniform distribution.
# All languages use the same weights, so pieces unseen in training do not favour any of them.
POOLED_SMOOTHING_WEIGHT = 0.01
UNIFORM_SMOOTHING_WEIGHT = 0.001
_LANGUAGE_BATCH_SIZE = 8
# For longer words, the accumulated log probabilities grow so large that float32 loses precision on each piece.
_FLOAT32_MAX_BYTES = 256
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language identification model.

    ``log_probabilities`` has one column per language and one row per piece, plus a final sentinel row for "no piece".
    """

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, model_path: str | None = None, iterations: int = 3
    ) -> Self:
        """Train with expectation-maximisation on rows with a non-null ``lang`` and at least one letter in ``text``.

        The texts are scanned once to compute word counts per language; the iterations read only those counts.
        If no rows qualify, the returned model has no languages.
        """
        vocabulary = read_vocabulary(resolve_model_path(model_path))
        labelled_df = docs.select("lang", "text").filter(F.col("lang").isNotNull())
        docs_per_language = dict(
            sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        )
        if len(docs_per_language) > MAX_LANGUAGES:
            raise InputError(f"the documents have more than {MAX_LANGUAGES} languages")
        language_id = (
            F.array_position(
                F.lit(list(docs_per_language)).cast("array<string>"), F.col("lang")
            )
            - 1
        )
        training_df = labelled_df.filter(F.col("text").rlike(_LETTER_PATTERN)).select(
            language_id.alias("language"), "text"
        )
        partial_counts_df = workers.map_batches(
            training_df, _count_words, "language bigint, word binary, count bigint"
        )
        word_counts_df = materialize(
            partial_counts_df.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )

        expected_counts = np.ones((vocabulary.size, len(docs_per_language)))
        for _ in range(iterations):
            expected_counts = _expectation_step(
                word_counts_df, vocabulary, _smoothed_log_probabilities(expected_counts)
            )
        trained_mask = expected_counts.any(axis=0)
        doc_counts = np.array(list(docs_per_language.values()))[trained_mask]
        languages = tuple(
            language
            for language, is_trained in zip(
                docs_per_language, trained_mask, strict=True
            )
            if is_trained
        )
        return cls(
            vocabulary,
            languages,
            np.log(doc_counts / doc_counts.sum()),
            _smoothed_log_probabilities(expected_counts[:, trained_mask]),
        )

    def predict(
        self, docs: DataFrame, language_col: str = "lang_pred", score_col: str = "score"
    ) -> DataFrame:
        """Add columns for the most likely language of each full text and its posterior probability.

        The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically. Texts and words can be any length, but the forward pass takes
        one step per byte of a word. Rows are scored independently, including duplicates, and input columns are
        preserved unless they share a name with an output column. Empty input gives empty output. No shuffle is needed.
        """
        if not self.languages:
            return docs.withColumns(
                {language_col: F.lit(UNDETERMINED), score_col: F.lit(0.0)}
            )
        prediction = workers.make_text_udf(
            self._likeliest, "language string, posterior double"
        )("text")
        has_letter = F.col("text").rlike(_LETTER_PATTERN)
        return docs.withColumn(language_col, prediction).withColumns(
            {
                language_col: F.when(
                    has_letter, F.col(language_col)["language"]
                ).otherwise(UNDETERMINED),
                score_col: F.when(
                    has_letter, F.col(language_col)["posterior"]
                ).otherwise(0.0),
            }
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text's lowercased words under each language."""
        words = TokenizedTexts.of(texts)
        lattices = list(
            self.vocabulary.lattices(with_leading_space(words.spellings.to_binary()))
        )
        language_scores = []
        for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
            batch_log_probs = np.ascontiguousarray(
                self.log_probabilities[:, start : start + _LANGUAGE_BATCH_SIZE]
            )
            word_scores = np.empty((batch_log_probs.shape[1], len(words.spellings)))
            for rows, lattice in lattices:
                word_scores[:, rows] = _forward(lattice, batch_log_probs)[-1].T
            language_scores += [
                words.by_text.reduce(np.add, scores.take(words.by_text.values))
                for scores in word_scores
            ]
        return np.column_stack(language_scores)

    def _likeliest(self, texts: pa.Array) -> pa.Array:
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return struct_array(
            language=pa.array(self.languages).take(log_joint.argmax(axis=1)),
            posterior=posterior,
        )


def _forward(lattice: np.ndarray, log_probabilities: np.ndarray) -> np.ndarray:
    """Compute the log probability of every word prefix. Row ``width - 1 + i`` holds the prefixes of ``i`` bytes."""
    length, width, num_words = lattice.shape
    dtype = log_probabilities.dtype if length <= _FLOAT32_MAX_BYTES else np.float64
    prefix_scores = np.zeros(
        (width + length, num_words, *log_probabilities.shape[1:]), dtype=dtype
    )
    for end, piece_ids in enumerate(lattice):
        path_scores = prefix_scores[end : end + width] + log_probabilities.take(
            piece_ids, axis=0
        )
        max_scores = path_scores.max(axis=0)
        prefix_scores[width + end] = max_scores + np.log(
            np.exp(path_scores - max_scores).sum(axis=0)
        )
    return prefix_scores


def _expected_piece_counts(
    lattice: np.ndarray, log_probabilities: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece by propagating word counts backwards through the lattice."""
    length, width, _ = lattice.shape
    prefix_scores = _forward(lattice, log_probabilities)
    node_counts = np.zeros(prefix_scores.shape)
    edge_counts = np.empty(lattice.shape)
    node_counts[-1] = word_counts
    for end in reversed(range(length)):
        edge_probs = np.exp(
            prefix_scores[end : end + width]
            + log_probabilities[lattice[end]]
            - prefix_scores[width + end]
        )
        edge_counts[end] = edge_probs * (
            node_counts[width + end] / edge_probs.sum(axis=0)
        )
        node_counts[end : end + width] += edge_counts[end]
    return np.bincount(lattice.ravel(), edge_counts.ravel(), len(log_probabilities))[
        :-1
    ]


def _count_words(batches: workers.Batches) -> workers.Batches:
    for batch in batches:
        for row_slice in workers.slice_by_bytes(batch["text"]):
            words = TokenizedTexts.of(batch["text"][row_slice])
            language_ids = np.repeat(
                batch["language"][row_slice].to_numpy(), words.by_text.lengths
            )
            packed_keys, counts = np.unique(
                language_ids << 32 | words.by_text.values, return_counts=True
            )
            word_bytes = (
                words.spellings.to_binary()
                .take(packed_keys & 0xFFFFFFFF)
                .cast(pa.binary())
            )
            yield pa.record_batch(
                {"language": packed_keys >> 32, "word": word_bytes, "count": counts}
            )


def _expectation_step(
    word_counts_df: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step. Each task pre-aggregates its words and emits one expected count per language and piece."""
    model_broadcast = word_counts_df.sparkSession.sparkContext.broadcast(
        (vocabulary, log_probabilities.T.copy())
    )

    def compute_partial_counts(batches: workers.Batches) -> workers.Batches:
        vocab, log_probs_by_language = model_broadcast.value
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for language_id in np.unique(language_ids):
                language_batch = batch.filter(language_ids == language_id)
                counts = language_batch["count"].to_numpy()
                total = totals.setdefault(language_id, np.zeros(vocab.size))
                for rows, lattice in vocab.lattices(
                    with_leading_space(language_batch["word"])
                ):
                    total += _expected_piece_counts(
                        lattice, log_probs_by_language[language_id], counts[rows]
                    )
        for language_id, total in totals.items():
            piece_ids = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "language": np.full(len(piece_ids), language_id),
                    "piece": piece_ids,
                    "uses": total[piece_ids],
                }
            )

    # Sort so that each batch has few distinct languages and word lengths, which improves vectorisation.
    sorted_df = word_counts_df.sortWithinPartitions("language", F.length("word"))
    partial_counts_df = workers.map_batches(
        sorted_df, compute_partial_counts, "language bigint, piece bigint, uses double"
    )
    piece_counts = (
        partial_counts_df.groupBy("language", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    expected_counts = np.zeros((vocabulary.size, log_probabilities.shape[1]))
    expected_counts[
        piece_counts["piece"].to_numpy(), piece_counts["language"].to_numpy()
    ] = piece_counts["uses"].to_numpy()
    return expected_counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    num_pieces, num_languages = counts.shape
    probs = counts / np.maximum(counts.sum(axis=0), 1.0)
    pooled = probs.sum(axis=1, keepdims=True) / max(num_languages, 1)
    smoothed = (
        (1 - POOLED_SMOOTHING_WEIGHT - UNIFORM_SMOOTHING_WEIGHT) * probs
        + POOLED_SMOOTHING_WEIGHT * pooled
        + UNIFORM_SMOOTHING_WEIGHT / num_pieces
    )
    return np.vstack(
        [np.log(smoothed), np.full(num_languages, -np.inf)], dtype=np.float32
    )
