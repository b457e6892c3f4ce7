"""Word-level toxic span detection with a linear-chain conditional random field (CRF).

Each word's features are its full spelling, its prefixes and its suffix, so inflected forms share weights.
Some words are toxic in any context while others also have benign uses, so each suspect feature has an
extra weight that applies when the text has no other suspect word. The model is trained on annotated
spans, or on document-level labels from which word-level tags are inferred first (weak supervision).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm import chain, workers
from gatelag.llm.arrays import (
    RaggedArray,
    find_sorted,
    hash_spans,
    group_into_lists,
    concat_ranges,
    sorted_unique,
    struct_array,
)
from gatelag.llm.minhash import JaccardSimilarity
from gatelag.llm.sample import StratifiedSample
from gatelag.llm.saved import Saveable
from gatelag.llm.words import TokenizedTexts

TOXICITY_THRESHOLD = 0.7
# Minimum marginal probability for a word to be included in a span.
SPAN_MARGINAL_THRESHOLD = 0.5
# Lower marginals are not accumulated; otherwise any sufficiently long text would score as toxic.
NOISE_MARGINAL_THRESHOLD = 0.1
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
SUFFIX_BYTES = 4

# Minimums for a feature to qualify as a toxicity cue: document-level precision, lift (frequency in toxic
# relative to clean documents), and the fraction and number of toxic documents it covers.
CUE_PRECISION = 0.8
CUE_LIFT = 20
CUE_SHARE = 0.003
CUE_DOCUMENTS = 1.5
# A feature is harmless if it occurs in multiple clean documents and its lift is below this value.
HARMLESS_LIFT = 4

TRAIN_STEPS = 200
WORDS_PER_STEP = 2**15
LEARNING_RATE = 0.7
MIN_FEATURE_WEIGHT = 0.005

_RESULT_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, marginal: double>>"
)


@dataclass(frozen=True)
class ToxicityModel(Saveable):
    """CRF toxicity tagger with one weight per sorted feature hash in ``keys``, plus a final zero for unknown features.

    ``suspects`` holds the features that occurred mostly on toxic words in training. Their ``lone_weights``
    are added when a word is the only one in its text with a suspect feature.
    """

    keys: np.ndarray
    weights: np.ndarray
    suspects: np.ndarray
    lone_weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        sample: StratifiedSample = StratifiedSample(),
    ) -> Self:
        """Train on a bounded ``sample`` of the documents labelled 0 or 1 in ``labels``.

        If the sample contains no toxic documents, the model flags nothing as toxic.
        """
        texts, is_toxic = sample.draw(docs, labels, label_col)
        words = TokenizedTexts.of(texts)
        keys, features = _index_features(words)
        pa.default_memory_pool().release_unused()
        tags = _infer_word_tags(
            features, words.by_text, is_toxic, _near_duplicate_weights(texts)
        )
        return cls._fit_tags(keys, features, words.by_text, tags)

    @classmethod
    def fit_spans(cls, examples: list[tuple[str, list[tuple[int, int]]]]) -> Self:
        """Train on texts with toxic spans given as character offsets. Words that overlap a span are tagged toxic."""
        words = TokenizedTexts.of(pa.array([text for text, _ in examples], pa.string()))
        tags = np.zeros(len(words.starts), dtype=bool)
        for i, (_, spans) in enumerate(examples):
            word_slice = slice(*words.by_text.offsets[i : i + 2])
            for start, end in spans:
                tags[word_slice] |= (words.starts[word_slice] < end) & (
                    words.ends[word_slice] > start
                )
        return cls._fit_tags(*_index_features(words), words.by_text, tags)

    @classmethod
    def _fit_tags(
        cls,
        keys: np.ndarray,
        features: np.ndarray,
        by_text: RaggedArray,
        tags: np.ndarray,
    ) -> Self:
        """Maximise the conditional likelihood of the tags with AdaGrad, using mini-batches of whole texts."""
        suspects = keys[_majority_tagged_mask(features, by_text.values, tags)]
        suspect_indices = find_sorted(suspects, keys).astype(np.int32)[features]
        parameters = np.zeros(len(keys) + len(suspects) + 2)
        weights, lone_weights, global_params = np.split(parameters, [len(keys), -2])
        global_params[0] = np.log((tags.sum() + 1) / (len(tags) + 1000))
        squared_grad_sum = np.ones(len(parameters))
        batches = np.split(
            np.arange(len(by_text)),
            np.flatnonzero(np.diff(by_text.offsets[:-1] // WORDS_PER_STEP)) + 1,
        )
        for rows in islice(cycle(batches), max(TRAIN_STEPS, len(batches))):
            words = by_text.take(rows)
            targets = RaggedArray(tags, by_text.offsets).take(rows).values
            active_features = features[words.values]
            scores = weights[active_features].sum(axis=1) + global_params[0]
            lone_positions, lone_features = _find_sole_suspect_words(
                suspect_indices, len(suspects), words
            )
            np.add.at(scores, lone_positions, lone_weights[lone_features])
            marginals, pair_marginals = chain.compute_marginals(
                scores, global_params[1], words.offsets
            )
            errors = targets - marginals
            feature_grad = np.bincount(
                active_features.ravel(),
                np.repeat(errors, active_features.shape[1]),
                len(keys),
            )
            coupling_grad = (
                targets[1:] & targets[:-1] & (pair_marginals > 0)
            ).sum() - pair_marginals.sum()
            lone_grad = np.bincount(
                lone_features, errors[lone_positions], len(lone_weights)
            )
            gradient = np.concatenate(
                [feature_grad, lone_grad, [errors.sum(), coupling_grad]]
            )
            squared_grad_sum += gradient**2
            parameters += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        keep_mask = np.abs(weights) >= MIN_FEATURE_WEIGHT
        pruned_weights = np.append(weights[keep_mask], 0.0).astype(np.float32)
        return cls(
            keys[keep_mask],
            pruned_weights,
            suspects,
            lone_weights.astype(np.float32),
            *global_params.tolist(),
        )

    def tag(
        self, docs: DataFrame, score_col: str = "score", spans_col: str = "spans"
    ) -> DataFrame:
        """Add the toxicity score (the probability that at least one word is toxic) and the toxic spans.

        Each span has zero-based character offsets ``start`` and ``end`` (exclusive) and the highest
        ``marginal`` among its words. Null texts and texts without words score 0 and have no spans. Texts are
        never truncated. Rows are tagged independently, including duplicates, and other columns are preserved
        unless they share an output column's name. Empty input gives empty output. No shuffle is required.
        """
        tagged_df = docs.withColumn(
            score_col, workers.make_text_udf(self._tag, _RESULT_SCHEMA)("text")
        )
        return tagged_df.withColumns(
            {score_col: F.col(score_col)["score"], spans_col: F.col(score_col)["spans"]}
        )

    def keep_clean(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter to the documents that score below ``threshold``, leaving the schema unchanged."""
        return docs.filter(
            workers.make_text_udf(self._tag, _RESULT_SCHEMA)("text")["score"]
            < threshold
        )

    def _tag(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        by_text = words.by_text
        features = _hash_features(words.spellings)
        word_scores = (
            self.weights[find_sorted(self.keys, features)].sum(axis=1) + self.bias
        ).take(by_text.values)
        lone_positions, lone_features = _find_sole_suspect_words(
            find_sorted(self.suspects, features), len(self.suspects), by_text
        )
        np.add.at(word_scores, lone_positions, self.lone_weights[lone_features])
        marginals, _ = chain.compute_marginals(
            word_scores, self.coupling, by_text.offsets
        )
        clean_probs = by_text.reduce(
            np.multiply,
            np.where(marginals >= NOISE_MARGINAL_THRESHOLD, 1 - marginals, 1.0),
        )
        text_scores = np.maximum(
            by_text.reduce(np.maximum, marginals),
            (1 - clean_probs) * (by_text.lengths > 0),
        )

        toxic_positions = np.flatnonzero(marginals >= SPAN_MARGINAL_THRESHOLD)
        rows = by_text.rows_at(toxic_positions)
        span_starts = np.flatnonzero(np.diff(toxic_positions + rows, prepend=-2) > 1)
        spans = struct_array(
            start=words.starts[toxic_positions[span_starts]],
            end=np.maximum.reduceat(words.ends[toxic_positions], span_starts),
            marginal=np.maximum.reduceat(marginals[toxic_positions], span_starts),
        )
        return struct_array(
            score=text_scores,
            spans=group_into_lists(rows[span_starts], len(texts), spans),
        )


def _hash_features(spellings: RaggedArray) -> np.ndarray:
    """Hash each word's features, from least to most specific. Adding the column index separates feature types."""
    starts = spellings.offsets[:-1]
    lengths = spellings.lengths
    suffix_lengths = np.minimum(lengths, SUFFIX_BYTES)
    prefixes = ((starts, np.minimum(lengths, length)) for length in PREFIX_BYTES)
    spans = [
        (starts + lengths - suffix_lengths, suffix_lengths),
        *prefixes,
        (starts, lengths),
    ]
    return np.column_stack(
        [
            hash_spans(spellings.values, *span) + np.uint64(feature_type)
            for feature_type, span in enumerate(spans)
        ]
    )


def _index_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique feature hashes and each distinct word's indices into them."""
    hashes = _hash_features(words.spellings)
    keys = sorted_unique(hashes)
    return keys, np.column_stack(
        [np.searchsorted(keys, column).astype(np.int32) for column in hashes.T]
    )


def _majority_tagged_mask(
    features: np.ndarray, word_ids: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Return a mask of the features for which most occurrences are tagged toxic."""
    vote_margins = 2 * np.bincount(
        word_ids[tags], minlength=len(features)
    ) - np.bincount(word_ids, minlength=len(features))
    num_features = int(features.max(initial=-1)) + 1
    return (
        sum(np.bincount(column, vote_margins, num_features) for column in features.T)
        > 0
    )


def _find_sole_suspect_words(
    suspect_indices: np.ndarray, num_suspects: int, by_text: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Find words that are the only suspect word in their text, as parallel arrays of positions and suspect features.

    ``suspect_indices`` holds the ``find_sorted`` index of each distinct word's features among the suspect
    features, or ``num_suspects`` for a feature that is not suspect.
    """
    positions = np.flatnonzero(
        (suspect_indices < num_suspects).any(axis=1).take(by_text.values)
    )
    rows = by_text.rows_at(positions)
    lone_positions = positions[np.bincount(rows)[rows] == 1]
    lone_features = suspect_indices[by_text.values[lone_positions]]
    return (
        lone_positions[np.nonzero(lone_features < num_suspects)[0]],
        lone_features[lone_features < num_suspects],
    )


def _near_duplicate_weights(texts: pa.Array) -> np.ndarray:
    """Return sample weights that make near-duplicates, which usually share their minimum shingle, count once."""
    shingle_batches = (
        JaccardSimilarity().shingles(texts[chunk])
        for chunk in workers.slice_by_bytes(texts, workers.CACHE_BYTES)
    )
    min_shingles = np.concatenate(
        [shingles.reduce(np.minimum, shingles.values) for shingles in shingle_batches]
    )
    _, group_ids, group_sizes = np.unique(
        min_shingles, return_inverse=True, return_counts=True
    )
    return 1 / group_sizes[group_ids]


def _infer_word_tags(
    features: np.ndarray,
    by_text: RaggedArray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Infer word-level tags from document-level labels.

    Cues are selected greedily by their weighted coverage of toxic documents. Selecting a cue halves the weight
    of its documents, so words that merely co-occur with insults gain little once those insults are selected.
    Features too rare to be statistically significant only get credit for documents that have no cue yet.
    A cue is not applied to words that have a more specific, harmless feature.
    """
    num_features = int(features.max(initial=0)) + 1
    features_by_doc = [
        sorted_unique(features[by_text[row]]) for row in range(len(by_text))
    ]
    clean_counts, toxic_counts = np.zeros((2, num_features))
    for doc_features, doc_is_toxic in zip(features_by_doc, is_toxic, strict=True):
        (toxic_counts if doc_is_toxic else clean_counts)[doc_features] += 1
    precision = toxic_counts / np.maximum(toxic_counts + clean_counts, 1)
    expected_counts = clean_counts * is_toxic.sum() / max((~is_toxic).sum(), 1)
    is_suspect = (precision >= CUE_PRECISION) & (
        toxic_counts >= np.maximum(CUE_LIFT * expected_counts, CUE_DOCUMENTS)
    )
    is_harmless = (clean_counts > 1) & (toxic_counts < HARMLESS_LIFT * expected_counts)
    is_candidate = (
        is_suspect[features]
        & ~np.logical_or.accumulate(is_harmless[features[:, ::-1]], axis=1)[:, ::-1]
    )

    toxic_rows = np.flatnonzero(is_toxic)
    positions = concat_ranges(by_text.offsets[toxic_rows], by_text.lengths[toxic_rows])
    match_indices, feature_types = np.nonzero(is_candidate[by_text.values[positions]])
    positions = positions[match_indices]
    cues = features[by_text.values[positions], feature_types]
    doc_indices = by_text.rows_at(positions)

    is_significant = (
        num_features * (len(toxic_rows) / max(len(is_toxic), 1)) ** toxic_counts < 1
    )
    tags = np.zeros(len(by_text.values), dtype=bool)
    residual_weights = weights.copy()
    while len(cues):
        pair_keys, pair_counts = np.unique(
            doc_indices * num_features + cues, return_counts=True
        )
        pair_docs, pair_cues = np.divmod(pair_keys, num_features)
        pair_weights = residual_weights[pair_docs] * (
            is_significant[pair_cues] | (residual_weights == weights)[pair_docs]
        )
        # Break ties between cues that cover the same documents in favour of the one with more occurrences.
        gains = (
            np.bincount(
                pair_cues, pair_weights * (1 + np.log(pair_counts) / 100), num_features
            )
            * precision**2
        )
        best_cue = gains.argmax()
        if gains[best_cue] < max(CUE_SHARE * len(toxic_rows), CUE_DOCUMENTS):
            break
        tags[positions[cues == best_cue]] = True
        residual_weights[np.unique(doc_indices[cues == best_cue])] /= 2
        is_untagged = ~tags[positions]
        positions = positions[is_untagged]
        cues = cues[is_untagged]
        doc_indices = doc_indices[is_untagged]
    return tags
