"""Document quality scoring with a small byte-level convolutional network.

Each text is split into overlapping chunks. The bytes are embedded, convolved and max-pooled within each
chunk. The activations are then mean-pooled and max-pooled across chunks, capturing how much of the text
shows a pattern and whether any of it does, and passed to a single logistic unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gatelag.llm import workers
from gatelag.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from gatelag.llm.sample import StratifiedSample
from gatelag.llm.saved import Saveable

EMBEDDING_DIM = 4
KERNEL_WIDTH = 8
NUM_FILTERS = 32
# Chunks start this many bytes apart and overlap by the kernel width, so each position is convolved once.
CHUNK_STRIDE = 128
CHUNK_SIZE = CHUNK_STRIDE + KERNEL_WIDTH
# Token that pads a chunk past the end of its text. Its embedding is zero.
PADDING_ID = 256

TRAIN_STEPS = 600
DOCUMENTS_PER_STEP = 24
LEARNING_RATE = 0.04
WEIGHT_DECAY = 1e-4
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
# Sized so that a batch's convolution outputs fit in the CPU cache.
_CHUNKS_PER_BATCH = 48


@dataclass(frozen=True)
class Chunks:
    """Chunked texts: ``symbols`` holds the token ids, ``shares`` the fraction of its text in each chunk's stride."""

    symbols: np.ndarray
    shares: RaggedArray

    @classmethod
    def of(cls, texts: RaggedArray) -> Self:
        """Split the texts into chunks. An empty text produces a single chunk of padding."""
        sizes = np.maximum(texts.lengths, 1)
        counts = -(-sizes // CHUNK_STRIDE)
        chunk_offsets = CHUNK_STRIDE * concat_ranges(0, counts)
        remaining = np.repeat(texts.lengths, counts) - chunk_offsets
        windows = sliding_window_view(
            np.concatenate([texts.values, np.zeros(CHUNK_SIZE, np.uint8)]), CHUNK_SIZE
        )
        symbols = windows[np.repeat(texts.offsets[:-1], counts) + chunk_offsets].astype(
            np.int16
        )
        partial = np.flatnonzero(remaining < CHUNK_SIZE)
        symbols[partial] = np.where(
            np.arange(CHUNK_SIZE) < remaining[partial, None],
            symbols[partial],
            PADDING_ID,
        )
        return cls(
            symbols,
            RaggedArray(
                np.clip(remaining, 1, CHUNK_STRIDE) / np.repeat(sizes, counts),
                lengths_to_offsets(counts),
            ),
        )


@dataclass(frozen=True)
class QualityModel(Saveable):
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        sample: StratifiedSample = StratifiedSample(),
    ) -> Self:
        """Train with Adam on a bounded ``sample`` of the documents labelled 0 or 1 in ``labels``.

        If there are no such documents, the model scores every text 0.5.
        """
        texts, targets = sample.draw(docs, labels, label)
        text_bytes = RaggedArray.of_binary(texts)
        rng = np.random.default_rng(sample.seed)
        model = cls.untrained(rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model.parameters] for _ in range(2)
        )
        for step in range(1, TRAIN_STEPS + 1 if len(targets) else 1):
            batch_indices = rng.integers(len(targets), size=DOCUMENTS_PER_STEP)
            gradients = model.gradients(
                Chunks.of(text_bytes.take(batch_indices)), targets[batch_indices]
            )
            bias_correction = (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (
                1 - _MOMENTUM**step
            )
            step_size = LEARNING_RATE * (1 - (step - 1) / TRAIN_STEPS) * bias_correction
            for param, gradient, m, v in zip(
                model.parameters, gradients, first_moments, second_moments, strict=True
            ):
                gradient = gradient + WEIGHT_DECAY * param
                m += (1 - _MOMENTUM) * (gradient - m)
                v += (1 - _SQUARE_MOMENTUM) * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return model

    @classmethod
    def untrained(cls, rng: np.random.Generator, dtype: type = np.float32) -> Self:
        embeddings = np.vstack(
            [rng.normal(0, 0.5, (PADDING_ID, EMBEDDING_DIM)), np.zeros(EMBEDDING_DIM)]
        )
        filters = rng.normal(
            0,
            (KERNEL_WIDTH * EMBEDDING_DIM) ** -0.5,
            (KERNEL_WIDTH * EMBEDDING_DIM, NUM_FILTERS),
        )
        zeros = (np.zeros(size) for size in (NUM_FILTERS, 2 * NUM_FILTERS, 1))
        return cls(*(param.astype(dtype) for param in (embeddings, filters, *zeros)))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def score(self, docs: DataFrame, score_as: str = "score") -> DataFrame:
        """Add a score column with the probability of label 1.

        Null texts are scored as empty strings, and long texts are never truncated. Every row is scored,
        including duplicates. Other columns are preserved unless one is named ``score_as``. Empty input
        produces empty output. No shuffle is required.
        """
        return docs.withColumn(
            score_as, workers.make_text_udf(self._score, "double")("text")
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.probabilities(Chunks.of(RaggedArray.of_binary(texts))))

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        pooled = [
            responses.max(axis=0)[:, :-1].max(axis=1)
            for responses in self._responses(chunks.symbols)
        ]
        return self._combine(np.concatenate(pooled), chunks.shares)[-1]

    def _responses(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each batch's convolution outputs, ``responses[phase, chunk, i, filter]``.

        An entry corresponds to position ``i * KERNEL_WIDTH + phase``. Windows of the same phase do not
        overlap, so they are a zero-copy view of the embedded bytes. The last ``i`` extends into the next
        chunk and must be ignored.
        """
        for start in range(0, len(symbols), _CHUNKS_PER_BATCH):
            batch = symbols[start : start + _CHUNKS_PER_BATCH]
            embedded = self.embeddings.take(
                np.append(batch, np.full(KERNEL_WIDTH, PADDING_ID)), axis=0
            )
            responses = np.empty(
                (KERNEL_WIDTH, batch.size // KERNEL_WIDTH, NUM_FILTERS),
                dtype=embedded.dtype,
            )
            for phase, out in enumerate(responses):
                np.matmul(
                    embedded[phase : phase + batch.size].reshape(
                        -1, KERNEL_WIDTH * EMBEDDING_DIM
                    ),
                    self.filters,
                    out=out,
                )
            yield responses.reshape(
                KERNEL_WIDTH, len(batch), CHUNK_SIZE // KERNEL_WIDTH, NUM_FILTERS
            )

    def _combine(
        self, pooled: np.ndarray, chunk_weights: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-chunk activations and the per-text features and probabilities."""
        activations = np.maximum(pooled + self.filter_biases, 0)
        mean = chunk_weights.reduce(np.add, activations * chunk_weights.values[:, None])
        features = np.hstack([mean, chunk_weights.reduce(np.maximum, activations)])
        return (
            activations,
            features,
            0.5 + 0.5 * np.tanh((features @ self.weights + self.bias) / 2),
        )

    def gradients(self, chunks: Chunks, targets: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradient for each parameter. It flows only through windows selected by max pooling."""
        positions = np.concatenate(
            [
                _argmax_positions(responses)
                for responses in self._responses(chunks.symbols)
            ]
        )
        rows = np.arange(len(positions))[:, None]
        windows = sliding_window_view(chunks.symbols, KERNEL_WIDTH, axis=1)[
            rows, positions
        ].astype(np.intp)
        inputs = self.embeddings.take(windows, axis=0).reshape(
            len(windows), NUM_FILTERS, -1
        )
        chunk_weights = chunks.shares
        activations, features, probabilities = self._combine(
            np.einsum("cfi,if->cf", inputs, self.filters), chunk_weights
        )

        grad_logits = (probabilities - targets) / len(targets)
        text_indices = np.repeat(np.arange(len(chunk_weights)), chunk_weights.lengths)
        is_max = activations == features[text_indices, NUM_FILTERS:]
        grad_via_max = (
            is_max
            / chunk_weights.reduce(np.add, is_max)[text_indices]
            * self.weights[NUM_FILTERS:]
        )
        grad_via_mean = chunk_weights.values[:, None] * self.weights[:NUM_FILTERS]
        grad_pooled = (
            (grad_via_mean + grad_via_max)
            * grad_logits[text_indices, None]
            * (activations > 0)
        ).astype(inputs.dtype)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        grad_embeddings = np.column_stack(
            [
                np.bincount(windows.ravel(), grad, PADDING_ID + 1)
                for grad in grad_inputs.T
            ]
        )
        grad_embeddings[PADDING_ID] = 0
        grad_filters = np.einsum("cfi,cf->if", inputs, grad_pooled)
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        ]


def _argmax_positions(responses: np.ndarray) -> np.ndarray:
    steps = responses.max(axis=0)[:, :-1].argmax(axis=1)
    phases = responses[
        :, np.arange(len(steps))[:, None], steps, np.arange(NUM_FILTERS)
    ].argmax(axis=0)
    return steps * KERNEL_WIDTH + phases
