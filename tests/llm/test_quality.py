"""Tests for the quality model: a reference convolution, numerical gradient checks and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from gatelag.llm import quality
from gatelag.llm.arrays import RaggedArray
from gatelag.llm.quality import Chunks, QualityModel
from gatelag.operators.columns import literal_table
from tests.comparing import get_physical_plan
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXTS = [
    "",
    "é",
    "x" * quality.CHUNK_STRIDE,
    generate_text(25, 0)[: quality.CHUNK_STRIDE + 1],
    generate_text(1500, 1, "bb"),
]


def text(seed: int, num_words: int = 40) -> str:
    """Generate synthetic text. Every fourth seed produces one of two kinds of low-quality text."""
    tokens = words(num_words, seed)
    return (
        " ".join(tokens)
        if seed % 4
        else " | ".join(tokens) if seed % 8 else "!! ".join(tokens).upper()
    )


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    model = QualityModel.untrained(rng, np.float64)
    for param in model.parameters[2:]:
        param += rng.normal(0, 0.2, param.shape)
    return model


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, [*(text(seed, 5 + seed % 61) for seed in range(300)), None])
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    return QualityModel.fit(
        docs, literal_table(spark, [*labels, (300, None)], LABELS_SCHEMA)
    )


def test_chunked_forward_pass_matches_full_text_convolution(random_model):
    expected = []
    for content in (text.encode() for text in TEXTS):
        size = max(len(content), 1)
        embedded = random_model.embeddings[
            [*content, *[quality.PADDING_ID] * quality.CHUNK_SIZE]
        ]
        starts = range(0, size, quality.CHUNK_STRIDE)
        windows = [
            [
                embedded[s + i : s + i + quality.KERNEL_WIDTH].ravel()
                for i in range(quality.CHUNK_STRIDE)
            ]
            for s in starts
        ]
        activations = np.maximum(
            (windows @ random_model.filters).max(axis=1) + random_model.filter_biases, 0
        )
        mean = np.average(
            activations,
            axis=0,
            weights=[min(size - start, quality.CHUNK_STRIDE) for start in starts],
        )
        logit = (
            np.append(mean, activations.max(axis=0)) @ random_model.weights
            + random_model.bias[0]
        )
        expected.append(1 / (1 + np.exp(-logit)))
    assert random_model.probabilities(
        Chunks.of(RaggedArray.of_binary(pa.array(TEXTS)))
    ) == pytest.approx(expected)


def test_gradients_match_finite_differences(random_model):
    chunks = Chunks.of(RaggedArray.of_binary(pa.array(TEXTS)))
    labels = np.array([0, 1, 0, 1, 1])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - random_model.probabilities(chunks))).mean()

    for param, gradient in zip(
        random_model.parameters, random_model.gradients(chunks, labels), strict=True
    ):
        step = np.random.default_rng(1).normal(0, 1e-8, param.shape) * (param != 0)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-15
        )


def test_classifies_held_out_documents_without_shuffle(spark, model):
    scored_df = model.score(
        documents(spark, [(seed, text(seed)) for seed in range(1000, 1200)])
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    assert all(
        (row.score >= 0.3) == (row.doc_id % 4 > 0) for row in scored_df.collect()
    )


def test_learns_to_detect_repetition_of_ordinary_words(spark):
    def make_text(seed: int) -> str:
        """Generate synthetic text. Every sixth seed repeats each word fifteen times."""
        return (
            generate_text(60, seed)
            if seed % 6
            else " ".join(word for word in words(4, seed) for _ in range(15))
        )

    docs = documents(spark, map(make_text, range(1500)))
    labels = literal_table(
        spark, [(doc_id, int(doc_id % 6 > 0)) for doc_id in range(1200)], LABELS_SCHEMA
    )
    held_out = (
        QualityModel.fit(docs, labels).score(docs.filter("doc_id >= 1200")).collect()
    )
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 6 > 0) for row in held_out]) > 0.98
    )


def test_score_handles_edge_case_texts(spark, model):
    texts = [None, "", text(1, 50_000), text(1, 500) + text(4, 50_000)]
    docs = with_conflicting_columns(documents(spark, texts))
    assert model.score(docs.union(docs)).count() == 8
    actual = collect_by_doc_id(model.score(docs))
    assert 0 <= actual[0].score == actual[1].score <= 1
    assert actual[2].score > 0.7 and actual[3].score < 0.3


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    path = str(tmp_path / "quality.npz")
    docs = documents(spark, TEXTS)
    model.save(spark, path)
    assert collect_by_doc_id(
        QualityModel.load(spark, path).score(docs)
    ) == collect_by_doc_id(model.score(docs))


def test_fit_and_score_handle_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert model.score(empty_df).isEmpty()
    untrained = QualityModel.fit(empty_df, literal_table(spark, [], LABELS_SCHEMA))
    assert untrained.score(documents(spark, ["words"])).first().score == 0.5
