"""Tests for language identification: likelihoods against brute-force segmentation, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gatelag.llm import language
from gatelag.llm.language import LanguageModel
from gatelag.llm.pieces import with_leading_space
from tests.comparing import get_physical_plan, rows
from tests.llm.building import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)


def make_multilingual_rows(seeds: range, num_words: int) -> list[tuple]:
    return [
        (seed, generate_text(num_words, seed, LANGUAGES[seed % 4]), LANGUAGES[seed % 4])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa"),
        (900, "", "bb"),
        (901, "123 456", "no letters"),
        (902, generate_text(9, 0), None),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(
            documents(spark, make_multilingual_rows(range(80), 40) + edge_cases)
        )
    )


def enumerate_segmentations(word: bytes, piece_ids: dict):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in piece_ids:
            yield from (
                [piece_ids[word[:end]], *rest]
                for rest in enumerate_segmentations(word[end:], piece_ids)
            )


def test_likelihood_and_expected_counts_sum_over_all_segmentations(model):
    piece_ids = {
        piece: piece_id
        for piece_id, piece in enumerate(model.vocabulary.pieces.to_pylist())
    }
    expected = np.zeros(len(model.languages))
    for word in ("thinger", "schö", "рани"):
        segmentations = list(enumerate_segmentations(f" {word}".encode(), piece_ids))
        probs = np.exp(
            [
                model.log_probabilities[seg].astype(float).sum(axis=0)
                for seg in segmentations
            ]
        )
        expected += np.log(probs.sum(axis=0))

        expected_counts = Counter()
        for seg, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum(), strict=True
        ):
            expected_counts.update(
                {piece_id: 3 * posterior * seg.count(piece_id) for piece_id in seg}
            )
        ((_, lattice),) = model.vocabulary.lattices(
            with_leading_space(pa.array([word]))
        )
        actual_counts = language._expected_piece_counts(
            lattice, model.log_probabilities[:, 0], np.array([3])
        )
        assert actual_counts[list(expected_counts)] == pytest.approx(
            list(expected_counts.values()), abs=1e-4
        )
    assert model.log_likelihoods(pa.array(["Thinger, SCHÖ: рани!"]))[
        0
    ] == pytest.approx(expected, rel=1e-5)


def test_log_likelihood_scales_linearly_for_megabyte_long_word(model):
    short, longer, longest = model.log_likelihoods(
        pa.array(["ung" * repeats for repeats in (100, 200, 350_100)])
    )
    assert longest == pytest.approx(short + 3500 * (longer - short), rel=1e-8)
    assert model.languages[longest.argmax()] == "bb"


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == tuple(LANGUAGES)
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-5
    )


def test_identifies_short_held_out_texts_without_shuffle(spark, model):
    predictions_df = model.predict(
        documents(spark, make_multilingual_rows(range(1000, 1200), 3))
    )
    assert all(
        row.lang == row.lang_pred and 0.9 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_predict_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        generate_text(3000, 1, "aa") + " " + generate_text(20_000, 1, "cc")
    )
    texts = [
        None,
        "",
        "12 ... 🎉",
        mixed_language_text,
        "ung" * 2000,
        generate_text(9, 2, "bb").upper(),
        "ᚠᚢᚦ",
    ]
    docs = with_conflicting_columns(documents(spark, texts, lang=None))
    assert model.predict(docs.union(docs)).count() == 2 * len(texts)
    actual = collect_by_doc_id(model.predict(docs))
    assert [actual[doc_id].lang_pred for doc_id in range(6)] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "bb",
    ]
    assert [actual[doc_id].score for doc_id in range(3)] == [0, 0, 0]
    assert actual[6].lang_pred in LANGUAGES and math.isfinite(actual[6].score)


def test_breaks_ties_by_language_sort_order(spark):
    docs = documents(spark, [(0, "same", "zz"), (1, "same", "yy")])
    assert (
        rows(
            LanguageModel.fit(docs, iterations=1)
            .predict(docs)
            .select("lang_pred", "score")
        )
        == [("yy", 0.5)] * 2
    )


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert model.predict(empty_df).isEmpty()
    assert (
        LanguageModel.fit(empty_df, iterations=1)
        .predict(documents(spark, ["words"]))
        .first()
        .lang_pred
        == "und"
    )
