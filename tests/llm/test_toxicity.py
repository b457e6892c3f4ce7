"""Test chain marginals against brute force, and toxic span tagging on held-out texts. The toxic words are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from gatelag.errors import InputError
from gatelag.llm import chain
from gatelag.llm.quality import QualityModel
from gatelag.llm.toxicity import ToxicityModel
from gatelag.operators.columns import literal_table
from tests.comparing import get_physical_plan, rows
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

TOXIC_WORDS = ("grobnik", "zlurp", "krätzoid", "vexmor")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def text(seed: int) -> str:
    """Generate a text, inserting one or two toxic words with random suffixes for every fifth seed."""
    rng, tokens = random.Random(seed), words(40, seed)
    for _ in range(rng.randint(1, 2) * (seed % 5 == 0)):
        tokens.insert(
            rng.randrange(40), rng.choice(TOXIC_WORDS) + rng.choice(["", "s", "ish"])
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(documents(spark, [*map(text, range(400)), None]))
    labels = [(n, int(n % 5 == 0)) for n in range(402)] + [(None, 1), (1, None), (0, 1)]
    return ToxicityModel.fit(docs_df, literal_table(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force(coupling):
    scores = np.random.default_rng(0).normal(0, 3, 20)
    offsets = np.array([0, 1, 1, 8, 10, 20])
    expected_unary, expected_pairwise = [], []
    for chain_scores in filter(len, np.split(scores, offsets[1:-1])):
        tag_sequences = np.array(list(product((0, 1), repeat=len(chain_scores))))
        pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(tag_sequences @ chain_scores + coupling * pairs.sum(axis=1))
        expected_unary += list(weights @ tag_sequences / weights.sum())
        expected_pairwise += [0, *(weights @ pairs / weights.sum())]
    actual = chain.compute_marginals(scores, coupling, offsets)
    assert (list(actual[0]), list(actual[1])) == (
        pytest.approx(expected_unary),
        pytest.approx(expected_pairwise[1:]),
    )


def test_marginals_stay_finite_on_long_chains_with_extreme_scores():
    scores = np.random.default_rng(0).choice([-1e4, 1e4, 1e4], 200_001)
    unary_marginals, _ = chain.compute_marginals(
        scores, 5.0, np.array([0, len(scores)])
    )
    assert np.abs(unary_marginals - (scores > 0)).max() < 1e-9


def test_classifies_held_out_documents(spark, model):
    tagged_df = model.tag(
        documents(spark, [(seed, text(seed)) for seed in range(1000, 1300)])
    )
    assert "Exchange" not in get_physical_plan(tagged_df)
    for row in tagged_df.collect():
        assert (row.score >= 0.7) == (row.doc_id % 5 == 0)
        tagged_words = [
            word
            for span in row.spans
            for word in row.text[span.start : span.end].split()
        ]
        assert tagged_words == [
            word for word in row.text.split() if word.startswith(TOXIC_WORDS)
        ]


def test_score_and_spans_match_brute_force_with_custom_column_names(spark, model):
    empty_keys = np.empty(0, dtype=model.keys.dtype)
    uniform_model = ToxicityModel(
        empty_keys, np.zeros(1), empty_keys, np.zeros(0), bias=-1.4, coupling=1.8
    )
    texts = [" ".join(["word"] * count) for count in range(1, 11)]
    tagged_df = uniform_model.tag(
        with_conflicting_columns(documents(spark, texts)), "toxicity", "insults"
    )
    for doc_id, row in collect_by_doc_id(tagged_df).items():
        tag_sequences = np.array(list(product((0, 1), repeat=doc_id + 1)))
        weights = np.exp(
            -1.4 * tag_sequences.sum(axis=1)
            + 1.8 * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        )
        marginals = weights @ tag_sequences / weights.sum()
        toxic_indices = np.flatnonzero(marginals >= 0.5)
        expected_spans = (
            [
                (
                    5 * toxic_indices[0],
                    5 * toxic_indices[-1] + 4,
                    pytest.approx(marginals.max()),
                )
            ]
            if len(toxic_indices)
            else []
        )
        assert (row.toxicity, list(map(tuple, row.insults))) == (
            pytest.approx(1 - np.prod(1 - marginals)),
            expected_spans,
        )
        assert row.score == row.spans == "mine"
    assert 0 < tagged_df.filter("size(insults) > 0").count() < len(texts)


def test_handles_edge_case_texts(spark, model):
    long_text = generate_text(60_000, 7)
    texts = [
        None,
        "",
        "?!",
        long_text,
        f"{long_text} zlurp",
        "🎉 «KRÄTZOID» ring",
        "zlurp",
        "zlurp",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    tagged_by_id = collect_by_doc_id(model.tag(docs_df))
    assert [(tagged_by_id[n].score, tagged_by_id[n].spans) for n in range(3)] == [
        (0, [])
    ] * 3
    assert tagged_by_id[3].score < 0.3 and tagged_by_id[4].score > 0.7
    assert [[span[:2] for span in tagged_by_id[n].spans] for n in range(4, 8)] == [
        [(len(long_text) + 1, len(long_text) + 6)],
        [(3, 11)],
        [(0, 5)],
        [(0, 5)],
    ]
    assert rows(model.keep_clean(docs_df.union(docs_df))) == rows(
        docs_df.union(docs_df).filter("doc_id < 4")
    )


def test_fit_spans_learns_positive_coupling_from_multiword_spans(spark):
    examples = []
    for seed in range(60):
        prefix = generate_text(10, seed)
        toxic_phrase = f"grobnik {generate_text(1, -seed)} zlurp"
        examples += [
            (
                f"{prefix} {toxic_phrase} {generate_text(10, seed + 99)}",
                [(len(prefix) + 1, len(prefix) + 1 + len(toxic_phrase))],
            )
        ]
    model = ToxicityModel.fit_spans([*examples, ("", [])])
    (span,) = (
        model.tag(documents(spark, ["thou grobnik unseen zlurp thou"])).first().spans
    )
    assert model.coupling > 1 and span[:2] == (5, 25)


def test_ambiguous_word_is_tagged_only_in_toxic_context(spark):
    examples = []
    for seed in range(240):
        phrase = (
            "zlurp",
            "turnip",
            f"turnip {generate_text(5, seed)} zlurp",
            f"turnip {generate_text(5, seed)} turnip",
        )[seed % 4]
        example = f"{generate_text(20, seed)} {phrase} {generate_text(20, -seed)}"
        examples += [
            (
                example,
                [
                    match.span()
                    for match in re.finditer("turnip|zlurp", example)
                    if phrase != "turnip"
                ],
            )
        ]
    long_text = generate_text(300, 999)
    texts = [
        f"{long_text} turnip",
        f"{long_text} zlurp",
        f"turnip {long_text} turnip",
        f"zlurp {long_text} turnip",
    ]
    tagged_by_id = collect_by_doc_id(
        ToxicityModel.fit_spans(examples).tag(documents(spark, texts))
    )
    assert [len(tagged_by_id[n].spans) for n in range(4)] == [0, 1, 2, 2]
    assert [tagged_by_id[n].score >= 0.7 for n in range(4)] == [False, True, True, True]


def test_saved_model_round_trips_and_rejects_overwrite_and_wrong_model_type(
    spark, model, tmp_path
):
    path = str(tmp_path / "toxicity.npz")
    docs_df = documents(spark, map(text, range(1000, 1020)))
    model.save(spark, path)
    assert collect_by_doc_id(
        ToxicityModel.load(spark, path).tag(docs_df)
    ) == collect_by_doc_id(model.tag(docs_df))
    with pytest.raises(InputError, match="exists already"):
        model.save(spark, path)
    with pytest.raises(InputError, match="holds no QualityModel"):
        QualityModel.load(spark, path)


def test_model_fitted_without_labels_predicts_non_toxic(spark, model):
    empty_df = documents(spark, [])
    assert model.tag(empty_df).isEmpty()
    untrained_model = ToxicityModel.fit(
        empty_df, literal_table(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.tag(documents(spark, ["zlurp"])).first().score < 0.01
