"""Test encoding against SentencePiece and a brute-force reference, and check the encode/decode round trip."""

import inspect
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.errors import MissingInputError
from gatelag.llm import tokenization
from gatelag.llm.pieces import resolve_model_path, read_vocabulary
from gatelag.operators.columns import literal_table
from tests.comparing import get_physical_plan, rows
from tests.llm.building import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces " + " " * 37,
    "tab\tand\r\nbreak\n",
    "héllo 世界 🎉🧿 \0",
    "<s> <0x41> </s>",
    "a" * 3000,
    "12345.678",
    inspect.getsource(inspect),
    *(generate_text(300, 0, lang) for lang in SYLLABLES),
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=resolve_model_path())


@pytest.fixture(scope="module")
def tokenizer():
    return tokenization.load_tokenizer(resolve_model_path())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text("ae thrs.-\r=")
    )
)
def test_token_ids_match_sentencepiece(library, tokenizer, texts):
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_lists().to_pylist() == library.encode(texts)


def test_concatenated_piece_pairs_match_sentencepiece(library, tokenizer):
    pieces = [piece.decode() for piece in tokenizer.vocabulary.pieces.to_pylist()[259:]]
    texts = [
        prefix + pieces[suffix_index]
        for prefix, suffix_index in zip(
            pieces, np.random.default_rng(0).permutation(len(pieces))
        )
    ]
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(
        texts
    )


def test_megabyte_without_split_points_matches_sentencepiece_and_round_trips(
    library, tokenizer
):
    word = "".join(np.random.default_rng(0).choice(list("aenst"), 2**20))
    assert not tokenizer.separates[
        tokenization._byte_pairs(np.frombuffer(word.encode(), np.uint8))
    ].any()
    (encoded,) = tokenizer.encode_checked(pa.array([word])).to_pylist()
    assert encoded["round_trip"] and np.array_equal(
        encoded["token_ids"], library.encode(word)
    )


def test_segmentation_maximizes_log_probability():
    vocabulary = read_vocabulary(resolve_model_path())
    scores = -np.random.default_rng(0).uniform(1, 12, vocabulary.size)
    tokenizer = tokenization.Tokenizer(replace(vocabulary, scores=scores))
    score_by_piece = dict(zip(vocabulary.pieces.to_pylist(), tokenizer.scores))

    @cache
    def compute_best_score(suffix: bytes) -> float:
        piece_ends = (
            end for end in range(1, len(suffix) + 1) if suffix[:end] in score_by_piece
        )
        return max(
            (
                score_by_piece[suffix[:end]] + compute_best_score(suffix[end:])
                for end in piece_ends
            ),
            default=0.0,
        )

    texts = [
        "internationalization  of 🧿",
        *(generate_text(8, 1, lang) for lang in SYLLABLES),
    ]
    token_ids = tokenizer.encode(pa.array(texts))
    total_scores = token_ids.reduce(np.add, tokenizer.scores[token_ids.values])
    assert list(total_scores) == pytest.approx(
        [compute_best_score(f" {text}".encode()) for text in texts]
    )


def test_documents_round_trip_through_token_ids(spark, library):
    texts = [*EDGE_CASE_TEXTS, "a literal ▁ mark", None]
    docs_df = with_conflicting_columns(documents(spark, texts))
    encoded_df = tokenization.encode(docs_df.union(docs_df))
    assert (
        "Exchange" not in get_physical_plan(encoded_df)
        and get_physical_plan(encoded_df).count("on_batch(") == 1
    )
    encoded_rows = encoded_df.collect()
    assert len(encoded_rows) == 2 * len(texts) and all(
        row.round_trip and row.score == "mine" for row in encoded_rows
    )
    assert [
        row.token_ids for row in encoded_rows[: len(EDGE_CASE_TEXTS)]
    ] == library.encode(EDGE_CASE_TEXTS)
    assert encoded_rows[-1].token_ids is None
    decoded_by_id = collect_by_doc_id(tokenization.decode(encoded_df.drop("text")))
    assert [decoded_by_id[doc_id].text for doc_id in range(len(texts))] == texts


def test_decode_skips_special_and_invalid_ids_and_replaces_malformed_utf8(
    spark, library
):
    hello_id = library.piece_to_id("▁Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    token_ids_df = literal_table(
        spark,
        [([1, hello_id, None, -4, 99_999, lead_byte_id, 2],)],
        "token_ids array<int>",
    )
    assert rows(tokenization.decode(token_ids_df).select("text")) == [("Hello�",)]


def test_empty_input_returns_no_rows(spark):
    assert tokenization.decode(tokenization.encode(documents(spark, []))).isEmpty()


def test_missing_model_error_includes_file_name(tmp_path):
    with pytest.raises(MissingInputError, match="absent.model"):
        resolve_model_path(str(tmp_path / "absent.model"))
