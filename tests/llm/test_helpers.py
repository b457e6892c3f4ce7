"""Tests for ragged arrays, word tokenization, batching, stratified sampling and connected components."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm import workers
from gatelag.llm.arrays import RaggedArray, hash_spans
from gatelag.llm.components import connected_components
from gatelag.llm.sample import StratifiedSample
from gatelag.llm.words import TokenizedTexts
from gatelag.operators.columns import literal_table
from tests.comparing import rows
from tests.llm.building import documents, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=40)))
def test_span_hashes_are_equal_iff_spans_are_equal(texts):
    spans = RaggedArray.of_binary(
        pa.array(["skipped", *texts, *texts], pa.string())[1:]
    )
    hashes = hash_spans(spans.values, spans.offsets[:-1], spans.lengths).tolist()
    assert (
        len(set(hashes))
        == len(set(texts))
        == len(set(zip(hashes, texts * 2, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aÉß9 ,“\n世𐐀́\xa0")))
def test_tokenizes_alphanumeric_runs_with_character_offsets(texts):
    words = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = [
        list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text or "")) for text in texts
    ]
    assert words.by_text.lengths.tolist() == [len(matches) for matches in expected]
    tokens = (
        words.spellings[word_id].tobytes().decode() for word_id in words.by_text.values
    )
    actual = list(zip(tokens, words.starts, words.ends, strict=True))
    assert actual == [
        (match[0].lower(), *match.span()) for matches in expected for match in matches
    ]


def test_slice_by_bytes_splits_at_text_boundaries_near_limit():
    texts = pa.array(["x" * 4, None, "x" * 4, "x" * 50, "x", ""])
    assert list(workers.slice_by_bytes(texts, 8)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 10])
def test_groups_are_not_split_across_batches(size):
    table = pa.table({"key": [1, 1, 1, 1, 2, 3, 3, 4]})
    batches = workers.align_batches_to_groups(table.to_batches(size), "key")
    actual = [
        batch["key"][group].to_pylist() for batch, groups in batches for group in groups
    ]
    assert actual == [[1, 1, 1, 1], [2], [3, 3], [4]]


def test_stratified_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [*(generate_text(10, seed) for seed in range(400)), "x" * 5000, None]
    )
    label_rows = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(402)]
    labels = literal_table(
        spark, [*label_rows, (None, 1), (3, None), (5, 7)], "doc_id bigint, y int"
    )
    texts, is_positive = StratifiedSample(documents=30, text_bytes=10_000).draw(
        docs, labels, "y"
    )
    assert (~is_positive).sum() == 30 and 29 <= is_positive.sum() <= 30
    assert (
        StratifiedSample(30, 10_000).draw(
            docs.union(docs).repartition(3), labels.repartition(5), "y"
        )[0]
        == texts
    )

    texts, is_positive = StratifiedSample(text_bytes=1000).draw(docs, labels, "y")
    assert all(
        900 < sum(map(len, texts.filter(mask).to_pylist())) <= 1000
        for mask in (is_positive, ~is_positive)
    )


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (-1, -2),
        (-2, -1),
        (7, 7),
        (8, None),
    ]
    roots = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    ).table
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(201, 500), 999], 200)
        | {-1: -2}
    )
    assert dict(rows(roots)) == expected
