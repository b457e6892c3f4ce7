"""Tests for near-duplicate detection against an all-pairs comparison, and for MinHash similarity estimates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gatelag.llm import minhash, near_duplicates
from gatelag.llm.minhash import JaccardSimilarity
from gatelag.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from gatelag.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.comparing import rows
from tests.llm.building import documents, generate_text, with_conflicting_columns, words


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def cluster_duplicates_brute_force(texts: list, percent: int) -> list[tuple]:
    sets, roots = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            sets[a]
            and roots[a] != roots[b]
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        ):
            roots = [
                min(roots[a], roots[b]) if root in (roots[a], roots[b]) else root
                for root in roots
            ]
    return sorted(
        ((n, len(sets[n]), root, n == root) for n, root in enumerate(roots)), key=repr
    )


def make_corpus() -> list:
    """Build a corpus of near-threshold variants, a chain of overlapping texts, shared passages and edge cases."""
    rng = random.Random(0)
    base_words = words(120, 0)
    chain_words = words(400, 1)
    variants = []
    for variant_id in range(150):
        edited = base_words.copy()
        for position in rng.sample(range(0, 120, 10), rng.randint(2, 4)):
            edited[position] = f"changed{variant_id % 2}"
        variants.append(" ".join(edited))
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 200, 8)]
    shared_prefix_texts = [
        f"{generate_text(50, 2)} {generate_text(rng.randint(2, 40), seed)}"
        for seed in range(100, 140)
    ]
    boundary_cases = [
        generate_text(24, 3),
        generate_text(21, 3),
        generate_text(104, 4),
        generate_text(88, 4),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo\x0b",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "la " * 9,
        "la " * 5,
        "la " * 4,
    ]
    texts = [*variants, *chain, *shared_prefix_texts, *boundary_cases, *edge_cases]
    texts += [
        *[generate_text(30, 5)] * 100,
        generate_text(30_000, 6),
        generate_text(29_000, 6),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "block_documents", "broadcast_limit"), [(85, 16, 0), (80, 1024, 2**20)]
)
def test_clusters_match_brute_force(
    spark, setting, percent, block_documents, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    clusters_df = find_near_duplicates(
        documents(spark, make_corpus()), JaccardSimilarity(percent), block_documents
    )
    assert rows(clusters_df) == cluster_duplicates_brute_force(make_corpus(), percent)


def test_rarest_shingle_filtering_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_BLOCKS", 0)
    texts = [
        *make_corpus(),
        *(
            f"{generate_text(80, 7)} {generate_text(seed % 30, seed // 2)}"
            for seed in range(200, 400)
        ),
    ]
    assert rows(
        find_near_duplicates(documents(spark, texts), block_documents=3)
    ) == cluster_duplicates_brute_force(texts, 80)


def test_tile_rows_scale_linearly_for_templated_pages(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: tile_row_counts.append(args[0].count()) or original_links(*args),
    )
    for num_pages in (1500, 3000):
        pages = [
            f"{generate_text(80, 0)} {' '.join(f'{page}-{word}' for word in range(15))}"
            for page in range(num_pages)
        ]
        assert (
            find_near_duplicates(documents(spark, pages), block_documents=16)
            .filter("NOT kept")
            .isEmpty()
        )
    assert len(tile_row_counts) == 4 and sum(tile_row_counts[2:]) <= 2.2 * sum(
        tile_row_counts[:2]
    )


def test_drop_near_duplicates_keeps_one_document_per_cluster_unchanged(spark):
    records = [
        (5, generate_text(60, 0)),
        (2, generate_text(59, 0)),
        (2, generate_text(59, 0)),
        (3, None),
        (4, ""),
        (None, generate_text(60, 0)),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    docs = docs.select(*reversed(docs.columns))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df) == rows(docs.filter("NOT doc_id <=> 5"))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("shared", "similarity"), [(0, 0.0), (100, 1 / 3), (180, 9 / 11), (200, 1.0)]
)
def test_estimates_are_corrected_for_chance_collisions(shared, similarity):
    def make_signatures(start: int) -> np.ndarray:
        texts = [
            " ".join(f"{pair}-{word}" for word in range(start, start + 204))
            for pair in range(200)
        ]
        return minhash.unpack_signatures(
            JaccardSimilarity().sketch(pa.array(texts)).field("signature")
        )

    estimates = minhash.estimate_similarities(
        make_signatures(0), make_signatures(200 - shared)
    ).diagonal()
    match_prob = (
        minhash.COLLISION_PROBABILITY + (1 - minhash.COLLISION_PROBABILITY) * similarity
    )
    expected_std = (match_prob * (1 - match_prob) / minhash.NUM_PERMUTATIONS) ** 0.5 / (
        1 - minhash.COLLISION_PROBABILITY
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() == pytest.approx(expected_std, rel=0.2)
    assert make_signatures(0)[0].nbytes == 64


def test_lsh_bands_and_min_estimate_are_derived_from_threshold():
    assert [
        (s.bands, s.band_rows) for s in map(JaccardSimilarity, (100, 85, 80, 50))
    ] == [(1, 5), (28, 5), (41, 5), (57, 2)]
    assert 0.65 < JaccardSimilarity(85).least_estimate < 0.75
    with pytest.raises(ValueError, match="1%"):
        JaccardSimilarity(1)
