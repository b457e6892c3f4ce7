"""Test spelling variant grouping against a brute-force pairwise comparison, using synthetic words and typos."""

import random

import pytest

from gatelag.llm import spelling
from gatelag.operators.columns import literal_table
from gatelag.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.comparing import rows
from tests.llm.building import documents, with_conflicting_columns

VOCABULARY_SCHEMA = "word string, n bigint"


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def find_corrections_brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    corrections = {
        word: candidates[0][1]
        for word, candidates in neighbors.items()
        if candidates and -candidates[0][0] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    records = [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]
    return sorted(records, key=repr)


@pytest.mark.parametrize(("block_words", "broadcast_limit"), [(512, 2**26), (2, 0)])
def test_variant_groups_match_brute_force(spark, setting, block_words, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(0)
    words = [
        "".join(rng.choices("ab\0￿😀", (5, 5, 1, 1, 1), k=rng.randint(0, 7)))
        for _ in range(900)
    ]
    words += [f"same{chr(0x4E00 + offset)}end" for offset in range(30)]
    words += ["x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "yy" + "x" * 2998]
    counts = {word: 2 ** rng.randint(0, 6) for word in words}
    vocabulary_df = with_conflicting_columns(
        literal_table(spark, counts.items(), VOCABULARY_SCHEMA)
    )
    assert rows(
        spelling.group_variants(vocabulary_df, block_words=block_words)
    ) == find_corrections_brute_force(counts)


def test_resolves_long_chain_to_root_and_drops_invalid_rows(spark):
    chain_counts = {"a" * length: 2**length for length in range(1, 12)}
    partial_counts = [(word, n // 2) for word, n in chain_counts.items()] * 2
    vocabulary_df = literal_table(
        spark, [*partial_counts, (None, 5), ("b", None), ("c", 0)], VOCABULARY_SCHEMA
    )
    variants_df = spelling.group_variants(vocabulary_df)
    assert rows(variants_df) == find_corrections_brute_force(chain_counts) and rows(
        variants_df.select("root").distinct()
    ) == [("a" * 11,)]


def test_common_prefix_does_not_cause_tile_skew(spark):
    rng = random.Random(1)
    words = {
        "averylongcommonstem" + "".join(rng.choices("abcdefghij", k=6))
        for _ in range(3000)
    }
    tiles_df = spelling._assign_tiles(
        literal_table(spark, [(word, 1) for word in words], VOCABULARY_SCHEMA),
        block_words=16,
    )
    assert tiles_df.count() < 12 * len(words)
    assert tiles_df.groupBy("tile").count().agg({"count": "max"}).first()[0] < 64


def test_extracts_letter_sequences_from_full_text(spark):
    texts = [
        None,
        "",
        "Hello, HELLO hello-tiny",
        "Ärger ärger×ärger9ärger",
        "filler " * 50_000 + "ending " * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (4, "ending"), (None, "Ärger")])
    )
    counts_df = spelling.count_words(spelling.extract_words(docs_df), min_count=2)
    assert dict(rows(counts_df)) == {
        "hello": 3,
        "Ärger": 2,
        "filler": 50_000,
        "ending": 3,
    }


def test_empty_input_returns_no_words(spark):
    variants_df = spelling.group_variants(
        spelling.count_words(spelling.extract_words(documents(spark, [])))
    )
    assert variants_df.isEmpty() and variants_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
    with pytest.raises(ValueError, match="more frequent"):
        spelling.group_variants(variants_df, dominance=1)
