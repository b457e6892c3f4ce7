"""Tests for benchmark decontamination, checked against brute-force alignment of every passage with every text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gatelag.llm import qgrams
from gatelag.llm.decontamination import (
    summarise_contamination,
    drop_contaminated,
    find_quotations,
)
from gatelag.llm.qgrams import PassageIndex, MatchConfig
from gatelag.operators.columns import literal_table
from tests.comparing import rows
from tests.llm.building import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    chars = np.array(list(text), dtype="U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def find_matches_brute_force(
    items: list[str], text: str, config: MatchConfig
) -> dict[int, int]:
    edits_by_item = {}
    for item_id, item in enumerate(items):
        last_start = max(len(item) - config.passage_chars, 0)
        passages = [
            item[i : i + config.passage_chars]
            for i in {*range(0, last_start, config.step_chars), last_start}
        ]
        edits = min(distance(passage, text) for passage in passages)
        if edits <= (
            len(passages[0]) * config.error_percent // 100
            if len(item) >= config.exact_below
            else 0
        ):
            edits_by_item[item_id] = edits
    return edits_by_item


def add_random_typos(item: str, rng: random.Random, alphabet: str) -> str:
    """Apply up to one random edit per five characters: insertions, substitutions, deletions or a mix."""
    chars = list(item)
    edit_types = rng.choice([(0,), (1,), (2,), (0, 1, 2)])
    for _ in range(rng.randint(0, len(item) // 5)):
        position = rng.randrange(len(chars))
        edit_type = rng.choice(edit_types)
        chars[position : position + (edit_type > 0)] = rng.choice(alphabet) * (
            edit_type < 2
        )
    return "".join(chars)


@pytest.mark.parametrize("alphabet", ["ab", "abcdeñ世"])
@pytest.mark.parametrize(
    "tolerance", [MatchConfig(), MatchConfig(30, 7, 20, 6), MatchConfig(25, 40, 0, 10)]
)
def test_qgram_filter_and_banded_alignment_match_brute_force(
    monkeypatch, alphabet, tolerance
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 2000)
    rng = random.Random(0)

    def random_text(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    items = [random_text(length) for length in (5, 20, 29, 30, 47, 80, 81, 135)]
    texts = [
        random_text(n % 3 * 9)
        + add_random_typos(items[n % 8], rng, alphabet)
        + random_text(n % 2 * 30)
        for n in range(96)
    ]
    texts += [items[5][:40], items[5][40:], ""]
    actual = (
        PassageIndex(np.arange(8), pa.array(items), tolerance)
        .search(pa.array(texts))
        .to_pylist()
    )
    min_edits = [
        {m["item_id"]: m["edits"] for m in sorted(matches, key=lambda m: -m["edits"])}
        for matches in actual
    ]
    assert min_edits == [
        find_matches_brute_force(items, text, tolerance) for text in texts
    ]
    assert 5 < sum(map(bool, min_edits)) < len(texts)


def test_short_items_require_exact_match_after_normalisation():
    index = PassageIndex(
        np.arange(4),
        pa.array(["Who wrote it?", "", "谁写了这本书", "é"]),
        MatchConfig(),
    )
    actual = index.search(
        pa.array(["So, WHO wrote it", "who wrate it", "请问谁写了这本书？", "É", "e"])
    ).to_pylist()
    assert [[tuple(match.values()) for match in matches] for matches in actual] == [
        [(0, 4, 16, 0)],
        [],
        [(2, 2, 8, 0)],
        [(3, 0, 1, 0)],
        [],
    ]


def test_repetitive_text_and_item_yield_single_merged_match():
    index = PassageIndex(np.array([1]), pa.array(["ha " * 40]), MatchConfig())
    ((match,),) = index.search(pa.array(["Ha! " * 5000])).to_pylist()
    assert (match["start"], match["edits"]) == (0, 0) and match["end"] > 19_990


@pytest.mark.parametrize("block_chars", [200, 2**20])
def test_find_quotations_ignores_case_and_punctuation(spark, block_chars):
    item_a = generate_text(20, 1, "bb")
    item_b = generate_text(60, 2)
    long_text = generate_text(40_000, 3, "cc")
    uppercased = item_a.upper().replace(" ", " —\n")
    items = [
        *[(7, f"¿{item_a}?")] * 2,
        (8, item_b),
        (9, "So short?"),
        (10, None),
        (11, "?"),
        (None, long_text[:99]),
    ]
    texts = [
        None,
        "",
        "so short",
        long_text,
        f"{long_text} {item_a}",
        f"🎉 {uppercased}. {long_text[:200]} {item_a}",
        item_b[100:230],
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    quotations = find_quotations(
        docs.union(docs),
        literal_table(spark, items, BENCHMARK_SCHEMA),
        block_chars=block_chars,
    )
    actual = collect_by_doc_id(summarise_contamination(docs, quotations))
    assert [actual[n].item_ids for n in range(7)] == [[], [], [9], [], [7], [7], [8]]
    assert [actual[n].contaminated for n in range(7)] == [
        False,
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    quoted_spans = [
        (texts[n][q.start : q.end], q.edits)
        for n in (4, 5)
        for q in actual[n].quotations
    ]
    assert quoted_spans == [(item_a, 0), (uppercased, 0), (item_a, 0)]


def test_drop_contaminated_leaves_clean_documents_unchanged(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, generate_text(30, 1)),
                (2, generate_text(30, 2)),
                (2, generate_text(30, 2)),
                (3, None),
            ],
        )
    )
    benchmark = literal_table(spark, [(0, generate_text(20, 1))], BENCHMARK_SCHEMA)
    assert rows(drop_contaminated(docs, benchmark)) == rows(docs.filter("doc_id > 1"))
    assert rows(drop_contaminated(docs, benchmark.limit(0))) == rows(docs)
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
