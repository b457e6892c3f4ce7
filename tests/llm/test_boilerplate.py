"""Tests for per-site boilerplate removal. A line can be boilerplate on one site and content on another."""

import random
from collections import Counter

import pytest

from gatelag.llm.boilerplate import drop_boilerplate, url_host
from gatelag.operators.columns import literal_table
from gatelag.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.comparing import rows
from tests.llm.building import collect_by_doc_id, documents, with_conflicting_columns

LONG_TEXT = "\n".join(f"line {number}" for number in range(30_000))
# One (site, text, expected text, expected lines_dropped) tuple per page. Site "a" has ten pages.
PAGE_CASES = [
    ("a", "menu\none\n\nmenu\nthree in ten", "one\n\nthree in ten", 2),
    ("a", " menu\t\r\ntwo\n\nthree in ten\n", "two\n\nthree in ten\n", 1),
    ("a", "menu", "", 1),
    ("a", f"{LONG_TEXT}\nmenu\n\nthree in ten", f"{LONG_TEXT}\n\nthree in ten", 1),
    (
        "a",
        "Menu\n\n" + "often on one page\n" * 9,
        "Menu\n\n" + "often on one page\n" * 9,
        0,
    ),
    *[("a", None, None, 0)] * 3,
    *[("a", "", "", 0)] * 2,
    ("b", "menu\nfirst of two", "first of two", 1),
    ("b", "menu\nsecond of two", "second of two", 1),
    *[("c", "three in ten\n ", " ", 1)] * 3,
    *[(None, "menu", "menu", 0)] * 4,
]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_drops_lines_above_per_site_page_ratio(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    docs = with_conflicting_columns(
        documents(
            spark, [(n, page[1], None, page[0]) for n, page in enumerate(PAGE_CASES)]
        )
    )
    stripped_df = drop_boilerplate(docs, "source", max_ratio=0.3)
    assert stripped_df.columns == [*docs.columns, "lines_dropped"]
    actual = sorted(stripped_df.collect())
    assert [(row.text, row.lines_dropped) for row in actual] == [
        page[2:] for page in PAGE_CASES
    ]
    remaining_df = drop_boilerplate(docs, "source", max_ratio=0.3, keep_emptied=False)
    assert set(range(len(PAGE_CASES))) - set(collect_by_doc_id(remaining_df)) == {
        2,
        12,
        13,
        14,
    }
    assert {row.lines for row in actual} == {row.row for row in actual} == {"mine"}


def test_groups_by_url_host_with_duplicate_and_null_ids(spark):
    pages = [
        (1, "https://www.Example.org/a?b", "footer\nx"),
        (1, "http://example.org:80/", "y\nfooter"),
        (None, "https://example.org", "footer"),
        (2, "https://blog.example.org/", "footer"),
        (3, "no address", "footer"),
    ]
    stripped_df = drop_boilerplate(
        literal_table(spark, pages, "doc_id int, url string, text string"),
        url_host("url"),
    )
    assert rows(stripped_df.select("doc_id", "text")) == [
        (1, "x"),
        (1, "y"),
        (2, "footer"),
        (3, "footer"),
        (None, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(documents(spark, []), "source").isEmpty()


@pytest.mark.parametrize("min_pages", [2, 5])
def test_matches_brute_force_line_counts_on_random_sites(spark, min_pages):
    rng = random.Random(0)
    sites = [f"site {int(rng.expovariate(0.2))}" for _ in range(400)]
    pages = [
        [f"line {int(rng.expovariate(0.1))}" for _ in range(rng.randint(1, 6))]
        for _ in sites
    ]
    page_counts = Counter(
        (site, line)
        for site, lines in zip(sites, pages, strict=True)
        for line in set(lines)
    )
    frequent = {
        key
        for key, count in page_counts.items()
        if count >= min_pages and count / sites.count(key[0]) > 0.15
    }
    docs = documents(
        spark, [(n, "\n".join(lines), None, sites[n]) for n, lines in enumerate(pages)]
    )
    actual = collect_by_doc_id(drop_boilerplate(docs, "source", 0.15, min_pages))
    for doc_id, lines in enumerate(pages):
        expected = [line for line in lines if (sites[doc_id], line) not in frequent]
        assert (actual[doc_id].text, actual[doc_id].lines_dropped) == (
            "\n".join(expected),
            len(lines) - len(expected),
        )
