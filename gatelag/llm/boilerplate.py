"""Remove boilerplate lines that repeat across many pages of a site.

Only line hashes are shuffled, and they are counted by (site, line) with partial aggregation. This
avoids skew when one site has most of the pages or one line appears on every page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName, as_column
from gatelag.operators.columns import alias_columns
from gatelag.operators.lookup import Lookup
from gatelag.sources.tables import materialize

MAX_RATIO = 0.02
# A line that appears on only one page is not boilerplate, however small the site is.
MIN_PAGES = 2
_BLANK_CHARS = " \t\r"


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host of a URL without the ``www.`` prefix, or null if there is no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(as_column(url), F.lit("HOST"))), r"^www\.", ""
    )


def drop_boilerplate(
    docs: DataFrame,
    host: ColumnOrName,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = "lines_dropped",
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove per-host boilerplate lines from ``text`` and add the number removed as column ``count_as``.

    A line is boilerplate if it appears in more than ``max_ratio`` of the host's rows and in at least ``min_pages``
    rows. Text is split on line feeds, and lines are trimmed for comparison. A line counts once per page, but
    duplicate rows count separately. Blank lines are always kept. Rows with null or blank text, or a null host,
    are returned unchanged. A page containing only boilerplate is returned blank, or dropped if ``keep_emptied``
    is false. On a very small host this can happen to two duplicate pages; raise ``min_pages`` to prevent it.
    Text is never truncated, other columns pass through unless named ``count_as``, and empty input gives no rows.
    """
    host = as_column(host).cast("string")
    # The result depends only on host and text; doc_id salts the key to spread duplicates across tasks.
    page_key = F.struct(
        F.xxhash64("doc_id", host).alias("place"), F.xxhash64("text").alias("content")
    )
    line_hashes = F.transform(F.split("text", "\n"), _line_hash)
    docs_with_host = docs.filter(host.isNotNull())
    pages = materialize(
        docs_with_host.select(
            page_key.alias("page"),
            F.xxhash64(host).alias("site"),
            line_hashes.alias("lines"),
        )
    )

    frequent_lines = Lookup.of(_find_frequent_lines(pages, max_ratio, min_pages))
    lines = pages.select(
        "page.*", "site", F.posexplode("lines").alias("number", "line")
    )
    matches_by_page = frequent_lines.join(lines, ["site", "line"], "left_semi").groupBy(
        "place", "content"
    )
    dropped_indices = Lookup.of(
        matches_by_page.agg(F.collect_set("number").alias("numbers"))
    )

    keyed_docs = docs.select(F.struct("*").alias("row"), page_key.alias("page")).select(
        "row", "page.*"
    )
    joined = dropped_indices.join(keyed_docs, ["place", "content"])
    joined = joined.withColumn(
        "lines", F.when(F.col("numbers").isNotNull(), F.split("row.text", "\n"))
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "numbers"
    )
    cleaned_text = F.coalesce(
        F.array_join(F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"),
        "row.text",
    )
    if not keep_emptied:
        joined = joined.filter(
            F.col("numbers").isNull()
            | (F.array_size("numbers") < _count_non_blank_lines(F.col("lines")))
        )
    count_column = (
        {count_as: F.coalesce(F.array_size("numbers"), F.lit(0))} if count_as else {}
    )
    return joined.select(
        *alias_columns(
            {name: F.col("row")[name] for name in docs.columns}
            | {"text": cleaned_text}
            | count_column
        )
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_BLANK_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _count_non_blank_lines(lines: Column) -> Column:
    return F.array_size(
        F.filter(lines, lambda line: F.btrim(line, F.lit(_BLANK_CHARS)) != "")
    )


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = Lookup.of(pages.groupBy("site").agg(F.count("*").alias("total")))
    occurrences = pages.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    ).filter("line IS NOT NULL")
    line_counts = (
        occurrences.groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    ratio = F.col("pages") / F.col("total")
    return (
        site_totals.join(line_counts, ["site"], "inner")
        .filter(ratio > max_ratio)
        .select("site", "line")
    )
