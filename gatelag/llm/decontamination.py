"""Detect and remove documents that quote a benchmark. Document text is scanned map-side and never shuffled."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm import workers
from gatelag.llm.qgrams import MATCHES_SCHEMA, PassageIndex, MatchConfig
from gatelag.operators.lookup import Lookup
from gatelag.sources.tables import materialize

# Number of benchmark characters indexed and broadcast per block. One block's index takes about 120 MB.
BLOCK_SIZE_CHARS = 2**22


def find_quotations(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_SIZE_CHARS,
) -> DataFrame:
    """Return one row per span that matches a benchmark item: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    ``benchmark`` needs an integer ``item_id`` and a ``text``; rows with a null in either are dropped, and the
    rest are deduplicated. Offsets are 0-based, end-exclusive character positions in the original text.
    Null or empty text never matches, text is never truncated, duplicate documents produce duplicate rows, and
    other columns are ignored. The result is empty if either input is empty. A benchmark larger than
    ``block_chars`` is split into blocks and searched in one pass per block, with the same result.
    """
    items = materialize(
        benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
        .dropna()
        .distinct()
    )
    num_blocks = max(
        math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars), 1
    )

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = PassageIndex(
            block_items["item_id"].to_numpy(),
            block_items["text"].combine_chunks(),
            config,
        )
        with workers.borrowed_text_function(
            index.search, MATCHES_SCHEMA, workers.CACHE_BYTES
        ) as search_udf:
            matches = docs.select("doc_id", search_udf("text").alias("found"))
            return materialize(matches.select("doc_id", F.inline("found")))

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def summarise_contamination(docs: DataFrame, quotations: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched ``item_ids`` and ``quotations``."""
    span = F.struct("start", "end", "item_id", "edits")
    spans_by_doc = Lookup.of(
        quotations.groupBy("doc_id").agg(
            F.sort_array(F.collect_set(span)).alias("quotations")
        )
    )
    joined = spans_by_doc.join(docs.select("doc_id"), ["doc_id"]).withColumn(
        "quotations", F.coalesce("quotations", F.array())
    )
    contaminated = F.size("quotations") > 0
    item_ids = F.sort_array(F.array_distinct("quotations.item_id"))
    return joined.select(
        "doc_id",
        contaminated.alias("contaminated"),
        item_ids.alias("item_ids"),
        "quotations",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that quote a benchmark item, preserving the schema. Rows with a null ``doc_id`` are kept."""
    contaminated_ids = Lookup.of(
        find_quotations(docs, benchmark, config).select("doc_id").distinct()
    )
    return contaminated_ids.join(docs, ["doc_id"], "left_anti").to(docs.schema)
