"""Groups of spelling variants: words one edit apart, led by the one that is far more frequent.

Two different words are one edit apart exactly if their common prefix and their common suffix together
reach the longer one's length minus one. That test runs on dense tiles: blocks of words, padded to
matrices of code points and compared with each other at once. A tile reports a count and a best
partner for each word, so pairs are never listed.

Only words that can be near meet in a tile. A pair whose edit lies in some *window* of the longer word
agrees on everything outside it, so words are grouped by what is left around either half of them. A
group of more than a few blocks halves its window again, down to a single character. Then every pair
of a group's blocks is a tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gatelag.llm import workers
from gatelag.llm.arrays import RaggedArray, lengths_to_offsets, steps
from gatelag.operators.lookup import Lookup
from gatelag.sources.tables import materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 5
MIN_COUNT = 3
# Target number of words per block. Words over MAX_CHARS_PER_WORD are weighted by their length.
BLOCK_WORDS = 512
MAX_CHARS_PER_WORD = 256
# Up to this many blocks, comparing all block pairs is cheaper than splitting the window again.
FEW_BLOCKS = 4

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_CELLS_PER_BATCH = 2**21
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, partner string, partner_n bigint"


def extract_words(
    docs: DataFrame, letter_pattern: str = LATIN_LETTER, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are never truncated. Null and empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    words_df = docs.select("doc_id", F.explode(matches).alias("word"))
    return words_df.withColumn(
        "word", F.translate("word", _ALPHABET.upper(), _ALPHABET)
    )


def count_words(
    words_df: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build the vocabulary: each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    counts_df = (
        words_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts_df.filter(F.col("n") >= min_count)


def group_variants(
    vocab_df: DataFrame, dominance: float = 2, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Compute ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    ``n_near`` is the number of neighbours: words that differ by one inserted, deleted or substituted code
    point. The most frequent neighbour (ties broken by code point order) becomes the word's ``form`` if its
    count ``form_n`` is at least ``dominance`` times the word's count; otherwise both are null. ``root`` is
    found by following ``form`` links transitively, and is the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null word or without a positive count are dropped. Empty
    and very long words get no special treatment, extra columns are ignored, and empty input gives empty output.
    ``block_words`` only affects performance, not the result.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variant, or two words could be each other's form"
        )
    valid_df = vocab_df.select("word", F.col("n").cast("bigint")).filter(
        "word IS NOT NULL AND n > 0"
    )
    words_df = materialize(valid_df.groupBy("word").agg(F.sum("n").alias("n")))

    tiles_df = (
        _assign_tiles(words_df, block_words)
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("n"), "word")
    )
    best_neighbour = F.min(
        F.struct((-F.col("partner_n")).alias("rarity"), "partner")
    ).alias("best")
    neighbours_by_word = workers.map_batches(
        tiles_df, _compare_tiles, _NEIGHBOURS_SCHEMA
    ).groupBy("word")
    joined_df = words_df.join(
        neighbours_by_word.agg(F.sum("n_near").alias("n_near"), best_neighbour).hint(
            "merge"
        ),
        "word",
        "left",
    )

    is_dominant = -F.col("best.rarity") >= dominance * F.col("n")
    forms_df = materialize(
        joined_df.select(
            "word",
            F.when(is_dominant, F.col("best.partner")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
        )
    )
    with_roots_df = forms_df.join(
        _resolve_roots(forms_df).table.hint("merge"), "word", "left"
    )
    return with_roots_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(forms_df: DataFrame) -> Lookup:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain, and each iteration halves the remaining chain length.
    """
    links = Lookup.of(forms_df.select("word", F.col("form").alias("root")).dropna())
    while True:
        parents_df = links.table.select(F.col("root").alias("word")).distinct()
        grandparents = Lookup.of(
            links.table.join(parents_df.hint("merge"), "word").toDF("root", "above")
        )
        observation = Observation()
        joined_df = grandparents.join(links.table, ["root"]).observe(
            observation, F.count("above").alias("jumps")
        )
        links = Lookup.of(
            joined_df.select("word", F.coalesce("above", "root").alias("root"))
        )
        if not observation.get.get("jumps"):
            return links


def _assign_tiles(words_df: DataFrame, block_words: int) -> DataFrame:
    """Return a row per word and tile, with the word's ``own`` block and the ``other`` block it is compared to.

    Each word is considered twice: as the ``longer`` word of a pair, and as the word one character shorter.
    The window is the range [``low``, ``high``) of positions in the longer word.
    """
    length = F.length("word")
    exploded_df = words_df.select(
        "word", "n", F.explode(F.array(length, length + 1)).alias("longer")
    )
    pending_df = exploded_df.withColumns({"low": F.lit(0), "high": F.col("longer")})
    finished_dfs = []
    num_blocks = F.ceil(
        F.sum(F.greatest(F.col("longer") / MAX_CHARS_PER_WORD, F.lit(1))) / block_words
    )
    while True:
        split_df = _split_windows(pending_df)
        group_sizes_df = split_df.groupBy("group").agg(
            F.least(num_blocks, F.count("*")).cast("int").alias("blocks")
        )
        sized_df = (
            Lookup.of(group_sizes_df.filter("blocks > 1"))
            .join(split_df, ["group"])
            .fillna({"blocks": 1})
        )
        needs_split = (F.col("blocks") > FEW_BLOCKS) & (
            F.col("high") - F.col("low") > 1
        )
        finished_dfs.append(sized_df.filter(~needs_split))
        pending_df = materialize(
            sized_df.filter(needs_split).select(*pending_df.columns)
        )
        if pending_df.isEmpty():
            break
    own_block = F.pmod(F.hash("word"), "blocks").alias("own")
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tile_id = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return (
        reduce(DataFrame.union, finished_dfs)
        .select("*", own_block, other_block)
        .withColumn("tile", tile_id)
        .drop("group", "blocks")
    )


def _split_windows(df: DataFrame) -> DataFrame:
    """Emit a row per half of each window, with a ``group`` key shared by words that match outside that half."""
    midpoint_expr = "int((low + high) / 2)"
    halves_expr = f"inline(array(struct(low, {midpoint_expr} AS high), struct({midpoint_expr} AS low, high)))"
    halves_df = df.selectExpr("word", "n", "longer", halves_expr).filter("low < high")
    affixes = F.left("word", "low"), F.right("word", F.col("longer") - F.col("high"))
    return halves_df.withColumn("group", F.xxhash64("longer", "low", "high", *affixes))


def _compare_tiles(batches: workers.Batches) -> workers.Batches:
    """Yield the neighbour count and best neighbour of each word that has neighbours in its tile.

    Rows within a tile must be sorted by descending count, then by word.
    """
    for rows, groups in workers.align_batches_to_groups(batches, "tile"):
        code_points = _code_points(rows["word"].to_pylist())
        longer, low, high, own, other = (
            rows[name].to_numpy() for name in ("longer", "low", "high", "own", "other")
        )
        counts = np.zeros(len(rows), dtype=np.int64)
        best_indices = np.zeros(len(rows), dtype=np.int64)
        for row_indices, is_valid in _batch_tiles_by_shape(groups, longer):
            forward, backward = _pad_code_points(code_points, row_indices)
            for chunk in steps(row_indices.shape[1], _CELLS_PER_BATCH // forward.size):
                left = row_indices[:, chunk, None]
                right = row_indices[:, None]
                prefix_len, suffix_len = (
                    common_prefix_lengths(matrix[:, chunk], matrix)
                    for matrix in (forward, backward)
                )
                # A pair can share several windows, so count it only in the one containing its first mismatch.
                is_neighbour = (
                    (prefix_len + suffix_len >= longer[left] - 1)
                    & (low[left] <= prefix_len)
                    & (prefix_len < high[left])
                )
                is_neighbour &= (
                    is_valid[:, None] & (left != right) & (other[left] == own[right])
                )
                valid_indices = row_indices[:, chunk][is_valid[:, chunk]]
                counts[valid_indices] = is_neighbour.sum(axis=2)[is_valid[:, chunk]]
                best_indices[valid_indices] = (
                    row_indices[:, :1] + is_neighbour.argmax(axis=2)
                )[is_valid[:, chunk]]
        matched_indices = np.flatnonzero(counts)
        best_rows = rows.take(best_indices[matched_indices])
        columns = [
            rows["word"].take(matched_indices),
            counts[matched_indices],
            best_rows["word"],
            best_rows["n"],
        ]
        yield pa.record_batch(columns, ["word", "n_near", "partner", "partner_n"])


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the first mismatch index for each pair of words in two batches of padded words, or 0 if identical."""
    return (left[:, :, None] != right[:, None]).argmax(axis=3)


def _code_points(words: list[str]) -> RaggedArray:
    """Convert words to code points, shifted by one to reserve zero for padding."""
    values = np.frombuffer("".join([*words, "\0"]).encode("utf-32-le"), "<u4") + 1
    return RaggedArray(values, lengths_to_offsets(np.array([*map(len, words), 1])))


def _batch_tiles_by_shape(
    groups: list[slice], word_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch tiles of similar shape, since most are tiny. Yield their row indices and a mask of non-padding entries."""
    starts, ends = np.array([(group.start, group.stop) for group in groups]).T
    starts, sizes = starts[ends - starts > 1], (ends - starts)[ends - starts > 1]
    shape_buckets = np.ceil(2 * np.log2(sizes)) * 64 + np.ceil(
        np.log2(word_lengths[starts])
    )
    for bucket in np.unique(shape_buckets):
        tile_indices = np.flatnonzero(shape_buckets == bucket)
        positions = np.arange(sizes[tile_indices].max())
        for chunk in steps(
            len(tile_indices),
            _CELLS_PER_BATCH
            // (len(positions) ** 2 * int(word_lengths[starts[tile_indices]].max())),
        ):
            is_valid = positions < sizes[tile_indices[chunk], None]
            yield starts[tile_indices[chunk], None] + positions * is_valid, is_valid


def _pad_code_points(
    code_points: RaggedArray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded code points of the given rows, in forward and in reverse order."""
    starts = code_points.offsets[row_indices, None]
    ends = code_points.offsets[row_indices + 1, None]
    positions = np.arange(max((ends - starts).max(), 1))
    forward, backward = (
        code_points.values.take(indices, mode="clip")
        for indices in (starts + positions, ends - 1 - positions)
    )
    return forward * (positions < ends - starts), backward * (positions < ends - starts)
