"""Detect and collapse periodic runs of words, such as the output of a model stuck in a repetition loop.

Runs are found with a dictionary of basic factors (prefix doubling). For each length 1, 2, 4, ... every word
sequence of that length gets an id derived from the ids of its two halves. The occurrences of a factor within
twice its length form an arithmetic progression, so the distance to its next occurrence in that window is the
smallest period of the span the two cover. Adjacent positions with the same candidate period merge into one run.

A factor that occurs only once in its text cannot be part of a longer repeated factor, so it is pruned. Ordinary
prose is fully pruned after two or three rounds. Texts are processed within their partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName, as_column
from gatelag.llm import workers
from gatelag.llm.arrays import (
    RaggedArray,
    group_into_lists,
    lengths_to_offsets,
    struct_array,
)
from gatelag.llm.words import SPACE
from gatelag.operators.columns import alias_columns

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


@dataclass(frozen=True)
class RepetitionCriteria:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` repeats of its smallest period.

    Words are split on ASCII whitespace and compared exactly.
    """

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "a run needs three repeats to be sure to hold two occurrences of a basic factor"
            )


def collapse_runs(
    docs: DataFrame,
    repetition: RepetitionCriteria = RepetitionCriteria(),
    keep_layout: bool = True,
    runs_as: str = "runs",
    collapsed_as: str = "collapsed",
) -> DataFrame:
    """Add columns with each text's runs and the text with every run collapsed to its first period.

    Each run is maximal and has a ``start`` (zero-based word index), a ``length`` and a ``period``. Runs
    may overlap or nest, and are sorted by start, then period. A word is removed, along with its preceding
    whitespace, if it falls after the first period of any run. If ``keep_layout`` is false, the remaining
    words are joined by single spaces instead.

    Null and blank texts have no runs, and a null text stays null. Texts are never truncated and need about
    150 bytes of memory per word. Every row, including duplicates, gets its own result. Input columns are
    preserved unless an output column has the same name. Empty input gives empty output.
    """
    kernel = partial(_collapse, repetition=repetition, keep_layout=keep_layout)
    collapse_udf = workers.make_text_udf(kernel, _RESULT_SCHEMA, workers.CACHE_BYTES)
    analysed = docs.select(
        F.struct("*").alias("row"), collapse_udf("text").alias("found")
    )
    collapsed = F.when(
        F.col("row.text").isNotNull(), F.col("found.collapsed").cast("string")
    )
    output_columns = {runs_as: F.col("found.runs"), collapsed_as: collapsed}
    return analysed.select(
        *alias_columns(
            {name: F.col("row")[name] for name in docs.columns} | output_columns
        )
    )


def most_repeated_run(runs: ColumnOrName) -> Column:
    """Return the run with the most repeats, compared as exact fractions: the first on ties, null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(as_column(runs), F.get(as_column(runs), 0), max_by_repeats)


def find_runs(texts: RaggedArray, repetition: RepetitionCriteria) -> np.ndarray:
    """Find runs in texts of word ids. Return a (3, n) array of start (index into all words), length and period."""
    run_batches = [np.empty((3, 0), dtype=np.int64)]
    for length, positions, next_positions in _iter_next_occurrences(texts):
        distances = next_positions - positions
        # Shorter factors have already covered shorter periods, so each run is found exactly once.
        is_candidate = (distances <= length) & (2 * distances > length)
        run_batches.append(
            _merge_run_candidates(
                positions[is_candidate], distances[is_candidate], length
            )
        )
    starts, lengths, periods = runs = np.concatenate(run_batches, axis=1)
    order = np.lexsort((periods, starts))
    return runs[
        :,
        order[
            (
                lengths
                >= np.maximum(repetition.min_words, repetition.min_repeats * periods)
            )[order]
        ],
    ]


def _iter_next_occurrences(
    texts: RaggedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each factor length, the positions of factors that recur later in their text, and their next positions."""
    num_words, length = len(texts.values), 1
    positions = np.arange(num_words)
    keys = np.repeat(np.arange(len(texts)), texts.lengths) << 32 | texts.values
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        equals_next = np.diff(keys[order]) == 0
        yield length, positions[:-1][equals_next], positions[1:][equals_next]

        is_repeated = np.append(equals_next, False) | np.append(False, equals_next)
        factor_ids = np.zeros(num_words + length, dtype=np.int64)
        factor_ids[positions[is_repeated]] = np.cumsum(np.append(True, ~equals_next))[
            is_repeated
        ]
        positions = np.flatnonzero(
            (factor_ids[:num_words] > 0) & (factor_ids[length:] > 0)
        )
        keys = factor_ids[positions] << 32 | factor_ids[positions + length]
        length *= 2


def _merge_run_candidates(
    positions: np.ndarray, periods: np.ndarray, length: int
) -> np.ndarray:
    """Merge adjacent candidates with equal periods. A run ends with the next occurrence of its last candidate factor."""
    order = np.argsort(positions)
    positions = positions[order]
    periods = periods[order]
    is_run_start = (np.diff(positions, prepend=-2) != 1) | (
        np.diff(periods, prepend=0) != 0
    )
    starts = positions[is_run_start]
    last_positions = positions[np.roll(is_run_start, -1)]
    return np.stack(
        [
            starts,
            last_positions - starts + periods[is_run_start] + length,
            periods[is_run_start],
        ]
    )


def _collapse(
    texts: pa.Array, repetition: RepetitionCriteria, keep_layout: bool
) -> pa.Array:
    text_bytes = RaggedArray.of_binary(texts)
    # Append a space to each text to terminate its last word.
    padded = RaggedArray(
        np.insert(text_bytes.values, text_bytes.offsets[1:], SPACE),
        lengths_to_offsets(text_bytes.lengths + 1),
    )
    is_word_byte = (padded.values != SPACE) & (
        (padded.values < ord("\t")) | (padded.values > ord("\r"))
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    word_starts = boundaries[0::2]
    word_ends = boundaries[1::2]
    _, word_ids = RaggedArray(
        padded.values[is_word_byte], lengths_to_offsets(word_ends - word_starts)
    ).distinct()
    words = RaggedArray(word_ids, np.searchsorted(word_starts, padded.offsets))

    starts, lengths, periods = find_runs(words, repetition)
    keep_mask = np.ones(len(is_word_byte), dtype=bool)
    if not keep_layout:
        padded.values[word_ends], keep_mask = SPACE, is_word_byte
        keep_mask[np.delete(word_ends, words.offsets[1:][words.lengths > 0] - 1)] = True
    keep_mask[padded.offsets[1:] - 1] = False
    for drop_start, drop_end in zip(
        word_ends[starts + periods - 1], word_ends[starts + lengths - 1], strict=True
    ):
        keep_mask[drop_start:drop_end] = False

    rows = words.rows_at(starts)
    runs = struct_array(
        start=starts - words.offsets[rows], length=lengths, period=periods
    )
    collapsed = RaggedArray(
        padded.values[keep_mask], lengths_to_offsets(padded.reduce(np.add, keep_mask))
    )
    return struct_array(
        runs=group_into_lists(rows, len(texts), runs),
        collapsed=collapsed.to_binary().cast(pa.binary()),
    )
