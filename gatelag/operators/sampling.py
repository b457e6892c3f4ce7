"""Deterministic sampling and fold assignment that depend only on the rows and the seed.

Random draws are derived from a row hash, so file layout and task retries cannot change them.
Duplicate rows are numbered first; otherwise they would all share one draw, and a large group
of duplicates would skew any sample or fold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.operators.lookup import Lookup
from gatelag.operators.ordering import shuffle_partition_count

SEED = 42
COPY, COPIES = "_copy", "_copies"
COPIES_PER_CHUNK = 100_000

# The pilot sample is sized to contain PILOT_EXPECTED copies of a heavy hitter (a highly duplicated row)
# and reports rows seen at least PILOT_REPORTED times. The probability of missing one is below 1e-18.
PILOT_EXPECTED, PILOT_REPORTED = 100, 25
# Prefiltering is worth the pilot sample's extra scan only if it retains at most this fraction of rows.
MAX_PREFILTER_FRACTION = 0.25


def number_duplicates(df: DataFrame, chunk_size: int = COPIES_PER_CHUNK) -> DataFrame:
    """Add the size of each row's duplicate group (``COPIES``) and its 0-based index in that group (``COPY``).

    Duplicates are counted before the shuffle and exploded after it. Groups larger than
    ``chunk_size`` are split into chunks that are exploded by different tasks.
    """
    group_size = F.col(COPIES)
    chunk_start = F.col("_first")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))
    small_groups_df = counts_df.filter(group_size <= chunk_size).withColumn(
        "_first", F.lit(0).cast("long")
    )
    large_groups_df = (
        counts_df.filter(group_size > chunk_size)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), group_size - 1, F.lit(chunk_size)))
        )
        .repartition(shuffle_partition_count(df.sparkSession), "_first", *df.columns)
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size, group_size) - 1)
    )
    return small_groups_df.unionByName(large_groups_df).select(
        *df.columns, COPIES, copy_index.alias(COPY)
    )


def assign_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 0-based ``fold`` column. Any subset of rows, such as a class, is balanced across folds in expectation.

    Duplicates are assigned round-robin, starting from a random fold.
    """
    start = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(num_folds))
    return number_duplicates(df).select(
        *df.columns, ((start + F.col(COPY)) % num_folds).cast("int").alias("fold")
    )


def shuffle_rows(df: DataFrame, num_partitions: int, seed: int = SEED) -> DataFrame:
    """Repartition the rows evenly, in a deterministic pseudorandom order."""
    row_hash = F.xxhash64(F.lit(seed), *df.columns, COPY)
    return (
        number_duplicates(df)
        .repartition(num_partitions, row_hash)
        .sortWithinPartitions(row_hash)
        .select(*df.columns)
    )


def sample_exactly(
    df: DataFrame, sample_size: int, total_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement, or return all if ``total_rows`` is no larger.

    Each row, including duplicates, gets a uniform draw, and the smallest draws are selected. A cutoff ten
    standard deviations above the expected largest selected draw leaves just over ``sample_size`` rows to sort.
    """
    if total_rows <= sample_size:
        return df
    cutoff = (sample_size + 10 * math.sqrt(sample_size) + 100) / total_rows
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    # The row hash determines the minimum draw in a duplicate group; the other draws are uniform above it.
    min_draw = -F.expm1(F.log1p(-_hash_to_uniform(row_hash)) / F.col(COPIES))
    offset = F.when(
        F.col(COPY) > 0, _hash_to_uniform(F.xxhash64(row_hash, COPY))
    ).otherwise(0.0)
    numbered_df = number_duplicates(_prefilter_candidates(df, row_hash, cutoff, seed))
    draws_df = numbered_df.withColumn("_draw", min_draw + (1 - min_draw) * offset)
    return (
        draws_df.filter(F.col("_draw") < cutoff)
        .orderBy("_draw", *df.columns)
        .limit(sample_size)
        .select(*df.columns)
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _prefilter_candidates(
    df: DataFrame, row_hash: Column, cutoff: float, seed: int
) -> DataFrame:
    """Drop rows before the shuffle if none of their copies can have a draw below the cutoff.

    A row with c copies qualifies only if its normalized hash is below ``cutoff * c``. It is therefore
    enough to keep hashes below ``cutoff * copy_threshold``, plus the heavy hitters with more than
    ``copy_threshold`` copies, which a pilot sample detects. This step does not change the final sample.
    """
    copy_threshold = math.sqrt(PILOT_EXPECTED / cutoff)
    if cutoff * copy_threshold > MAX_PREFILTER_FRACTION:
        return df
    hashed_df = df.withColumn("_identity", row_hash)
    pilot_counts_df = (
        hashed_df.sample(PILOT_EXPECTED / copy_threshold, seed)
        .groupBy("_identity")
        .agg(F.count("*").alias("_seen"))
    )
    flagged_df = Lookup.of(
        pilot_counts_df.filter(F.col("_seen") >= PILOT_REPORTED)
    ).join(hashed_df, ["_identity"])
    return flagged_df.filter(
        (_hash_to_uniform(F.col("_identity")) < cutoff * copy_threshold)
        | F.isnotnull("_seen")
    ).select(*df.columns)
