"""Test shard assignment against an in-memory k-d tree, and check that shards are balanced."""

import math
import random
import re

import pytest

from gatelag.llm.sharding import assign_shards, write_shards
from gatelag.operators.columns import literal_table
from tests.comparing import get_physical_plan, rows
from tests.llm.building import documents, generate_text, with_conflicting_columns

METADATA_SCHEMA = "doc_id bigint, x double, y double, size bigint"


def assign_shards_in_memory(
    points: list[tuple], scales: dict, first_shard: int, num_shards: int
) -> list[tuple]:
    if num_shards == 1:
        return [
            (point[0], first_shard, slot) for slot, point in enumerate(sorted(points))
        ]
    axis = max(scales, key=lambda a: compute_axis_range(points, a) / scales[a])
    points = sorted(points, key=lambda point: point[axis])
    target_size = sum(point[3] for point in points) * (num_shards // 2) / num_shards
    split_index = min(
        reversed(range(len(points) + 1)),
        key=lambda n: abs(sum(point[3] for point in points[:n]) - target_size),
    )
    left = assign_shards_in_memory(
        points[:split_index], scales, first_shard, num_shards // 2
    )
    return left + assign_shards_in_memory(
        points[split_index:],
        scales,
        first_shard + num_shards // 2,
        num_shards - num_shards // 2,
    )


def compute_axis_range(points: list[tuple], axis: int) -> float:
    return max(point[axis] for point in points) - min(point[axis] for point in points)


def test_shards_match_kd_tree_leaves(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    points = [
        (n, rng.random(), 1000 * rng.random() ** 3, rng.randint(1, 99))
        for n in range(400)
    ]
    target_bytes = math.ceil(sum(point[3] for point in points) / 7)
    assigned_df = assign_shards(
        literal_table(spark, points, METADATA_SCHEMA),
        ["x", "y"],
        target_bytes=target_bytes,
    )
    expected = assign_shards_in_memory(
        points, {axis: compute_axis_range(points, axis) for axis in (1, 2)}, 0, 7
    )
    assert sorted(rows(assigned_df.select("doc_id", "shard", "slot"))) == sorted(
        expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|SinglePartition", get_physical_plan(assigned_df)
    )


def test_splits_oversized_group_and_keeps_small_groups_together(spark):
    edge_values = [None, math.nan, math.inf, 0.0, 1.0]
    small_group_rows = [
        (
            n,
            edge_values[n // 2 % 5],
            ("en", "de", None)[n // 2 % 3],
            10,
            f"pair {n // 2}",
        )
        for n in range(600)
    ]
    hot_key_rows = [(-1, 1.0, "en", 10, "hot")] * 600
    schema = "doc_id bigint, x double, lang string, size bigint, text string"
    df = literal_table(
        spark,
        [
            *small_group_rows,
            *hot_key_rows,
            (None, None, None, None, None),
            (-2, 0.0, "", -5, ""),
        ],
        schema,
    )
    assigned_pdf = assign_shards(
        with_conflicting_columns(df), ["x", "lang"], 4, group="text"
    ).toPandas()
    assert len(assigned_pdf) == 1202 and set(assigned_pdf.key) == {"mine"}
    assert list(assigned_pdf.groupby("shard")["size"].sum()) == pytest.approx(
        [3000] * 4, abs=30
    )
    assert (
        assigned_pdf[assigned_pdf.text != "hot"].groupby("text").shard.nunique().max()
        == 1
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned_pdf.groupby("shard").slot
    )


GROUPED_DOCUMENTS_SCHEMA = "doc_id bigint, lang string, size bigint, text string"


def test_keeps_large_multilingual_groups_together_and_balances_with_small_groups(spark):
    large_groups = [
        (f"bulky {index}", size)
        for index, size in enumerate((190, 120, 80, 40, 40, 30))
    ]
    texts = [text for text, size in large_groups for _ in range(size)] + [
        f"pair {n // 2}" for n in range(700)
    ]
    df = literal_table(
        spark,
        [(n, ("en", "de", None)[n % 3], 10, text) for n, text in enumerate(texts)],
        GROUPED_DOCUMENTS_SCHEMA,
    )
    assigned_pdf = assign_shards(
        df, ["lang"], 4, group="text", shard_as="part"
    ).toPandas()
    assert assigned_pdf.groupby("text").part.nunique().max() == 1
    assert list(assigned_pdf.groupby("part")["size"].sum()) == pytest.approx(
        [3000] * 4, abs=160
    )


def test_splits_groups_smaller_than_a_shard_when_needed_for_balance(spark):
    df = literal_table(
        spark,
        [(n, "en", 10, f"third {n % 3}") for n in range(300)],
        GROUPED_DOCUMENTS_SCHEMA,
    )
    assigned_pdf = assign_shards(df, ["lang"], 2, group="text").toPandas()
    assert list(assigned_pdf.groupby("shard")["size"].sum()) == [1500, 1500]
    assert sorted(assigned_pdf.groupby("text").shard.nunique()) == [1, 1, 2]


def test_empty_input_single_row_and_missing_shard_count(spark):
    assert assign_shards(literal_table(spark, [], METADATA_SCHEMA), ["x"], 2).isEmpty()
    (row,) = assign_shards(
        literal_table(spark, [(1, 0.0, 0.0, 0)], METADATA_SCHEMA), ["x"], 2
    ).collect()
    assert (row.shard, row.slot) == (0, 0)
    with pytest.raises(ValueError, match="either the number of shards"):
        assign_shards(literal_table(spark, [], METADATA_SCHEMA), ["x"])


def test_writes_shards_in_slot_order(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            None,
            "",
            generate_text(50_000, 0),
            *(generate_text(seed, seed) for seed in range(20)),
        ],
    )
    assigned_df = assign_shards(docs_df.drop("text"), ["n_chars"], 2, weight="n_chars")
    written_df = write_shards(docs_df, assigned_df, str(tmp_path))
    assert rows(written_df.select(*docs_df.columns)) == rows(docs_df)
    slots = [
        row.slot
        for row in spark.read.parquet(
            str(tmp_path / "shards.parquet" / "shard=0")
        ).collect()
    ]
    assert slots == list(range(22))
