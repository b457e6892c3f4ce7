"""Test that KeyedTable keeps the latest row per key, limits write amplification and recovers from failures."""

import pyarrow.parquet as pq
import pytest

from gatelag.errors import InputError
from gatelag.operators.columns import literal_table
from gatelag.sources import keyed_table, storage
from gatelag.sources.commits import CommitLog
from gatelag.sources.keyed_table import KeyedTable
from gatelag.sources.manifest import COMMITS, DATA, MAX_RETAINED_MANIFESTS
from tests.comparing import rows

TEST_MAX_LAYERS = 3


@pytest.fixture
def updates(spark):
    return lambda *records: literal_table(spark, records, "key string, value double")


@pytest.fixture
def table(spark, tmp_path, updates, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", TEST_MAX_LAYERS)
    return KeyedTable(spark, str(tmp_path), updates().schema, ["key"])


def test_upsert_updates_and_inserts_atomically(spark, table, updates):
    assert rows(table.read()) == []
    table.upsert(updates(("a", 1.0), ("b", 2.0), (None, 3.0)))
    for _ in range(TEST_MAX_LAYERS):
        table.upsert(updates(("b", None), ("c", 4.0), (None, 5.0)))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(
            spark.range(1).selectExpr(
                "'a' AS key", "double(raise_error('made-up failure')) AS value"
            )
        )
    assert rows(table.read()) == [("a", 1.0), ("b", None), ("c", 4.0), (None, 5.0)]


def test_small_upserts_do_not_rewrite_base_files_and_use_bounded_storage(
    spark, table, updates, tmp_path
):
    table.upsert(spark.range(1000).selectExpr("string(id) AS key", "0D AS value"))
    expected = {str(key): 0.0 for key in range(1000)}
    base_files = set(tmp_path.rglob("*.parquet"))
    row_counts_by_file = {}
    for step in range(1, 13):
        changes = {str(step % 5): float(step), f"new {step}": -1.0}
        table.upsert(updates(*changes.items()))
        expected |= changes
        row_counts_by_file |= {
            file: pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - base_files
        }
    assert rows(table.read()) == sorted(expected.items())
    assert sum(row_counts_by_file.values()) < 100
    assert len(list((tmp_path / DATA).iterdir())) <= 2 * TEST_MAX_LAYERS + 1
    assert len(list((tmp_path / COMMITS).glob("*.json"))) == MAX_RETAINED_MANIFESTS


def test_compaction_preserves_reader_snapshots_and_is_visible_only_after_commit(
    table, updates, monkeypatch
):
    def fail_commit(*_, **__):
        raise RuntimeError("made-up crash")

    for step in range(TEST_MAX_LAYERS):
        table.upsert(updates(("a", float(step))), mark=step)
    snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(CommitLog, "add", fail_commit)
        table.upsert(updates(("a", 9.0)), mark=9)
    assert (rows(table.read()), table.mark()) == ([("a", 2.0)], 2)
    table.upsert(updates(("a", 9.0)), mark=9)
    assert (rows(table.read()), table.mark(), rows(snapshot_df)) == (
        [("a", 9.0)],
        9,
        [("a", 2.0)],
    )


def test_add_sums_values_by_key(table, updates):
    assert table.mark() is None
    table.add(updates(("a", 1.0), ("b", None), ("c", 7.0), (None, 2.0)), "first")
    table.add(updates(("a", None), ("b", 4.0), (None, 3.0)), "second")
    table.add(updates(), "third")
    assert (rows(table.read()), table.mark()) == (
        [("a", 1.0), ("b", 4.0), ("c", 7.0), (None, 5.0)],
        "third",
    )


def test_rejects_directory_with_unrelated_content(table, tmp_path):
    (tmp_path / "reports").mkdir()
    with pytest.raises(InputError, match="something other"):
        table.read()


def test_resumes_interrupted_move(spark, tmp_path):
    for file in ("source/first", "source/second", "target/first"):
        storage.write_text(spark, str(tmp_path / file))
    storage.move(spark, str(tmp_path / "source"), str(tmp_path / "target"))
    assert storage.list_names(spark, str(tmp_path / "target")) == ["first", "second"]
