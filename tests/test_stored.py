"""Tests for stored tables and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lapsewatch import runtime
from lapsewatch.runtime import shared_folder, create_literal_df
from lapsewatch.sources import stored
from lapsewatch.sources.stored import StoredTable
from tests.support import stopping_before_finish


@pytest.fixture
def pairs(spark):
    return lambda values: create_literal_df(
        spark, values.items(), "name string, value int"
    )


def content(table: StoredTable) -> dict:
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_read_returns_latest_row_per_key_including_null_key(spark, output_dir, pairs):
    table = StoredTable(spark, output_dir, key=["name"])
    table.add(pairs({"a": 1, "b": 1, None: 1}), 0)
    table.add(pairs({"a": 2, None: 2}), 1)
    table.add(pairs({"a": None, "c": 3}), 2)
    table.add(pairs({"a": 99}), 1)
    expected = {"a": None, "b": 1, "c": 3, None: 2}
    assert (
        content(table)
        == content(StoredTable(spark, output_dir, key=["name"]))
        == expected
    )


def test_read_ignores_uncommitted_versions(spark, output_dir, pairs):
    table = StoredTable(spark, output_dir)
    with stopping_before_finish("output"):
        table.replace(pairs({"lost": 0}))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(pairs({"a": 1}))
    with stopping_before_finish("output"):
        table.add(pairs({"b": 2}), 0)
    assert content(table) == {"a": 1}
    table.add(pairs({"b": 2}), 0)
    assert content(table) == {"a": 1, "b": 2}
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "version=00000001-full",
        "version=00000003-part-batch0",
    ]


def test_compaction_preserves_rows_and_last_batch_id(
    spark, output_dir, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_VERSIONS", 2)
    table = StoredTable(spark, output_dir, key=["name"])
    for batch_id in range(3):
        table.add(pairs({"same": batch_id, f"own{batch_id}": batch_id}), batch_id)
        table.compact()
    assert len(table.live_folders()) == 1
    assert table.last_batch() == 2
    assert content(table) == {"same": 2, "own0": 0, "own1": 1, "own2": 2}


def test_compaction_does_not_rewrite_large_initial_load(
    spark, output_dir, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_VERSIONS", 3)
    table = StoredTable(spark, output_dir, key=["name"])
    expected = {str(i): i for i in range(50_000)}
    table.add(pairs(expected), 0)
    initial_load_dir = table.latest_folder()
    for batch_id in range(1, 8):
        changes = {"0": batch_id, f"own{batch_id}": batch_id}
        expected |= changes
        table.add(pairs(changes), batch_id)
        table.compact()
        assert (
            table.live_folders()[0] == initial_load_dir
            and len(table.live_folders()) <= 3
        )
        assert dict(table.read_batch(batch_id).collect()) == changes
    assert content(table) == expected
    assert table.read(lambda df: df.filter("name = '0'")).collect() == [("0", 7)]


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session("yarn", None))


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    spark = session("local[2]", None)
    shared_folder(spark)
    assert Path(spark.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_broadcasts_only_small_tables(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 3)
    small_df = spark.range(3)
    large_df = spark.range(4)
    assert runtime.broadcast_if_small(small_df) is not small_df
    assert runtime.broadcast_if_small(large_df) is large_df
