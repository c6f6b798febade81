"""Test atomic table commits and the use of a shared directory for working files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillhouse.schemas import SchemaError
from tillhouse.session import materialize, session_settings, get_working_dir
from tillhouse.sources.store import (
    FOLDERS_PER_COMPACTION,
    WriteConflictError,
    MissingTableError,
    TableStore,
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_transaction_is_visible_only_after_commit(spark, store):
    reader = TableStore(spark, store.root)
    with store.change() as txn:
        txn.replace("one", spark.range(2))
        txn.append("_ledger", spark.range(3))
        assert "one" not in reader
    assert (ids(reader["one"]), ids(reader["_ledger"])) == ([0, 1], [0, 1, 2])
    assert reader.names() == ["one"]


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    store.replace("one", spark.range(2))
    with pytest.raises(Exception, match="broken row"), store.change() as txn:
        txn.replace("one", spark.range(5))
        txn.replace(
            "two",
            spark.range(5).select(
                F.when(F.col("id") == 4, F.raise_error("broken row")).otherwise(1)
            ),
        )
    assert ids(store["one"]) == [0, 1]
    with pytest.raises(MissingTableError, match="two"):
        store.snapshot(["one", "two"])


def test_replace_preserves_reader_snapshot_and_lists_old_folders_as_unused(
    spark, store
):
    original_df = store.replace("one", spark.range(2))
    original_folders = store.folders("one")
    store.replace("one", original_df.selectExpr("id + 10 AS id"))
    assert (ids(original_df), ids(store["one"])) == ([0, 1], [10, 11])
    assert store.unused_folders() == original_folders


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    concurrent_writer = TableStore(spark, store.root)
    with store.change() as txn:
        txn.replace("one", spark.range(1))
        concurrent_writer.replace("two", spark.range(2))
    with pytest.raises(WriteConflictError), store.change() as txn:
        txn.append("two", spark.range(1))
        concurrent_writer.replace("two", spark.range(3))
    assert (ids(store["one"]), ids(store["two"])) == ([0], [0, 1, 2])


def test_appends_enforce_schema_and_can_be_compacted(spark, store):
    for start in (0, 2):
        with store.change() as txn:
            txn.append("one", spark.range(start, start + 2), owner="test")
    with pytest.raises(SchemaError), store.change() as txn:
        txn.append("one", spark.range(1).selectExpr("string(id)"))
    store.compact("one")
    assert (ids(store["one"]), len(store.folders("one")), store.notes("one")) == (
        [0, 1, 2, 3],
        1,
        {"owner": "test"},
    )


def test_auto_compaction_limits_folder_count_without_rewriting_base_data(spark, store):
    store.replace("one", spark.range(-1, 0))
    base_folders = store.folders("one")
    for i in range(30):
        with store.change() as txn:
            txn.append("one", spark.range(i, i + 1, numPartitions=1))
        assert len(store.folders("one")) <= 2 * FOLDERS_PER_COMPACTION
    assert ids(TableStore(spark, store.root)["one"]) == list(range(-1, 30))
    assert store.folders("one")[:1] == base_folders


def test_replace_parts_overwrites_only_written_partitions(spark, store):
    for df in (spark.range(4), spark.range(11, 12)):
        with store.change() as txn:
            txn.replace_parts("one", df, F.col("id") % 2)
        store.compact("one")
    assert ids(store["one"]) == [0, 2, 11]
    assert store["one"].columns == ["id"]


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialize(spark.range(3))
    assert list(Path(tmp_path).rglob("part-*"))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(get_working_dir(local_session)).is_dir()
    assert get_working_dir(local_session) == checkpoint_dirs[1]


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_working_dir(cluster_session)
