"""Tests for input sources, persisted tables and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from deskpulse import HelpDesk, Warehouse
from deskpulse.plans import default
from deskpulse.shared_folder import get_checkpoint_dir
from deskpulse.sources.batch_table import DELETED_COLUMN, BatchTable
from tests.checks import assert_rows_equal

SCHEMA = "key string, value int"


def changes(spark, *rows):
    return spark.createDataFrame(rows, f"{SCHEMA}, {DELETED_COLUMN} boolean")


def test_reads_tables_from_catalog(spark, awkward_dir):
    spark.sql("CREATE DATABASE loaded")
    HelpDesk(spark, awkward_dir).conversations.write.saveAsTable(
        "loaded.raw_conversations"
    )
    catalog_df = default.staged_conversations(spark, "catalog:loaded")
    assert_rows_equal(
        catalog_df, default.staged_conversations(spark, awkward_dir).collect()
    )


def test_warehouse_defaults_to_unique_path_in_checkpoint_dir(spark):
    first, second = Warehouse(spark), Warehouse(spark)
    assert spark.conf.get("spark.checkpoint.dir") in first.root
    assert first.root != second.root


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("fold_size", [2, 16])
def test_batches_upsert_and_delete(spark, warehouse, fold_size):
    table = BatchTable(warehouse, "things", SCHEMA, ["key"], fold_size)
    assert_rows_equal(table.read(), [])
    table.write(0, changes(spark, ("a", 1, False), ("b", 1, False), (None, 1, False)))
    table.write(1, changes(spark, ("a", None, False), ("b", 1, True)))
    table.write(2, changes(spark, (None, 1, True), (None, 3, False)))
    table.write(3, changes(spark, ("lost attempt", 4, False)))
    table.write(3, changes(spark, ("b", 4, False)))

    assert_rows_equal(table.read(), [("a", None), ("b", 4), (None, 3)])
    assert_rows_equal(table.read(1), [("a", None), (None, 1)])
    assert_rows_equal(
        table.read(among=spark.createDataFrame([(None,), ("b",)], "key string")),
        [("b", 4), (None, 3)],
    )


def test_compaction_preserves_tombstones_for_older_rows(spark, warehouse):
    table = BatchTable(warehouse, "things", SCHEMA, ["key"], fold_size=2)
    for batch_id in range(7):
        table.write(
            batch_id,
            changes(
                spark, (str(batch_id), batch_id, False), (str(batch_id - 3), 0, True)
            ),
        )

    assert_rows_equal(table.read(), [("4", 4), ("5", 5), ("6", 6)])
    active_dirs = set(warehouse.finished_tables("things")) - {
        Path(path).name for path in table.superseded()
    }
    assert active_dirs == {"batches-0-3", "batches-4-5", "batches-6-6"}


def test_batches_without_keys_append(spark, warehouse):
    table = BatchTable(warehouse, "log", SCHEMA, fold_size=2)
    for batch_id in (0, 1, 2, 2):
        table.write(batch_id, changes(spark, ("a", 1, False)).drop(DELETED_COLUMN))
    assert_rows_equal(table.read(), [("a", 1)] * 3)


def test_read_ignores_batch_without_success_marker(spark, warehouse):
    table = BatchTable(warehouse, "things", SCHEMA, ["key"])
    table.write(0, changes(spark, ("a", 1, False)))
    writer = changes(spark, ("b", 2, False)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(warehouse.path("things/batches-1-1"))
    assert_rows_equal(table.read(), [("a", 1)])
