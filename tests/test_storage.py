from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktide.storage import workspace
from clicktide.storage.files import OwnedFolderRegistry
from clicktide.storage.keyed_table import KeyedTable, overwrite_table
from clicktide.streaming.runtime import with_default_conf
from tests.support import create_df, rows


@pytest.fixture
def pairs(spark):
    return lambda *records: create_df(spark, "key string, value int", records)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)


def test_upsert_handles_inserts_updates_deletes_and_null_keys(table, pairs):
    table.replace(pairs(("a", 1), ("b", 1), (None, 1)))
    table.upsert(pairs((None, 2), ("c", 2)), deleted=pairs(("a", 0)))
    table.upsert(pairs(("a", 3)), deleted=pairs(("c", 0)))

    assert rows(table.read()) == [(None, 2), ("a", 3), ("b", 1)]


def test_upsert_skips_already_committed_version(table, pairs):
    assert table.upsert(pairs(("a", 1)), version=0)
    assert not table.upsert(pairs(("a", 2)), version=0)
    assert rows(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.upsert(
            pairs(("a", 2)).withColumn("value", F.raise_error("lost").cast("int"))
        )
    assert rows(table.read()) == [("a", 1)]

    table.upsert(pairs(("a", 2)))
    assert rows(table.read()) == [("a", 2)]


def test_compaction_preserves_rows_and_deletes_only_owned_folders(
    spark, tmp_path, table, pairs
):
    KeyedTable(spark, str(tmp_path), ["key"]).replace(pairs(("first", 0)))
    for version in range(1, 7):
        table.upsert(pairs((f"k{version % 2}", version)))

    assert rows(table.read()) == [("first", 0), ("k0", 6), ("k1", 5)]
    assert rows(table.read(before=6, only=pairs(("k0", 0)))) == [("k0", 4)]
    assert (tmp_path / "versions-0000000000-0000000000").exists()
    assert not (tmp_path / "versions-0000000001-0000000001").exists()


def test_small_deltas_are_compacted_without_rewriting_large_table(
    tmp_path, table, pairs
):
    table.replace(pairs(*[(str(n), n) for n in range(5_000)]))
    table.upsert(pairs(("1", -1)), deleted=pairs(("2", 0)))
    for value in (-2, -3):
        table.upsert(pairs(("3", value)))

    assert len(list(tmp_path.glob("versions-0000000000-*"))) == 1
    assert (tmp_path / "versions-0000000001-0000000003").exists()
    assert rows(table.read().where("value < 4")) == [("0", 0), ("1", -1), ("3", -3)]


def test_aggregating_table_sums_values_across_compactions(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], [F.sum("value").alias("value")], 3
    )
    for value in range(1, 5):
        table.upsert(pairs(("a", value), ("a", 10), (None, 1)))

    assert rows(table.read()) == [(None, 4), ("a", 50)]


def test_tables_do_not_require_spark_success_marker(spark, tmp_path, pairs):
    with with_default_conf(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        stored = overwrite_table(pairs(("a", 1)), str(tmp_path), ["key"])

    assert not list(tmp_path.rglob("_SUCCESS"))
    assert rows(stored) == [("a", 1)]


def test_overwrite_table_replaces_existing_rows(tmp_path, pairs):
    overwrite_table(pairs(("a", 1), ("b", 1)), str(tmp_path), ["key"])

    assert rows(overwrite_table(pairs(("a", 2)), str(tmp_path), ["key"])) == [("a", 2)]


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_preexisting_folder_is_not_deleted(spark, tmp_path):
    registry = OwnedFolderRegistry(spark)
    registry.discard(registry.claim(str(tmp_path)))

    assert tmp_path.exists()


def test_materialize_writes_to_shared_folder(spark, pairs):
    materialized = workspace.materialize(pairs(("a", 1)))
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")

    assert rows(materialized) == [("a", 1)]
    assert all(shared_dir in path for path in materialized.inputFiles())


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})

    assert workspace.unique_folder_path(session, "stage").startswith("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_cluster_session({}))
