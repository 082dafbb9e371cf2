"""Tests for intermediate storage, versioned tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from renewcast.sources.filesystem import temporary_scope
from renewcast.sources.storage import (
    materialize,
    create_scratch_folder,
    get_shared_folder,
    create_local_dataframe,
)
from renewcast.sources.versioned import VersionedTable
from tests.support import assert_same_rows

SCHEMA = "key string, value int"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_temporary_scope_removes_only_its_own_scratch_folders(spark):
    before_scope = Path(create_scratch_folder(spark, "test"))
    with temporary_scope():
        in_scope = Path(create_scratch_folder(spark, "test"))
        assert in_scope.exists()
    after_scope = Path(create_scratch_folder(spark, "test"))
    assert [before_scope.exists(), in_scope.exists(), after_scope.exists()] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3
    )
    versioned_table.create(
        create_local_dataframe(spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], SCHEMA)
    )
    return versioned_table


def test_replace_upserts_and_deletes_by_key_across_snapshot(spark, table):
    table.replace(1, create_local_dataframe(spark, [("a", 5), ("c", 6)], SCHEMA))
    table.replace(
        2,
        create_local_dataframe(spark, [], SCHEMA),
        keys=create_local_dataframe(spark, zip("bc"), "key string"),
    )
    table.replace(3, create_local_dataframe(spark, [(None, 7)], SCHEMA))
    table.replace(4, create_local_dataframe(spark, [("c", 8), ("c", 8)], SCHEMA))
    assert_same_rows(table.read(), [("a", 5), (None, 7), ("c", 8), ("c", 8)])
    assert all(
        "snapshots/3" in path or "changes/4" in path
        for path in table.read().inputFiles()
    )
    assert_same_rows(table.read(version=2), [("a", 5), (None, 4)])
    assert_same_rows(table.changed_keys(after=1, through=3), [("b",), ("c",), (None,)])


def test_replace_ignores_replayed_version_and_rejects_older_version(spark, table):
    for value in (5, 6):
        table.replace(2, create_local_dataframe(spark, [("a", value)], SCHEMA))
    assert_same_rows(table.read(), [("a", 5), ("b", 3), (None, 4)])
    with pytest.raises(ValueError, match="version 1"):
        table.replace(1, create_local_dataframe(spark, [], SCHEMA))


def test_failed_write_leaves_last_version_readable(spark, table):
    failing_df = spark.range(9).select(
        F.raise_error("stopped").cast("string").alias("key")
    )
    with pytest.raises(PySparkException):
        table.replace(1, failing_df)
    assert (table.version(), table.read().count()) == (0, 4)
    table.replace(1, create_local_dataframe(spark, [("a", 5)], SCHEMA))
    assert (table.version(), table.read().count()) == (1, 3)


def test_read_by_keys_reflects_upserts_and_deletes(spark, table):
    table.replace(
        1,
        create_local_dataframe(spark, [("c", 6)], SCHEMA),
        create_local_dataframe(spark, zip("b"), "key string"),
    )
    table.replace(2, create_local_dataframe(spark, [("c", 7), ("d", 8)], SCHEMA))
    lookup_keys_df = create_local_dataframe(
        spark, zip(["b", "c", "c", None, "z"]), "key string"
    )
    assert_same_rows(table.read(keys=lookup_keys_df), [("c", 7), (None, 4)])
    assert_same_rows(table.read(0, lookup_keys_df), [("b", 3), (None, 4)])
    assert table.read(keys=lookup_keys_df.limit(0)).isEmpty()


def test_small_changes_are_compacted_without_full_rewrite(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "64"})
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    table.create(spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
    for version in (1, 2, 3):
        deleted_keys_df = create_local_dataframe(
            spark, [(str(10 * version),)], "key string"
        )
        table.replace(
            version,
            create_local_dataframe(spark, [("7", version)], SCHEMA),
            deleted_keys_df,
        )
    assert_same_rows(table.read().groupBy("value").count(), [(0, 19_996), (3, 1)])
    lookup_keys_df = create_local_dataframe(spark, zip(["7", "10", "11"]), "key string")
    assert_same_rows(table.read(keys=lookup_keys_df), [("7", 3), ("11", 0)])

    assert len(list(tmp_path.glob("snapshots/*/_folder=*"))) == 8
    obsolete = {
        folder.removeprefix(f"{tmp_path}/") for folder in table.obsolete_folders(3)
    }
    assert obsolete == {"changes/1", "changes/2", "merged/2"}
    assert not any(
        folder in path for folder in obsolete for path in table.read().inputFiles()
    )
