"""Test warehouse table publishing and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tillhouse import scratch
from tillhouse.schemas import GOLD
from tillhouse.sources.warehouse import MAX_DIRS, DEFAULT_PARTITION, Warehouse


def ids(warehouse, table_name="t"):
    return sorted(
        row.id
        for row in Warehouse(warehouse.spark, warehouse.root.url)[table_name].collect()
    )


def publish(warehouse, **tables):
    draft = warehouse.draft()
    for name, df in tables.items():
        draft.replace(name, df, GOLD)
    draft.publish()


def test_tables_update_atomically_on_publish(spark, warehouse):
    publish(warehouse, t=spark.range(1), u=spark.range(1))
    previous_snapshot = Warehouse(spark, warehouse.root.url)
    draft = warehouse.draft()
    draft.replace("t", spark.range(2), GOLD)
    draft.replace("u", spark.range(3), GOLD)
    assert (ids(warehouse), ids(warehouse, "u")) == ([0], [0])
    draft.publish()
    assert (ids(warehouse), ids(warehouse, "u")) == ([0, 1], [0, 1, 2])
    assert previous_snapshot["u"].count() == 1


def test_failed_write_preserves_previous_version(spark, warehouse):
    publish(warehouse, t=spark.range(2))
    failing_df = spark.range(100).filter(assert_true(col("id") < 90).isNull())
    with pytest.raises(PySparkException):
        publish(warehouse, t=failing_df)
    assert ids(warehouse) == [0, 1]
    publish(warehouse, t=spark.range(1))
    assert ids(warehouse) == [0]


def test_publish_rejects_stale_writer(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.root.url)
    publish(warehouse, t=spark.range(1))
    with pytest.raises(FileExistsError):
        publish(stale_writer, t=spark.range(5))
    assert ids(warehouse) == [0]


def test_append_overwrites_only_dropped_partitions(spark, warehouse):
    for df, partitions_to_drop in [
        (spark.range(6), []),
        (spark.range(6, 8), ["1", "2"]),
    ]:
        draft = warehouse.draft()
        assert (
            draft.append("t", df, GOLD, col("id") % 3, partitions_to_drop).count()
            == df.count()
        )
        draft.publish()
    assert ids(warehouse) == [0, 3, 6, 7]


def test_partitioned_append_to_unpartitioned_table_fails(spark, warehouse):
    publish(warehouse, t=spark.range(1))
    with pytest.raises(ValueError, match="no partitions to merge into"):
        warehouse.draft().append("t", spark.range(2), GOLD, col("id"))


@pytest.mark.parametrize(("rows", "first_folder_stays"), [(5, False), (100_000, True)])
def test_compaction_does_not_restore_deleted_rows(
    spark, warehouse, rows, first_folder_stays
):
    publish(warehouse, t=spark.range(rows).withColumn("value", lit(-1)))
    (first_folder,) = warehouse.tables["t"].folders[DEFAULT_PARTITION]
    for step in range(6):
        draft = warehouse.draft()
        updated_keys_df = spark.range(step % 4, step % 4 + 1)
        draft.append(
            "t",
            updated_keys_df.withColumn("value", lit(step)),
            GOLD,
            retiring=updated_keys_df,
        )
        draft.publish()
    table = warehouse.tables["t"]
    assert sorted(warehouse["t"].filter("id < 5").collect()) == list(
        enumerate([4, 5, 2, 3, -1])
    )
    assert (
        len(table.folders[DEFAULT_PARTITION] + table.retired[DEFAULT_PARTITION])
        <= MAX_DIRS
    )
    assert (first_folder in table.folders[DEFAULT_PARTITION]) == first_folder_stays


def test_unused_folders_excludes_current_tables_and_unpublished_drafts(
    spark, warehouse
):
    publish(warehouse, t=spark.range(1), u=spark.range(1))
    original_paths = warehouse.paths(warehouse.tables["t"])
    publish(warehouse, t=spark.range(2))
    warehouse.draft().replace("t", spark.range(3), GOLD)
    assert warehouse.unused_folders() == original_paths


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    path, *_ = scratch.written(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
