from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.comparing import physical_plan, records
from tractwise.sources.batch_tables import BatchTables, KeyedTable
from tractwise.sources.storage import Folder, get_shared_storage_root


def test_default_output_is_unique_folder_under_shared_root(spark):
    first = Folder.for_output(spark, None)
    second = Folder.for_output(spark, None)
    assert first.root != second.root
    assert first.root.startswith(get_shared_storage_root(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_storage_root(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_preserves_previous_version(spark, folder):
    with pytest.raises(FileNotFoundError):
        folder.read("table")
    first_df = folder.write("table", spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        folder.write(
            "table", spark.range(9).filter("if(id < 8, true, raise_error('stopped'))")
        )
    spark.range(5).write.parquet(folder.path("table/v9"))
    assert folder.read("table").count() == 3
    folder.write("table", spark.range(4))
    assert folder.current("table").endswith("table/v10")
    assert (folder.read("table").count(), first_df.count()) == (4, 3)


def test_committed_batch_is_not_overwritten(spark, folder):
    tables = BatchTables(folder)
    for batch_id, size in [(9, 1), (10, 2), (10, 3)]:
        tables.commit(spark.range(size), batch_id)
    assert (tables.batches(), tables.read().count()) == ([9, 10], 2)


def test_cleanup_deletes_only_superseded_batches_from_current_run(spark, folder):
    BatchTables(folder).commit(spark.range(1), 0)
    restarted = BatchTables(folder)
    for batch_id in range(1, 6):
        restarted.commit(spark.range(1), batch_id)
    assert restarted.batches() == [0, 3, 4, 5]


def test_upserts_are_idempotent_across_replays_and_restarts(frame, folder):
    def open_table() -> KeyedTable:
        return KeyedTable(folder, "id long, s string", "id", keys_per_range=10)

    assert records(open_table().read()) == []
    batches = [[(1, "a"), (2, "b"), (-35, "c")], [(2, "d"), (11, "e")], [], [(2, "f")]]
    for batch_id in (0, 1, 1, 2, 3, 1):
        open_table().upsert(frame("id long, s string", batches[batch_id]), batch_id)
    assert sorted(records(open_table().read())) == [
        (-35, "c"),
        (1, "a"),
        (2, "f"),
        (11, "e"),
    ]
    assert "Exchange" not in physical_plan(open_table().read())


@pytest.mark.parametrize("history", [200, 2000])
def test_upsert_rewrites_only_affected_partition_and_deletes_old_versions(
    spark, folder, history
):
    table = KeyedTable(folder, "id long", "id", keys_per_range=100)
    table.upsert(spark.range(history), 0)
    for batch_id in range(1, 5):
        table.upsert(spark.range(150, 155), batch_id)
    assert (folder.read("4").count(), table.read().count()) == (100, history)
    assert len(folder.find("*/v*/key_range=1")) == 3
