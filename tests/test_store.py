"""Tests that the store commits atomically, survives restarts and deletes only its own files."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from furlong.sources import files
from furlong.sources.scratch import ScratchFolder, get_checkpoint_folder
from furlong.sources.store import MissingTableError, TableStore


def test_written_rows_are_invisible_until_committed(spark, store):
    version = store.write("numbers", spark.range(3))
    with pytest.raises(MissingTableError):
        store.read("numbers")
    store.commit({"numbers": version}, {"cut_off": "monday"})
    reopened = TableStore(spark, store.root)
    assert (reopened.read("numbers").count(), reopened.note("cut_off")) == (3, "monday")


def test_existing_read_keeps_snapshot_and_new_read_sees_latest_version(spark, store):
    reader = TableStore(spark, store.root)
    store.save("numbers", spark.range(3))
    snapshot_df = reader.read("numbers")
    store.save("numbers", spark.range(5))
    assert (snapshot_df.count(), reader.read("numbers").count()) == (3, 5)


def test_commit_retries_on_conflict_and_preserves_concurrent_commit(
    spark, store, monkeypatch
):
    publish_text = files.publish_text

    def publish_after_concurrent_commit(*args):
        monkeypatch.undo()
        TableStore(spark, store.root).commit({}, {"rival": 1})
        publish_text(*args)

    monkeypatch.setattr(files, "publish_text", publish_after_concurrent_commit)
    store.commit({}, {"own": 2})
    assert (store.note("rival"), store.note("own")) == (1, 2)


@pytest.mark.parametrize("wanted", [{2, 3}, range(2, 2**31)])
def test_partition_pruning_applies_to_every_table_part(
    spark, store, files_read, capsys, wanted
):
    for df in (spark.range(8), spark.range(0), spark.range(6, 12)):
        patch = store.write("numbers", df, col("id") % 4)
        store.commit({"numbers": store.patched("numbers", patch, ["id"])})
    pruned_df = store.load(store.version("numbers"), wanted)
    pruned_df.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*partition", capsys.readouterr().out)
    assert sorted(map(tuple, pruned_df.collect())) == [
        (2,),
        (3,),
        (6,),
        (7,),
        (10,),
        (11,),
    ]
    assert files_read["numbers"] == {2, 3}
    assert store.load(store.version("numbers"), set()).collect() == []
    assert sorted(map(tuple, store.read("numbers").collect())) == [
        (id_,) for id_ in range(12)
    ]


def test_release_deletes_only_unreferenced_folders_from_same_run(spark, store):
    used = store.write("used", spark.range(1))
    unused = store.write("unused", spark.range(1))
    store.commit({"used": used})
    TableStore(spark, store.root).release(unused)
    assert store.unreferenced() == [store.path_of(unused.parts[0])]
    store.release(used)
    store.release(unused)
    assert (store.unreferenced(), store.read("used").count()) == ([], 1)


def test_published_file_is_never_overwritten(spark, tmp_path):
    files.publish_text(spark, str(tmp_path), "note", "première")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path), "note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "première"


def test_lock_is_exclusive_until_released(spark, tmp_path):
    with files.lock(spark, str(tmp_path), "first"):
        with pytest.raises(files.AlreadyRunningError), files.lock(
            spark, str(tmp_path), "second"
        ):
            pass
    with files.lock(spark, str(tmp_path), "third"):
        pass


def test_scratch_folder_is_under_checkpoint_folder_and_deleted_on_exit(spark):
    assert get_checkpoint_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with ScratchFolder(spark, "test") as scratch:
        assert scratch.stage(spark.range(4)).count() == 4
        assert Path(scratch.path).parent == Path(get_checkpoint_folder(spark))
    assert not Path(scratch.path).exists()
