from pathlib import Path
from types import SimpleNamespace

import pytest

from gridflow.sources.files import CommitLog, write_bytes
from gridflow.workspace import (
    lookup_table,
    scratch_folder,
    session_settings,
    get_checkpoint_folder,
    store,
)


def make_fake_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda key, default: checkpoint_dir),
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    assert (
        get_checkpoint_folder(make_fake_session(master, "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session(master, None))


def test_scratch_folder_is_unique_and_deleted_on_exit(spark):
    with scratch_folder(spark, "test") as first, scratch_folder(
        spark, "test"
    ) as second:
        assert first != second and first.startswith(get_checkpoint_folder(spark))
        path = Path(first.removeprefix("file:"))
        assert path.is_dir()
    assert not path.exists() and path.parent.is_dir()


def test_store_overwrites_only_previous_output(spark, tmp_path):
    store(spark.range(3), str(tmp_path))
    assert store(spark.range(2), str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            store(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_session_settings_are_restored_on_exit(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    original_value = spark.conf.get(existing_key)
    with session_settings(spark, {existing_key: 1, unset_key: 2}):
        assert (spark.conf.get(existing_key), spark.conf.get(unset_key)) == ("1", "2")
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(80, "BroadcastHashJoin"), (79, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, capsys, max_bytes, join
):
    joined_df = spark.range(100).join(lookup_table(spark.range(10), max_bytes), "id")
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert joined_df.count() == 10


def test_log_entry_cannot_be_committed_twice(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert (log.last_number(), log.latest()) == (-1, {})
    log.add({"note": "é"}, 9)
    log.add({"note": "next"})
    with pytest.raises(FileExistsError):
        log.add({"note": "again"}, 9)
    assert (log.numbers(), log.read(9), log.latest()) == (
        [9, 10],
        {"note": "é"},
        {"note": "next"},
    )


def test_last_commit_uses_head_pointer_and_falls_back_to_listing(
    spark, tmp_path, monkeypatch
):
    log = CommitLog(spark, str(tmp_path))
    log.add({}, 3)
    with monkeypatch.context() as patch:
        patch.setattr("gridflow.sources.files.Listing", None)
        assert log.last_number() == 3
    # Simulate a writer that crashed just before committing, or while writing the head pointer.
    for head in (b"4", b""):
        write_bytes(spark, f"{tmp_path}/_log/_head", head, overwrite=True)
        assert log.last_number() == 3
