from pathlib import Path

import pytest

from tideline.errors import InvalidSetup
from tideline.sources.folders import HadoopFolder, open_folder
from tideline.sources.scratch import create_scratch_path, get_shared_path


@pytest.fixture(params=["mounted", "hadoop"])
def folder(request, spark, tmp_path):
    if request.param == "mounted":
        return open_folder(spark, str(tmp_path))
    root = spark._jvm.org.apache.hadoop.fs.Path(f"file:{tmp_path}")
    return HadoopFolder(
        root, root.getFileSystem(spark._jsc.hadoopConfiguration()), spark._jvm
    )


def test_write_new_writes_complete_file_and_never_overwrites(folder):
    folder.write_new("a/b.json", b"first")
    with pytest.raises(FileExistsError):
        folder.write_new("a/b.json", b"second")
    assert folder.read("a/b.json") == b"first"
    assert (folder.names(), folder.names("a"), folder.names("missing")) == (
        ["a"],
        ["b.json"],
        [],
    )


def test_only_paths_owned_by_current_run_are_deleted_or_moved(folder, tmp_path):
    (tmp_path / "theirs" / "x=1").mkdir(parents=True)
    owned_dir = folder.claim("own-")
    (tmp_path / owned_dir / "x=1").mkdir(parents=True)
    for name in (
        "theirs",
        *folder.claim_children("theirs", "x="),
        f"{owned_dir}/../theirs",
        ".",
        "",
    ):
        folder.discard(name)
    with pytest.raises(PermissionError):
        folder.publish("theirs", "mine")
    assert folder.exists("theirs/x=1")

    folder.discard(*folder.claim_children(owned_dir, "x="))
    assert folder.names(owned_dir) == []
    folder.discard(owned_dir)
    assert folder.names() == ["theirs"]


def test_published_directory_is_never_overwritten_or_discarded(folder, spark):
    staging_dirs = [folder.claim(".draft-") for _ in range(2)]
    for staging_dir in staging_dirs:
        folder.write_rows(spark.range(1), staging_dir, [])
    folder.publish(staging_dirs[0], "done")
    with pytest.raises(FileExistsError):
        folder.publish(staging_dirs[1], "done")
    for name in ("done", *staging_dirs):
        folder.discard(name)
    assert folder.names() == ["done"]


def test_scratch_paths_are_unique_and_in_shared_storage(spark):
    first_path = create_scratch_path(spark)
    second_path = create_scratch_path(spark)
    assert first_path != second_path
    assert Path(first_path).parent == Path(
        open_folder(spark, get_shared_path(spark)).uri
    )


def test_shared_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidSetup, match="spark.checkpoint.dir"):
        get_shared_path(spark)
