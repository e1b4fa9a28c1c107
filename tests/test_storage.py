import os
from hashlib import md5
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from statharbor.sources import folders, workspace
from statharbor.sources.mirror_folders import scan_mirror_inventory
from statharbor.sources.object_store import ObjectStore
from statharbor.sources.published import Commit, KeyedTable, PublishedTable
from tests.buckets import bucket_folder
from tests.support import assert_rows, read_file_tree, write_file_tree, local_path


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert workspace.scratch_path(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_session)


def test_failed_write_preserves_published_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(5))
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(100).select(
                when(col("id") < 99, col("id")).otherwise(raise_error("stop"))
            )
        )
    assert_rows(PublishedTable(spark, tmp_path.as_uri()).read(), [(0,), (1,)])
    assert (
        len(table.superseded()) == 2
        and table.path(table.last_commit().folders[0]) not in table.superseded()
    )


def test_plain_parquet_reader_sees_at_most_one_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    for _ in range(2):
        table.publish(spark.range(3))
    (current_path,) = table.current_paths()
    assert len(pd.read_parquet(tmp_path)) == 0
    assert (
        len(pd.read_parquet(local_path(current_path)))
        == spark.read.parquet(current_path).count()
        == 3
    )


def test_scratch_files_are_cleaned_up_by_owning_scope(spark):
    def job():
        inner_files.extend(workspace.materialize(outer_df, "inner").inputFiles())
        return spark.read.parquet(*inner_files)

    outer_df = workspace.materialize(spark.range(3), "outer")
    inner_files = []
    assert (
        workspace.materialize_result(spark, job, "result").count()
        == outer_df.count()
        == 3
    )
    assert inner_files and not any(local_path(file).exists() for file in inner_files)


def test_small_upsert_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], ["version"], max_folders=2, buckets=8
    )
    table.upsert(spark.range(1_000).withColumn("version", lit(0)))
    initial_folders = set(table.last_commit().folders)
    reopened_table = KeyedTable(
        spark, str(tmp_path), ["id"], ["version"], max_folders=2
    )
    for version in (1, 2):
        reopened_table.upsert(spark.range(1).withColumn("version", lit(version)))
    assert len(initial_folders & set(table.last_commit().folders)) == 7
    matched_df = table.read_like(spark.range(1))
    assert_rows(matched_df, [(0, 2)])
    assert len(matched_df.inputFiles()) == 1 and table.read().count() == 1_000


def test_commit_rejects_duplicate_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    for version in range(1, 12):
        table.commit(table.last_commit(), [])
        assert table.last_commit().version == version
    with pytest.raises(FileExistsError):
        table.commit(Commit(), [])


def test_upserts_keep_highest_version_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], max_folders=2)
    late_row = ("a", 1, "late")
    batches = [
        [("a", 2, "new"), (None, 1, "x")],
        [late_row, ("b", 1, "y")],
        [(None, 2, None)],
        [late_row],
    ]
    for rows in batches:
        table.upsert(
            spark.createDataFrame(rows, "key string, version int, text string")
        )
        assert len(table.last_commit().folders) <= 2
    assert_rows(table.read(), [("a", 2, "new"), ("b", 1, "y"), (None, 2, None)])


@pytest.mark.parametrize("entries_per_task", [0, 2, 1_000])
def test_scan_lists_empty_hidden_and_nested_files(spark, tmp_path, entries_per_task):
    files = {
        "top": b"1",
        "1/_empty": b"",
        "1/.a/b/c/é #?%20": b"123",
        "-2/x": b"12",
        "007/x": b"",
    }
    write_file_tree(tmp_path, files)
    (tmp_path / "1" / "vacant").mkdir()
    root = folders.Folder(spark, str(tmp_path))
    files_df = folders.scan_files(spark, root, entries_per_task=entries_per_task)
    assert_rows(files_df, [(path, len(content)) for path, content in files.items()])
    assert_rows(folders.scan_files(spark, root, max_depth=1), [("top", 1)])
    assert scan_mirror_inventory(spark, root).count() == 3
    non_recursive_df = scan_mirror_inventory(spark, root, recursive=False)
    assert_rows(
        non_recursive_df, [(1, "_empty", "_empty", 0, True), (-2, "x", "x", 2, True)]
    )


@pytest.mark.parametrize(
    "path",
    ["../out", "/abs", "a/./b", "a/", "nul\0", "x" * 300, "file/below", "folder"],
)
def test_invalid_paths_are_rejected_without_writing(spark, tmp_path, path):
    files = {"root/file": b"1", "root/folder/file": b"2"}
    write_file_tree(tmp_path, files)
    with pytest.raises(folders.InvalidPathError):
        folders.Folder(spark, str(tmp_path / "root")).write(path, [b"new"])
    assert read_file_tree(tmp_path) == files


def test_bucket_folders_work_with_arrow_filesystem_only(spark, tmp_path):
    source = bucket_folder(spark, str(tmp_path / "a"))
    target = bucket_folder(spark, str(tmp_path / "b"))
    assert folders.scan_files(spark, target).isEmpty()
    fingerprint = source.write("x/file.gz", [b"not ", b"compressed"])
    target.adopt("y/z/copy.gz", source, "x/file.gz", fingerprint["md5"])
    assert target.fingerprint("y/z/copy.gz") == fingerprint
    assert_rows(folders.scan_files(spark, target), [("y/z/copy.gz", 14)])
    with pytest.raises(OSError, match="MD5"):
        target.adopt("refused", source, "x/file.gz", "0" * 32)
    assert [entry.name for entry in (tmp_path / "b").iterdir()] == ["y"]


def test_s3_options_use_session_config_with_bucket_overrides(spark):
    session = spark.newSession()
    # The endpoint and access keys are dummy values.
    for name, value in {
        "endpoint": "https://s3.example",
        "access.key": "any",
        "bucket.b.access.key": "own",
    }.items():
        session.conf.set(f"fs.s3a.{name}", value)
    assert folders._s3_options(session, "b") == {
        "endpoint_override": "https://s3.example",
        "access_key": "own",
    }


def test_interrupted_or_corrupted_write_preserves_existing_file(spark, tmp_path):
    def interrupted_chunks():
        yield b"half"
        raise ConnectionError

    write_file_tree(tmp_path, {"file": b"old"})
    folder = folders.Folder(spark, str(tmp_path))
    with pytest.raises(ConnectionError):
        folder.write("file", interrupted_chunks())
    with pytest.raises(OSError, match="MD5"):
        folder.write("file", [b"new"], expected_md5="0" * 32)
    assert read_file_tree(tmp_path) == {"file": b"old"}


def test_objects_on_mounted_filesystem_are_written_without_staging_copy(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "statharbor.sources.object_store.scratch_path",
        lambda *_: str(tmp_path / "spare"),
    )
    bodies = {"a": b"1", "a/b": b"22", "x" * 300: b"333", "../out": b""}
    parts = [(key, 0, body) for key, body in bodies.items()]
    store = ObjectStore(spark, str(tmp_path / "store"))
    store.put(
        spark.createDataFrame(parts * 2, "object_key string, part int, content binary")
    )
    fingerprints_df = store.with_fingerprints(
        store.stored_keys().select("object_key")
    ).drop("path")
    assert_rows(
        fingerprints_df,
        [(key, len(body), md5(body).hexdigest()) for key, body in bodies.items()],
    )
    assert store.labelled_objects().count() == len(bodies) and not read_file_tree(
        tmp_path / "spare"
    )


@pytest.mark.parametrize("open_folder", [folders.Folder, bucket_folder])
def test_write_uses_fallback_when_path_is_invalid(spark, tmp_path, open_folder):
    root, staging = (
        open_folder(spark, str(tmp_path / name)) for name in ("root", "spare")
    )
    root.write_first_usable("a/b", "first", [b"1"], staging)
    root.write_first_usable("a//b", "second", [b"2"], staging)
    assert read_file_tree(tmp_path / "root") == {"a/b": b"1", "second": b"2"}


def test_successful_write_skips_temp_file_existence_check(spark, tmp_path, monkeypatch):
    folder = folders.Folder(spark, str(tmp_path))
    checked_paths = []
    with monkeypatch.context() as patch:
        patch.setattr(os, "access", lambda path, mode: checked_paths.append(path))
        folder.write("a/b", [b"1", b"", b"2"])
        folder.write("empty", [])
    assert not checked_paths and read_file_tree(tmp_path) == {
        "a/b": b"12",
        "empty": b"",
    }


def test_write_handles_partial_os_writes(spark, tmp_path, monkeypatch):
    folder = folders.Folder(spark, str(tmp_path))
    original_write = os.write
    with monkeypatch.context() as patch:
        patch.setattr(os, "write", lambda fd, chunk: original_write(fd, chunk[:3]))
        fingerprint = folder.write("file", [b"0123456789"])
    assert (
        fingerprint
        == folder.fingerprint("file")
        == {"size": 10, "md5": md5(b"0123456789").hexdigest()}
    )


def test_repeated_adopt_leaves_no_temp_file_and_size_is_none_for_non_files(
    spark, tmp_path
):
    folder = folders.Folder(spark, str(tmp_path))
    digest = folder.write("a/source", [b"1"])["md5"]
    for _ in range(2):
        folder.adopt("copy", folder, "a/source", digest)
    assert read_file_tree(tmp_path) == {"a/source": b"1", "copy": b"1"}
    assert {
        folder.size(path)
        for path in ("a", "", "../out", "copy/below", "x" * 300, "nul\0", "missing")
    } == {None}
