"""Tests that syncs avoid unnecessary reads, shuffles and writes. All pages, response bodies and keys are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from statharbor.plans.downloads import build_download_requests
from statharbor.plans.manifests import join_mirror_objects
from statharbor.plans.size_sync import RawHrefLayout, sync_folders
from statharbor.sources import workspace
from statharbor.sources.folders import Folder
from statharbor.sources.object_store import ObjectStore
from statharbor.sources.web import RecordedWeb, RetryPolicy
from tests.awkward_tables import SITE_URL, listing, probe, make_stored_object
from tests.buckets import bucket_folder
from tests.support import (
    assert_rows,
    read_file_tree,
    write_file_tree,
    physical_plan,
    table,
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written, keyed by output path."""
    plans = {}

    def with_plan_capture(write):
        def capture_and_write(writer, path=None, *args, **kwargs):
            plans[path or ""] = physical_plan(writer._df)
            write(writer, path, *args, **kwargs)

        return capture_and_write

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def test_mirror_join_scans_multi_commit_manifest_once(spark, tmp_path, with_settings):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    store = ObjectStore(spark, str(tmp_path))
    for keys, content in [
        (["m/a", "m/b", "m/b", None], b"1"),
        (["m/a", "top", ""], b"22"),
    ]:
        objects_df = table(
            spark,
            "stored_objects",
            [make_stored_object(key, content, SITE_URL) for key in keys],
        )
        store.record(objects_df, objects_df.limit(0))
    mirrors_df = spark.createDataFrame(
        [(1, SITE_URL, "m/"), (2, SITE_URL, ""), (3, SITE_URL, None)],
        ["mirror_id", "base", "prefix"],
    )
    joined_df = join_mirror_objects(mirrors_df, store.objects()).select(
        "mirror_id", "name", "object_size"
    )
    assert_rows(
        joined_df,
        [
            (1, "a", 2),
            (1, "b", 1),
            (2, "m/a", 2),
            (2, "m/b", 1),
            (2, "top", 2),
            (2, "", 2),
        ],
    )
    assert physical_plan(joined_df).count("FileScan") == 1


def test_objects_are_filtered_by_key_before_manifest_merge(spark, tmp_path):
    def make_objects_df(content, *keys):
        return table(
            spark,
            "stored_objects",
            [make_stored_object(key, content, SITE_URL) for key in keys],
        )

    store = ObjectStore(
        spark,
        str(tmp_path),
        make_objects_df(b"1", "changed", "twice", "twice", "gone", "other", None),
    )
    keys_df = make_objects_df(b"", "changed", "changed", "twice", "gone", "unknown")
    assert_rows(
        store.likely_objects(keys_df).select("object_key"),
        [("changed",), ("twice",), ("twice",), ("gone",)],
    )
    store.record(make_objects_df(b"22", "changed"), make_objects_df(b""))
    store.record(make_objects_df(b"333", "changed"), make_objects_df(b"", "gone"))
    filtered_df = store.likely_objects(keys_df).select("object_key", "size")
    plan = physical_plan(filtered_df)
    assert plan.index("Exchange hashpartitioning(object_key") < plan.index(
        "BroadcastHashJoin"
    )
    assert_rows(filtered_df, [("changed", 3), ("twice", 1)])


@pytest.mark.parametrize("rows", [[], [("a", 1), ("a", 1), ("b", None), (None, 2)]])
def test_materialize_partitioned_preserves_nulls_duplicates_and_column_order(
    spark, rows
):
    partitioned_df = workspace.materialize_partitioned(
        spark.createDataFrame(rows, "kind string, id bigint"), "split", "kind"
    )
    assert_rows(partitioned_df, rows)
    assert_rows(partitioned_df.filter(col("kind") == "a"), rows[:2])


def test_download_returns_result_for_every_request_with_irregular_recorded_attempts(
    spark, tmp_path
):
    responses = [
        (None, 1, 200, None, b"no address"),
        ("early", 0, 200, None, b"x"),
        ("late", 3, 200, None, b"x"),
        ("unnumbered", None, 200, None, b"x"),
        ("retried", 1, 503, None, None),
        ("retried", 2, 200, None, None),
        ("refused", 2, 404, None, b"x"),
        *[("twice", 1, 200, None, b"22")] * 2,
    ]
    fetches_df = table(spark, "url_fetches", responses)
    folder = Folder(spark, str(tmp_path))
    policy = RetryPolicy(max_tries=2)
    downloads_df = RecordedWeb(fetches=fetches_df).download(
        build_download_requests(fetches_df), folder, policy, 1
    )
    expected = [
        (url, None, "no answer", None) for url in (None, "early", "late", "unnumbered")
    ]
    expected += [
        ("retried", 200, None, 0),
        ("refused", 404, "HTTP 404", None),
        *[("twice", 200, None, 2)] * 2,
    ]
    assert_rows(downloads_df.select("url", "status", "error", "size"), expected)


@pytest.mark.parametrize(
    "open_folder, direct", [(Folder, {"1/own"}), (bucket_folder, set())]
)
def test_single_destination_url_skips_staging_except_on_buckets(
    spark, tmp_path, monkeypatch, open_folder, direct
):
    class SpyWeb(RecordedWeb):
        def download(self, requests, *args):
            download_paths.extend(row.file for row in requests.collect())
            return super().download(requests, *args)

    monkeypatch.setattr("statharbor.sources.mirror_folders.Folder", open_folder)
    write_file_tree(
        tmp_path,
        {"1/own": b"outdated", "_sync/incoming/earlier/file": b"of another run"},
    )
    pages = [
        (1, SITE_URL, "", 200, listing("own", "shared")),
        (2, SITE_URL, "", 200, listing("shared")),
    ]
    download_paths = []
    fetches_df = table(
        spark,
        "url_fetches",
        [(SITE_URL + name, 1, 200, None, name.encode()) for name in ("own", "shared")],
    )
    sync_folders(
        table(spark, "index_pages", pages),
        SpyWeb(table(spark, "url_probes", []), fetches_df),
        str(tmp_path),
    )
    assert (
        len(download_paths) == 2
        and {path for path in download_paths if not path.startswith("_sync/")} == direct
    )
    assert read_file_tree(tmp_path / "1") == {"own": b"own", "shared": b"shared"}
    assert read_file_tree(tmp_path / "2") == {"shared": b"shared"}
    assert read_file_tree(tmp_path / "_sync/incoming") == {
        "earlier/file": b"of another run"
    }


def test_folder_sync_handles_irregular_responses_identically_for_exclusive_and_shared_urls(
    spark, tmp_path
):
    names = ["empty", "lost", "probed twice", "fetched twice"]
    other_url = f"{SITE_URL}other/"
    pages = [
        (mirror_id, other_url if mirror_id == 1 else SITE_URL, "", 200, listing(*names))
        for mirror_id in (1, 1, 2, 3)
    ]
    responses = [
        ("empty", 200, None),
        ("lost", None, None),
        *[("fetched twice", 200, b"2")] * 2,
        (names[2], 200, b"1"),
    ]
    fetches = [
        (base_url + name, 1, status, None, body)
        for base_url in (SITE_URL, other_url)
        for name, status, body in responses
    ]
    probes = [
        probe(f"{base_url}probed twice") for base_url in (SITE_URL, other_url)
    ] * 2
    web = RecordedWeb(
        table(spark, "url_probes", probes), table(spark, "url_fetches", fetches)
    )
    write_file_tree(tmp_path, {f"{mirror_id}/lost": b"old" for mirror_id in (1, 2, 3)})
    outcomes_df = sync_folders(
        table(spark, "index_pages", [*pages, (4, SITE_URL, "", None, None)]),
        web,
        str(tmp_path),
    )
    expected_per_mirror = [
        ("lost", "failed", "no answer"),
        *[(name, "added", None) for name in ["empty", *names[2:] * 2]],
    ]
    assert_rows(
        outcomes_df,
        [(mirror_id, *row) for mirror_id in (1, 2, 3) for row in expected_per_mirror],
    )
    for mirror_id in "123":
        assert read_file_tree(tmp_path / mirror_id) == dict(
            zip(names, [b"", b"old", b"1", b"2"])
        )


def test_sync_without_deletes_reports_every_link_without_materializing_remote_listing(
    spark, tmp_path, written_plans
):
    pages_df = table(
        spark,
        "index_pages",
        [(1, SITE_URL, "", 200, listing("a")), (2, None, "", 200, listing("a", "b"))],
    )
    web = RecordedWeb(
        table(spark, "url_probes", []),
        table(spark, "url_fetches", [(SITE_URL + "a", 1, 200, None, b"1")]),
    )
    outcomes_df = sync_folders(pages_df, web, str(tmp_path)).drop("error")
    assert_rows(
        outcomes_df, [(1, "a", "added"), (2, "a", "failed"), (2, "b", "failed")]
    )
    assert not any("/offered-" in path for path in written_plans)


def test_flat_folder_sync_prunes_plan_partitions_without_materializing_a_copy(
    spark, tmp_path, written_plans, with_settings
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    write_file_tree(tmp_path, {"1/sub/kept": b"old"})
    pages_df = table(
        spark, "index_pages", [(1, SITE_URL, "", 200, listing("a", "a", "lost"))]
    )
    web = RecordedWeb(
        table(spark, "url_probes", []),
        table(spark, "url_fetches", [(SITE_URL + "a", 1, 200, None, b"1")]),
    )
    outcomes_df = sync_folders(pages_df, web, str(tmp_path)).drop("error")
    assert_rows(
        outcomes_df, [(1, "a", "added"), (1, "lost", "failed"), (1, "sub/kept", "kept")]
    )
    scans = re.findall(r"FileScan .*/size-plan-.*", "\n".join(written_plans.values()))
    assert scans and not any("PartitionFilters: []" in scan for scan in scans)
    assert not any("/wanted-" in path for path in written_plans)


def test_file_fails_when_name_conflicts_with_parent_folder_of_nested_file(
    spark, tmp_path
):
    names = ["a", "a/b", "c"]
    pages_df = table(spark, "index_pages", [(1, SITE_URL, "", 200, listing(*names))])
    fetches_df = table(
        spark, "url_fetches", [(SITE_URL + name, 1, 200, None, b"1") for name in names]
    )
    web = RecordedWeb(table(spark, "url_probes", []), fetches_df)
    outcomes_df = sync_folders(pages_df, web, str(tmp_path), layout=RawHrefLayout())
    conflict_error = "the name is needed for a folder"
    assert_rows(
        outcomes_df,
        [
            (1, "a", "failed", conflict_error),
            (1, "a/b", "added", None),
            (1, "c", "added", None),
        ],
    )
