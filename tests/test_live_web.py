"""Test the live HTTP client against a fake site, implemented as a transport adapter rather than a server."""

import io
import sys
from pathlib import Path

import pytest
import requests
from pyspark import cloudpickle
from pyspark.sql.functions import (
    col,
    format_string,
    spark_partition_id,
    substring_index,
)
from urllib3 import HTTPResponse

from statharbor import cli
from statharbor.sources.folders import CHUNK_BYTES, Folder
from statharbor.sources.live_web import LiveWeb, repartition_by_host
from statharbor.sources.mirror_folders import MirrorFolders
from statharbor.sources.web import DEFAULT_RETRY_POLICY
from tests.support import assert_rows, read_file_tree

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SITE_URL = "https://stats.example"
USER_AGENT = "test-agent"
LARGE_BODY = bytes(range(256)) * (CHUNK_BYTES // 100)
LINKS = ["large", "moved", "flaky", "cut", "loop", "gone", "é", "http://[bad"]


class FakeSite(requests.adapters.HTTPAdapter):
    def __init__(self):
        super().__init__()
        self.flaky_downloads = 0

    def answer(self, request):
        match request.path_url:
            case "/pub/":
                return (
                    200,
                    {"Content-Type": "text/html"},
                    "".join(f'<a href="{link}">' for link in LINKS).encode(),
                )
            case "/pub/large":
                return 200, {"Last-Modified": "Mon"}, LARGE_BODY
            case "/pub/moved" | "/pub/%C3%A9":
                return 302, {"Location": "/elsewhere"}, b""
            case "/elsewhere":
                return 200, {"etag": '"v1"'}, b'{"data": [{"a": 1}]}'
            case "/pub/flaky":
                self.flaky_downloads += request.method == "GET"
                return (
                    (200, {}, b"at last")
                    if self.flaky_downloads > 2
                    else (503, {}, b"busy")
                )
            case "/pub/cut":
                return 200, {"Content-Length": "100"}, b"half"
            case "/pub/loop":
                return 302, {"Location": "/pub/loop"}, b""
        return 404, {}, b""

    def send(self, request, stream, timeout, **kwargs):
        assert request.headers["User-Agent"] == USER_AGENT and stream and timeout
        status, headers, body = self.answer(request)
        headers = {"Content-Length": str(len(body)), **headers}
        body = io.BytesIO(b"" if request.method == "HEAD" else body)
        raw_response = HTTPResponse(
            body, headers, status, preload_content=False, request_method=request.method
        )
        return self.build_response(request, raw_response)


@pytest.fixture
def web(tmp_path):
    def open_session():
        session = requests.Session()
        session.mount("https://", FakeSite())
        return session

    def record_sleep(seconds, log_path=str(tmp_path / "waits")):
        with Path(log_path).open("a") as log_file:
            log_file.write(f"{seconds} ")

    return LiveWeb(USER_AGENT, open_session=open_session, sleep=record_sleep)


def test_host_backoff_does_not_block_healthy_or_retrying_hosts(
    spark, web, tmp_path, monkeypatch
):
    def record_sleep(
        seconds,
        log_path=str(tmp_path / "waits"),
        healthy_host_file=str(tmp_path / "files/2"),
    ):
        with Path(log_path).open("a") as log_file:
            log_file.write(
                f"{seconds if Path(healthy_host_file).exists() else 'early'} "
            )

    web.sleep = record_sleep
    monkeypatch.setattr("statharbor.sources.live_web.task_count", lambda spark: 1)
    urls = ["https://a.example/gone", "https://b.example/gone", f"{SITE_URL}/elsewhere"]
    requests_df = spark.createDataFrame(
        [(url, str(n)) for n, url in enumerate(urls)], "url string, file string"
    )
    results_df = web.download(
        requests_df.coalesce(1),
        Folder(spark, str(tmp_path / "files")),
        DEFAULT_RETRY_POLICY,
        1,
    )
    assert_rows(results_df.select("url", "ok"), list(zip(urls, (False, False, True))))
    assert (tmp_path / "waits").read_text().split() == ["1", "2", "4", "8"]


@pytest.fixture
def run_live(spark, web, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "LiveWeb", lambda user_agent: web)
    feeds_df = spark.createDataFrame(
        [(1, f"{SITE_URL}/elsewhere"), (2, f"{SITE_URL}/gone")],
        "feed_id long, url string",
    )
    feeds_df.write.parquet(str(tmp_path / "feeds"))
    return lambda *command: cli.main(
        [*command, "--output", str(tmp_path / "out"), "--user-agent", USER_AGENT], spark
    )


def test_ingest_fetches_feeds_and_snapshots_trigger_arrival_events(
    spark, run_live, tmp_path
):
    run_live("ingest", "--feeds", str(tmp_path / "feeds"))
    assert read_file_tree(tmp_path / "out/objects") == {
        "feeds/1/population.jsonl": b'{"a":1}\n'
    }
    path_args = ["--source", str(tmp_path / "out"), "--output", str(tmp_path / "seen")]
    cli.main(
        ["stream", "object-arrivals", *path_args, "--files-per-step", "100"], spark
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "seen/events")).select("object_key"),
        [("feeds/1/population.jsonl",)],
    )


def test_downloads_individual_files(run_live, tmp_path):
    run_live("download", "--urls", str(tmp_path / "feeds"))
    assert list(read_file_tree(tmp_path / "out/files").values()) == [
        b'{"data": [{"a": 1}]}'
    ]


def test_mirrors_directory_to_new_folder_and_keeps_it_in_sync(
    spark, run_live, tmp_path
):
    def get_mirrored_sizes():
        return dict(
            MirrorFolders(spark, str(tmp_path / "out"))
            .inventory()
            .select("rel_path", "size")
            .collect()
        )

    run_live("sync-folders", "--base-url", f"{SITE_URL}/pub")
    assert get_mirrored_sizes() == {"large": len(LARGE_BODY), "moved": 20, "é": 20}
    run_live(
        "sync-folders",
        "--base-url",
        f"{SITE_URL}/pub/",
        "--pattern",
        "large",
        "--delete",
    )
    assert get_mirrored_sizes() == {"large": len(LARGE_BODY)}


def test_repartition_limits_tasks_per_host(spark):
    urls_df = spark.range(2_000).select(
        format_string("https://h%d.example/%d", col("id") % 20, "id").alias("url")
    )
    partitioned_df = repartition_by_host(urls_df, 2).select(
        substring_index("url", "/", 3).alias("host"), spark_partition_id()
    )
    host_tasks_df = partitioned_df.toDF("host", "task").distinct()
    assert_rows(
        host_tasks_df.groupBy("host").count().select("count").distinct(), [(2,)]
    )
    assert host_tasks_df.select("task").distinct().count() > 2
