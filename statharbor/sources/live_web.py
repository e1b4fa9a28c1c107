"""HTTP client that sends live requests from executors."""

import heapq
import time
from collections import defaultdict
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import requests as http
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from urllib3.exceptions import HTTPError as TransportError

from statharbor.functions.paths import with_trailing_slash
from statharbor.functions.times import utc_now
from statharbor.functions.urls import host
from statharbor.operators.evaluation import with_batch_io_results, with_io_results
from statharbor.session import task_count
from statharbor.sources.folders import CHUNK_BYTES, Folder, InvalidPathError
from statharbor.sources.web import VALIDATOR_HEADERS, RetryPolicy, join_responses
from statharbor.sources.workspace import materialize

# Malformed URLs and redirects surface as ValueError or as errors from the underlying transport.
_REQUEST_ERRORS = (http.RequestException, TransportError, ValueError)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def repartition_by_host(requests: DataFrame, concurrency: int) -> DataFrame:
    """Distribute each host's URLs over `concurrency` adjacent partitions. Different hosts run in parallel."""
    if concurrency < 1:
        raise ValueError(f"concurrency must be at least 1, not {concurrency}")
    num_partitions = max(task_count(requests.sparkSession), concurrency)
    base_partition = pmod(xxhash64(host(col("url"))), lit(num_partitions))
    offset = pmod(xxhash64("url"), lit(concurrency))
    return requests.repartitionById(
        num_partitions, ((base_partition + offset) % num_partitions).cast("int")
    )


@dataclass
class LiveWeb:
    """A `Web` with a custom User-Agent, redirect handling, timeouts, retry backoff and streaming downloads.

    Statistical agencies ask for a `user_agent` with contact details. `open_session` creates each task's HTTP session;
    override it to add proxies, credentials or transport adapters.
    """

    user_agent: str
    header_timeout: float = 60
    download_timeout: float = 120
    open_session: Callable[[], http.Session] = http.Session
    sleep: Callable[[float], None] = time.sleep

    def list_directories(self, mirrors: DataFrame, concurrency: int) -> DataFrame:
        """Fetch the index page at each mirror's `base_url`, adding `status`, `error` and `html`."""
        requests = repartition_by_host(
            mirrors.withColumn("url", with_trailing_slash(col("base_url"))), concurrency
        )
        pages = with_io_results(
            requests,
            self._get_page,
            ["url"],
            "status int, error string, html string",
            ["url"],
        )
        return materialize(pages, "index-pages")

    def call(self, requests: DataFrame, concurrency: int) -> DataFrame:
        """Fetch each `url`, adding `status`, `error`, `content` and `fetched_at`. Responses must fit in a row."""
        schema = "status int, error string, content binary"
        responses = with_io_results(
            repartition_by_host(requests, concurrency),
            self._get_content,
            ["url"],
            schema,
        )
        return materialize(responses.withColumn("fetched_at", utc_now()), "responses")

    def probe(self, requests: DataFrame, concurrency: int) -> DataFrame:
        requests = materialize(requests, "requests")
        urls = repartition_by_host(requests.select("url").distinct(), concurrency)
        schema = "status int, error string, " + ", ".join(
            f"{name} string" for name in VALIDATOR_HEADERS
        )
        return join_responses(
            requests,
            materialize(with_io_results(urls, self._head, ["url"], schema), "probes"),
        )

    def download(
        self, requests: DataFrame, folder: Folder, policy: RetryPolicy, concurrency: int
    ) -> DataFrame:
        schema = "status int, ok boolean, error string, size bigint, md5 string"
        partitioned = repartition_by_host(requests, concurrency).withColumn(
            "_host", host(col("url"))
        )
        download_batch = partial(self._land_all, folder, policy)
        return with_batch_io_results(
            partitioned, download_batch, ["_host", "url", "file"], schema
        ).drop("_host")

    @cached_property
    def _session(self) -> http.Session:
        session = self.open_session()
        # Disable compression so that Content-Length matches the file size.
        session.headers.update(
            {"User-Agent": self.user_agent, "Accept-Encoding": "identity"}
        )
        return session

    def _ask(
        self,
        method: str,
        url: str,
        handler: Callable[[http.Response], dict],
        timeout: float,
    ) -> dict:
        """Send a request and pass the response to `handler`. A request failure, even mid-body, returns only `error`."""
        try:
            with self._session.request(
                method, url, timeout=timeout, stream=True
            ) as response:
                return {"status": response.status_code, **handler(response)}
        except _REQUEST_ERRORS as error:
            return {"error": _format_error(error)}

    def _get_page(self, url: str) -> dict:
        def read_html(response: http.Response) -> dict:
            if "charset" not in response.headers.get("Content-Type", "").lower():
                response.encoding = "utf-8"
            return {"html": response.text}

        return self._ask("GET", url, read_html, self.header_timeout)

    def _get_content(self, url: str) -> dict:
        return self._ask(
            "GET",
            url,
            lambda response: {"content": response.content},
            self.download_timeout,
        )

    def _head(self, url: str) -> dict:
        def read_validators(response: http.Response) -> dict:
            return {
                name: response.headers.get(header)
                for name, header in VALIDATOR_HEADERS.items()
            }

        return self._ask("HEAD", url, read_validators, self.header_timeout)

    def _land_all(
        self,
        folder: Folder,
        policy: RetryPolicy,
        hosts: list[str],
        urls: list[str],
        files: list[str],
    ) -> list[dict]:
        """Download URLs one at a time. While one host is backing off after a failure, the other hosts continue."""
        results = [{}] * len(urls)
        indices_by_host = defaultdict(list)
        for index, hostname in enumerate(hosts):
            indices_by_host[hostname].append(index)

        def download_from_host(indices: list[int]) -> Iterator[int]:
            for index in indices:
                results[index] = yield from self._land(
                    folder, policy, urls[index], files[index]
                )

        queue = [
            (0, indices[0], download_from_host(indices))
            for indices in indices_by_host.values()
        ]
        total_sleep = 0
        while queue:
            ready_at, first_index, downloader = heapq.heappop(queue)
            if ready_at > total_sleep:
                self.sleep(ready_at - total_sleep)
                total_sleep = ready_at
            if (delay := next(downloader, None)) is not None:
                heapq.heappush(queue, (total_sleep + delay, first_index, downloader))
        return results

    def _land(
        self, folder: Folder, policy: RetryPolicy, url: str, file: str
    ) -> Generator[int, None, dict]:
        """Download a URL, yielding the backoff delay in seconds before each retry, and return the final result."""

        def write_body(response: http.Response) -> dict:
            if not policy.accepts(response.status_code):
                return {"error": f"HTTP {response.status_code}"}
            return folder.write(file, response.iter_content(CHUNK_BYTES))

        for attempt in range(1, policy.max_tries + 1):
            try:
                result = self._ask("GET", url, write_body, self.download_timeout)
            except InvalidPathError as error:
                return {"ok": False, "error": str(error)}
            if "error" not in result or attempt == policy.max_tries:
                return {"ok": "error" not in result, **result}
            yield policy.wait_after(attempt)
