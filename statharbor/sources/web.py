"""The web client interface used by the sync jobs, and an implementation that replays recorded responses."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from statharbor.functions.entries import entry_value
from statharbor.functions.responses import (
    FIRST_ERROR_STATUS,
    OK,
    body_bytes,
    failure_reason,
)
from statharbor.operators.evaluation import with_io_results
from statharbor.operators.joins import bloom_prefilter, salted_join
from statharbor.sources.folders import Folder, InvalidPathError, repartition_files
from statharbor.sources.tables import load_table
from statharbor.sources.workspace import materialize

# HTTP headers used to detect file changes, keyed by output column name.
VALIDATOR_HEADERS = {
    "content_length": "Content-Length",
    "last_modified": "Last-Modified",
    "etag": "ETag",
}

_ATTEMPT_KEY = ["url", "attempt"]


@dataclass(frozen=True)
class RetryPolicy:
    """The attempt limit, success criteria and exponential backoff for downloads."""

    max_tries: int = 5
    only_200: bool = False
    max_wait_seconds: int = 60

    def __post_init__(self):
        if self.max_tries < 1:
            raise ValueError(f"max_tries must be at least 1, not {self.max_tries}")

    def accepts(self, status: int | Column) -> bool | Column:
        return status == OK if self.only_200 else status < FIRST_ERROR_STATUS

    def wait_after(self, attempt: int) -> int:
        """Return the backoff in seconds after the given failed attempt (1-based)."""
        return min(self.max_wait_seconds, 2 ** (attempt - 1))

    def total_wait(self, failures: int) -> int:
        return sum(self.wait_after(attempt) for attempt in range(1, failures + 1))


DEFAULT_RETRY_POLICY = RetryPolicy()
NO_RETRY_POLICY = RetryPolicy(max_tries=1)


class Web(Protocol):
    """Executes a DataFrame of requests. Failures are returned as rows, never raised. `concurrency` is per host."""

    def probe(self, requests: DataFrame, concurrency: int) -> DataFrame:
        """Add `status`, `error` and the `VALIDATOR_HEADERS` columns for each `url`, without reading its body."""

    def download(
        self, requests: DataFrame, folder: Folder, policy: RetryPolicy, concurrency: int
    ) -> DataFrame:
        """Download each distinct `url` to its `file` in `folder`; add `ok`, `status`, `error`, `size` and `md5`."""


def join_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join materialized `requests` to `responses` on `url`, salting frequent URLs to avoid skew."""
    return salted_join(requests, responses, "url", requests.columns, "left")


def replay_attempts(
    attempts: DataFrame,
    policy: RetryPolicy,
    keep: Sequence[str] = (),
    **body_exprs: Column,
) -> DataFrame:
    """Apply a retry policy to recorded `attempts(url, attempt, status, error)` and return one row per URL.

    The result has `ok`, `tries`, the final attempt's `status` and `error`, `wait_seconds`, and `body_exprs` evaluated
    on the successful attempt. These are computed before the shuffle, so computing a digest does not shuffle bodies.
    `keep` lists request-level columns to pass through, which must be constant across a request's attempts.
    """
    is_success = coalesce(policy.accepts(col("status")), lit(False))
    is_final = col("attempt").between(1, policy.max_tries) & (
        is_success | (col("attempt") == policy.max_tries)
    )
    body_cols = [
        when(is_success, expr).alias(name) for name, expr in body_exprs.items()
    ]
    response = struct("attempt", is_success.alias("ok"), "status", "error", *body_cols)
    final_attempts = attempts.groupBy("url", *keep).agg(
        F.min(when(is_final, response)).alias("last")
    )

    ok = coalesce("last.ok", lit(False))
    attempt_count = coalesce("last.attempt", lit(policy.max_tries)).cast("int")
    cumulative_waits = lit(
        [policy.total_wait(failures) for failures in range(policy.max_tries + 1)]
    )
    return final_attempts.select(
        "url",
        *keep,
        ok.alias("ok"),
        attempt_count.alias("tries"),
        "last.status",
        get(cumulative_waits, attempt_count - ok.cast("int")).alias("wait_seconds"),
        when(~ok, failure_reason(col("last.status"), col("last.error"))).alias("error"),
        *[f"last.{name}" for name in body_exprs],
    )


class RecordedWeb:
    """A `Web` that joins requests to recorded crawl tables. It contacts no hosts and ignores `concurrency`."""

    def __init__(
        self, probes: DataFrame | None = None, fetches: DataFrame | None = None
    ):
        self.probes, self.fetches = probes, fetches

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "RecordedWeb":
        return cls(
            load_table(spark, data_dir, "url_probes"),
            load_table(spark, data_dir, "url_fetches"),
        )

    def probe(self, requests: DataFrame, concurrency: int) -> DataFrame:
        headers = col("headers")
        validators = [
            entry_value(headers, header, any_case=True).alias(name)
            for name, header in VALIDATOR_HEADERS.items()
        ]
        responses = self.probes.select("url", "status", "error", *validators)
        return join_responses(materialize(requests, "requests"), responses)

    def bodies_of(self, attempts: DataFrame) -> DataFrame:
        """Return `content` by `(url, attempt)`, Bloom-filtered before any shuffle. May include false positives."""
        bodies = self.fetches.select(
            *_ATTEMPT_KEY, body_bytes(col("content")).alias("content")
        )
        return bloom_prefilter(bodies, attempts, _ATTEMPT_KEY)

    def download(
        self, requests: DataFrame, folder: Folder, policy: RetryPolicy, concurrency: int
    ) -> DataFrame:
        attempts = self.fetches.select(*_ATTEMPT_KEY, "status", "error")
        # Use sort-merge joins: compressed attempts and bodies can look small enough to broadcast when they are not.
        attempts = attempts.filter(col("attempt").between(1, policy.max_tries)).hint(
            "merge"
        )
        outcomes = replay_attempts(
            requests.join(attempts, "url", "left"),
            policy,
            keep=requests.drop("url").columns,
        )
        successful_attempt = (
            when(col("ok"), col("tries")).cast("bigint").alias("attempt")
        )
        final_attempts = materialize(
            outcomes.select(*requests.columns, "status", "error", successful_attempt),
            "attempts",
        )
        bodies = repartition_files(self.bodies_of(final_attempts), *_ATTEMPT_KEY).hint(
            "merge"
        )
        responses = (
            repartition_files(final_attempts, *_ATTEMPT_KEY)
            .join(bodies, _ATTEMPT_KEY, "left")
            .drop("attempt")
        )

        def write_file(file: str, content: bytes | None, error: str | None) -> dict:
            if content is None:
                return {"ok": False, "error": error or "no answer"}
            try:
                return {"ok": True, **folder.write(file, [content])}
            except InvalidPathError as exc:
                return {"ok": False, "error": str(exc)}

        result_schema = "ok boolean, error string, size bigint, md5 string"
        return with_io_results(
            responses,
            write_file,
            ["file", "content", "error"],
            result_schema,
            drop=["content", "error"],
        )
