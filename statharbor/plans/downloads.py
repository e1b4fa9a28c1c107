"""Download files, compute their checksums, and read the downloaded time-series files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    md5,
    sha2,
    struct,
    substring,
)

from statharbor.functions.paths import base_name
from statharbor.functions.responses import (
    body_bytes,
    byte_count,
    content_md5,
    is_success,
)
from statharbor.functions.urls import host
from statharbor.plans.observations import COLUMNS, clean_observations
from statharbor.sources.folders import Folder, read_line_blocks
from statharbor.sources.published import publish
from statharbor.sources.tables import load_table
from statharbor.sources.text_files import split_tsv
from statharbor.sources.web import (
    DEFAULT_RETRY_POLICY,
    RecordedWeb,
    RetryPolicy,
    Web,
    replay_attempts,
)
from statharbor.sources.workspace import scratch_path

# File name substring that identifies a time-series data file.
DATA_FILE_MARKER = ".data."
STRICT_NO_RETRY_POLICY = RetryPolicy(max_tries=1, only_200=True)


def landing_path(url: Column) -> Column:
    """Return a URL's landing path, named by its SHA-256 to avoid name collisions and sharded over 256 subfolders."""
    digest = sha2(url, 256)
    return concat(substring(digest, 1, 2), lit("/"), digest)


def build_download_requests(urls_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate by `url`, so that each URL is requested once, and add its `landing_path` as `file`.

    Any `aggregates` are computed per URL.
    """
    distinct_df = (
        urls_df.groupBy("url").agg(*aggregates)
        if aggregates
        else urls_df.select("url").distinct()
    )
    return distinct_df.withColumn("file", landing_path(col("url")))


def download_files(
    urls_df: DataFrame,
    client: Web,
    output_path: str,
    policy: RetryPolicy = STRICT_NO_RETRY_POLICY,
    concurrency: int = 4,
) -> DataFrame:
    """Download each distinct `url` unmodified to `<output_path>/files` and publish the log to `<output_path>/index`.

    The log contains each URL's `file`, `status`, `ok`, `error`, and the `size` and `md5` of the downloaded bytes. A
    failed request writes no file, and a rerun overwrites files in place.
    """
    folder = Folder(urls_df.sparkSession, f"{output_path}/files")
    return publish(
        client.download(build_download_requests(urls_df), folder, policy, concurrency),
        f"{output_path}/index",
    )


def is_data_file(path: Column) -> Column:
    """Check whether the base name of a path or object key identifies a time-series data file."""
    return base_name(path).contains(DATA_FILE_MARKER)


def read_data_files(
    files_df: DataFrame, root: Folder, keys: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the TSV files in `files_df(path, size)` under `root`, adding each file's `keys` to its rows."""
    raw_df = split_tsv(read_line_blocks(files_df, root), keys, COLUMNS, col("is_first"))
    return clean_observations(
        raw_df.select(struct(*keys).alias("_file"), *COLUMNS)
    ).select("_file.*", *COLUMNS)


def hash_response_bodies(responses_df: DataFrame) -> DataFrame:
    """Replace `content` with its MD5 checksum (hex and base64) and its size in bytes."""
    body = body_bytes(col("content"))
    hashed_df = responses_df.withColumn("md5_hex", md5(body))
    return hashed_df.withColumns(
        {"md5_base64": content_md5(col("md5_hex")), "size": byte_count(body)}
    ).drop("content")


def summarize_host_reliability(results_df: DataFrame) -> DataFrame:
    """Aggregate `replay_attempts` output by host: first-try successes, successful retries, failures and wait time."""
    ok, retried = col("ok"), col("tries") > 1
    return results_df.groupBy(host(col("url")).alias("host")).agg(
        count_if(ok & ~retried).alias("first_try"),
        count_if(ok & retried).alias("recovered"),
        count_if(~ok).alias("failed"),
        F.sum("wait_seconds").alias("wait_seconds"),
    )


def _load_data_file_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "url_fetches").filter(
        col("url").contains(DATA_FILE_MARKER)
    )


def series_file_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each time-series data file once and save those that return HTTP 200."""
    fetches_df = _load_data_file_fetches(spark, data_dir)
    downloads_df = download_files(
        fetches_df, RecordedWeb(fetches=fetches_df), scratch_path(spark, "downloads")
    )
    return downloads_df.select("url", "status", col("ok").alias("saved"), "size", "md5")


def fetch_with_retries(
    spark: SparkSession, data_dir: str, max_tries: int = 5
) -> DataFrame:
    """Report each URL's outcome with retries and exponential backoff. The published log includes its last error."""
    size = byte_count(body_bytes(col("content")))
    results_df = replay_attempts(
        load_table(spark, data_dir, "url_fetches"), RetryPolicy(max_tries), size=size
    )
    return publish(results_df, scratch_path(spark, "fetch-log")).drop("error")


def host_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hosts make a sync slow or incomplete, and whether retries help."""
    return summarize_host_reliability(
        replay_attempts(
            load_table(spark, data_dir, "url_fetches"), DEFAULT_RETRY_POLICY
        )
    )


def payload_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the checksum and size of each successful response body."""
    successful_df = load_table(spark, data_dir, "url_fetches").filter(
        is_success(col("status"))
    )
    return hash_response_bodies(successful_df.select("url", "attempt", "content"))


def series_tsv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded data files into five string columns, tolerating rows with missing or extra fields."""
    files_df = replay_attempts(
        _load_data_file_fetches(spark, data_dir),
        DEFAULT_RETRY_POLICY,
        content=col("content"),
    )
    return split_tsv(files_df, ["url"], COLUMNS, has_header=lit(True))
