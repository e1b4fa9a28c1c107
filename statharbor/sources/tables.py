"""Schemas and loader for the raw input tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from statharbor.functions.entries import ENTRIES

SCHEMAS = {
    "observations": (
        "series_id string, year string, period string, value string, footnote_codes string, "
        "file_id bigint, released_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "national_lines": "line_no bigint, line string",
    "population_lines": "feed_id bigint, line_no bigint, line string",
    "api_responses": "response_id bigint, feed_id bigint, fetched_at timestamp_ntz, status int, content binary",
    "index_pages": "mirror_id bigint, base_url string, prefix string, status int, html string",
    "url_probes": f"url string, status int, error string, headers {ENTRIES}, redirect_to string",
    "url_fetches": "url string, attempt bigint, status int, error string, content binary",
    "stored_objects": (
        f"object_key string, size bigint, etag string, stored_at timestamp_ntz, metadata {ENTRIES}, tags {ENTRIES}"
    ),
    "stored_bodies": "object_key string, content binary",
    "local_files": "mirror_id bigint, rel_path string, content binary",
    "queue_batches": (
        "batch_id bigint, received_at timestamp_ntz, "
        "records array<struct<message_id: string, sent_at: timestamp_ntz, body: string>>"
    ),
    "product_lines": "file_id bigint, line_no bigint, line string",
    "pages": "page_id bigint, url string, html string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
