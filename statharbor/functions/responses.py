"""Column expressions for HTTP response statuses, cache validators and digests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    btrim,
    coalesce,
    concat,
    lit,
    octet_length,
    unhex,
)

OK = 200
FIRST_ERROR_STATUS = 400


def is_success(status: Column) -> Column:
    """Check whether a request received a non-error status. Never returns null."""
    return status.isNotNull() & (status < FIRST_ERROR_STATUS)


def failure_reason(status: Column, error: Column) -> Column:
    """Describe a failed request by its transport error, falling back to its HTTP status and then "no answer"."""
    return coalesce(
        error, concat(lit("HTTP "), status.cast("string")), lit("no answer")
    )


def unquote_etag(etag: Column) -> Column:
    """Strip leading and trailing double quotes from an ETag."""
    return btrim(etag, lit('"'))


def body_bytes(content: Column) -> Column:
    """Return the response body, treating null as empty."""
    return coalesce(content, lit(b""))


def byte_count(content: Column) -> Column:
    """Return the length in bytes, not characters."""
    return octet_length(content).cast("bigint")


def content_md5(md5_hex: Column) -> Column:
    """Convert a hex digest to base64, as required by the Content-MD5 header."""
    return base64(unhex(md5_hex))
