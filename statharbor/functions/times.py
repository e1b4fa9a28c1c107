"""Helpers for UTC `timestamp_ntz` values and calendar quarters, all independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    convert_timezone,
    current_timezone,
    get,
    hour,
    lit,
    localtimestamp,
    make_dt_interval,
    nullif,
    pmod,
    regexp_replace,
    substring_index,
    when,
)

from statharbor.functions.numbers import floor_divide

# Period codes of the four quarters and of their published annual average.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_PERIOD = "Q05"

_EPOCH = datetime(1970, 1, 1)
_ISO_8601_FAST_PATH = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d++Z\z"
_ISO_8601 = (
    r"(?i)\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC; null if invalid. A missing offset is treated as UTC."""
    local_text = btrim(
        regexp_replace(text, _ISO_8601, "$1-$2-$3 $4:$5:$6.$7"), lit(":.")
    )
    local_ts = local_text.try_cast("timestamp_ntz")
    offset_hours = regexp_replace(text, _ISO_8601, r"$8\0$9").try_cast("int")
    offset_minutes = regexp_replace(text, _ISO_8601, r"$8\0$10").try_cast("int")
    utc_ts = when(
        text.rlike(_ISO_8601),
        local_ts - make_dt_interval(hours=offset_hours, mins=offset_minutes),
    )
    return when(
        text.rlike(_ISO_8601_FAST_PATH),
        substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
    ).otherwise(utc_ts)


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return convert_timezone(current_timezone(), lit("UTC"), localtimestamp())


def timestamp_from_micros(micros: int) -> Column:
    """Build a timestamp literal from microseconds since the Unix epoch."""
    return lit((_EPOCH + timedelta(microseconds=micros)).isoformat()).cast(
        "timestamp_ntz"
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_from_micros(0)).cast("decimal(20, 6)")
    return (seconds * 1_000_000).cast("bigint")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the tumbling window of length `seconds` that contains the timestamp."""
    return floor_divide(epoch_micros(timestamp), seconds * 1_000_000)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def quarter_index(year: Column, period: Column) -> Column:
    """Count quarters since year 0, so indexes are consecutive across year boundaries; null for non-quarter periods."""
    return (
        year.cast("bigint") * 4
        + nullif(array_position(lit(list(QUARTERS)), period), lit(0))
        - 1
    )


def quarter_year(index: Column) -> Column:
    """Return the year of a `quarter_index`."""
    return floor_divide(index, 4).cast("int")


def quarter_period(index: Column) -> Column:
    """Return the period code of a `quarter_index`."""
    return get(lit(list(QUARTERS)), pmod(index, lit(4)).cast("int"))
