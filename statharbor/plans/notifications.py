"""Parse object-created events from queue messages. The parsing is shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    inline,
    posexplode,
    struct,
    transform,
    when,
)

from statharbor.functions.json_text import (
    tag_string_tokens,
    untag_string_token,
    parse_object,
)
from statharbor.functions.numbers import floor_divide, to_integer
from statharbor.functions.paths import parent_folder
from statharbor.functions.responses import unquote_etag
from statharbor.functions.times import epoch_micros, parse_iso_time
from statharbor.functions.urls import form_decode
from statharbor.operators.evaluation import with_column_evaluated_once
from statharbor.operators.ranking import max_row_per_key
from statharbor.sources.published import publish
from statharbor.sources.tables import load_table
from statharbor.sources.workspace import materialize, scratch_path

CREATED_EVENT_PREFIX = "ObjectCreated:"
# Sort order of an object's events; the maximum represents the latest version.
VERSION_ORDER = ("event_time", "etag", "size")

# Message bodies go through `tag_string_tokens` before parsing, so every field name starts with a double quote.
_S3_OBJECT_SCHEMA = 'struct<`"key`: string, `"size`: string, `"eTag`: string>'
_EVENT_SCHEMA = f'`"eventName` string, `"eventTime` string, `"s3` struct<`"object`: {_S3_OBJECT_SCHEMA}>'


def explode_messages(batches_df: DataFrame) -> DataFrame:
    """Explode `records` into one row per message, with `batch_id`, `received_at`, `position` and `message`."""
    return batches_df.select(
        "batch_id", "received_at", posexplode("records").alias("position", "message")
    )


def _parse_event(record: Column) -> Column:
    s3_object = record['"s3']['"object']
    size, etag = (
        coalesce(untag_string_token(s3_object[field]), s3_object[field])
        for field in ('"size', '"eTag')
    )
    return struct(
        untag_string_token(record['"eventName']).alias("event_name"),
        parse_iso_time(untag_string_token(record['"eventTime'])).alias("event_time"),
        form_decode(untag_string_token(s3_object['"key'])).alias("object_key"),
        to_integer(size, "bigint").alias("size"),
        etag.alias("etag"),
    )


def _is_creation_event(event: Column) -> Column:
    return (
        event["event_name"].startswith(CREATED_EVENT_PREFIX)
        & event["event_time"].isNotNull()
        & event["object_key"].isNotNull()
    )


def parse_messages(batches_df: DataFrame) -> DataFrame:
    """Return one row per message delivery with its creation `events`, or a rejection `reason` if it has none.

    Each element of `Records` is parsed independently, so a malformed record does not affect the others. A record
    counts as an event only if its object key is a JSON string.
    """
    messages_df = explode_messages(batches_df).select(
        "batch_id", "received_at", "message.message_id", "message.body"
    )
    body = parse_object(tag_string_tokens(col("body")), '`"Records`: array<string>')
    bodies_df = with_column_evaluated_once(messages_df, "_body", body)
    records = transform(
        col("_body")['"Records'],
        lambda record_json: from_json(record_json, _EVENT_SCHEMA),
    )
    parsed_df = with_column_evaluated_once(
        bodies_df,
        "events",
        F.filter(transform(records, _parse_event), _is_creation_event),
    )
    reason = (
        when(col("body").isNull(), "no_body")
        .when(col("_body").isNull(), "malformed_body")
        .when(col("events").isNull(), "no_records")
        .when(F.size("events") == 0, "no_creation_event")
    )
    return parsed_df.withColumn("reason", reason).drop("_body")


def _explode_events(messages_df: DataFrame) -> DataFrame:
    events_df = messages_df.select(
        "batch_id", "message_id", "received_at", inline("events")
    )
    delay_ms = floor_divide(
        epoch_micros(col("received_at")) - epoch_micros(col("event_time")), 1_000
    )
    return events_df.withColumn("delay_ms", delay_ms).drop("received_at")


def extract_creation_events(batches_df: DataFrame) -> DataFrame:
    """Return one row per creation event and delivery, with the delivery latency in milliseconds."""
    return _explode_events(parse_messages(batches_df))


def publish_events(batches_df: DataFrame, output_path: str) -> DataFrame:
    """Publish events to `<output_path>/events` and rejected messages, with a reason, to `<output_path>/quarantine`."""
    messages_df = parse_messages(batches_df).withColumn(
        "body", when(col("reason").isNotNull(), col("body"))
    )
    messages_df = materialize(messages_df, "messages")
    publish(
        messages_df.filter(col("reason").isNotNull()).drop("events"),
        f"{output_path}/quarantine",
    )
    return publish(_explode_events(messages_df), f"{output_path}/events")


def reconcile_events(events_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Reconcile each key's latest event with the object store as unannounced, missing, unknown, match or differs."""
    latest_df = max_row_per_key(
        events_df.select("object_key", *VERSION_ORDER), ["object_key"], VERSION_ORDER
    )
    event_etags_df = latest_df.select(
        "object_key", "event_time", col("etag").alias("event_etag")
    )
    object_etags_df = objects_df.select(
        "object_key", unquote_etag(col("etag")).alias("object_etag")
    )
    state = (
        when(col("event_time").isNull(), "unannounced")
        .when(col("object_etag").isNull(), "missing")
        .when(col("event_etag").isNull(), "unknown")
        .when(col("event_etag") == col("object_etag"), "match")
        .otherwise("differs")
    )
    joined_df = event_etags_df.join(object_etags_df, "object_key", "full")
    return joined_df.select(
        "object_key", "event_etag", "object_etag", state.alias("state")
    )


def find_busy_folders(events_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the folders that account for at least `min_share` of all events.

    Counts are partially aggregated before the shuffle, which is cheap compared with parsing the events. No sketch is
    needed, so `event_estimate` is exact.
    """
    grouped = events_df.groupBy(parent_folder(col("object_key")).alias("folder"))
    counts_df = materialize(
        grouped.agg(count("*").alias("event_estimate")), "folder-counts"
    )
    return counts_df.filter(
        col("event_estimate")
        >= counts_df.select(F.sum("event_estimate")).scalar() * min_share
    )


def object_created_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse queue messages into a typed log of creation events, quarantining test and malformed messages."""
    return publish_events(
        load_table(spark, data_dir, "queue_batches"), scratch_path(spark, "event-log")
    )


def notification_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing notifications, missing objects and version mismatches."""
    events_df = extract_creation_events(load_table(spark, data_dir, "queue_batches"))
    return reconcile_events(events_df, load_table(spark, data_dir, "stored_objects"))


def approx_busy_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the folders that generate a large share of the queue's notifications."""
    return find_busy_folders(
        extract_creation_events(load_table(spark, data_dir, "queue_batches"))
    )
