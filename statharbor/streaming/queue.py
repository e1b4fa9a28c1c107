"""Consumers of an unordered, at-least-once queue whose batches arrive as files.

These jobs use no watermark, so late messages are processed and duplicates are detected regardless of delay. The
trade-off is that state, which is stored in RocksDB, grows with the number of distinct messages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, make_dt_interval

from statharbor.functions.paths import parent_folder, top_folder
from statharbor.functions.times import hour_start, time_bucket
from statharbor.plans.notifications import (
    VERSION_ORDER,
    extract_creation_events,
    explode_messages,
)
from statharbor.streaming.repeats import deduplicate_stream
from statharbor.streaming.runner import Stream

BURST_GAP_SECONDS = 300
BURST_COLUMNS = ("folder", "first_at", "last_at", "write_count")


def consume_messages(stream: Stream) -> DataFrame:
    """Append every raw message body to a durable sink, once per delivery."""
    deliveries = explode_messages(stream.read("queue_batches"))
    return stream.append(
        deliveries.select("batch_id", "position", "message.message_id", "message.body"),
        "bodies",
    )


def deduplicate_messages(stream: Stream) -> DataFrame:
    """Append each message once, deduplicating on message ID, send time and body."""
    messages = (
        explode_messages(stream.read("queue_batches"))
        .filter(col("message").isNotNull())
        .select("message.*")
    )
    return stream.append(deduplicate_stream(messages), "messages")


def track_latest_versions(stream: Stream) -> DataFrame:
    """Maintain a table of each object's latest version. A late-arriving older event never overwrites a newer one."""
    events = extract_creation_events(stream.read("queue_batches")).select(
        "object_key", *VERSION_ORDER
    )
    return stream.upsert(
        events,
        stream.table("versions", ("object_key",), VERSION_ORDER),
        lambda df, batch_id: df,
    )


def count_hourly_arrivals(stream: Stream) -> DataFrame:
    """Maintain distinct write counts and total bytes per hour and top-level folder, updated as late events arrive."""
    writes = deduplicate_stream(
        extract_creation_events(stream.read("queue_batches")).select(
            "object_key", *VERSION_ORDER
        )
    )
    hourly_totals = writes.groupBy(
        hour_start(col("event_time")).alias("hour_start"),
        top_folder(col("object_key")).alias("top_folder"),
    ).agg(
        count("*").alias("write_count"),
        coalesce(F.sum("size"), lit(0)).alias("total_bytes"),
    )
    table = stream.table("hours", ("hour_start", "top_folder"), ("step",))
    return stream.upsert(
        hourly_totals, table, lambda df, batch_id: df.withColumn("step", lit(batch_id))
    ).drop("step")


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each folder's time intervals (`BURST_COLUMNS`) that overlap or are at most `gap_seconds` apart."""
    folder_window = Window.partitionBy("folder").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        folder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = col("first_at") > max_previous_end + make_dt_interval(
        secs=lit(gap_seconds)
    )
    return (
        spans.withColumn("is_start", is_start)
        .withColumn("burst", count_if("is_start").over(folder_window))
        .groupBy("folder", "burst")
        .agg(F.min("first_at"), F.max("last_at"), F.sum("write_count"))
        .drop("burst")
        .toDF(*BURST_COLUMNS)
    )


def group_upload_bursts(
    stream: Stream, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize each folder's writes into a table of bursts, so reports can run once per sync instead of per file.

    Writes in the same `gap_seconds` time bucket always belong to the same burst, so they are pre-aggregated to one
    row per folder and time bucket. Each micro-batch merges these rows with the stored bursts of the same folders.
    When a late write merges a burst into an earlier one, it is deleted by a tombstone row with `write_count` 0.
    """
    writes = deduplicate_stream(
        extract_creation_events(stream.read("queue_batches")).select(
            "object_key", "event_time"
        )
    )
    table = stream.table(
        "bursts", ("folder", "first_at"), ("step", "write_count"), looked_up=True
    )

    def drop_tombstones(bursts: DataFrame) -> DataFrame:
        return bursts.filter(col("write_count") > 0).select(*BURST_COLUMNS)

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        event_time = col("event_time")
        spans = batch_df.groupBy(
            parent_folder(col("object_key")),
            time_bucket(event_time, gap_seconds).alias("slot"),
        )
        spans = (
            spans.agg(F.min(event_time), F.max(event_time), count("*"))
            .drop("slot")
            .toDF(*BURST_COLUMNS)
        )
        existing = drop_tombstones(table.read_like(spans, default=spans.limit(0)))
        tombstones = existing.withColumn("write_count", lit(0))
        return (
            merge_spans(existing.unionByName(spans), gap_seconds)
            .unionByName(tombstones)
            .withColumn("step", lit(batch_id))
        )

    return drop_tombstones(
        stream.upsert(writes, table, compute_updates, cache_steps=True)
    )
