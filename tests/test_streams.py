"""Test that streaming results match batch results despite out-of-order input and failures during a micro-batch."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from statharbor.plans.series_sql import WITH_CLEAN_INPUTS
from statharbor.sources.published import KeyedTable
from statharbor.streaming import queue, reports
from statharbor.streaming.repeats import deduplicate_within_batches
from statharbor.streaming.runner import Stream
from tests.awkward_tables import TABLES, at, make_batch, make_creation_event
from tests.brute_force import population
from tests.brute_force import queue as slow_queue
from tests.support import make_arrow_table, assert_rows, table


def best_years(data):
    return data.sql(
        f"{WITH_CLEAN_INPUTS} SELECT series_id, year, total FROM ranked_years WHERE year_rank = 1"
    )[1]


def bodies(data):
    for row in data.rows("queue_batches"):
        for position, message in enumerate(row.records or []):
            yield row.batch_id, position, message and message[
                "message_id"
            ], message and message["body"]


def distinct_messages(data):
    return {
        tuple(message.values())
        for row in data.rows("queue_batches")
        for message in row.records or []
        if message
    }


@pytest.fixture
def stream(spark, tmp_path, with_settings):
    with_settings({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "landing").mkdir()
    return Stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))


def make_shuffled_batches(table_name):
    rows = random.Random(1).sample(TABLES[table_name], len(TABLES[table_name]))
    return [rows[start::3] for start in range(3)]


def write_input_batch(stream, table_name, batch_index, rows):
    pq.write_table(
        make_arrow_table(table_name, rows), f"{stream.source}/{batch_index}.parquet"
    )


@pytest.mark.parametrize(
    "job, expected",
    [(queue.consume_messages, bodies), (queue.deduplicate_messages, distinct_messages)],
)
def test_append_streams_resume_from_checkpoint_with_new_files(
    awkward, stream, tmp_path, job, expected
):
    for batch_index, rows in enumerate(make_shuffled_batches("queue_batches")):
        write_input_batch(stream, "queue_batches", batch_index, rows)
        if batch_index == 0:
            job(stream)
    assert_rows(job(stream), expected(awkward))
    assert_rows(job(stream), expected(awkward))
    assert len(list(tmp_path.glob("out/checkpoint/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    "job, name, expected, stop_after_upserts",
    [
        (queue.track_latest_versions, "queue_batches", slow_queue.latest_versions, 2),
        (queue.count_hourly_arrivals, "queue_batches", slow_queue.hourly_arrivals, 2),
        (queue.group_upload_bursts, "queue_batches", slow_queue.bursts, 2),
        (reports.track_best_years, "observations", best_years, 3),
        (
            reports.track_population_statistics,
            "api_responses",
            population.feed_statistics,
            2,
        ),
    ],
)
def test_upsert_streams_recover_from_failure_between_table_commit_and_checkpoint(
    awkward, stream, monkeypatch, job, name, expected, stop_after_upserts
):
    assert job(stream).isEmpty()
    for batch_index, rows in enumerate(make_shuffled_batches(name)):
        write_input_batch(stream, name, batch_index, rows)
    original_upsert = KeyedTable.upsert
    completed_upserts = []

    def upsert_then_fail(*args, **kwargs):
        completed_upserts.append(original_upsert(*args, **kwargs))
        if len(completed_upserts) == stop_after_upserts:
            raise InterruptedError("stopped for the test")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(stream)
    assert_rows(job(stream), expected(awkward))


def test_drops_most_duplicates_before_shuffle(spark):
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "if(id % 1000 = 0, id, null) AS key", "'text' AS body"
    )
    deduplicated_df = deduplicate_within_batches(df)
    assert deduplicated_df.count() <= 110
    assert_rows(deduplicated_df.distinct(), df.distinct().collect())


def test_late_event_merges_two_upload_bursts(stream):
    write_input_batch(
        stream,
        "queue_batches",
        0,
        [
            make_batch(
                1,
                [make_creation_event("a/1", at(0)), make_creation_event("a/2", at(10))],
            )
        ],
    )
    assert_rows(
        queue.group_upload_bursts(stream),
        [("a/", at(0), at(0), 1), ("a/", at(10), at(10), 1)],
    )
    write_input_batch(
        stream, "queue_batches", 1, [make_batch(2, [make_creation_event("a/3", at(5))])]
    )
    assert_rows(queue.group_upload_bursts(stream), [("a/", at(0), at(10), 3)])
