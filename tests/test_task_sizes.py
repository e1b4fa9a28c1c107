"""Tests that the task count of series jobs scales with row count, regardless of file compression ratio."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from statharbor import session
from statharbor.functions.times import QUARTERS
from statharbor.plans import models, observations, series
from tests.support import assert_rows, write_tables

SERIES_COUNT = 600


@pytest.fixture
def restated(tmp_path, monkeypatch):
    """Write four years of quarterly series with two releases each (19,200 rows) and target 400 rows per task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 400, raising=False)
    rows = [
        (
            f"S{series_index}",
            str(year),
            period,
            str(year + day),
            None,
            day,
            datetime(2025, 1, day),
            datetime(2025, 1, day),
        )
        for series_index in range(SERIES_COUNT)
        for year in range(2021, 2025)
        for period in QUARTERS
        for day in (1, 2)
    ]
    return write_tables(tmp_path, {"observations": rows})


def assert_balanced_partitions(df, expected_row_count):
    partition_sizes = [
        row["count"]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == expected_row_count
        and max(partition_sizes) < expected_row_count / 16
    )


def test_forecast_partitions_are_balanced(spark, restated):
    assert_balanced_partitions(
        models.forecast_year(
            models.load_latest_observations(spark, restated.path), 2024
        ),
        SERIES_COUNT * 4,
    )


@pytest.mark.parametrize("hot_rows", [0, 20, 1_000])
def test_latest_observations_do_not_depend_on_hot_key_threshold(spark, data, hot_rows):
    clean_df = observations.load_clean_observations(spark, data.path)
    assert_rows(
        observations.get_latest_by_series(clean_df, hot_rows),
        observations.get_latest_observations(clean_df).collect(),
    )


def test_revision_partitions_are_balanced(spark, restated):
    assert_balanced_partitions(
        observations.observation_revisions(spark, restated.path), SERIES_COUNT * 16
    )


def test_best_full_year_partitions_are_balanced(spark, restated):
    assert_balanced_partitions(
        series.best_full_year_with_population(spark, restated.path), SERIES_COUNT
    )
