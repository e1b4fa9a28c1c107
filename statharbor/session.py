"""SparkSession setup and tuning defaults for these jobs. None of the settings affect results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression slows down building the larger plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The inputs compress well and are expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep the sketch for every year and period in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 2_000_000
# By default, Spark streams shuffle writes for up to this many partitions and buffers them above that.
_STREAMING_PARTITIONS = 200


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages that AQE cannot size, allowing for a cluster to scale up."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate how many tasks are needed to sort `rows` narrow rows with little memory per task."""
    preferred = min(math.ceil(rows / ROWS_PER_TASK), _STREAMING_PARTITIONS)
    return max(
        spark.sparkContext.defaultParallelism,
        preferred,
        math.ceil(rows / MAX_ROWS_PER_TASK),
    )


def _apply_missing_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for unset config keys and return the keys that were set."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set on the session."""
    applied_keys = _apply_missing_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` and the cluster configuration override `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName("statharbor").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_defaults(spark, SQL_DEFAULTS)
    return spark
