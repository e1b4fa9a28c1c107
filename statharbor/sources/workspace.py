"""Materialization of intermediate results to the cluster's shared storage, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from statharbor.session import default_settings, is_single_machine
from statharbor.sources.locations import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_WRITE_SETTINGS = {
    # Shuffle files are not reused once the table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Arrow batch size: several off-heap copies of a batch exist while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Keep one file writer open per partition value. By default, each task would sort all its rows first.
_PARTITIONED_WRITE_SETTINGS = {
    **_WRITE_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# Maps each thread ID to the scratch paths of its innermost `temporary_scratch` block.
# Uses a plain dict because it may be serialized and sent to tasks.
_scratch_paths_by_scope: dict[int, list[str] | None] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="statharbor-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    path = Location(spark, f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}").uri
    if (scope_paths := _scratch_paths_by_scope.get(threading.get_ident())) is not None:
        scope_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created in this block. They must not be read afterwards."""
    thread_id, scope_paths = threading.get_ident(), []
    outer_paths, _scratch_paths_by_scope[thread_id] = (
        _scratch_paths_by_scope.get(thread_id),
        scope_paths,
    )
    try:
        yield
    finally:
        _scratch_paths_by_scope[thread_id] = outer_paths
        for path in scope_paths:
            Location(spark, path).remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet and read it back, so that it is computed once and its lineage is truncated."""
    return materialize_result(df.sparkSession, lambda: df, label)


def materialize_partitioned(df: DataFrame, label: str, partition_by: str) -> DataFrame:
    """Like `materialize`, but partitioned by `partition_by` so that filters on it use partition pruning.

    The column should be a boolean or a string with two or three distinct values. Empty strings are read back as null.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with default_settings(spark, _PARTITIONED_WRITE_SETTINGS):
        df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate scratch folders it created."""
    path = scratch_path(spark, label)
    with temporary_scratch(spark):
        df = build_df()
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
