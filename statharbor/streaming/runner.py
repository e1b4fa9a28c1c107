"""Shared infrastructure for streaming jobs: sources, sinks, triggers and idempotent micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statharbor.operators.evaluation import force_evaluation
from statharbor.session import default_settings, task_count
from statharbor.sources.published import KeyedTable, create_empty_df
from statharbor.sources.tables import SCHEMAS
from statharbor.sources.workspace import temporary_scratch

# Deduplication has no watermark, so use RocksDB to let the state grow beyond the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchTransform = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class Stream:
    """Runs a streaming job from a landing folder. The checkpoint is stored under `output`, so a rerun resumes.

    With an `interval` such as "1 minute", the job keeps running. Otherwise it processes the available files and returns.
    Tables used for key lookups are split into `buckets`; choose enough that a single bucket is quick to read.
    """

    spark: SparkSession
    source: str
    output: str
    files_per_step: int = 1
    interval: str | None = None
    buckets: int = 32

    def read(self, table: str) -> DataFrame:
        """Read a raw table's Parquet files as a stream."""
        return self.read_files(SCHEMAS[table], self.source)

    def read_files(self, schema: str, folder: str) -> DataFrame:
        """Stream the Parquet files under `folder` recursively, oldest first. Each path is read once."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_step, recursiveFileLookup=True
        )
        # By default, Spark ignores files modified more than a week before the newest one.
        return reader.schema(schema).option("maxFileAge", "36500d").parquet(folder)

    def run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        partition_settings = {
            "spark.sql.shuffle.partitions": str(task_count(self.spark))
        }
        with default_settings(self.spark, STATE_SETTINGS | partition_settings):
            query = (
                writer.option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append the stream `df` exactly once to the Parquet sink `<output>/<name>` and return the sink's contents."""
        sink_path = f"{self.output}/{name}"
        self.run(df.writeStream.format("parquet").option("path", sink_path))
        return self.spark.read.schema(df.schema).parquet(sink_path)

    def table(
        self,
        name: str,
        keys: tuple[str, ...],
        order: tuple[str, ...],
        looked_up: bool = False,
    ) -> KeyedTable:
        """Return the keyed table `<output>/<name>`. Set `looked_up` to bucket it for lookups in every micro-batch."""
        return KeyedTable(
            self.spark,
            f"{self.output}/{name}",
            keys,
            order,
            buckets=self.buckets if looked_up else 1,
        )

    def upsert(
        self,
        df: DataFrame,
        table: KeyedTable,
        transform: BatchTransform,
        cache_steps: bool = False,
    ) -> DataFrame:
        """Upsert `transform(batch_df, batch_id)` into `table` for each micro-batch and return the table's contents.

        The batch ID is committed with the data, so replaying a micro-batch after a restart is idempotent.
        Set `cache_steps` if `transform` reads its input more than once. Caching also provides size statistics, which
        let Spark join a small batch to a large table without shuffling the table.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= table.last_commit().notes.get("step", -1):
                # Already committed, but streaming state only advances when the batch is consumed.
                return force_evaluation(batch_df)
            try:
                if cache_steps:
                    batch_df.persist().count()
                with temporary_scratch(self.spark):
                    table.upsert(transform(batch_df, batch_id), step=batch_id)
            finally:
                batch_df.unpersist()

        self.run(df.writeStream.outputMode("update").foreachBatch(upsert_batch))
        if not table.last_commit().version:
            table.upsert(transform(create_empty_df(self.spark, df.schema), -1), step=-1)
        return table.read()
