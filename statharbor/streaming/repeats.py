"""Deduplication of streaming rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sha2, to_json, unhex


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle or state."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, however late its duplicates arrive. Nulls compare as equal.

    The state stores a SHA-256 digest instead of the full row. Spark does no map-side aggregation for streaming
    deduplication, so each Arrow batch is deduplicated first; otherwise all copies of a hot message would go to one task.
    """
    row_json = to_json(array(*[col(name).cast("string") for name in df.columns]))
    hashed_df = deduplicate_within_batches(df).withColumn(
        "_digest", unhex(sha2(row_json, 256))
    )
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")
