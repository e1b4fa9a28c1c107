"""Helpers that control where and how often expensive per-row operations are evaluated."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Flush buffered results at this size, since a small row (a URL) can produce a large result (its page).
MAX_BUFFERED_BYTES = 16 << 20


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it, which could parse a document
    several times. Such filters are not pushed below a generator, so the value is wrapped in a one-element `explode`.
    """
    return df.withColumn(name, explode(array(value)))


def with_io_results(
    df: DataFrame,
    action: Callable[..., dict],
    input_columns: Sequence[str],
    result_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call `action` on executors with each row's `input_columns` and append the result columns in `result_ddl`.

    Spark repeats the call on task retry or recomputation, so `action` must be idempotent and callers should
    materialize the result before reusing it. Columns in `drop` are not sent back from the Python worker.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_arrow_schema = to_arrow_schema(result_schema)
    passthrough_schema = df.drop(*drop).schema

    def append_results(batch: pa.RecordBatch, results: list[dict]) -> pa.RecordBatch:
        columns = (
            batch.select(passthrough_schema.names).columns
            + pa.RecordBatch.from_pylist(results, schema=result_arrow_schema).columns
        )
        return pa.RecordBatch.from_arrays(
            columns, passthrough_schema.names + result_schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for rows_processed, row in enumerate(
                zip(*(batch.column(name).to_pylist() for name in input_columns)),
                start=1,
            ):
                results.append(action(*row))
                buffered_bytes += sum(
                    len(value)
                    for value in results[-1].values()
                    if isinstance(value, (bytes, str))
                )
                if buffered_bytes >= MAX_BUFFERED_BYTES or rows_processed == len(batch):
                    yield append_results(
                        batch.slice(rows_processed - len(results), len(results)),
                        results,
                    )
                    results, buffered_bytes = [], 0

    return df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + result_schema.fields)
    )


def with_batch_io_results(
    df: DataFrame,
    action: Callable[..., list[dict]],
    input_columns: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Batched `with_io_results` for small results: `action` takes one list per column and returns one dict per row."""
    result_schema = StructType.fromDDL(result_ddl)
    result_arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = action(
                *(batch.column(name).to_pylist() for name in input_columns)
            )
            columns = (
                batch.columns
                + pa.RecordBatch.from_pylist(
                    results, schema=result_arrow_schema
                ).columns
            )
            yield pa.RecordBatch.from_arrays(
                columns, batch.schema.names + result_schema.names
            )

    return df.mapInArrow(
        process_partition, StructType(df.schema.fields + result_schema.fields)
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()
