"""Test helpers for building small inputs and comparing results."""

import math
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statharbor.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Dataset:
    """A directory of Parquet tables that can be read without Spark."""

    path: str

    @cache
    def rows(self, table_name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()
        ]

    def sql(self, query):
        """Run a DuckDB query and return its column names and rows."""
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{self.path}/{table_name}.parquet'"
                )
            result = connection.execute(query)
            return [column[0] for column in result.description], result.fetchall()


def make_arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, table_name, rows):
    """Create a DataFrame with the schema of the named raw table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(directory, rows_by_table):
    """Write the given rows as Parquet tables and return the Dataset. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return Dataset(str(directory))


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def read_file_tree(directory):
    """Read all files under a directory recursively and return their bytes, keyed by relative path."""
    return {
        str(file.relative_to(directory)): file.read_bytes()
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def write_file_tree(directory, files):
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)


def _sort_key(row):
    non_float_key = [repr(cell) for cell in row if not isinstance(cell, float)]
    return (
        non_float_key,
        [round(cell, 5) for cell in row if isinstance(cell, float)],
        [cell is None for cell in row],
    )


def _cells_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order. `actual` may be a DataFrame."""
    actual = sorted(
        map(tuple, actual.collect() if hasattr(actual, "collect") else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def assert_matches_sql(df, dataset, query):
    columns, rows = dataset.sql(query)
    assert df.columns == columns
    assert_rows(df, rows)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
