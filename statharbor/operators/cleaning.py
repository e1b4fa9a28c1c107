"""Column name normalization, string trimming and type casting."""

from collections import defaultdict
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct, trim, when
from pyspark.sql.types import NumericType, StringType

from statharbor.functions.numbers import to_double, to_integer


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace and remove all spaces from column names, merging columns whose names collide.

    A merged column takes the last non-null value and is cast to string unless the source types are identical or all
    numeric. Spark column names are case-insensitive, so later case variants are suffixed with "_2", "_3" and so on.
    """
    columns_by_name = defaultdict(list)
    for index, field in enumerate(df.schema):
        columns_by_name[field.name.strip().replace(" ", "")].insert(
            0, (col(str(index)), field.dataType)
        )
    merged_columns = []
    used_names = set()
    reserved_names = {name.lower() for name in columns_by_name}
    for name, columns in columns_by_name.items():
        types = {data_type for _, data_type in columns}
        types_compatible = len(types) == 1 or all(
            isinstance(data_type, NumericType) for data_type in types
        )
        if name.lower() in used_names:
            name = next(
                f"{name}_{n}"
                for n in count(2)
                if f"{name}_{n}".lower() not in used_names | reserved_names
            )
        used_names.add(name.lower())
        merged_columns.append(
            coalesce(
                *[
                    column if types_compatible else column.cast("string")
                    for column, _ in columns
                ]
            ).alias(name)
        )
    return df.toDF(*map(str, range(len(df.columns)))).select(*merged_columns)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column. Tabs are preserved, and blank values become empty strings, not null."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: trim(named(name)) for name in string_columns})


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a string column as "double" or an integer type, returning null for invalid values."""
    return to_double(text) if data_type == "double" else to_integer(text, data_type)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast string columns to numeric types. Malformed values become null without affecting the rest of the row."""
    return df.withColumns(
        {
            name: parse_number(named(name), data_type)
            for name, data_type in types.items()
        }
    )


def find_malformed_cells(types: dict[str, str]) -> Column:
    """Return each row's non-null values that `cast_columns` cannot parse, as `array<struct<column_name, cell>>`."""
    malformed_cells = [
        when(
            named(name).isNotNull() & parse_number(named(name), data_type).isNull(),
            array(
                struct(lit(name).alias("column_name"), trim(named(name)).alias("cell"))
            ),
        ).otherwise(array())
        for name, data_type in types.items()
    ]
    return concat(*malformed_cells)
