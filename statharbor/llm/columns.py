"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, xxhash64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def text_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def digest(*columns: Column | str) -> Column:
    """Return a non-null 128-bit hash of the columns, for use as a compact join key in place of wide values."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )
