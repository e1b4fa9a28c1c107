"""Per-group ranking and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from statharbor.sources.workspace import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33

Order = Sequence[Column | str]


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by the `order_by` columns. Nulls sort lowest; the other columns break ties.

    Uses partial aggregation before the shuffle, so a hot key shuffles only one row per task.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_rows_df.select(*keys, "_winner.*").select(*df.columns)


def rank_within_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. One task sorts a whole group, so aggregate large groups first."""
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int = 1,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group with their rank. Each task applies the limit locally before the shuffle."""
    return rank_within_group(df, keys, order_by, rank_col).filter(col(rank_col) <= k)


def add_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Prepend a consecutive, 0-based `position` column. `order_by` must define a total order with no ties.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of preceding partitions.
    Partitioning uses all `order_by` columns, so a skewed leading column is still distributed across many tasks.
    """
    row_id = col("_serial")
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id()),
        "sorted",
    )
    sorted_df = sorted_df.withColumn("_range", shiftright(row_id, _ROW_BITS))
    # One row per sort partition, which keeps both the unpartitioned window and the broadcast small.
    offsets_df = (
        sorted_df.groupBy("_range")
        .count()
        .select(
            "_range",
            (F.sum("count").over(Window.orderBy("_range")) - col("count")).alias(
                "_start"
            ),
        )
    )
    position = col("_start") + row_id.bitwiseAND((1 << _ROW_BITS) - 1)
    numbered_df = sorted_df.join(broadcast(offsets_df), "_range").select(
        position.alias("position"), "*"
    )
    return numbered_df.drop("_range", "_serial", "_start")


def slice_rows(df: DataFrame, order_by: Order, start: int, stop: int) -> DataFrame:
    """Return the rows at positions `[start, stop)`. Numbers the whole table, so it supports arbitrary offsets."""
    if start < 0 or stop < 0:
        raise ValueError(f"positions count from 0; got start={start}, stop={stop}")
    return add_global_row_number(df, order_by).filter(
        col("position").between(start, stop - 1)
    )


def head(df: DataFrame, order_by: Order, n: int = 5, skip: int = 0) -> DataFrame:
    """Return the rows at positions `[skip, n)` with `position`. The top-k scan ends in one task, so keep `n` small."""
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint") - 1
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(position.alias("position"), "*")
        .filter(col("position") >= skip)
    )
