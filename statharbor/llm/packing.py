"""Bin-pack document pieces into fixed-capacity training sequences with little padding."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from statharbor.sources.workspace import materialize

# A group this large fills thousands of sequences, so the waste in its last, partially filled one is negligible.
PIECES_PER_GROUP = 20_000

_GROUP_BITS = 32


def pack_lengths(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin and its offset in that bin. `lengths` must be sorted in ascending order.

    At most two items larger than a third of the capacity fit in a bin, so those are a matching problem: the largest
    opens a bin and is paired with the largest item that still fits. Smaller items are packed by best-fit decreasing.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def add_to_bin(item: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]

    n_small = bisect_right(lengths, capacity // 3)
    large_items = list(range(n_small, len(lengths)))
    while large_items:
        add_to_bin(large_items.pop(), len(bin_loads))
        if n_fitting := bisect_right(
            large_items, capacity - bin_loads[-1], key=lengths.__getitem__
        ):
            add_to_bin(large_items.pop(n_fitting - 1), len(bin_loads) - 1)

    free_space = sorted(
        (capacity - load, bin_id) for bin_id, load in enumerate(bin_loads)
    )
    for item in reversed(range(n_small)):
        best_fit = bisect_left(free_space, (lengths[item], 0))
        bin_id = (
            free_space.pop(best_fit)[1]
            if best_fit < len(free_space)
            else len(bin_loads)
        )
        add_to_bin(item, bin_id)
        insort(free_space, (capacity - bin_loads[bin_id], bin_id))
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    columns: Sequence[str] = ("doc_id", "piece", "start", "length", "ids_crc32"),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return each piece's `columns`, which must include `length`, with its `sequence_id` and contiguous `offset`.

    Pieces are hash-partitioned into groups of about `group_pieces`, each with the corpus's length distribution, and
    the groups are packed in parallel. Ties on length are broken by `columns`, so the result does not depend on input
    partitioning. Duplicate rows are each packed, a null length counts as 0, and a length outside 0 to `capacity`
    raises ValueError. Other columns are dropped to avoid shuffling token ids. Empty input returns an empty DataFrame.
    """
    piece_counts = materialize(
        pieces.groupBy(*columns).agg(count("*").alias("_copies")), "pieces"
    )
    total, min_length, max_length = piece_counts.agg(
        F.sum("_copies"), F.min("length"), F.max("length")
    ).first()
    if max_length is not None and not 0 <= min_length <= max_length <= capacity:
        raise ValueError(
            f"lengths must lie between 0 and {capacity}; found {min_length} to {max_length}"
        )
    n_groups = max(1, math.ceil((total or 0) / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        first_id = group["_group"][0].as_py() << _GROUP_BITS
        sort_keys = [(name, "ascending") for name in ("length", *columns)]
        ordered = group.select(columns).sort_by(sort_keys, null_placement="at_start")
        bins, offsets = pack_lengths(
            ordered["length"].fill_null(0).to_pylist(), capacity
        )
        ordered = ordered.append_column(
            "sequence_id", pa.array([first_id + bin_id for bin_id in bins], pa.int64())
        )
        return ordered.append_column("offset", pa.array(offsets, pa.int64()))

    # Salt duplicate rows with a copy index so they also spread across groups. Explode in runs to bound array size.
    runs = piece_counts.withColumn(
        "_run", explode(sequence(lit(1), "_copies", lit(group_pieces)))
    )
    run_end = least(col("_run") + group_pieces - 1, "_copies")
    copies = runs.withColumn("_copy", explode(sequence("_run", run_end)))
    bucketed = copies.select(
        *columns, pmod(xxhash64(*columns, "_copy"), lit(n_groups)).alias("_group")
    )
    schema = (
        StructType(piece_counts.schema.fields[:-1])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return bucketed.groupBy("_group").applyInArrow(pack_group, schema)


def assemble_sequences(
    pieces: DataFrame,
    packed: DataFrame,
    join_keys: Sequence[str] = ("doc_id", "piece", "ids_crc32"),
) -> DataFrame:
    """Return one row per `sequence_id` in `packed`, with its token `ids` from `pieces` and their start `offsets`."""
    key = struct(*join_keys).alias("key")
    joined = packed.select(key, "sequence_id", "offset").join(
        pieces.select(key, "ids").dropDuplicates(["key"]), "key"
    )
    parts = joined.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return parts.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )
