"""Size-balanced sharding over a fixed set of virtual slots. Records are processed with DataFrame operations only.

A record's key always hashes to the same slot. A small, versioned map assigns each slot to a shard, so rebalancing or
changing the shard count updates that map and moves only the records in reassigned slots.
"""

import heapq
import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from statharbor.llm.columns import unique_column_name
from statharbor.sources.locations import Location
from statharbor.sources.workspace import materialize

# Bounds the slot map size and the number of hot keys, the only data that is collected or broadcast.
VIRTUAL_SLOTS = 16_384
# Slots are moved off a shard only when its load exceeds the mean by more than this fraction.
TOLERANCE = 0.01
# A key is hot if its row count exceeds both this threshold and the average row count per slot.
HOT_KEY_ROWS = 8

_MAP_SCHEMA = "virtual_slot int, shard int, bytes bigint, rows bigint"


class SlotMapStore:
    """Versioned storage for a slot-to-shard map. Each version is a Parquet table at `location/version=N`."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Location(spark, location)

    def versions(self) -> list[int]:
        """Return the committed versions (those with a `_SUCCESS` marker), oldest first."""
        return [
            version
            for version in self._begun()
            if self._folder.has(f"version={version}/_SUCCESS")
        ]

    def read(self, version: int) -> DataFrame:
        """Return each `virtual_slot` with its `shard`, and its `bytes` and `rows` when `version` was written."""
        return self._spark.read.schema(_MAP_SCHEMA).parquet(
            f"{self._folder.uri}/version={version}"
        )

    def latest(self) -> list[tuple[int, int, int, int]]:
        """Return the rows of the latest version in slot order, or an empty list if no version exists."""
        return sorted(
            tuple(row)
            for version in self.versions()[-1:]
            for row in self.read(version).collect()
        )

    def add(self, rows: Sequence[tuple[int, int, int, int]]) -> None:
        rows_json = json.dumps(
            [dict(zip(("virtual_slot", "shard", "bytes", "rows"), row)) for row in rows]
        )
        rows_array = from_json(lit(rows_json), f"array<struct<{_MAP_SCHEMA}>>")
        slot_map = self._spark.range(1, numPartitions=1).select(inline(rows_array))
        slot_map.write.parquet(
            f"{self._folder.uri}/version={max(self._begun(), default=0) + 1}"
        )

    def _begun(self) -> list[int]:
        names = self._folder.names() if self._folder.exists() else []
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )


def rebalance(
    slot_bytes: Sequence[int], n_shards: int, current_assignment: Sequence[int] = ()
) -> list[int]:
    """Return the shard for each slot, preserving most of `current_assignment`.

    Removed shards release all their slots, and overloaded shards release slots without dropping below the mean load.
    Unassigned slots go, largest first, to the least loaded shard. Empty ones go to the shard with the fewest slots, to
    balance future data.
    """
    assignment = {
        slot: shard for slot, shard in enumerate(current_assignment) if shard < n_shards
    }
    loads = [0] * n_shards
    mean_load = sum(slot_bytes) / n_shards
    for slot, shard in assignment.items():
        loads[shard] += slot_bytes[slot]
    overloaded = {
        shard for shard, load in enumerate(loads) if load > mean_load * (1 + TOLERANCE)
    }
    nonempty_slots = sorted(
        (slot for slot, size in enumerate(slot_bytes) if size),
        key=lambda slot: -slot_bytes[slot],
    )
    for slot in nonempty_slots:
        if (
            assignment.get(slot) in overloaded
            and loads[assignment[slot]] - slot_bytes[slot] >= mean_load
        ):
            loads[assignment.pop(slot)] -= slot_bytes[slot]

    def assign_to_least_loaded(
        slots: Sequence[int], weights: Sequence[int], totals: Sequence[int] | Counter
    ) -> None:
        heap = sorted((totals[shard], shard) for shard in range(n_shards))
        for slot in slots:
            if slot not in assignment:
                total, assignment[slot] = heap[0]
                heapq.heapreplace(heap, (total + weights[slot], assignment[slot]))

    assign_to_least_loaded(nonempty_slots, slot_bytes, loads)
    assign_to_least_loaded(
        range(len(slot_bytes)), [1] * len(slot_bytes), Counter(assignment.values())
    )
    return [assignment[slot] for slot in range(len(slot_bytes))]


def _rebalance_slot_map(
    store: SlotMapStore, slot_loads: DataFrame, slots: int, n_shards: int
) -> DataFrame:
    """Rebalance the latest map for `slot_loads` and return it, writing a new version if anything changed."""
    previous = store.latest()
    if previous and len(previous) != slots:
        raise ValueError(f"the stored map has {len(previous)} slots, not {slots}")
    sizes, counts = [0] * slots, [0] * slots
    for slot, size, count in slot_loads.collect():
        sizes[slot], counts[slot] = size or 0, count
    rows = list(
        zip(
            range(slots),
            rebalance(sizes, n_shards, [row[1] for row in previous]),
            sizes,
            counts,
        )
    )
    if rows != previous:
        store.add(rows)
    return store.read(store.versions()[-1])


def _assign_slots(
    records: DataFrame, key_column: str, slots: int, slot_column: str
) -> DataFrame:
    """Add each record's slot. Hot-key rows are salted across all slots and materialized to keep the salt stable."""
    key_hash = xxhash64(key_column)
    key_counts = records.groupBy(key_hash.alias(slot_column)).count()
    hot_keys = key_counts.filter(
        col("count") > max(HOT_KEY_ROWS, records.count() / slots)
    ).select(slot_column)
    hot_keys = broadcast(materialize(hot_keys, "hot-keys"))
    keyed = records.withColumn(slot_column, key_hash)
    salted = keyed.join(hot_keys, slot_column, "left_semi").withColumn(
        slot_column, xxhash64(slot_column, monotonically_increasing_id())
    )
    hashed = keyed.join(hot_keys, slot_column, "left_anti").unionByName(
        materialize(salted, "hot-records")
    )
    return hashed.withColumn(slot_column, pmod(slot_column, lit(slots)).cast("int"))


def assign_shards(
    records: DataFrame,
    n_shards: int,
    map_location: str,
    size: Column | str,
    key_column: str = "doc_id",
    slots: int = VIRTUAL_SLOTS,
) -> DataFrame:
    """Return `records` with each row's `virtual_slot`, `shard` and contiguous `position` within the shard.

    Shards are balanced by total `size`. The slot map at `map_location` is created, or updated as a new version.
    Positions are ordered by slot, key and size, and computed per slot so that no task processes a whole shard.
    `records` must be deterministic because it is scanned several times; all but one scan read only its key and size.

    The three output columns overwrite existing columns of the same name. A null size counts as 0. Rows with duplicate
    or null keys share a slot but get distinct positions. Hot keys are the exception: their rows are salted across all
    slots by input position, and may move when that changes. Duplicate content under different keys is distributed
    normally. Empty input returns an empty DataFrame, and the map distributes the slots evenly.
    """
    if not 0 < n_shards <= slots:
        raise ValueError(f"shards must lie between 1 and {slots}; got {n_shards}")
    slot_column = unique_column_name(records, "own_slot")
    entry_column = unique_column_name(records, "entry")
    slotted = _assign_slots(records, key_column, slots, slot_column)
    slot_loads = slotted.groupBy(slot_column).agg(F.sum(size), F.count("*"))
    slot_map = _rebalance_slot_map(
        SlotMapStore(records.sparkSession, map_location), slot_loads, slots, n_shards
    )

    slot_offset = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    ) - col("rows")
    slot_lookup = slot_map.select(
        col("virtual_slot").alias(slot_column),
        struct("shard", slot_offset.alias("before")).alias(entry_column),
    )
    position = (
        col(entry_column).before
        + row_number().over(Window.partitionBy(slot_column).orderBy(key_column, size))
        - 1
    )
    joined = slotted.join(broadcast(slot_lookup), slot_column)
    output_columns = {
        "virtual_slot": col(slot_column),
        "shard": col(entry_column).shard,
        "position": position,
    }
    return joined.withColumns(output_columns).drop(slot_column, entry_column)


def write_shards(records: DataFrame, location: str) -> None:
    """Write Parquet partitioned by shard to a new location. A shard can span many tasks; files are in position order."""
    partitioned = records.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    partitioned.write.partitionBy("shard").parquet(location)
