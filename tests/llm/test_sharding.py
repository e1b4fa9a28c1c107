import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, octet_length

from statharbor.llm import queries
from statharbor.llm.sharding import SlotMapStore, assign_shards, rebalance, write_shards
from tests.llm.corpus import documents, get_document_texts, with_conflicting_columns
from tests.support import assert_rows, physical_plan


def compute_shard_totals(sizes, shard_ids):
    totals = Counter()
    for size, shard_id in zip(sizes, shard_ids):
        totals[shard_id] += size
    return totals


def assert_contiguous_positions(placements):
    positions = defaultdict(list)
    for shard, position in sorted(placements):
        assert position == len(positions[shard])
        positions[shard].append(position)


@pytest.mark.parametrize("shards", [9, 10, 11])
def test_resharding_keeps_data_movement_near_minimum(shards):
    sizes = [
        int(random.Random(slot).expovariate(1e-3)) * (slot % 9 > 0)
        for slot in range(4096)
    ]
    before = rebalance(sizes, 10)
    after = rebalance(sizes, shards, before)
    totals = compute_shard_totals(sizes, after)
    assert sorted(totals) == list(range(shards)) and max(totals.values()) <= 1.01 * min(
        totals.values()
    )
    moved_size = sum(
        size
        for size, old_shard, new_shard in zip(sizes, before, after)
        if old_shard != new_shard
    )
    assert moved_size <= 1.01 * sum(sizes) * abs(shards - 10) / max(shards, 10)


def test_new_slot_map_version_is_written_only_on_change(spark, tmp_path):
    records_df = spark.range(5_000).select(
        col("id").alias("doc_id"), (col("id") % 97).alias("size")
    )
    location = str(tmp_path / "map")
    store = SlotMapStore(spark, str(tmp_path / "map"))
    initial_rows = assign_shards(records_df, 4, location, "size", slots=512).collect()
    assert_rows(
        assign_shards(records_df.repartition(7), 4, location, "size", slots=512),
        initial_rows,
    )
    assert store.versions() == [1]

    (tmp_path / "map" / "version=2").mkdir()
    resharded_df = assign_shards(records_df, 5, location, "size", slots=512)
    assert store.versions() == [1, 3]
    initial_shards = {row.doc_id: row.shard for row in initial_rows}
    assert all(
        row.shard in (initial_shards[row.doc_id], 4) for row in resharded_df.collect()
    )
    write_shards(resharded_df, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*resharded_df.columns),
        resharded_df.collect(),
    )
    with pytest.raises(ValueError, match="512 slots"):
        assign_shards(records_df, 4, location, "size", slots=1024)


def test_edge_case_records(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (None, "x"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 200_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *((10 + i, "copy") for i in range(300))])
    )
    sharded_df = assign_shards(docs_df, 4, str(tmp_path), octet_length("text"))
    assert_rows(
        sharded_df.drop("virtual_slot", "shard", "position"),
        docs_df.drop("shard").collect(),
    )
    assert_contiguous_positions(sharded_df.select("shard", "position").collect())
    assert (
        sorted(
            row["count"]
            for row in sharded_df.where("text = 'copy'")
            .groupBy("shard")
            .count()
            .collect()
        )[0]
        > 90
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_does_not_skew_slots_or_shards(spark, tmp_path, hot_key):
    records_df = spark.range(9_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS doc_id", "20 AS size"
    )
    rows = assign_shards(records_df, 10, str(tmp_path), "size", slots=512).collect()
    assert_rows([row[:2] for row in rows], records_df.collect())
    assert_contiguous_positions((row.shard, row.position) for row in rows)
    assert max(Counter(row.virtual_slot for row in rows).values()) < 60
    assert max(Counter(row.shard for row in rows).values()) <= 1.02 * 900


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    assert assign_shards(
        documents(spark, []), 4, str(tmp_path), "n_chars", slots=64
    ).isEmpty()
    assert Counter(
        row[1] for row in SlotMapStore(spark, str(tmp_path)).latest()
    ) == dict.fromkeys(range(4), 16)


def test_query_balances_bytes_without_python_udfs(spark, generated):
    sharded_df = queries.document_shards(spark, generated.path)
    assert not any(
        keyword in physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    rows = sharded_df.collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in get_document_texts(generated)
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    totals = compute_shard_totals(
        [row.size for row in rows], [row.shard for row in rows]
    )
    assert sorted(totals) == list(range(40)) and max(totals.values()) <= 1.01 * min(
        totals.values()
    )
