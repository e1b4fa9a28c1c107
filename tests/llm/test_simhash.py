import random
import re

import pytest

from statharbor.llm import queries
from statharbor.llm.simhash import (
    _find_near_duplicate_edges,
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from statharbor.sources.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    generate_text,
    get_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan


def reference_groups(rows):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    component_ids = brute_force.hamming_components(fingerprints)
    return [
        (doc_id, f"{bits:016x}", component_ids[doc_id]) for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize(
    "max_distance, crowd_size", [(0, 64), (1, 64), (2, 64), (2, 1), (2, 0), (3, 2)]
)
def test_signature_grouping_matches_brute_force_with_and_without_hot_buckets(
    spark, max_distance, crowd_size
):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1]
    while len(values) < 400:
        bit_range = rng.choice([range(64), range(32), range(32, 64)])
        flip_mask = sum(
            1 << bit for bit in rng.sample(bit_range, rng.randrange(max_distance + 2))
        )
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    fingerprints = list(zip(rng.sample(range(-500, 500), len(values)), values))
    fingerprints_df = spark.createDataFrame(
        [(node, bits - (bits >> 63 << 64)) for node, bits in fingerprints],
        "id bigint, bits bigint",
    )
    grouped_df = group_fingerprints(fingerprints_df, max_distance, crowd_size).select(
        "id", "component_id"
    )
    assert_rows(
        grouped_df, brute_force.hamming_components(fingerprints, max_distance).items()
    )


@pytest.mark.parametrize("crowd_size", [0, 64])
def test_signature_join_is_not_broadcast_even_for_small_input(spark, crowd_size):
    edges_df = _find_near_duplicate_edges(
        materialize(
            spark.range(4).selectExpr("id AS node", "id AS bits"), "fingerprints"
        ),
        2,
        crowd_size,
    )
    assert len({frozenset(edge) for edge in edges_df.collect()}) == 6
    assert not re.search(r"BroadcastHashJoin \[signature", physical_plan(edges_df))


def test_edge_case_documents(spark):
    long_text = generate_text(1, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "one\v"),
        (6, "É two"),
        (7, "é two"),
        (8, "a b c d"),
        (8, "a b c d"),
    ]
    rows += [
        (10, long_text),
        (9, f"{long_text} more"),
        *((100 + i, "the same few words") for i in range(300)),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*rows, (None, "ONE"), (None, "alone"), (None, "ALONE"), (None, "other")],
        )
    )
    null_id_rows = [
        (None, f"{brute_force.simhash(text):016x}", component_id)
        for text, component_id in [("one", 4), ("other", None)]
    ]
    assert_rows(
        group_near_duplicates(docs_df),
        [
            *reference_groups(rows),
            *null_id_rows,
            *[(None, f"{brute_force.simhash('alone'):016x}", None)] * 2,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 4, 6, 7, 8, 9, 100, None, None)],
    )


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, generated):
    assert_rows(
        queries.simhash_components(spark, generated.path),
        reference_groups(get_document_texts(generated)),
    )
