"""Near-duplicate detection with SimHash, using deletion-variant signatures as join keys.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, at least one segment differs by
at most one bit. They therefore share a variant of that segment with one wildcard bit. Only distinct fingerprints are
indexed.
"""

from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    lpad,
    split,
    struct,
    when,
    xxhash64,
)

from statharbor.llm.columns import digest, text_bytes, unique_column_name
from statharbor.llm.components import connected_components
from statharbor.operators.joins import bloom_prefilter, salted_join, bloom_anti_join
from statharbor.sources.workspace import materialize

HASH_SEED = 42
MAX_DISTANCE = 4
# A segment shared by more fingerprints than this is a hot key and is not used to pair them with each other.
HOT_KEY_THRESHOLD = 64


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes(),
        signed=True,
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of all shingles, including duplicates.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` forms a single
    shingle; a null or blank text hashes to zero.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_udf(text_bytes(text))


def _bit_masks(bit_sets: Iterable[Iterable[int]]) -> Column:
    """Build a constant array with one 64-bit mask per set of bit positions."""
    signed_masks = (
        sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits) for bits in bit_sets
    )
    return split(lit(",".join(map(str, signed_masks))), ",").cast("array<bigint>")


def _join_and_verify(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Join on `signature` and return the node pairs with a Hamming distance between 1 and `max_distance`.

    The merge hint prevents a broadcast join: Spark estimates each side's size from the fingerprints, not from the
    much larger set of exploded signatures.
    """
    renamed_right = right.select(
        "signature", col("node").alias("other"), col("bits").alias("other_bits")
    )
    distance = bit_count(col("bits").bitwiseXOR(col("other_bits")))
    candidate_pairs = left.select("signature", "node", "bits").join(
        renamed_right.hint("merge"), "signature"
    )
    return candidate_pairs.filter(distance.between(1, max_distance)).select(
        "node", "other"
    )


def _find_variant_edges(segments: DataFrame, max_distance: int) -> DataFrame:
    """Find edges via segments that are equal or differ by one bit, unless both segments are hot keys.

    Segments that differ by one bit have a 1 and a 0 at the wildcard position, so each variant is needed on only one
    side of the join. Equal segments match once, on the variant with no wildcard.
    """
    wildcards = _bit_masks([(), *combinations(range(64), 1)])
    variants = segments.withColumn("wildcard", explode(wildcards)).filter(
        "(wildcard & mask) = wildcard"
    )
    variants = variants.withColumn(
        "signature", xxhash64("mask", "wildcard", expr("value | wildcard"))
    )
    ones = variants.filter("(value & wildcard) = wildcard")
    zeros = variants.filter("(value & wildcard) = 0")
    hot_ones = ones.filter("crowded AND wildcard != 0")
    candidate_zeros = bloom_prefilter(
        zeros.filter("NOT crowded"), hot_ones, ["signature"]
    )
    hot_edges = _join_and_verify(hot_ones, candidate_zeros, max_distance)
    return _join_and_verify(ones.filter("NOT crowded"), zeros, max_distance).union(
        hot_edges
    )


def _find_hot_bucket_edges(hot_nodes: DataFrame, max_distance: int) -> DataFrame:
    """Find edges within hot buckets using a meet-in-the-middle join.

    Each side flips up to half of `max_distance` bits, which bounds the number of rows per join key.
    """

    def explode_bit_flips(max_flips: int) -> DataFrame:
        flip_masks = _bit_masks(
            [
                bits
                for count in range(max_flips + 1)
                for bits in combinations(range(64), count)
            ]
        )
        return hot_nodes.withColumn("flip", explode(flip_masks)).withColumn(
            "signature", expr("bits ^ flip")
        )

    return _join_and_verify(
        explode_bit_flips(max_distance // 2),
        explode_bit_flips(max_distance - max_distance // 2),
        max_distance,
    )


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, crowd_size: int
) -> DataFrame:
    """Return all node pairs whose `bits` are within Hamming distance `max_distance`, possibly with duplicates."""
    masks = _bit_masks(
        [
            positions.tolist()
            for positions in np.array_split(np.arange(64), max_distance // 2 + 1)
        ]
    )
    segments = nodes.withColumn("mask", explode(masks)).withColumn(
        "value", expr("bits & mask")
    )
    bucket_sizes = segments.groupBy("mask", "value").count()
    hot_buckets = materialize(bucket_sizes.filter(col("count") > crowd_size), "crowded")
    segments = segments.join(hot_buckets, ["mask", "value"], "left").withColumn(
        "crowded", col("count").isNotNull()
    )
    hot_nodes = segments.filter("crowded").select("node", "bits").distinct()
    return _find_variant_edges(segments, max_distance).union(
        _find_hot_bucket_edges(hot_nodes, max_distance)
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 2, crowd_size: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Add `component_id`, the smallest id in each row's connected component, to `df(id, bits, ...)`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_DISTANCE}; got {max_distance}"
        )
    df = materialize(df, "fingerprints")
    nodes = materialize(
        df.groupBy("bits").agg(F.min("id").alias("node")).dropna(),
        "distinct-fingerprints",
    )
    components = nodes.join(
        connected_components(
            _find_near_duplicate_edges(nodes, max_distance, crowd_size)
        ),
        "node",
        "left",
    )
    components = components.select(
        "bits", coalesce("component_id", "node").alias("component_id")
    )
    return salted_join(df, components, "bits", ["id"], "left", hint="merge")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (16 hex digits) and `component_id` (the smallest id in its component).

    Texts are hashed in full. Null and empty texts have fingerprint zero and are matched normally. Duplicate ids may
    cause their groups to merge. A row with a null id creates no edges and is assigned the group of an identical
    fingerprint, or null if there is none. Other columns are ignored, and empty input produces empty output.
    """
    hashed_docs = docs.select(
        col(id_column).cast("bigint").alias("id"),
        simhash(text_column, shingle_words).alias("bits"),
    )
    fingerprint = lower(lpad(F.hex("bits"), 16, "0"))
    grouped = group_fingerprints(hashed_docs, max_distance)
    return grouped.select(
        col("id").alias(id_column), fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` group, preserving all columns.

    Exact duplicates are reduced to one row. Rows with a null id and no group are deduplicated by fingerprint.
    """
    row_key = digest(id_column, text_bytes(text_column))
    bits = simhash(text_column, shingle_words)
    hashed_docs = docs.select(
        col(id_column).cast("bigint").alias("id"),
        bits.alias("bits"),
        row_key.alias("key"),
    )
    grouped = materialize(group_fingerprints(hashed_docs, max_distance), "groups")
    is_canonical = col("id").eqNullSafe(col("component_id"))
    group_key = struct(
        "component_id", when(col("id").isNull(), col("bits")).alias("bits")
    )
    canonical_rows = grouped.filter(is_canonical).select(
        group_key.alias("group"), "key"
    )
    ties = (
        canonical_rows.groupBy("group")
        .agg(F.min("key").alias("winner"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    ties = materialize(ties, "tied-leaders")
    tied_keys = canonical_rows.join(ties, "group", "left_semi").select("key")
    keys_to_drop = materialize(
        grouped.filter(~is_canonical).select("key").union(tied_keys).distinct(),
        "near-duplicates",
    )

    key_column = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_column, row_key)
    winner_keys = ties.select(col("winner").alias(key_column))
    tie_winners = (
        bloom_prefilter(keyed_docs, winner_keys, [key_column])
        .join(winner_keys, key_column, "left_semi")
        .dropDuplicates([key_column])
    )
    return (
        bloom_anti_join(keyed_docs, keys_to_drop.toDF(key_column), [key_column])
        .unionByName(tie_winners)
        .drop(key_column)
    )
