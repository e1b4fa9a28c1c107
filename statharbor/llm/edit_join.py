"""Edit-distance similarity self-join based on segment partitioning, using only DataFrame operations.

If a string is split into `max_edits + 1` segments, at least one is unchanged after `max_edits` edits. Each string is
therefore indexed by its length and segments, and probes the index with the few substrings that could match a segment
of a string of equal or shorter length (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    encode,
    explode,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from statharbor.llm.edit_distance import split_chars, edit_distance
from statharbor.llm.edit_patterns import find_earlier_neighbours
from statharbor.operators.evaluation import with_column_evaluated_once
from statharbor.operators.joins import bloom_prefilter
from statharbor.sources.workspace import materialize

# A segment shared by more strings than this is a hot key, too common to use as a join key on its own.
HOT_KEY_THRESHOLD = 16
# Buckets with more strings than this are split into tiles so that several tasks share the comparisons.
TILE_ROWS = 1024
# A tiled bucket is dense (`is_throng`) if its row count also exceeds this fraction of its squared max string length.
# For dense buckets, wildcard pattern matching is cheaper than pairwise comparison.
THRONG_SHARE = 1 / 8
# Substrings are taken from UTF-32, whose fixed width allows seeking to a position without a scan.
_BYTES_PER_CODE_POINT = 4


def _segment_key(
    number: int, max_edits: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Return the join key for segment `number` of a string `length_diff` characters shorter, read at offset `shift`."""
    length = col("length").cast("bigint") - length_diff
    start, end = (
        floor(length * boundary / (max_edits + 1)).cast("int")
        for boundary in (number, number + 1)
    )
    substring = substr(
        "wide",
        (start + shift) * _BYTES_PER_CODE_POINT + 1,
        (end - start) * _BYTES_PER_CODE_POINT,
    )
    return xxhash64(length, lit(number), substring)


def _index_keys(max_edits: int) -> list[Column]:
    return [_segment_key(segment, max_edits) for segment in range(max_edits + 1)]


def _probe_keys(max_edits: int) -> list[Column]:
    """Return the keys with which a string probes the segment index.

    Some segment `n` is unchanged, with at most `n` edits before it and `max_edits - n` after, which bounds its shift.
    """
    return [
        _segment_key(segment, max_edits, length_diff, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _probe_segment_index(
    strings: DataFrame, max_edits: int, crowd_size: int
) -> DataFrame:
    """Return `(id, other)` for each probe that matches another string's segment, or `(id, crowd)` for a hot key."""
    strings = strings.withColumn("wide", encode("text", "UTF-32"))
    index = strings.select(
        col("id").alias("other"), explode(array(_index_keys(max_edits))).alias("key")
    )
    index = materialize(index, "segments")
    hot_keys = materialize(
        index.groupBy("key").count().filter(col("count") > crowd_size).select("key"),
        "crowded",
    )
    pruned_index = index.join(hot_keys, "key", "left_anti").unionByName(
        hot_keys, allowMissingColumns=True
    )
    probes = strings.select("id", explode(array(_probe_keys(max_edits))).alias("key"))
    matches = probes.join(pruned_index, "key").filter(
        ~col("id").eqNullSafe(col("other"))
    )
    return matches.select(
        "id", "other", when(col("other").isNull(), col("key")).alias("crowd")
    )


def _gray_code_counters(values: Column, width: int) -> Column:
    """Count `values` into wrapping counters of `width` (1 or 2) bits each, packed into a 64-bit word.

    Each value increments one counter. The counters use Gray code, so adding or removing a value flips exactly one bit.
    """

    def increment(bits: Column, number: Column) -> Column:
        offset = pmod(number, lit(64 // width)) * width
        flip_bit = (
            offset
            if width == 1
            else offset + getbit(bits, offset).bitwiseXOR(getbit(bits, offset + 1))
        )
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), flip_bit)
        )

    return aggregate(values, lit(0).cast("bigint"), increment)


def _split_hot_buckets(
    members: DataFrame, strings: DataFrame, max_edits: int
) -> DataFrame:
    """Split hot keys into smaller buckets so that every similar pair still shares one. Return `(id, counts, bucket)`.

    This is a second pigeonhole filter. The alphabet is partitioned into `2 * max_edits + 1` classes and an edit affects
    at most two, so similar strings have identical subsequences for at least one class. An edit also changes the counts
    of at most two characters and four bigrams, which the `_gray_code_counters` signatures make cheap to check.
    """
    n_classes = 2 * max_edits + 1
    code_points = col("points")

    def hash_class(number: Column) -> Column:
        return xxhash64(
            number,
            F.filter(code_points, lambda code_point: code_point % n_classes == number),
        )

    hot_strings = strings.join(
        members.groupBy("id").agg(collect_set("crowd").alias("crowds")), "id"
    )
    encoded = with_column_evaluated_once(
        hot_strings,
        "points",
        transform(split_chars(col("text")), lambda char: F.ascii(char)),
    )
    bigrams = transform(
        code_points, lambda code_point, i: F.hash(code_point, get(code_points, i + 1))
    )
    counts = struct(
        "length",
        _gray_code_counters(code_points, 2).alias("single"),
        _gray_code_counters(bigrams, 1).alias("paired"),
    )
    keyed = with_column_evaluated_once(encoded, "counts", counts)
    keyed = keyed.withColumn(
        "reading", explode(transform(sequence(lit(0), lit(n_classes - 1)), hash_class))
    )
    keyed = keyed.withColumn("crowd", explode("crowds"))
    return keyed.select("id", "counts", xxhash64("reading", "crowd").alias("bucket"))


def _with_bucket_sizes(members: DataFrame, tile_rows: int) -> DataFrame:
    """Add the number of blocks each row's bucket is split into (`strips`) and whether it is dense (`is_throng`)."""
    row_count = count("*")
    max_length = F.max("counts.length")
    n_blocks = ceil(row_count / tile_rows).cast("int")
    is_dense = row_count > max_length**2 * THRONG_SHARE
    bucket_sizes = members.groupBy("bucket").agg(
        n_blocks.alias("strips"), is_dense.alias("is_throng")
    )
    large_buckets = materialize(bucket_sizes.filter("strips > 1"), "large-buckets")
    return members.join(large_buckets, "bucket", "left").fillna(
        {"strips": 1, "is_throng": False}
    )


def _allowed_edits(
    length: Column, other_length: Column, min_lengths: Mapping[int, int]
) -> Column:
    max_length = greatest(length, other_length)
    return greatest(
        lit(0),
        *(
            when(max_length >= min_length, edits)
            for edits, min_length in min_lengths.items()
        )
    )


def _candidate_pairs_by_tile(
    members: DataFrame, min_lengths: Mapping[int, int]
) -> DataFrame:
    """Return same-bucket pairs that pass the length and count filters. Each pair of blocks joins in its own tile."""

    def hamming_distance(field: str) -> Column:
        return bit_count(col("counts")[field].bitwiseXOR(col("other_counts")[field]))

    block = pmod(F.hash("id"), "strips")
    all_blocks = explode(sequence(lit(0), col("strips") - 1))
    tiled = members.select(
        "id", "counts", "bucket", block.alias("down"), all_blocks.alias("across")
    )
    pairs = tiled.join(
        tiled.toDF("other", "other_counts", "bucket", "across", "down"),
        ["bucket", "down", "across"],
    )
    length = col("counts.length")
    other_length = col("other_counts.length")
    edits = _allowed_edits(length, other_length, min_lengths)
    is_candidate = F.abs(length - other_length) <= edits
    is_candidate &= (hamming_distance("single") <= 2 * edits) & (
        hamming_distance("paired") <= 4 * edits
    )
    return pairs.filter((col("id") < col("other")) & is_candidate).select("id", "other")


def similar_pairs(
    strings: DataFrame,
    max_edits: int = 2,
    crowd_size: int = HOT_KEY_THRESHOLD,
    tile_rows: int = TILE_ROWS,
    order: Column | None = None,
    min_lengths: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return `(id, other, distance)`, with `id < other`, for all pairs of strings within `max_edits` edits.

    `strings` must have a unique `id`, a `text` longer than `max_edits` characters and its `length`. It is scanned
    three times, so it should be materialized, and it should already be deduplicated on `text`.

    Pass a unique `order` if you only need to know which strings are similar to an earlier one. Each such string then
    appears in at least one pair with an earlier string, and the cost of a dense bucket of near duplicates is linear
    in its size instead of quadratic.

    Pass `min_lengths` to allow fewer edits for short strings. It maps an edit count, up to `max_edits`, to the minimum
    length the longer string of a pair must have to be allowed that many edits.
    """
    min_lengths = min_lengths or {max_edits: 0}
    strings = strings.select(
        "id", "text", "length", (col("id") if order is None else order).alias("order")
    )
    matches = materialize(
        _probe_segment_index(strings, max_edits, crowd_size), "segment-matches"
    )
    matched_ids = matches.select(
        explode(array_compact(array("id", "other"))).alias("id")
    )
    texts = materialize(
        bloom_prefilter(strings, matched_ids, ["id"]), "candidate-texts"
    )

    members = materialize(
        _split_hot_buckets(matches.filter(col("crowd").isNotNull()), texts, max_edits),
        "readings",
    )
    members = _with_bucket_sizes(members, tile_rows)
    use_patterns = col("is_throng") & lit(order is not None)
    dense_ids = members.filter(use_patterns).select("id")
    pairs = matches.filter(col("crowd").isNull()).select("id", "other")
    pairs = pairs.union(
        _candidate_pairs_by_tile(members.filter(~use_patterns), min_lengths)
    )
    if not dense_ids.isEmpty():
        dense_texts = materialize(texts.join(dense_ids, "id", "left_semi"), "throngs")
        # Pattern search returns only one neighbour per string, so run it per edit limit to keep that one in range.
        for edits, min_length in sorted(min_lengths.items(), reverse=True):
            pairs = pairs.union(
                find_earlier_neighbours(
                    dense_texts.filter(col("length") >= min_length - edits),
                    edits,
                    min_length,
                )
            )
            dense_texts = dense_texts.filter(col("length") < min_length)
    candidates = pairs.select(
        least("id", "other").alias("id"), greatest("id", "other").alias("other")
    ).distinct()
    texts = texts.select("id", "text")
    text_pairs = candidates.join(texts, "id").join(
        texts.toDF("other", "other_text"), "other"
    )
    distance = edit_distance(col("text"), col("other_text"), max_edits)
    is_similar = col("distance") <= _allowed_edits(
        F.length("text"), F.length("other_text"), min_lengths
    )
    return (
        text_pairs.withColumn("distance", distance)
        .filter(is_similar)
        .select("id", "other", "distance")
    )
