"""Salted joins for skewed keys, and Bloom filter joins that reduce shuffle when few rows match."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

ROWS_PER_SALT = 10_000
MAX_SALTS_PER_TASK = 8
# Caps the broadcast size. Any key beyond this limit has under 1/MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Caps the broadcast size in `bloom_prefilter`.
BLOOM_FILTER_SLOTS = 1 << 22


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    hint: str | None = None,
) -> DataFrame:
    """Inner or left join `facts` to `lookup` on `key`, salting hot keys to spread them across tasks.

    Hot keys are detected by counting rows per key. Their fact rows are salted with a hash of `salt_columns`, and only
    their lookup rows are replicated. Unlike AQE skew join handling, this also works when `lookup` is an aggregate.
    `facts` is scanned twice, so it should be cheap to compute. `hint` sets the strategy for the salted join itself.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    hot_key_counts = facts.groupBy(key).count().filter(col("count") > rows_per_salt)
    top_keys = hot_key_counts.orderBy(desc("count"), key).limit(MAX_HOT_KEYS)
    max_salts = MAX_SALTS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salts_needed = least(ceil(col("count") / rows_per_salt), lit(max_salts))
    hot_keys = broadcast(top_keys.select(key, salts_needed.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    salted_facts = facts.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_columns), num_salts)
    )
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_lookup = salted_lookup.hint(hint) if hint else salted_lookup
    return (
        salted_facts.drop("_salts")
        .join(salted_lookup.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _join_on_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` against a Bloom filter built from `keys_df`.

    The filter is broadcast as a bitmap with 64 slots per row, so driver memory stays low even if every slot is set.
    """
    slot = pmod(xxhash64(*keys), lit(BLOOM_FILTER_SLOTS))
    word_index = shiftright(slot, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (slot % 64).cast("int")
    )
    index_column, bits_column = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("word", "taken")
    )
    bitmap = keys_df.groupBy(word_index.alias(index_column)).agg(
        bit_or(bit_mask).alias(bits_column)
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col(index_column))
        & (bit_mask.bitwiseAND(col(bits_column)) != 0),
        how,
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` appear in `keys_df`, plus some false positives, without shuffling `df`.

    Broadcasts a single-hash Bloom filter built from `keys_df`. Use it to filter wide rows before an exact join.
    The key columns must have the same types on both sides.
    """
    return _join_on_bloom_filter(df, keys_df, keys, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a wide `df` with `keys_df` on `keys`. Scans `df` twice but shuffles only the Bloom filter matches."""
    false_positives = bloom_prefilter(df, keys_df, keys).join(
        keys_df, list(keys), "left_anti"
    )
    return _join_on_bloom_filter(df, keys_df, keys, "left_anti").unionByName(
        false_positives
    )
