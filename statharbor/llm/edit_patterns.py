"""Find one earlier similar string for each string in a large set of near duplicates, without pairwise comparison.

A pattern is a string with `max_edits` wildcards, each matching zero or one character. Two strings are within
`max_edits` edits if and only if some pattern matches both. Their first and last edits are at the positions where they
first and last differ, so the outer wildcards are only placed at branch points where strings diverge: for example,
around the digits in a template that contains a number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    min_by,
    posexplode,
    reverse,
    right,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
)

from statharbor.llm.columns import digest
from statharbor.operators.joins import salted_join


def _find_branch_points(strings: DataFrame) -> DataFrame:
    """Return, per `id`, the prefix lengths (`heads`) and suffix lengths (`tails`) at which another string diverges."""
    sides = strings.select(
        "id", "length", posexplode(array("text", reverse("text"))).alias("side", "text")
    )
    prefixes = sides.withColumn("at", explode(sequence(lit(0), "length")))
    prefix_hash = xxhash64("side", left("text", "at"))
    next_char_hash = xxhash64(substr("text", col("at") + 1, lit(1)))
    prefixes = prefixes.select(
        "id", "side", "at", prefix_hash.alias("path"), next_char_hash.alias("turn")
    )
    branches = (
        prefixes.groupBy("path")
        .agg((F.min("turn") != F.max("turn")).alias("forks"))
        .filter("forks")
    )
    heads, tails = (
        collect_list(when(col("side") == side, col("at"))) for side in (0, 1)
    )
    return (
        salted_join(prefixes, branches, "path", ["id"])
        .groupBy("id")
        .agg(heads.alias("heads"), tails.alias("tails"))
    )


def _generate_patterns(strings: DataFrame, max_edits: int) -> DataFrame:
    """Return one `(id, order, length, pattern)` row for every pattern that a string may share with another."""
    remaining = col("length") - col("head")
    core = col("core")
    splits = strings.join(_find_branch_points(strings), "id").withColumn(
        "head", explode("heads")
    )
    # An insertion into a repeated sequence leaves no branch point after it, so always try the shortest cores.
    tails = array_union("tails", sequence(remaining - max_edits, remaining))
    splits = splits.withColumn("tail", explode(tails)).filter(
        col("tail").between(0, remaining)
    )
    affixes = array(left("text", "head"), right("text", "tail"))
    splits = splits.withColumns(
        {
            "fixed": affixes,
            "core": substr("text", col("head") + 1, remaining - col("tail")),
        }
    )

    for trimmed_core in (substr(core, lit(2)), left(core, length(core) - 1))[
        :max_edits
    ]:
        splits = splits.withColumn(
            "core", explode(array_distinct(array(core, trimmed_core)))
        )
    for _ in range(max_edits - 2):
        # Even positions put the wildcard between characters; odd positions replace a character.
        splits = splits.withColumn("place", explode(sequence(lit(0), 2 * length(core))))
        before = left(core, shiftright("place", 1))
        after = substr(core, shiftright(col("place") + 1, 1) + 1)
        splits = splits.withColumns(
            {"fixed": array_append("fixed", before), "core": after}
        )
    return splits.select(
        "id", "order", "length", digest("fixed", "core").alias("pattern")
    )


def find_earlier_neighbours(
    strings: DataFrame, max_edits: int, min_length: int = 0
) -> DataFrame:
    """Return `(id, other)`, pairing each string with one that is earlier in `order` and within `max_edits` edits.

    Strings with no such neighbour are omitted. `strings(id, text, length, order)` must be a materialized table with
    unique ids, texts and order values. The number of strings matching a pattern is bounded by the alphabet, regardless
    of table size. Two strings are neighbours only if the longer one has at least `min_length` characters.
    """
    pattern_window = Window.partitionBy("pattern")
    is_long = col("length") >= min_length
    earliest_id = min_by("id", "order").over(pattern_window)
    earliest_long_id = min_by("id", when(is_long, col("order"))).over(pattern_window)
    neighbour_id = when(is_long, earliest_id).otherwise(earliest_long_id)
    pairs = (
        _generate_patterns(strings, max_edits)
        .select("id", neighbour_id.alias("other"))
        .filter("id != other")
    )
    return pairs.groupBy("id").agg(F.min("other").alias("other"))
