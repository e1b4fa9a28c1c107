"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    get,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from statharbor.llm.columns import digest, unique_column_name
from statharbor.llm.edit_join import similar_pairs
from statharbor.operators.evaluation import with_column_evaluated_once
from statharbor.operators.joins import salted_join
from statharbor.sources.workspace import materialize, materialize_result

# Below this length, a single edit gives a different line rather than a near duplicate, as with "1990" and "1991".
MIN_LENGTH_FOR_ONE_EDIT = 10


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _explode_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per non-blank line, with its `document` digest, `line_no` and corpus-wide position (`place`)."""
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).dropna()
    texts = texts.withColumn("document", digest("id", "text"))
    lines = texts.select(
        "id", "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    # Pack the position into one number rather than a struct, so that min() can use a hash aggregate.
    position = col("id").cast("decimal(19,0)") * (1 << 31) + col("line_no")
    lines = lines.select(
        "document",
        "line_no",
        position.alias("place"),
        _trim_line(col("line")).alias("text"),
    )
    return lines.filter(col("text") != "")


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Return the `digest` of each distinct line that is a near duplicate of an earlier line."""
    sort_key = struct("first", "digest")
    min_lengths = {max_edits: min_near_length} | {
        min(1, max_edits): min(MIN_LENGTH_FOR_ONE_EDIT, min_near_length)
    }
    lines = lines.filter(
        col("length")
        >= min(min_length - edits for edits, min_length in min_lengths.items())
    )
    pairs = similar_pairs(lines, max_edits, order=sort_key, min_lengths=min_lengths)
    pairs = materialize(pairs.drop("distance"), "near-lines")
    pair_members = pairs.select(
        struct("id", "other").alias("pair"), explode(array("id", "other")).alias("id")
    )
    later_lines = (
        pair_members.join(lines, "id")
        .groupBy("pair")
        .agg(max_by("digest", sort_key).alias("digest"))
    )
    return later_lines.select("digest")


def _find_lines_to_remove(
    occurrences: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Return the line numbers of the `exact` and `near` duplicates in each `document` that has any."""
    lines = occurrences.groupBy("text").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    derived_columns = {
        "id": monotonically_increasing_id(),
        "digest": digest("text"),
        "length": length("text"),
    }
    lines = materialize(lines.withColumns(derived_columns), "lines")
    near_dups = _find_near_duplicate_lines(lines, max_edits, min_near_length)
    exact_dups = lines.filter("copies > 1").select(
        "digest", "first", lit(False).alias("is_near")
    )
    candidates = exact_dups.unionByName(
        near_dups.withColumn("is_near", lit(True)), allowMissingColumns=True
    )
    candidates = candidates.groupBy("digest").agg(
        F.min("first").alias("first"), F.max("is_near").alias("is_near")
    )

    positions = materialize(
        occurrences.withColumn("digest", digest("text")).drop("text"), "line-places"
    )
    is_exact = coalesce(col("place") > col("first"), lit(False))
    to_remove = salted_join(positions, candidates, "digest", ["place"]).filter(
        is_exact | col("is_near")
    )
    exact_dups, near_dups = (
        collect_set(when(condition, col("line_no")))
        for condition in (is_exact, ~is_exact)
    )
    return to_remove.groupBy("document").agg(
        exact_dups.alias("exact"), near_dups.alias("near")
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_near_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all rows of `docs`, with lines that duplicate an earlier line removed from the text.

    Lines are split on line feeds, ordered by document id and position, and compared in full after trimming spaces,
    tabs and carriage returns. Blank lines are kept. Any other line, however short, is removed if it equals an earlier
    line. Near duplicates of an earlier line are also removed, whether or not that earlier line is kept. The allowed
    edit distance depends on the longer line of the pair: up to `max_edits` if it has at least `min_near_length`
    characters, otherwise at most one if it has at least `MIN_LENGTH_FOR_ONE_EDIT`.

    Adds `n_lines`, `n_exact`, `n_near` and `emptied` (lines were removed and only blank ones remain), overwriting any
    existing columns with those names. Null text stays null and has zero lines. A row with a null id is left unchanged
    and causes no removals elsewhere. Rows with the same id share line positions, so duplicate rows get the same result.
    """
    if min_near_length <= max_edits:
        raise ValueError("min_near_length must be above max_edits")
    find_removals = partial(
        _find_lines_to_remove,
        _explode_lines(docs, id_column, text_column),
        max_edits,
        min_near_length,
    )
    removals = materialize_result(docs.sparkSession, find_removals, "line-cuts")
    join_key, dups_col, lines_col, kept_col = (
        unique_column_name(docs, name) for name in ("document", "cut", "lines", "kept")
    )
    removals = removals.select(
        col("document").alias(join_key), struct("exact", "near").alias(dups_col)
    )
    joined = docs.withColumn(join_key, digest(id_column, text_column)).join(
        removals, join_key, "left"
    )

    kept_indices = array_except(
        sequence(lit(0), size(lines_col) - 1),
        concat(col(dups_col).exact, col(dups_col).near),
    )
    split_df = with_column_evaluated_once(joined, lines_col, split(text_column, "\n"))
    split_df = with_column_evaluated_once(
        split_df, kept_col, transform(kept_indices, lambda i: get(lines_col, i))
    )
    arrays_to_count = {
        "n_lines": col(lines_col),
        "n_exact": col(dups_col).exact,
        "n_near": col(dups_col).near,
    }
    output_columns = {
        text_column: coalesce(array_join(kept_col, "\n"), text_column),
        **{
            name: coalesce(array_size(items), lit(0)).cast("bigint")
            for name, items in arrays_to_count.items()
        },
        "emptied": coalesce(
            forall(kept_col, lambda line: _trim_line(line) == ""), lit(False)
        ),
    }
    return split_df.withColumns(output_columns).drop(
        join_key, dups_col, lines_col, kept_col
    )
