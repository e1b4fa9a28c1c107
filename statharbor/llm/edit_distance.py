"""Banded, bit-parallel edit distance as a single Spark expression."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    endswith,
    get,
    getbit,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    split,
    startswith,
    struct,
    substr,
    transform,
    when,
)

# The states of all error levels must fit in one 64-bit word.
MAX_EDITS = 4


def _let(body: Callable[[Column], Column], **values: Column) -> Column:
    """Pass `values` to `body` as a struct, so each is evaluated only once however often it is referenced."""
    return transform(
        array(struct(*(value.alias(name) for name, value in values.items()))), body
    )[0]


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _binary_search_length(
    predicate: Callable[[Column], Column], max_length: Column
) -> Column:
    """Binary search for the greatest length up to `max_length` that satisfies `predicate`."""

    def try_set_bit(length: Column, bit: Column) -> Column:
        candidate = length + call_function("shiftleft", lit(1), bit)
        return when(
            (candidate <= max_length) & predicate(candidate), candidate
        ).otherwise(length)

    return aggregate(
        sequence(log2(max_length + 1).cast("int"), lit(0), lit(-1)), lit(0), try_set_bit
    )


def _banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Compute the edit distance of two character arrays with the Wu-Manber automaton, restricted to a diagonal band.

    The state holds one bit field per edit count, with one bit per diagonal reachable with that many edits. Each
    character of `left` advances all fields at once: a match keeps a bit in place, while a substitution, deletion or
    insertion moves it to the next field, on the same, lower or higher diagonal respectively.
    """
    band = 2 * max_edits + 1
    levels = range(max_edits + 1)
    level_mask = sum(1 << (band * level) for level in levels)

    def with_insertions(state: Column) -> Column:
        return _bitwise_or(
            state, *(shiftleft(state, (band + 1) * count) for count in levels[1:])
        )

    def advance(state: Column, row: Column) -> Column:
        comparisons = (
            get(left, row) == get(right, row + (bit - max_edits)) for bit in range(band)
        )
        matches = _bitwise_or(
            *(
                when(equal, level_mask << bit).otherwise(0)
                for bit, equal in enumerate(comparisons)
            )
        )
        active = with_insertions(state)
        editable = active.bitwiseAND((1 << band * max_edits) - 1)
        updated = _bitwise_or(
            active.bitwiseAND(matches),
            shiftleft(editable, band),
            shiftleft(editable, band - 1),
        )
        return when(state == 0, state).otherwise(updated)

    def extract_distance(state: Column) -> Column:
        end_bit = F.size(right) - F.size(left) + max_edits
        return coalesce(
            *(
                when(getbit(with_insertions(state), end_bit + band * n) == 1, n)
                for n in levels
            )
        )

    row_indices = transform(left, lambda _, i: i)
    return aggregate(
        row_indices, lit(1 << max_edits).cast("bigint"), advance, extract_distance
    )


def split_chars(text: Column) -> Column:
    """Split a text into an array of strings, one per code point."""
    return array_remove(split(text, ""), "")


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `max_edits` or either text is null.

    The common prefix and suffix do not affect the distance, so they are trimmed before running the automaton.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_EDITS}; got {max_edits}"
        )

    def trimmed_distance(sizes: Column, prefix: Column, suffix: Column) -> Column:
        def trim_affixes(text: Column, size: Column) -> Column:
            return split_chars(substr(text, prefix + 1, size - prefix - suffix))

        trimmed = {
            "left": trim_affixes(left, sizes.left),
            "right": trim_affixes(right, sizes.right),
        }
        return _let(
            lambda chars: _banded_edit_distance(chars.left, chars.right, max_edits),
            **trimmed,
        )

    def distance_after_prefix(sizes: Column, prefix: Column) -> Column:
        suffix = _binary_search_length(
            lambda n: endswith(left, F.right(right, n)),
            least(sizes.left, sizes.right) - prefix,
        )
        return _let(
            lambda common: trimmed_distance(sizes, prefix, common.suffix), suffix=suffix
        )

    def compute_distance(sizes: Column) -> Column:
        prefix = _binary_search_length(
            lambda n: startswith(left, F.left(right, n)), least(sizes.left, sizes.right)
        )
        distance = _let(
            lambda common: distance_after_prefix(sizes, common.prefix), prefix=prefix
        )
        return when(F.abs(sizes.left - sizes.right) <= max_edits, distance)

    return _let(compute_distance, left=F.length(left), right=F.length(right))
