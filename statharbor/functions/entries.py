"""Helpers for `struct<name, value>` arrays: HTTP headers, object metadata and tags. The last duplicate name wins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    element_at,
    lit,
    lower,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    url_encode,
)

ENTRIES = "array<struct<name: string, value: string>>"


def _filter_named_entries(entries: Column) -> Column:
    """Drop entries with a null name. A null array is treated as empty."""
    return coalesce(
        F.filter(entries, lambda entry: entry["name"].isNotNull()),
        array().cast(ENTRIES),
    )


def make_entries(**values: Column) -> Column:
    """Build an array with one entry per keyword argument."""
    return array(
        *[
            struct(lit(name).alias("name"), value.alias("value"))
            for name, value in values.items()
        ]
    )


def entry_value(entries: Column, name: str, any_case: bool = False) -> Column:
    """Return the value of the last entry named `name`, or null if there is none."""

    def matches_name(entry: Column) -> Column:
        return (
            lower(entry["name"]) == name.lower() if any_case else entry["name"] == name
        )

    return try_element_at(F.filter(entries, matches_name), lit(-1))["value"]


def replace_entries(entries: Column, **values: Column) -> Column:
    """Upsert the given lowercase names, replacing case-insensitive matches and keeping all other named entries."""
    other_entries = F.filter(
        _filter_named_entries(entries),
        lambda entry: ~lower(entry["name"]).isin(*values),
    )
    return concat(other_entries, make_entries(**values))


def entries_to_map(entries: Column) -> Column:
    """Convert entries to a map sorted by name. Null names are skipped and null values become empty strings."""
    named_entries = _filter_named_entries(entries)

    def get_last_entry(name: Column) -> Column:
        value = element_at(
            F.filter(named_entries, lambda entry: entry["name"] == name), -1
        )["value"]
        return struct(name, coalesce(value, lit("")))

    return map_from_entries(
        transform(sort_array(array_distinct(named_entries["name"])), get_last_entry)
    )


def form_encode(params: Column) -> Column:
    """Serialize a map as a form-encoded `name=value&name=value` string."""
    encoded = transform(
        map_entries(params),
        lambda pair: concat(
            url_encode(pair["key"]), lit("="), url_encode(pair["value"])
        ),
    )
    return array_join(encoded, "&")
