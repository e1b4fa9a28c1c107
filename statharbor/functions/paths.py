"""Column expressions for slash-separated paths: object keys, hrefs and relative file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    substr,
    substring_index,
    transform,
    when,
)


def base_name(path: Column) -> Column:
    """Return the text after the last "/", or the whole path if it has none."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including the last "/", or an empty string if it has none."""
    return left(path, length(path) - length(base_name(path)))


def top_folder(path: Column) -> Column:
    """Return the text before the first "/", or an empty string if the path has none."""
    return when(path.contains("/"), substring_index(path, "/", 1)).otherwise("")


def ancestor_folders(path: Column) -> Column:
    """Return an empty string for the root, followed by every prefix of the path that ends in "/"."""
    depths = sequence(lit(0), regexp_count(path, lit("/")))

    def get_ancestor(depth: Column) -> Column:
        prefix = call_function("substring_index", path, lit("/"), depth)
        return when(depth == 0, "").otherwise(concat(prefix, lit("/")))

    return transform(depths, get_ancestor)


def with_trailing_slash(path: Column) -> Column:
    """Append "/" if it is missing."""
    return when(path.endswith("/"), path).otherwise(concat(path, lit("/")))


def normalize_prefix(prefix: Column) -> Column:
    """Ensure a key prefix ends in "/" so a name can be appended. An empty prefix stays empty."""
    return when(prefix == "", prefix).otherwise(with_trailing_slash(prefix))


def relative_name(key: Column, prefix: Column) -> Column:
    """Strip the prefix from the key, if present."""
    return when(key.startswith(prefix), substr(key, length(prefix) + 1)).otherwise(key)


def is_unsafe_path(path: Column) -> Column:
    """Check for empty, "." or ".." segments, which risk path traversal or do not name a file."""
    return path.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)")
