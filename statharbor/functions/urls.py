"""RFC 3986 URL resolution and form decoding, implemented as JVM-side expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    substring_index,
    transform,
    try_url_decode,
    when,
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_URL_PARTS = rf"(?s)\A({_ORIGIN})([^?#]*+)(.*)"
_DOT_SEGMENT = r"(?:\A|[/:])\.\.?(?:[/?#]|\z)"
# Fast path for the common case in directory listings, where the base URL and href can simply be concatenated.
_PLAIN_FOLDER = r"\Ahttps?://(?:[^/?#.][^/?#]*+/)++\z"
_PLAIN_NAME = r"\A[^/?#.:][^/:]*+\z"


def origin(url: Column) -> Column:
    """Extract the scheme and authority, omitting whichever is absent."""
    return regexp_extract(url, rf"\A{_ORIGIN}", 0)


def host(url: Column) -> Column:
    """Extract the lowercased authority, or an empty string if the URL has none."""
    return lower(regexp_extract(url, rf"\A(?:{_SCHEME})?+//([^/?#]*+)", 1))


def site_root(url: Column) -> Column:
    """Return the scheme and authority followed by "/"; null if the URL lacks either."""
    return concat(regexp_substr(url, lit(rf"\A{_SCHEME}//[^/?#]++")), lit("/"))


def _directory(url: Column) -> Column:
    """Return the URL up to the last "/" of its path. A URL with an authority but no path resolves to its root."""
    directory = regexp_substr(url, lit(rf"\A{_ORIGIN}[^?#]*/"))
    return coalesce(directory, site_root(url), origin(url))


def _remove_dot_segments(url: Column) -> Column:
    path = regexp_replace(
        regexp_extract(url, _URL_PARTS, 2), r"\A(?:\.\.?(?:/|\z))++", ""
    )
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)\A(.*)/", 1)
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(concat(acc, segment))
        )

    return concat(
        origin(url),
        aggregate(segments, lit(""), apply_segment),
        regexp_extract(url, _URL_PARTS, 3),
    )


def resolve(base: Column, href: Column) -> Column:
    """Resolve `href` against `base` without further normalization or escaping; null if either is null."""
    base_prefix = (
        when(href.rlike(rf"\A{_SCHEME}"), "")
        .when(href.startswith("//"), regexp_extract(base, rf"\A{_SCHEME}", 0))
        .when(href.startswith("/"), origin(base))
        .otherwise(_directory(base))
    )
    merged = concat(base_prefix, href)
    return (
        when(base.isNull(), None)
        .when(href.rlike(_PLAIN_NAME) & base.rlike(_PLAIN_FOLDER), concat(base, href))
        .when(
            (href == "") | href.startswith("#"),
            concat(substring_index(base, "#", 1), href),
        )
        .when(href.startswith("?"), concat(regexp_extract(base, r"\A[^?#]*+", 0), href))
        .when(
            href.rlike(_DOT_SEGMENT) | base.contains("./"),
            transform(array(merged), _remove_dot_segments)[0],
        )
        .otherwise(merged)
    )


def form_decode(text: Column) -> Column:
    """Decode "+" and %XX escapes; null if an escape is malformed or the bytes are not UTF-8."""
    # The decoder replaces invalid bytes with U+FFFD, so mask any U+FFFD already in the input before checking for it.
    masked = try_url_decode(regexp_replace(text, "(?i)%EF%BF%BD|�", "_"))
    is_valid = ~text.rlike("%(?![0-9A-Fa-f]{2})") & ~masked.contains("�")
    return when(~text.contains("%") | is_valid, try_url_decode(text))
