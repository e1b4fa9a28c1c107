"""Link extraction from HTML pages."""

import html
import json
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

# Quantifiers are possessive and an unclosed construct consumes the rest of the page, so matching takes linear time.
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        rf"(<a(?=[\s/>]){_ATTRIBUTES}>)",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\2(?=[\s/>])|\z)",
        rf"<[a-z][^\s/>]*+{_ATTRIBUTES}",
    ]
)
_HREF = rf"(?is)\A<a(?:[\s/]++|href\s*+=\s*+({_VALUE})|{_ATTRIBUTE})*+"
_QUOTED = r"""(?s)\A(["'])(.*)\1\z"""
# Inside an attribute only complete entity names are decoded, so a query string like "?a=1&copy=2" stays intact.
_CHAR_REFERENCE = r"\A&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z][a-zA-Z0-9]*+[;=]?)"

# Control characters and noncharacters, most of which are remapped or dropped when decoding numeric references.
_SPECIAL_CODE_POINTS = [
    *range(0xA0),
    *range(0xFDD0, 0xFDF0),
    *(
        plane + offset
        for plane in range(0, sys.maxunicode, 0x10000)
        for offset in (0xFFFE, 0xFFFF)
    ),
]


def _map_lookup(mapping: dict, key: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string, string>"), key.cast("string")
    )


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a numeric character reference. Overlong numbers are truncated to a length that is still out of range."""
    decimal = regexp_extract(reference, "#0*([0-9]{1,8})", 1)
    hexadecimal = regexp_extract(reference, "[xX]0*([0-9a-fA-F]{1,7})", 1)
    code_point = coalesce(conv(hexadecimal, 16, 10), decimal).cast("int")
    special_char = _map_lookup(
        {number: html.unescape(f"&#{number};") for number in _SPECIAL_CODE_POINTS},
        code_point,
    )
    regular_char = decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    is_invalid = (code_point > sys.maxunicode) | code_point.between(0xD800, 0xDFFF)
    return when(is_invalid, "\N{REPLACEMENT CHARACTER}").otherwise(
        coalesce(special_char, regular_char)
    )


def _decode_leading_reference(piece: Column) -> Column:
    """Decode the character reference at the start of `piece`, if any, leaving the rest unchanged."""
    reference = regexp_extract(piece, _CHAR_REFERENCE, 0)
    decoded_entity = coalesce(_map_lookup(html5, substr(reference, lit(2))), reference)
    decoded = when(
        reference.startswith("&#"), _decode_numeric_reference(reference)
    ).otherwise(decoded_entity)
    return concat(decoded, substr(piece, length(reference) + 1))


def extract_hrefs(page: Column) -> Column:
    """Extract the non-empty hrefs of a page's `a` elements in document order, without decoding character references.

    Comments, scripts, styles and other tags are also matched and then discarded, so anchors inside them are ignored.
    """
    anchors = array_remove(regexp_extract_all(page, lit(_MARKUP_PATTERN), 1), "")
    hrefs = transform(
        anchors,
        lambda tag: regexp_replace(regexp_extract(tag, _HREF, 1), _QUOTED, "$2"),
    )
    return array_remove(hrefs, "")


def decode_references(hrefs: Column) -> Column:
    """Decode character references in an array of hrefs. Only hrefs with an "&" other than "&amp;" are split."""

    def decode_href(href: Column) -> Column:
        fully_decoded = array_join(
            transform(split(href, "(?=&)"), _decode_leading_reference), ""
        )
        return when(href.rlike("&(?!amp;)"), fully_decoded).otherwise(
            replace(href, lit("&amp;"), lit("&"))
        )

    return transform(hrefs, decode_href)
