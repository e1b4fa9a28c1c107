"""Strict JSON parsing with built-in Spark functions.

By default `from_json` accepts single quotes, ignores trailing content after the first value and returns partial
results for truncated documents. Feeds break in exactly those ways, so these functions accept only complete objects.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    trim,
    try_validate_utf8,
    when,
)

from statharbor.functions.numbers import digits_to_long, to_double, to_integer

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Random sentinel names, so that no input can break out of its wrapper object or be mistaken for a tagged number.
_ITEMS, _END, _NUMBER = (f"m{uuid.uuid4().hex}" for _ in range(3))
_STRING_TOKEN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+")'
# Matches everything up to and including the next number that is not a plain integer.
_NEXT_FLOAT_TOKEN = rf'\G((?:[^"0-9-]++|{_STRING_TOKEN}|(?:0|-?[1-9][0-9]*+)(?![.eE]))*+)([0-9-][0-9.eE+-]*+)'


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any byte sequence is invalid."""
    return try_validate_utf8(content.cast("string"))


def _parse_with_sentinel(text: Column, object_type: str) -> Column:
    """Parse `text` followed by a sentinel. The sentinel is the second item only if `text` is exactly one value."""
    wrapped = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_END}":""}}]}}'))
    parsed = from_json(
        wrapped, f"{_ITEMS} array<{object_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        items = wrapper[_ITEMS]
        is_valid = (
            wrapper["broken"].isNull()
            & (size(items) == 2)
            & get(items, 1)[_END].isNotNull()
        )
        return when(is_valid, get(items, 0))

    # Bind the result to a lambda argument so the document is parsed once, however often it is referenced.
    return transform(array(parsed), unwrap_if_valid)[0]


def parse_object(text: Column, fields: str) -> Column:
    """Parse a struct with schema `fields` ("a: int, b: string"); null unless `text` is one conforming JSON object."""
    return _parse_with_sentinel(text, f"struct<{fields}, {_END}: string>")


def extract_array_elements(text: Column, name: str) -> Column:
    """Extract the elements of the array member `name` from a valid JSON object, each as a single-line JSON string.

    Spark would reserialize numbers from doubles, altering those with too many digits or too large a magnitude. They
    are passed through the parser as tagged strings instead.
    """
    tagged = regexp_replace(text, _NEXT_FLOAT_TOKEN, f'$1"{_NUMBER}$3"')
    elements = from_json(tagged, f"`{name}` array<string>")[name]
    return transform(
        elements, lambda element: regexp_replace(element, f'"{_NUMBER}([^"]*)"', "$1")
    )


def tag_string_tokens(text: Column) -> Column:
    """Prefix every JSON string, including names, with a double quote so its type survives being parsed as text."""
    return regexp_replace(text, _STRING_TOKEN, r'"\\"$1')


def untag_string_token(token: Column) -> Column:
    """Recover the original string from a token tagged by `tag_string_tokens`; null for other JSON types."""
    return when(token.startswith('"'), substr(token, lit(2)))


def parse_object_members(text: Column) -> Column:
    """Parse the top-level members of a single JSON object for the functions below; null for any other input.

    The result maps name tokens to value tokens, preserving order and duplicates. JSON null gives a null token. In all
    others the first character identifies the type, as strings keep their opening quote: 5 gives `5`, "5" gives `"5`.
    """
    return _parse_with_sentinel(tag_string_tokens(text), "map<string, string>")


def member_names(members: Column) -> Column:
    """Return the names in a `parse_object_members` result, preserving order and duplicates."""
    return transform(map_keys(members), lambda token: substr(token, lit(2)))


def index_members(members: Column) -> Column:
    """Index `parse_object_members` output for repeated `get_member` lookups: reverse order, no spaces in names."""
    names = transform(map_keys(members), lambda token: replace(token, lit(" ")))
    return struct(
        reverse(names).alias("names"), reverse(map_values(members)).alias("tokens")
    )


def get_member(index: Column, name: str) -> Column:
    """Return the token of the last member named `name`, ignoring spaces in names; null if there is none."""
    position = array_position(index["names"], '"' + name.replace(" ", ""))
    return get(index["tokens"], position.cast("int") - 1)


def string_value(token: Column) -> Column:
    """Return the trimmed value of a JSON string; null for other types."""
    return trim(untag_string_token(token))


def integer_value(token: Column) -> Column:
    """Parse a JSON integer or an optionally space-padded digit string as a bigint; null otherwise."""
    return when(token.startswith('"'), digits_to_long(string_value(token))).otherwise(
        to_integer(token, "bigint")
    )


def number_value(token: Column) -> Column:
    """Parse a JSON number as a double; null for other types, including quoted numbers."""
    return to_double(token)


def token_type(token: Column) -> Column:
    """Infer the Spark type name of a token's value; null for JSON null."""
    first_char = substring(token, 1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "{", "struct")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(to_integer(token, "bigint").isNotNull(), "bigint")
        .when(token.isNotNull(), "double")
    )


def to_json_line(record: Column) -> Column:
    """Serialize a struct as one line of JSON, keeping null fields."""
    return to_json(record, {"ignoreNullFields": "false"})
