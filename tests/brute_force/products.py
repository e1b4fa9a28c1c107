import csv
import math
import re


def integer(text, bits=64):
    limit = 2 ** (bits - 1)
    if (
        text
        and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text, re.ASCII)
        and -limit <= int(text) < limit
    ):
        return int(text)
    return None


def parse_decimal(text):
    try:
        number = (
            float(text) if text and text.isascii() and "_" not in text else math.nan
        )
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def _parse_products(data):
    for row in sorted(
        data.rows("product_lines"), key=lambda row: (row.file_id, row.line_no)
    ):
        if row.line_no > 0 and row.line.strip():
            fields = [
                field or None for field in next(csv.reader([row.line])) + [""] * 11
            ]
            yield row, [
                *fields[:3],
                *map(integer, fields[3:8]),
                fields[8],
                parse_decimal(fields[9]),
                fields[10],
            ]


def typed_products(data):
    return [(row.file_id, *fields) for row, fields in _parse_products(data)]


def head(data):
    first_rows = enumerate(list(_parse_products(data))[:5])
    return [
        (position, row.file_id, row.line_no, fields[0], fields[2], fields[8], fields[9])
        for position, (row, fields) in first_rows
    ]


def names(data):
    return [
        (position, fields[0])
        for position, (_, fields) in enumerate(_parse_products(data))
    ]


def name_slice(data):
    return names(data)[5:10]


def by_rating(data):
    sorted_products = sorted(
        _parse_products(data),
        key=lambda product: math.inf if product[1][9] is None else -product[1][9],
    )
    return [
        (position, row.file_id, row.line_no, fields[0], fields[8], fields[9])
        for position, (row, fields) in enumerate(sorted_products)
    ]
