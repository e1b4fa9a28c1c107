import json
import re
import statistics
from collections import defaultdict
from itertools import groupby

from tests.brute_force import group_by


def _reject_json_constant(constant):
    raise ValueError(constant)


def _deduplicate_keys_keep_last(pairs):
    return dict(
        reversed({name: dict(pairs)[name] for name, _ in reversed(pairs)}.items())
    )


def parse_json_object(text):
    try:
        value = json.loads(
            text,
            parse_constant=_reject_json_constant,
            object_pairs_hook=_deduplicate_keys_keep_last,
        )
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def canonicalize_json(line):
    """Serialize a JSON object with sorted keys for comparison. Return any other line unchanged."""
    record = parse_json_object(line)
    return line if record is None else json.dumps(record, sort_keys=True)


def _get_field(record, name):
    return {key.replace(" ", ""): value for key, value in (record or {}).items()}.get(
        name
    )


def _get_int_field(record, name):
    value = _get_field(record, name)
    if isinstance(value, str) and re.fullmatch(" *[0-9]+ *", value):
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _get_string_field(record, name):
    value = _get_field(record, name)
    return value.strip(" ") if isinstance(value, str) else None


def _get_year_and_population(record):
    return _get_int_field(record, "IDYear"), _get_int_field(record, "Population")


def _filter_year_range(records):
    return [
        record
        for record in records
        if 2013 <= (_get_int_field(record, "IDYear") or 0) <= 2018
    ]


def _compute_statistics(records):
    values = [
        value
        for record in _filter_year_range(records)
        if (value := _get_int_field(record, "Population")) is not None
    ]
    return (
        len(values),
        statistics.fmean(values) if values else None,
        statistics.stdev(values) if values[1:] else None,
    )


def _load_stored_records(data):
    return [
        record
        for row in data.rows("population_lines")
        if (record := parse_json_object(row.line)) is not None
    ]


def _parse_response(response):
    if response.status != 200:
        return "no_answer" if response.status is None else "http_error", []
    try:
        body = parse_json_object((response.content or b"").decode())
    except UnicodeDecodeError:
        body = None
    if body is None:
        return "bad_body", []
    elements = body.get("data")
    if elements is None or elements == []:
        return "empty", []
    if isinstance(elements, list) and all(
        isinstance(element, dict) for element in elements
    ):
        return "ok", elements
    return "bad_body", []


def _sorted_responses(data):
    return sorted(
        data.rows("api_responses"),
        key=lambda response: (response.fetched_at, response.response_id),
    )


def _valid_responses(data):
    return [
        (response, records)
        for response in _sorted_responses(data)
        if (records := _parse_response(response)[1])
    ]


def _latest_response_by_feed(data):
    return {
        response.feed_id: (response, records)
        for response, records in _valid_responses(data)
    }


def range_statistics(data):
    return [_compute_statistics(_load_stored_records(data))]


def loaded_lines(data):
    for row in data.rows("population_lines"):
        record = parse_json_object(row.line)
        if row.line.strip():
            margin = _get_field(record, "MarginOfError")
            margin = float(margin) if type(margin) in (int, float) else None
            corrupt_record = row.line if record is None else None
            yield row.feed_id, _get_string_field(record, "IDPlace"), _get_string_field(
                record, "Place"
            ), *_get_year_and_population(record), margin, corrupt_record


def inferred_schema(data):
    values_by_field = defaultdict(list)
    for record in _load_stored_records(data):
        for name, value in record.items():
            values_by_field[name].append(
                float(value)
                if type(value) is int and not -(2**63) <= value < 2**63
                else value
            )
    type_names = {
        int: "bigint",
        float: "double",
        bool: "boolean",
        list: "array",
        dict: "struct",
        str: "string",
    }
    for name, values in values_by_field.items():
        value_types = {type_names[type(value)] for value in values if value is not None}
        inferred_type = (
            "double"
            if value_types == {"bigint", "double"}
            else value_types.pop() if len(value_types) == 1 else "string"
        )
        yield name, name.strip().replace(" ", ""), inferred_type, len(
            values
        ), values.count(None)


def response_statuses(data):
    for response in data.rows("api_responses"):
        outcome, records = _parse_response(response)
        yield response.response_id, response.feed_id, response.status, outcome, len(
            records
        )


def record_history(data):
    for response, records in _valid_responses(data):
        for position, record in enumerate(records):
            lineage = (
                response.response_id,
                position,
                response.feed_id,
                response.fetched_at,
            )
            yield *lineage, json.dumps(record, sort_keys=True), len(
                record
            ), *_get_year_and_population(record)


def snapshots(data):
    latest_responses = _latest_response_by_feed(data)
    for feed_id, (response, records) in latest_responses.items():
        for line_no, record in enumerate(records):
            yield feed_id, line_no, response.response_id, json.dumps(
                record, sort_keys=True
            ), *_get_year_and_population(record)
    for row in data.rows("population_lines"):
        if row.feed_id not in latest_responses:
            yield row.feed_id, row.line_no, None, row.line, *_get_year_and_population(
                parse_json_object(row.line)
            )


def snapshot_changes(data):
    def get_max_population_by_key(lines):
        records = [(feed_id, parse_json_object(line)) for feed_id, line in lines]
        groups = group_by(
            records,
            lambda pair: (
                pair[0],
                _get_string_field(pair[1], "IDPlace"),
                _get_int_field(pair[1], "IDYear"),
            ),
        )
        populations = {
            key: {_get_year_and_population(record)[1] for _, record in group} - {None}
            for key, group in groups.items()
        }
        return {
            key: max(values, default=None)
            for key, values in populations.items()
            if None not in key
        }

    old = get_max_population_by_key(
        (row.feed_id, row.line) for row in data.rows("population_lines")
    )
    new = get_max_population_by_key((row[0], row[3]) for row in snapshots(data))
    for key in old.keys() | new.keys():
        if old.get(key, "absent") != new.get(key, "absent"):
            change_type = (
                "added"
                if key not in old
                else "removed" if key not in new else "revised"
            )
            yield *key, change_type, old.get(key), new.get(key)


def place_statistics(data):
    records = _filter_year_range(
        record
        for _, records in _latest_response_by_feed(data).values()
        for record in records
    )
    return [
        (place_id, *_compute_statistics(group))
        for place_id, group in group_by(
            records, lambda r: _get_string_field(r, "IDPlace")
        ).items()
    ]


def feed_statistics(data):
    return [
        (feed_id, response.response_id, *_compute_statistics(records))
        for feed_id, (response, records) in _latest_response_by_feed(data).items()
    ]


def versions(data):
    return [
        (response.response_id, response.feed_id, len(records))
        for response, records in _valid_responses(data)
    ]


def outages(data):
    for feed_id, responses in group_by(
        _sorted_responses(data), lambda response: response.feed_id
    ).items():
        runs = [
            (is_valid, list(run))
            for is_valid, run in groupby(
                responses, lambda response: _parse_response(response)[0] == "ok"
            )
        ]
        for (is_valid, run), next_run in zip(runs, [*runs[1:], None]):
            if not is_valid:
                yield run[0].response_id, feed_id, run[0].fetched_at, len(
                    run
                ), next_run and next_run[1][0].fetched_at
