import math
import re

from tests.brute_force import group_by
from tests.brute_force.downloads import (
    entries_to_dict,
    download,
    fingerprint,
    md5,
    probe,
    probes,
    source_manifest,
    parse_tsv_rows,
)
from tests.brute_force.links import base_of, listing_hrefs, resolve_url
from tests.brute_force.products import parse_decimal, integer

_OUTCOME_BY_ACTION = {
    "skip": "skipped",
    "keep": "kept",
    "delete": "deleted",
    "reject": "rejected",
    "fail": "failed",
}


def _parse_size(length):
    return int(length) if re.fullmatch("[0-9]+", length) and int(length) < 2**63 else -1


def _load_local_files(data):
    return {
        (row.mirror_id, row.rel_path): row.content for row in data.rows("local_files")
    }


def _build_plan(remote_files, local_files, nonempty_mirror_ids):
    for key in remote_files.keys() | local_files.keys():
        url, size, error_action = remote_files.get(key, (None, None, None))
        local_content = local_files.get(key)
        if key in remote_files:
            action = error_action or (
                "add"
                if local_content is None
                else "skip" if len(local_content) == size else "update"
            )
        else:
            action = (
                "keep"
                if (key[0], key[1].split("/")[-1]) in remote_files
                or key[0] not in nonempty_mirror_ids
                else "delete"
            )
        yield key, url, size, local_content, action


def _run(data, sync_plan):
    for key, url, _, local_content, action in sync_plan:
        if action in _OUTCOME_BY_ACTION:
            yield key, _OUTCOME_BY_ACTION[action], (
                None if action == "delete" else local_content
            )
        elif (body := download(data, url, 1)) is None:
            yield key, "failed", local_content
        else:
            yield key, "added" if action == "add" else "updated", body


def _compute_outcomes(data, sync_plan):
    return [
        (*key, outcome, *fingerprint(content))
        for key, outcome, content in _run(data, sync_plan)
    ]


def _plan_by_name(data, local_files=None):
    remote_files = {
        (mirror_id, name): (
            url,
            _parse_size(length),
            "reject" if name in (".", "..") else None,
        )
        for mirror_id, name, url, _, length, _, _ in source_manifest(data)
    }
    return _build_plan(
        remote_files,
        local_files or _load_local_files(data),
        {mirror_id for mirror_id, _ in remote_files},
    )


def plan(data):
    return [
        (*key, size, fingerprint(local_content)[0], action)
        for key, _, size, local_content, action in _plan_by_name(data)
    ]


def sync_by_name(data):
    return _compute_outcomes(data, _plan_by_name(data))


def sync_twice_in_place(data):
    def sync_without_deletes(local_files):
        sync_plan = [
            (*row[:-1], "keep" if row[-1] == "delete" else row[-1])
            for row in _plan_by_name(data, local_files)
        ]
        return [row for row in _run(data, sync_plan) if row[2] is not None]

    first_run = sync_without_deletes(_load_local_files(data))
    first_outcomes = {key: outcome for key, outcome, _ in first_run}
    return [
        (*key, first_outcomes[key], outcome, *fingerprint(content))
        for key, outcome, content in sync_without_deletes(
            {row[0]: row[2] for row in first_run}
        )
    ]


def _parent_folders(key):
    return {(key[0], key[1][: slash.start()]) for slash in re.finditer("/", key[1])}


def sync_by_raw_href(data):
    remote_files = {}
    for page in data.rows("index_pages"):
        for href in set(listing_hrefs(page)) - {"../"}:
            url = resolve_url(base_of(page), href)
            error_action = "reject" if {"", ".", ".."} & set(href.split("/")) else None
            remote_files[page.mirror_id, href] = (
                url,
                _parse_size(probe(data, url)[1]),
                error_action,
            )
    accepted_keys = {key for key, entry in remote_files.items() if not entry[2]}
    local_files = _load_local_files(data)
    folders = {
        folder
        for key in accepted_keys | local_files.keys()
        for folder in _parent_folders(key)
    }

    def resolve_action(key, action):
        is_invalid_path = (
            key in folders
            or _parent_folders(key) & local_files.keys()
            or max(map(len, key[1].encode().split(b"/"))) > 255
        )
        return "fail" if action in ("add", "update") and is_invalid_path else action

    sync_plan = _build_plan(
        remote_files, local_files, {mirror_id for mirror_id, _ in accepted_keys}
    )
    return _compute_outcomes(
        data, [(*row[:-1], resolve_action(row[0], row[-1])) for row in sync_plan]
    )


def sync_by_pattern(data):
    remote_files = {}
    for page in data.rows("index_pages"):
        for href in listing_hrefs(page):
            if href.startswith("pr.") and "/" not in href:
                row = probes(data).get(base_of(page) + href)
                length = entries_to_dict(row and row.headers, str.lower).get(
                    "content-length"
                )
                length = "0" if length is None else length
                is_valid_probe = (
                    row and row.status is not None and re.fullmatch("[0-9]+", length)
                )
                remote_files[page.mirror_id, href] = (
                    base_of(page) + href,
                    _parse_size(length),
                    None if is_valid_probe else "fail",
                )
    top_level_files = {
        key: content
        for key, content in _load_local_files(data).items()
        if "/" not in key[1]
    }
    return _compute_outcomes(
        data,
        _build_plan(
            remote_files, top_level_files, {mirror_id for mirror_id, _ in remote_files}
        ),
    )


def missed_edits(data):
    for key, url, _, local_content, action in _plan_by_name(data):
        if action == "skip" and (body := download(data, url, 5)) not in (
            None,
            local_content,
        ):
            yield *key, url, md5(local_content), md5(body)


def best_years(data):
    files = _run(data, _plan_by_name(data))
    return find_best_years(
        (key[0], content)
        for key, _, content in files
        if ".data." in key[1] and "/" not in key[1]
    )


def find_best_years(files):
    rows = [
        (
            group_key,
            series_id and series_id.strip(" "),
            integer(year, 32),
            parse_decimal(value),
        )
        for group_key, content in files
        for series_id, year, _, value, _ in parse_tsv_rows(content or b"")
    ]
    for key, series_rows in group_by(rows, lambda row: row[:2]).items():
        totals = {}
        for year, year_rows in group_by(series_rows, lambda row: row[2]).items():
            values = [row[3] for row in year_rows if row[3] is not None]
            totals[year] = round(math.fsum(values), 6) if values else None
        best_year = min(
            totals,
            key=lambda year: (
                totals[year] is None,
                -(totals[year] or 0),
                year is None,
                year,
            ),
        )
        yield *key, best_year, totals[best_year]
