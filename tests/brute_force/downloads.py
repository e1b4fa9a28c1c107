import hashlib
import re
from functools import cache

from tests.brute_force.links import is_successful, catalog


def md5(content):
    return hashlib.md5(content).hexdigest()


def fingerprint(content):
    return (None, None) if content is None else (len(content), md5(content))


def entries_to_dict(entries, normalize_key=str):
    return {
        normalize_key(entry["name"]): entry["value"]
        for entry in entries or []
        if entry and entry["name"] is not None
    }


@cache
def probes(data):
    return {row.url: row for row in data.rows("url_probes")}


@cache
def _index_attempts(data):
    return {(row.url, row.attempt): row for row in data.rows("url_fetches")}


def download(data, url, max_attempts):
    for attempt in range(1, max_attempts + 1):
        if is_successful(row := _index_attempts(data).get((url, attempt))):
            return row.content or b""
    return None


def probe(data, url):
    row = probes(data).get(url)
    headers = entries_to_dict(row.headers, str.lower) if is_successful(row) else {}
    length, last_modified, etag = (
        headers.get(name) or "" for name in ("content-length", "last-modified", "etag")
    )
    return is_successful(row), length, last_modified, etag.strip('"')


def source_manifest(data):
    urls = {(mirror_id, name): url for mirror_id, _, name, url in catalog(data)}
    return [(*key, url, *probe(data, url)) for key, url in urls.items()]


def _data_file_urls(data):
    return {url for url, _ in _index_attempts(data) if ".data." in url}


def landed_files(data):
    for url in _data_file_urls(data):
        row = _index_attempts(data).get((url, 1))
        status = row and row.status
        yield url, status, status == 200, *fingerprint(
            row.content or b"" if status == 200 else None
        )


def parse_tsv_rows(content):
    lines = [
        line
        for line in re.split("\r\n|\r|\n", content.decode(errors="replace"))
        if line.strip(" \t")
    ]
    return [
        [field or None for field in (line.split("\t") + [""] * 4)[:5]]
        for line in lines[1:]
    ]


def data_lines(data):
    return [
        (url, *fields)
        for url in _data_file_urls(data)
        for fields in parse_tsv_rows(download(data, url, 5) or b"")
    ]
