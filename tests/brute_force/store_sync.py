import base64
from collections import namedtuple
from urllib.parse import quote_plus

from tests.brute_force import group_by
from tests.brute_force.downloads import (
    entries_to_dict,
    download,
    fingerprint,
    md5,
    source_manifest,
)
from tests.brute_force.links import base_of, is_valid_listing

Stored = namedtuple("Stored", "size etag metadata tags")
_SOURCE_METADATA_KEYS = (
    "source_md5",
    "source_length",
    "source_last_modified",
    "source_etag",
)


def _initial_store(data):
    return {
        row.object_key: Stored(
            row.size,
            row.etag.strip('"'),
            entries_to_dict(row.metadata, str.lower),
            entries_to_dict(row.tags),
        )
        for row in data.rows("stored_objects")
    }


def _iter_mirrors(data, store):
    files_by_mirror = group_by(source_manifest(data), lambda row: row[0])
    for page in sorted(data.rows("index_pages"), key=lambda page: page.mirror_id):
        prefix = page.prefix and page.prefix.removesuffix("/") + "/"
        stored_objects = {
            key[len(prefix) :]: stored
            for key, stored in store.items()
            if key.startswith(prefix)
        }
        yield page, prefix, {
            row[1]: (row[2], *row[4:]) for row in files_by_mirror[page.mirror_id]
        }, stored_objects


def _is_owned_by_mirror(page, stored):
    return stored.tags.get("source") == "bls" and stored.tags.get(
        "source_url_base"
    ) == base_of(page)


def _match_sync_rule(stored, length, last_modified, etag, digest=None):
    if stored is None:
        return None
    prev_md5, prev_length, prev_last_modified, prev_etag = map(
        stored.metadata.get, _SOURCE_METADATA_KEYS
    )
    rules = {
        "md5": digest and digest == prev_md5,
        "length_modified": length
        and last_modified
        and (length, last_modified) == (prev_length, prev_last_modified),
        "etag": etag and etag in (prev_etag, stored.etag),
    }
    return next((name for name, is_match in rules.items() if is_match), None)


def stored_manifest(data):
    for page, prefix, _, stored_objects in _iter_mirrors(data, _initial_store(data)):
        for name, stored in stored_objects.items():
            source_metadata = map(stored.metadata.get, _SOURCE_METADATA_KEYS)
            yield page.mirror_id, name, prefix + name, stored.etag, *source_metadata, _is_owned_by_mirror(
                page, stored
            )


def plan_sync(data):
    for page, _, remote_files, stored_objects in _iter_mirrors(
        data, _initial_store(data)
    ):
        for name, (_, *headers) in remote_files.items():
            rule = _match_sync_rule(stored_objects.get(name), *headers)
            yield page.mirror_id, name, "skip" if rule else "fetch", rule or (
                "no_match" if name in stored_objects else "absent"
            )
        for name in stored_objects.keys() - remote_files.keys():
            reason = (
                "foreign"
                if not _is_owned_by_mirror(page, stored_objects[name])
                else "stale" if remote_files else "nothing_listed"
            )
            yield page.mirror_id, name, (
                "delete" if reason == "stale" else "keep"
            ), reason


def _simulate_sync(data, store, strict=False, unsound=()):
    rows, changes = [], {}
    for page, prefix, remote_files, stored_objects in _iter_mirrors(data, store):
        for name, (url, length, last_modified, etag) in remote_files.items():
            stored = None if prefix + name in unsound else stored_objects.get(name)
            if rule := _match_sync_rule(stored, length, last_modified, etag):
                rows.append((page.mirror_id, name, "skipped", False, rule, 0))
                continue
            if (body := download(data, url, 5)) is None:
                rows.append((page.mirror_id, name, "failed", True, None, 0))
                continue
            source_metadata = {
                "source_length": str(len(body)),
                "source_last_modified": last_modified,
                "source_etag": etag,
            }
            rule = _match_sync_rule(
                stored, str(len(body)), last_modified, etag, md5(body)
            )
            if rule and not (
                strict
                and stored.metadata.get("source_md5") not in (None, "", md5(body))
            ):
                rows.append((page.mirror_id, name, "skipped", True, rule, 0))
                changes[prefix + name] = stored._replace(
                    metadata=stored.metadata | source_metadata
                )
            else:
                rows.append((page.mirror_id, name, "uploaded", True, None, len(body)))
                metadata = source_metadata | {
                    "source_md5": md5(body),
                    "source_url": url,
                }
                tags = {"source": "bls", "source_url_base": base_of(page)}
                changes[prefix + name] = Stored(len(body), md5(body), metadata, tags)
        for name in stored_objects.keys() - remote_files.keys():
            if _is_owned_by_mirror(page, stored_objects[name]):
                rows.append(
                    (
                        page.mirror_id,
                        name,
                        "deleted" if remote_files else "kept",
                        False,
                        None,
                        0,
                    )
                )
                if remote_files:
                    changes[prefix + name] = None
    return rows, {key: stored for key, stored in (store | changes).items() if stored}


def outcomes(data):
    return [row[:5] for row in _simulate_sync(data, _initial_store(data))[0]]


def strict_outcomes(data):
    return [
        row[:5] for row in _simulate_sync(data, _initial_store(data), strict=True)[0]
    ]


def second_run_outcomes(data):
    return [
        row[:5]
        for row in _simulate_sync(data, _simulate_sync(data, _initial_store(data))[1])[
            0
        ]
    ]


def final_manifest(data):
    for key, stored in _simulate_sync(data, _initial_store(data))[1].items():
        source_metadata = map(
            stored.metadata.get, (*_SOURCE_METADATA_KEYS, "source_url")
        )
        yield key, stored.size, *source_metadata, stored.tags.get(
            "source"
        ), stored.tags.get("source_url_base")


def sync_summary(data):
    rows_by_mirror = group_by(
        _simulate_sync(data, _initial_store(data))[0], lambda row: row[0]
    )
    for page in data.rows("index_pages"):
        rows = rows_by_mirror[page.mirror_id]
        counts = [
            sum(row[2] == outcome for row in rows)
            for outcome in ("uploaded", "skipped", "failed", "deleted")
        ]
        skipped_without_fetch = sum(row[2:4] == ("skipped", False) for row in rows)
        yield page.mirror_id, is_valid_listing(
            page
        ), *counts, skipped_without_fetch, sum(row[5] for row in rows)


def _encode_tags(tags):
    def url_encode(text):
        return quote_plus(text or "", safe="*").replace("~", "%7E")

    return "&".join(
        f"{url_encode(name)}={url_encode(tags[name])}" for name in sorted(tags)
    )


def tag_strings(data):
    return [
        (key, len(stored.tags), _encode_tags(stored.tags))
        for key, stored in _initial_store(data).items()
    ]


def bodies(data):
    return {row.object_key: row.content for row in data.rows("stored_bodies")}


def _classify_body(stored, body):
    if stored is None:
        return "absent" if body is None else "unrecorded"
    return (
        "lost" if body is None else "present" if len(body) == stored.size else "resized"
    )


def _simulate_repair(data):
    """Return the outcomes, manifest and bodies after a sync that re-fetches missing or wrong-sized objects."""
    old_manifest = _initial_store(data)
    stored_bodies = bodies(data)
    rows, new_manifest = _simulate_sync(
        data,
        old_manifest,
        unsound={
            key
            for key in old_manifest
            if _classify_body(old_manifest[key], stored_bodies.get(key)) != "present"
        },
    )
    for key, stored in new_manifest.items():
        if key not in old_manifest or stored.tags is not old_manifest[key].tags:
            stored_bodies[key] = download(data, stored.metadata["source_url"], 5)
    return (
        rows,
        new_manifest,
        {
            key: body
            for key, body in stored_bodies.items()
            if key in new_manifest or key not in old_manifest
        },
    )


def repair_outcomes(data):
    old_manifest, old_bodies, (rows, _, new_bodies) = (
        _initial_store(data),
        bodies(data),
        _simulate_repair(data),
    )
    prefixes = {
        page.mirror_id: prefix for page, prefix, _, _ in _iter_mirrors(data, {})
    }
    for mirror_id, name, outcome, fetched, *_ in rows:
        key = prefixes[mirror_id] + name
        yield mirror_id, name, _classify_body(
            old_manifest.get(key), old_bodies.get(key)
        ), outcome, fetched, *fingerprint(new_bodies.get(key))


def data_files_after_sync(data):
    old_manifest = _initial_store(data)
    stored_bodies = bodies(data)
    for key, stored in _simulate_sync(data, old_manifest)[1].items():
        is_upload = key not in old_manifest or stored.tags is not old_manifest[key].tags
        if ".data." in key.split("/")[-1]:
            yield (
                download(data, stored.metadata["source_url"], 5)
                if is_upload
                else stored_bodies.get(key)
            )


def rebuilt_manifest(data):
    for key, stored in _simulate_sync(data, {})[1].items():
        checksum = base64.b64encode(bytes.fromhex(stored.etag)).decode()
        yield key, stored.size, *map(
            stored.metadata.get, (*_SOURCE_METADATA_KEYS, "source_url")
        ), checksum, _encode_tags(stored.tags)


def body_audit(data):
    manifest = _initial_store(data)
    stored_bodies = bodies(data)
    for key in manifest.keys() | stored_bodies.keys():
        stored, (size, digest) = manifest.get(key), fingerprint(stored_bodies.get(key))
        expected_md5 = (
            stored
            and (
                stored.metadata.get("source_md5")
                or "-" not in stored.etag
                and stored.etag
            )
            or None
        )
        status = _classify_body(stored, stored_bodies.get(key))
        if status == "present":
            status = (
                "unverifiable"
                if expected_md5 is None
                else "ok" if digest == expected_md5 else "altered"
            )
        yield key, size, digest, stored and stored.size, expected_md5, status
