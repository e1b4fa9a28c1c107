import math
import re
from collections import Counter, namedtuple
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote_plus

from tests.brute_force import group_by
from tests.brute_force.downloads import md5, parse_tsv_rows
from tests.brute_force.population import parse_json_object
from tests.brute_force.products import parse_decimal
from tests.brute_force.store_sync import bodies

Event = namedtuple("Event", "batch_id message_id name time key size etag delay_ms")


def _parse_event(batch, message, record):
    try:
        s3_object = record["s3"]["object"]
        event_time = datetime.fromisoformat(record["eventTime"])
        key = unquote_plus(s3_object["key"], errors="strict")
        if not record["eventName"].startswith("ObjectCreated:") or re.search(
            "%(?![0-9a-fA-F]{2})", s3_object["key"]
        ):
            return None
    except (KeyError, TypeError, ValueError, AttributeError):
        return None
    event_time = (
        event_time.astimezone(UTC).replace(tzinfo=None)
        if event_time.tzinfo
        else event_time
    )
    delay_ms = (batch.received_at - event_time) // timedelta(milliseconds=1)
    lineage = batch.batch_id, message["message_id"]
    return Event(
        *lineage,
        record["eventName"],
        event_time,
        key,
        s3_object.get("size"),
        s3_object.get("eTag"),
        delay_ms,
    )


def events(data):
    for batch in data.rows("queue_batches"):
        for message in filter(None, batch.records or []):
            records = (parse_json_object(message["body"]) or {}).get("Records")
            if isinstance(records, list):
                yield from filter(
                    None, (_parse_event(batch, message, record) for record in records)
                )


def _folder(key):
    return key[: key.rfind("/") + 1]


def latest_versions(data):
    for key, group in group_by(events(data), lambda event: event.key).items():
        latest = max(
            group,
            key=lambda e: (
                e.time,
                e.etag is not None,
                e.etag,
                e.size is not None,
                e.size,
            ),
        )
        yield key, latest.time, latest.etag, latest.size


def reconciled(data):
    event_etags = {key: etag for key, _, etag, _ in latest_versions(data)}
    stored_etags = {
        row.object_key: row.etag.strip('"') for row in data.rows("stored_objects")
    }
    for key in event_etags.keys() | stored_etags.keys():
        if key not in event_etags or key not in stored_etags:
            state = "missing" if key in event_etags else "unannounced"
        else:
            state = (
                "unknown"
                if event_etags[key] is None
                else "match" if event_etags[key] == stored_etags[key] else "differs"
            )
        yield key, event_etags.get(key), stored_etags.get(key), state


def events_per_folder(data):
    return Counter(_folder(event.key) for event in events(data))


def hourly_arrivals(data):
    def get_hour_and_top_folder(write):
        key, event_time, *_ = write
        return event_time.replace(minute=0, second=0, microsecond=0), (
            key.split("/")[0] if "/" in key else ""
        )

    writes = {(event.key, event.time, event.etag, event.size) for event in events(data)}
    groups = group_by(writes, get_hour_and_top_folder)
    return [
        (*key, len(group), sum(write[3] or 0 for write in group))
        for key, group in groups.items()
    ]


def bursts(data):
    writes = sorted({(event.time, event.key) for event in events(data)})
    for folder, group in group_by(writes, lambda write: _folder(write[1])).items():
        sessions = []
        for event_time, _ in group:
            if not sessions or event_time - sessions[-1][-1] > timedelta(minutes=5):
                sessions.append([])
            sessions[-1].append(event_time)
        yield from (
            (folder, session[0], session[-1], len(session)) for session in sessions
        )


def announced_loads(data):
    stored_bodies = bodies(data)
    for key, group in group_by(
        (e for e in events(data) if ".data." in e.key.split("/")[-1]), lambda e: e.key
    ).items():
        if key in stored_bodies and any(
            event.etag in (None, md5(stored_bodies[key])) or "-" in event.etag
            for event in group
        ):
            rows = parse_tsv_rows(stored_bodies[key])
            values = [
                value for row in rows if (value := parse_decimal(row[3])) is not None
            ]
            yield key, "loaded", len(rows), (
                round(math.fsum(values), 6) if values else None
            )
        else:
            yield key, "mismatch" if key in stored_bodies else "missing", 0, None
