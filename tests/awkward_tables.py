"""Small raw tables covering edge cases. All data, including the corrupted text, is synthetic."""

import hashlib
import json
import random
from datetime import datetime, timedelta

# 30 minutes before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 30)
SITE_URL = "https://stats.example/"


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def entries(*pairs, **kwargs):
    return [
        pair and {"name": pair[0], "value": pair[1]}
        for pair in (*pairs, *kwargs.items())
    ]


def listing(*hrefs):
    return "".join(f'<a href="{href}">file</a>\n' for href in hrefs)


def make_stored_object(
    key, content, base_url, last_modified="Mon", etag="", owner="bls"
):
    digest = hashlib.md5(content).hexdigest()
    metadata = entries(
        source_md5=digest,
        Source_Length=str(len(content)),
        source_last_modified=last_modified,
        source_etag=etag,
    )
    return (
        key,
        len(content),
        f'"{digest}"',
        START_TIME,
        metadata,
        entries(source=owner, source_url_base=base_url),
    )


def probe(url, length=None, last_modified=None, etag=None, status=200):
    return (
        url,
        status,
        None,
        entries(
            ("content-LENGTH", length), ("Last-Modified", last_modified), ETag=etag
        ),
        None,
    )


def make_creation_event(
    key, event_time, event_name="ObjectCreated:Put", **object_fields
):
    event_time = (
        event_time
        if isinstance(event_time, str)
        else f"{event_time.isoformat(timespec='milliseconds')}Z"
    )
    return {
        "eventTime": event_time,
        "eventName": event_name,
        "s3": {"object": {"key": key, **object_fields}},
    }


def make_batch(batch_id, *bodies):
    texts = [
        json.dumps({"Records": body}) if isinstance(body, list) else body
        for body in bodies
    ]
    messages = [
        {"message_id": f"m{batch_id}-{n}", "sent_at": START_TIME, "body": text}
        for n, text in enumerate(texts)
    ]
    return batch_id, at(batch_id), messages


def _make_observations():
    rng = random.Random(7)
    years = [
        "2018",
        " 2018 ",
        "+2017",
        "2018.0",
        "FY18",
        "",
        None,
        "99999999999",
        "-1",
        "2147483647",
        "２０１８",
    ]
    values = [
        "1.5",
        " -2 ",
        "+1.5",
        "5.",
        ".5",
        "1.5E+02",
        "-",
        "1,5",
        "",
        None,
        "NaN",
        "1e999",
        "1d",
        "0x10",
        "0",
    ]
    series = [
        "PRS30006032 ",
        "prs30006032",
        "A ",
        'say "hi"',
        '"',
        "",
        "  ",
        None,
        "#B",
        "\\N",
        "é",
        "😀",
        "ｚ",
    ]
    periods = ["Q01", "Q01 ", "Q02", "Q03", "Q04", "Q05", "q01", "", None]
    rows = [
        tuple(map(rng.choice, (series, years, periods, values, [None, " ", "R "])))
        for _ in range(900)
    ]
    rows += [
        (None,) * 5,
        ("ONLY NULL", "2018", "Q01", "-", None),
        ("PRS30006032", "2018", "Q01", "1.9", None),
    ]
    rows += [("TIE", "2016", "Q01", "0.1", None), ("TIE", "2016", "Q02", "0.2", None)]
    rows += [("TIE", "2015", "Q01", ".3", None)]
    rows += [
        ("HOT", "2018", "Q01", rng.choice(["1", "1.0", "2", "-"]), None)
        for _ in range(400)
    ]
    for year in range(2012, 2025):
        for quarter in range(1, 6):
            rows.append(("FLAT", str(year), f"Q0{quarter}", "0.1", None))
            rows.append(
                ("LINE", str(year), f"Q0{quarter}", str(year + quarter / 4), None)
            )
            if rng.random() < 0.9:
                spike = 100 * (rng.random() < 0.1)
                rows.append(
                    (
                        "GAPPY",
                        str(year),
                        f"Q0{quarter}",
                        str(rng.randrange(-2, 3) + spike),
                        None,
                    )
                )
    return [
        (*row, rng.randrange(4), at(200 * rng.randrange(40)), at(rng.randrange(90)))
        for row in rows
    ]


RECORDS = [
    '{"ID Place": " P1 ", "Place": "\\tTab ", "ID Year": 2018, "Population": 10, " Margin Of Error ": 2}',
    '{"ID Place": "P1", "ID Year": 2018, "Population": 12, "Margin Of Error": 2.5, "Flag": null}',
    '{"ID Place": "p1", "IDYear": " 2017 ", "Population": "007", "Margin Of Error": "3", "Notes": []}',
    '{"ID Place": 5, "Place": " ", "ID Year": 2016, "Population": -4, "Big": 99999999999999999999}',
    '{"ID Place": "P2", "ID Year": 2015, "Population": "-4", "Big": 1, "Mixed": true}',
    '{"ID Place": "P2", "ID Year": 2014.0, "Population": 1e3, "Mixed": 1, "Is Revised": false}',
    '{"ID Place": "P3", "ID Year": 1, "IDYear": 2013, "Population": 1, "Population": 20}',
    '{"ID Place": "P3", "id year": 2013, "Base": {"ID Year": 2013, "Population": 5, "x": 1, "x": 2}}',
    '{"ID Place": "\\u00e9\\"\\\\\\n😀", "ID\\u0020Year": 2014, "Population": null, "": "", "\\tName": 1}',
    '  {"ID Place": "P4", "ID Year": 2012, "Population": 3}  ',
    "{}",
]
MALFORMED_LINES = [
    *(
        "",
        "  ",
        "\t",
        "null",
        "[]",
        "7",
        '"text"',
        "oops",
        '[{"ID Year": 2018, "Population": 1}]',
    ),
    '{"ID Year": 2018, "Population": 1',
    '{"ID Year": 2018, "Population": 1} trailing',
    '{"ID Year": 2018, "Population": 1}{"ID Year": 2018}',
    '{"ID Year": 2018, "Population": 1},{"ID Year": 2018}',
    '{"ID Year": 2018, "Population": 1}]}',
    "{'ID Year': 2018, 'Population': 1}",
    '{"ID Year": 2018, "Population": 01}',
    '{"Place": "cut \\"',
    '{"Place": NaN}',
    '{"Place": 1,}',
]
INVALID_BODIES = [
    *(
        None,
        b"",
        b"{}",
        b'{"data": []}',
        b'{"data": null}',
        b'{"data": ""}',
        b'{"data": "soon"}',
        b'{"data": {}}',
    ),
    *(
        b'{"Data": [{}]}',
        b'{"data": [{}, null]}',
        b'{"data": [{}, 1]}',
        b'{"data": ["{}"]}',
        b'{"data": [[{}]]}',
    ),
    *(
        b'{"data": [{}]} x',
        b'{"data": [{}], "source": [',
        b'[{"data": [{}]}]',
        b'{"data": [{"a": "\xff"}]}',
        b"null",
    ),
    b'{"data":[{"a":1}]}],"items":[{"data":[{"b":1},{"b":2}]}',
]
EXTREME_NUMBERS = (
    '{"a":1e400,"b":[12345678901234567.89,-0,-1.50E-400,7],"c":"1.5 \\" 2.5"}'
)


def make_response_body(*records):
    return (
        '{"source": [],\n"data": [\n'
        + ",\n".join(r.replace(", ", ",\n") for r in records)
        + "]}"
    ).encode()


def _make_responses():
    rng = random.Random(11)
    responses = [
        (1, 200, make_response_body(*RECORDS)),
        (2, 203, make_response_body(*RECORDS)),
        (2, None, make_response_body(*RECORDS)),
    ]
    responses += [(rng.choice([1, 2]), 200, body) for body in INVALID_BODIES]
    responses += [
        (3, rng.choice([200, 503, 503]), make_response_body(*rng.sample(RECORDS, 3)))
        for _ in range(120)
    ]
    responses += [
        (5, 200, make_response_body("{}")),
        (6, 200, make_response_body(EXTREME_NUMBERS)),
    ]
    return [
        (n, feed_id, at(15 * rng.randrange(90)), status, body)
        for n, (feed_id, status, body) in enumerate(responses)
    ]


LISTING_HTML = """<!DOCTYPE html><A HREF='pr.same'>x</A> <a href=pr.grown> <a data-href="no" title="a > b" href = "pr.edited">
<!-- <a href="pr.hidden"> --> <script>"<a href='pr.scripted'>"</script> <style>/* <a href="pr.styled"> */</style>
<img alt='<a href="pr.quoted">'> <area href="pr.area"> <abbr href="pr.abbr"> <a> <a href> <a href=""> <a name="end">
<a href="e?x=1&amp;y=2"> <a href="caf&eacute;&#38;&#x41;&unknown;"> <a href="sub&#47;"> <a href="&amp;amp;"> 1 < 2
<a href=" pr.spaced "> <a href="first" href="second"> <a/href="slashed"/> <a href="never closed"""

_PUB_URL = f"{SITE_URL}pub/"
_TSV = b"\n \t\nseries_id\tyear\r\nA \t2018\tQ01\t 1.5\t\textra\rA\t2017\n\n\t2016\tQ01\t2\nB\xff\t20x\t\t-"
_BODIES = {
    "pr.same": b"same",
    "pr.grown": b"grown longer",
    "pr.edited": b"new!",
    "pr.touched": b"touched",
    "pr.tagged": b"tagged",
    "pr.sneaky": b"BBBB",
    "pr.garbled": b"garbled",
    "pr.data.0": _TSV,
    "pr.data.empty": None,
    "deep/er/pr.nested": b"nested",
    "_hidden é#%": b"",
}
_EDGE_CASE_LINKS = [
    *(
        "../",
        "./",
        "sub/",
        "/",
        ".",
        "..",
        "x/..",
        "../up",
        "/abs/./a/../b",
        "//other.example/c",
        "mailto:a@b.example",
    ),
    *(
        "?C=N",
        "#top",
        "a//b",
        "http://[bad",
        "old/pr.same",
        "./pr.same",
        "pr.flaky",
        "pr.dead",
        "pr.data.late",
    ),
]
_DUPLICATE_HEADERS = entries(
    ("Content-Length", "1"), None, (None, "x"), ("content-length", "2")
)
_EDGE_CASE_TAGS = entries(
    ("b", "1"), None, (None, "x"), ("😀", "~*"), ("ｚ", "a b&c=é"), ("b", None)
)

TABLES = {
    "observations": _make_observations(),
    "national_lines": list(enumerate(RECORDS + MALFORMED_LINES)),
    "population_lines": [
        (feed_id, line_no, line)
        for feed_id in (1, 2, 3, 4)
        for line_no, line in enumerate(RECORDS[feed_id:] + MALFORMED_LINES)
    ],
    "api_responses": _make_responses(),
    "index_pages": [
        (
            1,
            f"{SITE_URL}pub",
            "m/pub",
            200,
            listing(*_EDGE_CASE_LINKS, *_BODIES) + LISTING_HTML,
        ),
        (2, SITE_URL, "", 200, listing("pub/", "lost/", "loop/", "top")),
        (3, f"{_PUB_URL}sub/", "m/pub/sub/", 503, listing("pr.same", "../../island/")),
        (4, f"{SITE_URL}loop/", "m/empty", 200, listing("/", "/loop/")),
        (5, f"{SITE_URL}island/", "m/pub/", 200, listing("pr.grown", "pr.gone")),
        (6, "https://stats.example", "m/none", None, None),
        (
            -7,
            "https://other.example/",
            "m/other",
            200,
            listing(f"{SITE_URL}loop/", f"{_PUB_URL}pr.same"),
        ),
    ],
    "url_probes": [
        probe(f"{_PUB_URL}pr.same", "4", "Mon"),
        probe(f"{_PUB_URL}pr.grown", "12", "Tue"),
        probe(f"{_PUB_URL}pr.edited", "004", "Tue"),
        probe(f"{_PUB_URL}pr.touched", "7", "Tue"),
        probe(f"{_PUB_URL}pr.tagged", "99999999999999999999", "Tue", 'W/"v1"'),
        probe(f"{_PUB_URL}pr.sneaky", None, "Mon"),
        probe(f"{_PUB_URL}pr.garbled", "7, 7"),
        probe(f"{_PUB_URL}pr.dead", "4", "Mon", status=404),
        (
            f"{_PUB_URL}pr.flaky",
            None,
            "timeout",
            entries(("Content-Length", "5")),
            None,
        ),
        (f"{_PUB_URL}pr.data.0", 200, None, _DUPLICATE_HEADERS, None),
        (f"{_PUB_URL}pr.data.empty", 200, None, None, None),
        *[
            (f"{SITE_URL}hop/{n}", 200, None, None, f"{SITE_URL}hop/{n + 1}")
            for n in range(35)
        ],
        *[
            (f"{SITE_URL}{a}", None, "loop", None, f"{SITE_URL}{b}")
            for a, b in ("ab", "ba", "ca", "dd")
        ],
    ],
    "url_fetches": [
        *[(_PUB_URL + name, 1, 200, None, body) for name, body in _BODIES.items()],
        (f"{_PUB_URL}pr.flaky", 1, None, "timeout", b"partial"),
        (f"{_PUB_URL}pr.flaky", 3, 203, None, b"third"),
        (f"{_PUB_URL}pr.flaky", 4, 200, None, b"fourth"),
        *[
            (f"{_PUB_URL}pr.dead", attempt, 404, None, b"not found")
            for attempt in range(1, 6)
        ],
        *[(f"{_PUB_URL}pr.data.late", attempt, 200, None, _TSV) for attempt in (0, 6)],
        (f"{SITE_URL}island/pr.grown", 1, 200, None, b"from the island"),
        (f"{SITE_URL}island/pr.data.0", 1, 204, None, b"header alone"),
        *[
            (url, 1, 200, None, b"page")
            for url in (
                _PUB_URL,
                SITE_URL,
                f"{SITE_URL}up",
                f"{SITE_URL}top",
                f"{_PUB_URL}?C=N",
            )
        ],
    ],
    "stored_objects": [
        make_stored_object("m/pub/pr.same", b"same", _PUB_URL),
        make_stored_object("m/pub/pr.grown", b"grown", _PUB_URL),
        make_stored_object("m/pub/pr.edited", b"old!", _PUB_URL),
        make_stored_object("m/pub/pr.touched", b"touched", _PUB_URL),
        make_stored_object("m/pub/pr.tagged", b"tagged", _PUB_URL, etag='W/"v1'),
        make_stored_object("m/pub/pr.sneaky", b"AAAA", _PUB_URL),
        make_stored_object("m/pub/pr.dead", b"dead", _PUB_URL),
        make_stored_object("m/pub/pr.gone", b"same", _PUB_URL),
        make_stored_object("m/pub/", b"", _PUB_URL),
        make_stored_object("m/pub/foreign", b"same", _PUB_URL, owner="BLS"),
        make_stored_object("m/pub/sub/pr.same", b"same", f"{_PUB_URL}sub/"),
        make_stored_object("m/public//pr.same", b"same", _PUB_URL),
        make_stored_object("m/empty/pr.old", b"old", f"{SITE_URL}loop/"),
        make_stored_object("/rooted", b"rooted", SITE_URL),
        ("bare", 1, '"a-2"', at(5), None, None),
        ("parts", 1, '"a-2"', at(9), entries(source_md5="a", source_length="1"), []),
        (
            "short",
            2,
            '"b"',
            START_TIME,
            entries(source_md5="b", source_length="2", SOURCE_LENGTH="02"),
            None,
        ),
        (
            "damaged",
            3,
            '"c"',
            START_TIME,
            entries(None, source_md5="C", source_length="3"),
            None,
        ),
        ("tags", 0, '""', START_TIME, [], _EDGE_CASE_TAGS),
    ],
    "stored_bodies": [
        *[
            ("m/pub/pr.grown", b"grown"),
            ("m/pub/pr.edited", b"OLD!"),
            ("m/pub/pr.touched", b"touched"),
        ],
        *[
            ("m/pub/pr.tagged", b"tag"),
            ("m/pub/pr.dead", b""),
            ("m/pub/pr.gone", b"same"),
            ("m/pub/", b""),
        ],
        *[
            ("m/pub/pr.garbled", b"stray"),
            ("m/public//pr.same", b"same"),
            ("/rooted", b"rooted"),
            ("bare", b"x"),
        ],
        *[
            ("m", b"a file and a folder"),
            (".a/_b/" + "é" * 200, b"long"),
            ("a/x.data.0", _TSV),
            ("a/y.data.0", _TSV),
        ],
        *[
            ("a/z.data.0", b'header\n"A\t2018\tQ01\t4'),
            ("a/.data.empty", b""),
            ("a/unannounced.data.0", _TSV),
        ],
    ],
    "local_files": [
        *[
            (1, "pr.same", b"same"),
            (1, "pr.grown", b"grown"),
            (1, "pr.edited", b"old!"),
            (1, "pr.dead", b"dead"),
        ],
        *[
            (1, "pr.gone", b"gone"),
            (1, "backup/pr.same", b"copy"),
            (1, ".a/_b/ é?#%20", b""),
        ],
        (1, "pr.data.empty", b""),
        *[
            (1, "pr.data.old", _TSV),
            (3, "pr.data.0", _TSV),
            (4, "pr.old", b"old"),
            (99, "orphan.gz", b"orphan"),
        ],
    ],
    "queue_batches": [
        make_batch(
            1,
            [
                make_creation_event("a/b+c%C3%A9%2B", at(0), size=1, eTag="x"),
                make_creation_event("a/d", at(5), size=2),
            ],
        ),
        make_batch(
            1,
            [
                make_creation_event("a/b+c%C3%A9%2B", at(0), size=1, eTag="x"),
                make_creation_event("a/d", at(5), size=2),
            ],
        ),
        make_batch(
            2,
            [make_creation_event("a/d", at(14), eTag="a")],
            [make_creation_event("a/d", at(14), eTag="b")],
            [make_creation_event("a/d", at(14))],
        ),
        make_batch(
            3,
            [
                make_creation_event("a/e", at(19.01)),
                make_creation_event("bare", at(40), eTag="a-2"),
                make_creation_event("parts", at(40)),
            ],
        ),
        make_batch(
            4,
            [
                make_creation_event(
                    "short", "2025-03-09T07:45:00.0005+05:30", eTag="z"
                ),
                make_creation_event("z", "20250309T0210-0030"),
            ],
        ),
        make_batch(
            5,
            [
                make_creation_event("%EF%BF%BD", "2025-03-09T02:30:00"),
                make_creation_event("", at(0)),
            ],
        ),
        make_batch(15, [make_creation_event("/", "1969-12-31T23:59:59Z")]),
        make_batch(
            6,
            [
                make_creation_event(key, at(0))
                for key in ("%", "%zz", "%FF", "%+1", "%C3", None)
            ],
        ),
        make_batch(
            7,
            [
                make_creation_event("k", event_time)
                for event_time in ("yesterday", "2025-02-30T00:00:00Z", "2025", "")
            ],
        ),
        make_batch(
            8,
            [
                1,
                None,
                "text",
                [],
                {"s3": "flat"},
                make_creation_event("after/junk", at(1), size=3),
            ],
        ),
        make_batch(
            16,
            [
                json.dumps(make_creation_event("in/a/string", at(0))),
                make_creation_event({"x": 1}, at(0)),
                make_creation_event(7, at(0)),
            ],
        ),
        make_batch(
            9,
            [make_creation_event("k", at(0), "ObjectRemoved:Delete")],
            None,
            "",
            "{}",
            '{"Records": [',
            '{"Records": 1}',
        ),
        make_batch(
            10, json.dumps({"Records": [make_creation_event("k", at(0))]}) + " x"
        ),
        make_batch(14, json.dumps({"records": [make_creation_event("k", at(0))]})),
        make_batch(
            17,
            [
                make_creation_event(f"a/{name}.data.0", at(0), eTag="old")
                for name in "wxy"
            ],
            [make_creation_event("a/z.data.0", at(0))],
        ),
        make_batch(
            70,
            [
                make_creation_event(
                    "a/x.data.0", at(1), eTag=hashlib.md5(_TSV).hexdigest()
                ),
                make_creation_event("a/z.data.0", at(1)),
            ],
        ),
        make_batch(
            71,
            [
                make_creation_event("a/.data.empty", at(1), eTag="a-2"),
                make_creation_event("a/z.data.0", at(2), eTag="old"),
            ],
        ),
        (11, at(11), None),
        (12, at(12), []),
        (13, at(13), [None, {"message_id": None, "sent_at": None, "body": None}]),
        make_batch(
            80,
            [
                make_creation_event("a/late", at(9)),
                make_creation_event("a/d", at(5), size=2),
                make_creation_event("bare", at(39), eTag="old"),
            ],
        ),
        (81, at(81), make_batch(2, [make_creation_event("a/d", at(14), eTag="a")])[2]),
    ],
    "product_lines": [
        (file_id, line_no, line)
        for file_id in (9, 2)
        for line_no, line in enumerate(
            [
                "Product Name,Product URL,Brand",
                '"Phone, 6.1"" ""Neo""",u, Acme ,1, 2 ,+3,-4,"12,999",U1, 4.5 ,2 GB,extra',
                "",
                ",,,,,,,,U2,NaN,",
                "   ",
                '"",u,b\\,1.0,,,,,U3,5',
                "#short",
                "é,u,b,99999999999999999999,,,,,U4,5.0,",
                "x,u,b,,,,,,U5,-1e0",
                ",",
            ]
        )
    ],
    "pages": [
        (1, f"{_PUB_URL}page?x=1", listing(*_EDGE_CASE_LINKS) + LISTING_HTML),
        (2, None, listing("a", f"{SITE_URL}b")),
        (3, "no-scheme/page", listing("a")),
        (
            4,
            "http://host.example:80?q",
            listing("a") + "<!-- " + listing("in an open comment"),
        ),
        (5, SITE_URL, None),
    ],
}
