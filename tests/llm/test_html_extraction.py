import html
import re

import pytest

from statharbor.llm import queries, wrappers
from statharbor.llm.html_extraction import (
    BROADCAST_BYTES,
    extract_main_text,
    extract_page_text,
)
from statharbor.llm.html_pages import Page, text_hash
from statharbor.llm.tables import SCHEMAS
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, physical_plan

# Synthetic site templates. `title` and `body` form the article; everything else is boilerplate.
MENU_HTML = "".join(
    f'<a href="/{name}">{name}</a> | ' for name in ("Homepage", "Archives", "Contacts")
)
LEGAL_NOTICE = (
    "All rights are reserved by the owners of this site, who accept no liability for anything. "
    * 4
)
TEMPLATES = {
    "semantic": (
        "<body><header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{aside}</aside><footer>{legal}</footer></article><section id=comments>{comments}</section></main>"
        "<form><label>Mail</label><input name=a><button>Send</button></form><script>if (a<b) x='</p>'</script>"
    ),
    "named": (
        '<div class="page sidebar-layout"><div id=topMenu>{menu}</div>'
        '<div class="post has-comments n-{number}"><h1>{title}</h1>'
        '<div class="entry">{body}<div class="ad-slot">{aside}</div></div></div><div class=sidebar>{aside}</div></div>'
        '<div class="comment-list">{comments}</div><div style="display: none">{aside}</div>'
    ),
    "opaque": (
        "<div class=q>{menu}</div><div class=z><div class=k><p>{aside}</p></div><div class=m><h1>{title}</h1>{body}"
        "<p>Thank you for reading; do come back tomorrow.</p></div>"
        "<div class=r>{comments}</div></div><div class=f>{legal}</div>"
    ),
    "nameless": "<div>{menu}</div><div><h2>{title}</h2>{body}</div><div><h3>Said</h3>{comments}</div><div>{legal}",
    "flat": "<div class=q>{menu}</div><h1>{title}</h1><div class=m>{body}</div><div>{comments}</div><p>{legal}",
    "inset": "<article><h1>{title}</h1>{body}<div class=x7>{aside}</div><div>{comments}</div></article>{legal}",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{aside}<tr><td>{legal}</table>",
}


def render_page(template, page_number):
    """Return the HTML of a synthetic page and its expected main text."""
    title = generate_text(page_number, 5)
    paragraphs = [
        generate_text(f"{page_number}.{n}", 30 + n) for n in range(2 + page_number % 4)
    ]
    comments_html = "".join(
        f"<div><h4>{generate_text(n + page_number, 1)}</h4><p>{generate_text(f'{n}/{page_number}', 25)}</p></div>"
        for n in range(page_number % 7)
    )
    template_vars = {
        "menu": MENU_HTML,
        "legal": LEGAL_NOTICE,
        "aside": generate_text(-page_number - 1, 12),
        "comments": comments_html,
        "number": page_number,
    }
    source = TEMPLATES[template].format(
        title=title,
        body="".join(f"<p>{text}" for text in paragraphs) + "</p>",
        **template_vars,
    )
    return source, " ".join([title, *paragraphs])


def infer_and_round_trip(*sources):
    wrapper = Page(sources[0]).wrapper
    for source in sources[1:]:
        wrapper = wrappers.generalise(wrapper, Page(source).wrapper)
    return wrappers.from_json(wrappers.to_json(wrapper))


def test_generalises_mismatches_to_slots_optional_terms_and_repeated_groups():
    wrapper = infer_and_round_trip(
        "<h1>a</h1><dl><dt>b<dd>c</dl>",
        "<h1>d</h1><h2>e</h2><dl><dt>f<dd>g<dt>h<dd>i<dt>j<dd>k</dl>",
    )
    assert (
        str(wrapper)
        == "<html><h1>#text</>(<h2>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_host_wrapper_extracts_each_article(template):
    pages = [render_page(template, page_number) for page_number in range(12)]
    wrapper = infer_and_round_trip(*(source for source, _ in pages))
    assert [extract_page_text(source, wrapper) for source, _ in pages] == [
        text for _, text in pages
    ]


@pytest.mark.parametrize("template", ["semantic", "named"])
def test_removes_labelled_boilerplate_without_host_wrapper(template):
    assert all(
        extract_page_text(source) == text
        for source, text in (
            render_page(template, page_number) for page_number in range(12)
        )
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("plain &amp;amp; &eacute;&#233;&#xE9; a < b", "plain &amp; ééé a < b"),
        (
            "<P title='>'>in<b>line</B> <a href=x>link</a>,\n\t then<br>break<p>next<!-- <p>no",
            "inline link, then break next",
        ),
        (
            "<article><ul><li>one<li><a>two</a></ul><pre><i class=comment>c</i>  d</pre></div></article>",
            "one two c d",
        ),
        ("<nav>menu</nav><footer>legal</footer><style>p {", ""),
        ("<div>" * 5_000 + "deep<nav>menu</nav>" + "</span>" * 5_000, "deep"),
        ("<div><p>" + "<" * 50_000, "<" * 50_000),
        (f"<p class={'x' * 200_000}>&#{'0' * 5_000}65; &#{'9' * 5_000};", "A \ufffd"),
    ],
    ids=range(7),
)
def test_markup_is_repaired_and_decoded(source, text):
    assert (
        extract_page_text(source)
        == extract_page_text(source, infer_and_round_trip(source, source))
        == text
    )


def test_wrapper_size_is_bounded_and_oversized_page_is_fully_extracted():
    names = [
        "".join(chr(97 + int(digit)) for digit in str(number))
        for number in range(10_000, 13_000)
    ]
    source = "<article>" + "".join(f"<p class=x{name}>{name}" for name in names)
    wrapper = infer_and_round_trip(source)
    assert str(wrapper).count("</>") <= wrappers.MAX_TERMS
    assert extract_page_text(source, wrapper) == " ".join(names)


@pytest.mark.parametrize(
    "paragraph, count", [("<p>{text}", 400), ("<p class=x{n}>{text}", 2_100)]
)
def test_removes_repeated_notice_from_long_pages_across_partitions(
    spark, paragraph, count
):
    # Pick a synthetic notice that comes last in both page order and hash order.
    notice = max(
        (f"Thank you for reading issue {n}." for n in range(1_000)), key=text_hash
    )
    rows, expected = [], []
    for page_number in range(4):
        texts = [generate_text(f"{page_number}.{n}", 6) for n in range(count)]
        body = "".join(paragraph.format(n=n, text=text) for n, text in enumerate(texts))
        rows.append(
            (
                page_number,
                f"http://long.example/{page_number}",
                f"<article>{body}<p>{notice}",
            )
        )
        expected.append((*rows[-1][:2], " ".join(texts)))
    pages_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, len(rows)), SCHEMAS["pages"]
    )
    assert_rows(extract_main_text(pages_df), expected)


def test_pruned_page_specific_terms_still_contribute_weight():
    texts = [
        [generate_text(f"{page_number}.{n}", 6) for n in range(700)]
        for page_number in range(4)
    ]
    bodies = [
        "".join(f"<p id=p{page_number}x{n}>{text}" for n, text in enumerate(paragraphs))
        for page_number, paragraphs in enumerate(texts)
    ]
    sources = [
        f"<div class=k>{generate_text(page_number, 12)}</div><div class=m>{body}</div>"
        for page_number, body in enumerate(bodies)
    ]
    wrapper = infer_and_round_trip(*sources)
    assert str(wrapper).count("</>") <= wrappers.MAX_TERMS
    assert [extract_page_text(source, wrapper) for source in sources] == [
        " ".join(paragraphs) for paragraphs in texts
    ]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_edge_case_pages_and_hosts(spark, broadcast_bytes):
    long_text = generate_text(1, 150_000)
    cases = [
        (
            f"https://{'ONE' if n % 2 else 'one'}.example:80/{n}",
            *render_page("opaque", n),
        )
        for n in range(40)
    ]
    cases += [("http://copies.example/", *render_page("semantic", 1))] * 5 + [
        ("http://one.example/a", None, ""),
        ("x", "", ""),
    ]
    cases += [
        (None, *render_page("named", 2)),
        ("http://one.example/long", f"<main><p>{long_text}", long_text),
    ]
    rows = [(i // 2 or None, url, source) for i, (url, source, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["pages"]))
    extracted_df = extract_main_text(pages_df, broadcast_bytes=broadcast_bytes)
    assert ("SortMergeJoin" in physical_plan(extracted_df)) == (broadcast_bytes == 0)
    assert_rows(extracted_df, [(*row[:2], case[2]) for row, case in zip(rows, cases)])


def test_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMAS["pages"])).isEmpty()


def test_query_returns_article_text(spark, generated):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (
            row.page_id,
            row.url,
            extract_article_text(row.html),
            len(extract_article_text(row.html)),
        )
        for row in generated.rows("pages")
    ]
    assert_rows(queries.page_articles(spark, generated.path), expected)
