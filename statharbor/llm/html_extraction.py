"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

The wrapper records which texts belong to the site template and where the site usually places its prose. Each page is
aligned with the wrapper, the article element is located using those host-level weights, and the text of its variable
slots is returned.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
)

from statharbor.llm.columns import text_bytes
from statharbor.llm.html_pages import HEADING_TAGS, Page, text_hash
from statharbor.llm.wrappers import (
    BOILERPLATE_MARKER,
    LINK,
    TEXT,
    Term,
    align,
    alike,
    from_json,
    generalise,
    is_record,
    to_json,
    variable_prose,
)
from statharbor.operators.joins import salted_join
from statharbor.sources.workspace import materialize

# Maximum number of host wrappers a task holds in memory before flushing.
MAX_HOSTS_IN_MEMORY = 500
# A host's partial wrappers are first merged in this many salt buckets, so that no single task receives all of them.
SALTS_PER_HOST = 16
# Wrappers up to this total size are broadcast, which avoids shuffling the pages.
BROADCAST_BYTES = 32 << 20

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "dl", "ol", "ul", "figure"}
_RICH_CONTENT_TAGS = frozenset({"blockquote", "figure", "pre", "table"})
# An element is minor if its weight is below this fraction of the highest weight among its siblings.
_MINOR_WEIGHT_RATIO = 0.2


def extract_host(url: Column | str) -> Column:
    """Return the lower-cased host of a URL, or null if it has none."""
    return nullif(
        lower(regexp_extract(url, r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:]*)", 1)),
        lit(""),
    )


def _merge_wrappers_by_host(
    df: DataFrame, parse: Callable[[str], Term], is_partial: bool
) -> DataFrame:
    """Merge each partition's `(host, source)` rows by host, returning serialized wrappers with the same schema."""

    def to_record_batch(wrappers: dict[str, Term]) -> pa.RecordBatch:
        serialized = [
            to_json(wrapper, is_partial).encode() for wrapper in wrappers.values()
        ]
        return pa.record_batch({"host": list(wrappers), "source": serialized})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers = {}
        for batch in batches:
            for host, source in zip(batch["host"].to_pylist(), batch["source"]):
                if host not in wrappers and len(wrappers) == MAX_HOSTS_IN_MEMORY:
                    yield to_record_batch(wrappers)
                    wrappers = {}
                parsed = parse(source.as_py().decode(errors="replace"))
                wrappers[host] = (
                    generalise(wrappers[host], parsed) if host in wrappers else parsed
                )
        if wrappers:
            yield to_record_batch(wrappers)

    return df.mapInArrow(merge_partition, "host string, source binary")


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Infer one JSON `wrapper` per `host` from all of its pages. Only wrappers are shuffled, not pages."""
    sources = pages.select(
        extract_host(url_column).alias("host"),
        col(html_column).cast("binary").alias("source"),
    )
    wrappers = _merge_wrappers_by_host(
        sources.dropna(), lambda source: Page(source).wrapper, is_partial=True
    )
    for salt_columns in ([pmod(F.hash("source"), lit(SALTS_PER_HOST))], []):
        repartitioned = wrappers.repartition(
            "host", *salt_columns
        ).sortWithinPartitions("host", "source")
        wrappers = _merge_wrappers_by_host(
            repartitioned, from_json, is_partial=bool(salt_columns)
        )
    return wrappers.select("host", col("source").cast("string").alias("wrapper"))


class _Match:
    """A page term (`own`) paired with its aligned host wrapper term (`known`), or with itself if there is none."""

    def __init__(self, own: Term, known: Term):
        self.own = own
        self.known = known
        self.tag = own.tag
        self.is_prose = own.is_slot or self.tag in _PROSE_TAGS

    @cached_property
    def children(self) -> list["_Match"]:
        host_terms = self.known.members()
        return [
            _Match(
                page_term,
                host_term
                or next(
                    (term for term in host_terms if alike(term, page_term)), page_term
                ),
            )
            for host_term, page_term in align(host_terms, self.own.members())
            if page_term and not page_term.label.startswith(BOILERPLATE_MARKER)
        ]

    @cached_property
    def weight(self) -> float:
        """The average amount of variable prose per page that the host has in this term."""
        return variable_prose(self.known) / self.known.pages

    @cached_property
    def holds_title(self) -> bool:
        return self.weight > 0 and (
            self.tag == "h1" or any(child.holds_title for child in self.children)
        )

    @cached_property
    def holds_article(self) -> bool:
        is_article = (
            self.tag in ("article", "main")
            and not self.own.repeated
            and not is_record(self.known)
        )
        return is_article or any(child.holds_article for child in self.children)

    def holds(self, predicate: Callable[["_Match"], bool]) -> bool:
        return predicate(self) or any(child.holds(predicate) for child in self.children)


def _is_continuation(core: _Match, sibling: _Match) -> bool:
    """Return whether `sibling` continues `core` as more prose, a similar container or a prose-heavy container."""
    if sibling.is_prose or sibling.tag == "table":
        return (
            sibling.weight > 0
            if core.is_prose
            else sibling.weight >= _MINOR_WEIGHT_RATIO * core.weight > 0
        )
    prose_weight = sum(child.weight for child in sibling.children if child.is_prose)
    return (
        2 * prose_weight >= core.weight > 0
        or sibling.own.label != sibling.tag
        and alike(core.own, sibling.own)
    )


def _is_boilerplate_box(box: _Match, core: _Match) -> bool:
    """Return whether a container within or after the body is a comment list or a small, named plain-text box."""
    if box.tag not in ("article", "div", "section") or box.holds(
        lambda node: node.tag in _RICH_CONTENT_TAGS
    ):
        return False
    is_small = (
        box.own.label != box.tag and box.weight < _MINOR_WEIGHT_RATIO * core.weight
    )
    return is_small or box.holds(lambda node: is_record(node.known))


def _select_article_parts(match: _Match, in_article: bool = False) -> list[_Match]:
    """Return the descendants of `match` that make up the article.

    The core child is the one containing an `article` or `main` element, falling back to the one containing the title
    and then to the one with the highest weight. The article spans from the title before the core to the last sibling
    that continues it, or covers a whole `article` element.
    """
    if not (children := match.children):
        return []
    max_weight = max(child.weight for child in children)
    in_article = in_article or match.tag == "article"
    significant = [
        child for child in children if child.weight >= _MINOR_WEIGHT_RATIO * max_weight
    ]
    with_article = [
        child
        for child in children
        if child.holds_article and (child in significant or child.holds_title)
    ]
    with_title = [
        child for child in significant if child.holds_title and not child.is_prose
    ]
    core = max(
        children if in_article else with_article or with_title or children,
        key=lambda child: child.weight,
    )
    is_standalone = core in with_article and not in_article
    body_indices = [
        i
        for i, child in enumerate(children)
        if child is core or not is_standalone and _is_continuation(core, child)
    ]
    title_indices = (
        []
        if core.holds_title
        else [i for i in range(body_indices[0]) if children[i].holds_title]
    )
    span = (
        range(len(children))
        if in_article
        else range((title_indices or body_indices[:1])[-1], body_indices[-1] + 1)
    )

    parts, body_index_set = [], set(body_indices)
    for i in span:
        child = children[i]
        if child is core and not (core.is_prose or core.known.repeated):
            parts += _select_article_parts(core, in_article)
        elif (
            i in body_index_set
            or i < body_indices[0]
            or not _is_boilerplate_box(child, core)
        ):
            parts.append(child)
    return parts


def _iter_content_blocks(
    match: _Match, page: Page, keep_links: bool = False
) -> Iterator[int]:
    """Yield the block indices of a term, skipping template text and the links of link-dense elements."""
    if not match.own.is_slot:
        slots = (term for term in match.known.members() if term.is_slot)
        net_text_chars = sum(
            -slot.chars if slot.label == LINK else slot.chars for slot in slots
        )
        for child in match.children:
            yield from _iter_content_blocks(
                child, page, keep_links=match.is_prose or net_text_chars >= 0
            )
    elif match.own.label == TEXT or keep_links:
        template_hashes = match.known.template_texts
        yield from (
            i
            for i in match.own.blocks
            if not (template_hashes and text_hash(page.blocks[i]) in template_hashes)
        )


def extract_page_text(source: str, wrapper: Term | None = None) -> str:
    """Extract the article text of one page. `wrapper` defaults to the one built from this page alone."""
    page = Page(source)
    parts = _select_article_parts(_Match(page.wrapper, wrapper or page.wrapper))
    return " ".join(
        page.blocks[block]
        for block in sorted(
            i for part in parts for i in _iter_content_blocks(part, page)
        )
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per page with its id, URL and article `text`, with blocks joined by single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed, and
    character references are decoded. `wrappers` from an earlier `infer_wrappers` call may be reused. They are
    broadcast if they fit in `broadcast_bytes`; otherwise pages are shuffled by host, with skewed hosts salted across
    tasks.

    Pages are parsed in full regardless of length or nesting depth, and null or empty HTML gives an empty text. A page
    without a host uses its own single-page wrapper. Null and duplicate ids are allowed, and duplicates of an article
    do not cause it to be treated as template text. Other columns are ignored, and empty input gives empty output.
    """

    @arrow_udf("string")
    def extract(sources: pa.Array, wrapper_json: pa.Array) -> pa.Array:
        encoded = wrapper_json.dictionary_encode()
        parsed = [from_json(text) for text in encoded.dictionary.to_pylist()]
        row_wrappers = (
            None if i is None else parsed[i] for i in encoded.indices.to_pylist()
        )
        texts = (
            extract_page_text(source.as_py().decode(errors="replace"), wrapper)
            for source, wrapper in zip(sources, row_wrappers)
        )
        return pa.array(texts, pa.string())

    if wrappers is None:
        wrappers = materialize(
            infer_wrappers(pages, url_column, html_column), "wrappers"
        )
    rows = pages.select(id_column, url_column, text_bytes(html_column)).toDF(
        "id", "url", "html"
    )
    rows = rows.withColumn("host", extract_host("url"))
    if (
        wrappers.agg(F.sum(octet_length("host") + octet_length("wrapper"))).first()[0]
        or 0
    ) <= broadcast_bytes:
        joined = rows.join(broadcast(wrappers), "host", "left")
    else:
        # Force a sort-merge join: wrappers compress so well that their files can look small enough to broadcast.
        joined = salted_join(
            rows, wrappers, "host", ["id", "url"], "left", hint="merge"
        )
    return joined.select("id", "url", extract("html", "wrapper")).toDF(
        id_column, url_column, "text"
    )
