import re
from collections import Counter
from functools import cache
from html.parser import HTMLParser

from tests.brute_force import group_by

_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def hrefs(html):
    links = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a" and dict(attributes).get("href"):
                links.append(dict(attributes)["href"])

    AnchorParser().feed(html or "")
    return links


def _remove_dot_segments(path):
    """Remove "." and ".." segments from a path, following RFC 3986, section 5.2.4."""
    output = []
    while path:
        if path.startswith(("../", "./")) or path in (".", ".."):
            path = path.partition("/")[2]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path, output = "/" + path[4:], output[:-1]
        else:
            output.append(re.match("/?[^/]*", path)[0])
            path = path[len(output[-1]) :]
    return "".join(output)


def resolve_url(base_url, href):
    """Resolve an href against a base URL, following RFC 3986, section 5.2.2."""
    scheme, authority, path, query, fragment = _URL_PATTERN.fullmatch(href).groups("")
    base_scheme, base_authority, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base_url
    ).groups("")
    if scheme or authority:
        return (
            (scheme or base_scheme)
            + authority
            + _remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return (
            base_scheme + base_authority + base_path + (query or base_query) + fragment
        )
    if not path.startswith("/"):
        path = (
            "/"
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1]
        ) + path
    return base_scheme + base_authority + _remove_dot_segments(path) + query + fragment


def is_successful(row):
    return row is not None and row.status is not None and row.status < 400


def base_of(page):
    return page.base_url.removesuffix("/") + "/"


def is_valid_listing(page):
    return is_successful(page) and page.html is not None


def listing_hrefs(page):
    return hrefs(page.html) if is_valid_listing(page) else []


def _resolve_file_links(links, base_url):
    file_hrefs = [href for href in links if not href.endswith("/")]
    return [
        (position, href.split("/")[-1], base_url and resolve_url(base_url, href))
        for position, href in enumerate(file_hrefs)
    ]


@cache
def catalog(data):
    pages = data.rows("index_pages")
    return [
        (page.mirror_id, *link)
        for page in pages
        for link in _resolve_file_links(listing_hrefs(page), base_of(page))
    ]


def counts(data):
    for page in data.rows("index_pages"):
        names = [name for _, name, _ in _resolve_file_links(listing_hrefs(page), None)]
        yield page.mirror_id, is_valid_listing(page), len(names), len(set(names))


def collisions(data):
    for key, links in group_by(catalog(data), lambda link: (link[0], link[2])).items():
        last_url = links[-1][3]
        yield from (
            (*key, url, last_url, n)
            for url, n in Counter(link[3] for link in links).items()
            if url != last_url
        )


def scraped(data):
    for page in data.rows("pages"):
        scheme, authority, *_ = _URL_PATTERN.fullmatch(page.url or "").groups("")
        root_url = f"{scheme}{authority}/" if scheme and authority[2:] else None
        yield from (
            (page.page_id, *link)
            for link in _resolve_file_links(hrefs(page.html), root_url)
        )


def crawl(data):
    pages = data.rows("index_pages")
    pages_by_base_url = group_by(pages, base_of)
    nearest_roots = {}
    queue = [
        (0, page.mirror_id, page)
        for page in pages
        if re.fullmatch(r"[a-z]+://[^/?#]+/", base_of(page))
    ]
    for depth, root_id, page in queue:
        if (
            page.mirror_id not in nearest_roots
            or (depth, root_id) < nearest_roots[page.mirror_id]
        ):
            nearest_roots[page.mirror_id] = depth, root_id
            for href in listing_hrefs(page):
                if href.endswith("/") and href not in ("../", "./"):
                    queue.extend(
                        (depth + 1, root_id, linked_page)
                        for linked_page in pages_by_base_url[
                            resolve_url(base_of(page), href)
                        ]
                    )
    return [
        (page.mirror_id, *nearest_roots.get(page.mirror_id, (None, None)))
        for page in pages
    ]
