"""Tokenize HTML into block tags and text, repair its nesting, and build a single-page wrapper."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from statharbor.llm.wrappers import (
    BOILERPLATE_MARKER,
    LINK,
    TEXT,
    Term,
    collapse_repeats,
)

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select video".split()
)
_LAYOUT_TAGS = frozenset("article div form main section".split())
_NON_RENDERED_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}

_HIDDEN_MARKER = "#hidden"
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion foot footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar".split()
) | {_HIDDEN_MARKER}
_ARTICLE_KEYWORDS = frozenset("article content entry post story".split())
# Elements nested deeper than this only delimit text blocks, which bounds the recursion depth over a wrapper.
_MAX_DEPTH = 60
_LINK_DENSITY_THRESHOLD = 0.7
_MAX_TAGLINE_LENGTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"(?:^|[\s\"'])(?:class|id|role|style|hidden)\b", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HASH_LIKE = re.compile(r"(?<![A-Za-z\d])[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*")
_SERIAL_NUMBER = re.compile(r"[-_]\d+\b")
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no)[-_]\S*")
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.I)


def text_hash(text: str) -> int:
    return zlib.crc32(text.encode())


def _decode_references(text: str) -> str:
    """Decode HTML character references.

    Python refuses to parse integers with thousands of digits, so overlong numeric references are first truncated to a
    length that is still invalid.
    """
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _normalize_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Space is the only printable whitespace, so most texts can skip the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _tokenize_html(source: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield `(text, tag, is_end, attributes)` for each run of text and the tag that follows it."""
    position = 0
    while match := _MARKUP_PATTERN.search(source, position):
        text = source[position : match.start()]
        tag = match[2] and match[2].lower()
        position = match.end()
        if tag in _NON_RENDERED_TAGS and not match[1] and not match[3].endswith("/"):
            end_tag = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, position)
            position = end_tag.end() if end_tag else len(source)
        yield text, (
            None if tag in _NON_RENDERED_TAGS or tag in _NO_CONTENT_TAGS else tag
        ), bool(match[1]), match[3]
    yield source[position:], None, False, ""


def _parse_name_and_keywords(attributes: str) -> tuple[str, set[str]]:
    """Return an element's name, without page-specific numbers, and the keywords in its class, id and role."""
    if not (attributes and _RELEVANT_ATTRIBUTE.search(attributes)):
        return "", set()
    values = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    keywords = {
        word.lower()
        for word in _NAME_WORD.findall(
            _HASH_LIKE.sub("", _MODIFIER_CLASS.sub("", names))
        )
    }
    if "hidden" in values or _DISPLAY_NONE.search(values.get("style", "")):
        keywords.add(_HIDDEN_MARKER)
    return _SERIAL_NUMBER.sub("", "".join(names.split()[:1]))[:40], keywords


def _is_boilerplate(tag: str, keywords: set[str], in_article: bool) -> bool:
    """Return whether an element is boilerplate. Site headers are, but an article's header holds its title."""
    if keywords & _BOILERPLATE_KEYWORDS:
        return True
    if tag == "header" or "header" in keywords:
        return not (in_article or keywords & _ARTICLE_KEYWORDS or tag in HEADING_TAGS)
    return tag in _BOILERPLATE_TAGS


@dataclass
class _OpenElement:
    """An unclosed element on the parser stack, with the page's prose length and title count when it was opened.

    `in_furniture` is set on boilerplate and its descendants. `is_opaque` is set on boilerplate that cannot later be
    reclassified as a layout container: it becomes a single term, and only its nesting is tracked.
    """

    tag: str
    term: Term
    prose_before: int
    titles_before: int
    in_furniture: bool = False
    is_opaque: bool = False


class Page:
    """A parsed page: its text `blocks` in document order, and a `wrapper` whose slots reference them by index."""

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.wrapper = Term("html")
        self._stack = [_OpenElement("html", self.wrapper, 0, 0)]
        self._open_tags = Counter()
        self._run = []
        self._linked_chars = 0
        self._in_link = False
        self._slots = []
        self._headings = []
        self._doubtful = []
        self._prose = self._free_prose = self._titles = 0
        for text, tag, is_end, attributes in _tokenize_html(source):
            if text and not self._stack[-1].is_opaque:
                self._run.append(_decode_references(text))
                self._linked_chars += self._in_link and len(self._run[-1].strip())
            if tag == "a":
                self._in_link = not is_end
            if tag in ("br", "hr"):
                self._run.append(" ")
            elif tag and is_end:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
        self._finish()

    def _start(self, tag: str, attributes: str) -> None:
        in_code = self._open_tags["pre"] and tag not in _BLOCK_TAGS
        name, keywords = _parse_name_and_keywords(
            "" if in_code or self._stack[-1].is_opaque else attributes
        )
        is_boilerplate = _is_boilerplate(
            tag, keywords, self._open_tags["article"] + self._open_tags["main"] > 0
        )
        if not (is_boilerplate or tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS):
            return
        self._end_block()
        if tag in _BLOCK_TAGS:
            while self._stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._pop()
        parent = self._stack[-1]
        term = parent.term
        can_nest = len(self._stack) < _MAX_DEPTH or (
            is_boilerplate and not term.label.startswith(BOILERPLATE_MARKER)
        )
        if can_nest and not parent.is_opaque:
            term = Term(
                BOILERPLATE_MARKER * is_boilerplate + (f"{tag}.{name}" if name else tag)
            )
            parent.term.children.append(term)
        is_opaque = parent.is_opaque or (is_boilerplate and tag not in _LAYOUT_TAGS)
        self._stack.append(
            _OpenElement(
                tag,
                term,
                self._prose,
                self._titles,
                is_boilerplate or parent.in_furniture,
                is_opaque,
            )
        )
        self._open_tags[tag] += 1
        self._titles += tag in ("h1", "main")

    def _end(self, tag: str) -> None:
        if self._open_tags[tag] or tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        if not self._stack or self._stack[-1].term is not element.term:
            element.term.children = collapse_repeats(
                element.term.children, same_page=True
            )
            if (
                element.term.label.startswith(BOILERPLATE_MARKER)
                and self._titles > element.titles_before
            ):
                self._doubtful.append((element, self._prose - element.prose_before))
        return element.tag

    def _end_block(self) -> None:
        if not self._run:
            return
        if text := _normalize_whitespace("".join(self._run)):
            slot = Term(
                LINK
                if self._linked_chars >= _LINK_DENSITY_THRESHOLD * len(text)
                else TEXT
            )
            slot.chars, slot.literals, slot.blocks = (
                len(text),
                {text_hash(text): len(text)},
                [len(self.blocks)],
            )
            element = self._stack[-1]
            prose_chars = len(text) * (slot.label == TEXT)
            element.term.children.append(slot)
            self._slots.append(slot)
            self._prose += prose_chars
            self._free_prose += 0 if element.in_furniture else prose_chars
            if element.tag in ("h1", "h2") and not element.in_furniture:
                self._headings.append(text)
            self.blocks.append(text)
        self._run, self._linked_chars = [], 0

    def _finish(self) -> None:
        """Close any open elements and fingerprint the article by its leading headings and largest slot.

        A layout container flagged as boilerplate, such as "sidebar-layout", is reclassified as content if it contains
        a title and more prose than the page has outside boilerplate.
        """
        self._end_block()
        while self._stack:
            self._pop()
        for element, prose_chars in self._doubtful:
            if element.tag in _LAYOUT_TAGS and prose_chars > max(
                self._free_prose, _MAX_TAGLINE_LENGTH
            ):
                element.term.label = element.term.label.removeprefix(BOILERPLATE_MARKER)
        largest_slot = max(
            self._slots, key=lambda slot: slot.chars, default=self.wrapper
        )
        fingerprints = [
            text_hash(
                " ".join(
                    [
                        *self._headings[:2],
                        *(self.blocks[i] for i in largest_slot.blocks[:1]),
                    ]
                )
            )
        ]
        for slot in self._slots:
            slot.witnesses = fingerprints
