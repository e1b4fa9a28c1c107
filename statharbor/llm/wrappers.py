"""Wrapper induction: infer union-free regular expressions over HTML tokens by aligning pages.

A wrapper is a sequence of terms. A term is a text slot, an element (start tag, inner sequence and end tag) or a bare
group, and may be optional or repeated; alternation is not supported. A single page is a wrapper that matches only
itself. Aligning two wrappers generalises them at each mismatch, following Crescenzi, Mecca and Merialdo (2001):
differing texts become a slot, a subsequence that repeats its neighbour becomes a repeated group, and any other
subsequence becomes optional.
"""

import json
from collections.abc import Callable, Iterator, Sequence

TEXT, LINK, GROUP = "#text", "#link", "()"
# Label prefix for elements that are boilerplate rather than article content.
BOILERPLATE_MARKER = "!"
# A text is template text if it appears in its slot on every page with that slot, across at least this many articles.
MIN_SUPPORT = 3
# Above this size, a host's final wrapper omits terms seen on only one page. They can be recovered from that page.
MAX_TERMS = 2000

# Without a class these tags carry no semantics, so matching them also requires similar content.
_PLAIN_CONTAINERS = frozenset(
    {"div", "section", "table", "tbody", "tr", "td", "ul", "center", GROUP}
)
_LOOKAHEAD = 24
_MAX_GROUP_LENGTH = 4


class Term:
    """A wrapper node with its page count (`pages`), occurrence count (`times`) and character count (`chars`).

    For a slot, `literals` maps the hash of each text common to all of its pages to that text's length, and
    `witnesses` identifies a few of the articles on those pages. `blocks` holds the indices of a single page's texts
    in the slot and is not serialized. For any other term, `chars` counts the variable prose of its pruned children.
    """

    def __init__(self, label: str):
        self.label = label
        self.children: list[Term] = []
        self.optional = self.repeated = False
        self.pages = self.times = 1
        self.chars = 0
        self.literals: dict[int, int] = {}
        self.witnesses: list[int] = []
        self.blocks: list[int] = []

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        body = (
            self.label
            if self.is_slot
            else inner if self.label == GROUP else f"<{self.label}>{inner}</>"
        )
        quantifier = (("", "?"), ("+", "*"))[self.repeated][self.optional]
        return f"({body}){quantifier}" if quantifier else body

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def is_slot(self) -> bool:
        return self.label in (TEXT, LINK)

    @property
    def template_texts(self) -> dict[int, int]:
        return self.literals if len(self.witnesses) >= MIN_SUPPORT else {}

    def members(self) -> list["Term"]:
        """Return the children, recursively flattening groups."""
        return [
            term
            for child in self.children
            for term in (child.members() if child.label == GROUP else [child])
        ]


def _label_paths(term: Term, depth: int = 3) -> set[str]:
    """Return the label paths under a term, up to `depth` levels deep."""
    if not depth:
        return set()
    return {
        f"{child.label}/{path}"
        for child in term.members()
        for path in _label_paths(child, depth - 1) or [""]
    }


def alike(left: Term, right: Term, measure: Callable[[int, int], int] = min) -> bool:
    """Return whether two terms can represent the same part of a template.

    Labels must match. Plain containers must also share most label paths of the smaller term (with `measure=min`).
    """
    if left.label != right.label:
        return False
    if left.label not in _PLAIN_CONTAINERS:
        return True
    left_paths = _label_paths(left)
    right_paths = _label_paths(right)
    return left_paths == right_paths or 2 * len(left_paths & right_paths) > measure(
        len(left_paths), len(right_paths)
    )


def _is_repetition(left: Term, right: Term) -> bool:
    """Return whether adjacent terms are repeats: like `alike`, but measuring overlap against the larger term."""
    return alike(left, right, max)


def _find_resync_point(
    left: Sequence[Term], right: Sequence[Term], i: int, j: int
) -> tuple[int, int] | None:
    """Return the smallest skips from `i` and `j` that reach a match, or None if there is none within `_LOOKAHEAD`."""
    for total_skip in range(min(_LOOKAHEAD, len(left) - i + len(right) - j - 1)):
        for left_skip in range(
            min(total_skip, len(left) - i - 1), max(-1, total_skip - len(right) + j), -1
        ):
            if alike(left[i + left_skip], right[j + total_skip - left_skip]):
                return left_skip, total_skip - left_skip
    return None


def align(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two sequences, yielding matched pairs and pairing each unmatched term with None."""
    i = j = 0
    while i < len(left) and j < len(right):
        if alike(left[i], right[j]):
            yield left[i], right[j]
        elif (skip := _find_resync_point(left, right, i, j)) is None:
            yield from ((left[i], None), (None, right[j]))
        else:
            yield from ((term, None) for term in left[i : i + skip[0]])
            yield from ((None, term) for term in right[j : j + skip[1]])
            i, j = i + skip[0], j + skip[1]
            yield left[i], right[j]
        i, j = i + 1, j + 1
    yield from ((term, None) for term in left[i:])
    yield from ((None, term) for term in right[j:])


def _wrap_matching_groups(terms: list[Term], other_terms: Sequence[Term]) -> list[Term]:
    """Group each subsequence that matches the body of a group in `other_terms`, so the two can be aligned."""
    for body in [
        other.children
        for other in other_terms
        if other.label == GROUP and len(other.children) > 1
    ]:
        terms, start = list(terms), 0
        while (stop := start + len(body)) <= len(terms):
            if all(map(alike, terms[start:stop], body)):
                terms[start:stop] = [_as_group(terms[start:stop])]
            start += 1
    return terms


def generalise(term: Term, other: Term, same_page: bool = False) -> Term:
    """Merge `other` into `term` in place so that it matches both. `other` is consumed and must not be reused."""
    children, mismatched = [], False
    for left, right in align(
        _wrap_matching_groups(term.children, other.children),
        _wrap_matching_groups(other.children, term.children),
    ):
        children.append(
            generalise(left, right, same_page) if left and right else left or right
        )
        if not (left and right):
            children[-1].optional, mismatched = True, mismatched or left is None
    term.children = collapse_repeats(children, same_page) if mismatched else children
    term.optional, term.repeated = (
        term.optional or other.optional,
        term.repeated or other.repeated,
    )
    term.times, term.chars = term.times + other.times, term.chars + other.chars
    if same_page:
        term.literals.update(other.literals)
        term.blocks += other.blocks
    else:
        term.pages += other.pages
        term.literals = {
            text_hash: length
            for text_hash, length in term.literals.items()
            if text_hash in other.literals
        }
        term.witnesses = sorted({*term.witnesses, *other.witnesses})[:MIN_SUPPORT]
    return term


def _as_group(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    group = Term(GROUP)
    group.children, group.pages = terms, max(term.pages for term in terms)
    return group


def _collapse_trailing_repeat(terms: list[Term], same_page: bool) -> bool:
    """Collapse trailing terms that repeat the preceding terms or group, in place. Return whether `terms` changed."""
    for width in range(1, min(_MAX_GROUP_LENGTH, len(terms) // 2) + 1):
        first = terms[-2 * width : -width]
        second = terms[-width:]
        if all(map(_is_repetition, first, second)):
            terms[-2 * width :] = [
                generalise(_as_group(first), _as_group(second), same_page)
            ]
            terms[-1].repeated = True
            return True
    for width in range(2, min(_MAX_GROUP_LENGTH, len(terms) - 1) + 1):
        group, tail = terms[-width - 1], terms[-width:]
        if (
            group.label == GROUP
            and len(group.children) == width
            and all(map(_is_repetition, group.children, tail))
        ):
            terms[-width - 1 :] = [generalise(group, _as_group(tail), same_page)]
            return True
    return False


def collapse_repeats(terms: Sequence[Term], same_page: bool) -> list[Term]:
    collapsed = []
    for term in terms:
        collapsed.append(term)
        while len(collapsed) > 1 and _collapse_trailing_repeat(collapsed, same_page):
            pass
    return collapsed


def is_record(term: Term) -> bool:
    """Return whether a term is a list entry such as a comment or teaser: repeated, multi-part and not a section."""
    if not (
        term.repeated
        and term.tag in ("article", "div", "li")
        and len(term.children) > 1
    ):
        return False
    first = next(iter(term.members()), term)
    return not (
        first.tag in ("h2", "h3")
        and any(child.label == TEXT for child in first.children)
    )


def variable_prose(term: Term) -> float:
    """Count characters across all pages, excluding boilerplate, links and template text.

    A list of records counts as one average-sized record per page.
    """
    if term.label == TEXT:
        return max(0, term.chars - term.pages * sum(term.template_texts.values()))
    if term.label.startswith(BOILERPLATE_MARKER):
        return 0
    total = term.chars + sum(map(variable_prose, term.children))
    return total * term.pages / term.times if is_record(term) else total


def _count_terms(term: Term) -> int:
    return 1 + sum(map(_count_terms, term.children))


def prune(wrapper: Term) -> Term:
    """Drop single-page subtrees beyond the `MAX_TERMS` budget in place, adding their prose count to the parent.

    Terms shared by multiple pages are always kept, so no template text is lost.
    """
    shared_terms = [wrapper]
    for term in shared_terms:
        shared_terms.extend(child for child in term.children if child.pages > 1)
    budget = MAX_TERMS - len(shared_terms)
    for term in shared_terms:
        children, term.children = term.children, []
        for child in children:
            if child.pages > 1 or (budget := budget - _count_terms(child)) >= 0:
                term.children.append(child)
            else:
                term.chars += variable_prose(child)
    return wrapper


def to_json(wrapper: Term, is_partial: bool = False) -> str:
    """Serialize a wrapper, pruning it first unless `is_partial`, since unmerged pages may still share any term."""

    def serialize_term(term: Term) -> list:
        stats = [
            term.pages,
            term.times,
            term.chars,
            list(term.literals.items()),
            term.witnesses,
        ]
        return [term.label, term.optional, term.repeated, *stats, term.children]

    return json.dumps(
        wrapper if is_partial else prune(wrapper),
        default=serialize_term,
        separators=(",", ":"),
    )


def from_json(text: str) -> Term:
    def deserialize_term(fields: list) -> Term:
        label, *attributes, children = fields
        term = Term(label)
        (
            term.optional,
            term.repeated,
            term.pages,
            term.times,
            term.chars,
            literals,
            term.witnesses,
        ) = attributes
        term.literals, term.children = dict(literals), [
            deserialize_term(child) for child in children
        ]
        return term

    return deserialize_term(json.loads(text))
