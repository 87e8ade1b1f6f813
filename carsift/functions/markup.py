"""Find elements in an HTML page by their position in the element tree.

This is the only Python code in the library that runs per page. It has no field, label or number logic:
it returns candidate elements for Spark to interpret. Like a browser, it accepts any case and quoting,
closes unclosed tags, and ignores elements in comments, scripts and templates. Unlike a browser, it
does not reopen misnested tags other than links, and does not move misplaced content out of tables.

This module is pickled by value for the executors, so it must import only the standard library.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from html import unescape
from html.entities import html5
from itertools import count
from operator import attrgetter, itemgetter
from sys import getsizeof
from typing import NamedTuple

# Element categories from the HTML standard.
_RAW_TEXT = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noembed",
    "noframes",
    "xmp",
)
_PLAIN_TEXT = ("textarea", "xmp")
_FOREIGN = ("svg", "math")
_VOID = "area base br col embed hr img input link meta param source track wbr".split()
_CHILDLESS = frozenset([*_RAW_TEXT, *_VOID, "template"]).difference(_PLAIN_TEXT)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
_BLOCKS = (
    _HEADINGS
    | _TABLE_PARTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
    )
)
_SCOPE = frozenset("caption object table td template th".split())
_ITEM_SCOPE = _BLOCKS - {"address", "div", "p"}

# A start tag implicitly closes an open element in the first set, unless one in the second set lies between them.
_IMPLIED_ENDS = {
    "a": ({"a"}, _BLOCKS),
    "body": ({"head"}, _SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    "option": ({"option"}, {"select"}),
    "tbody": ({"tbody", "thead"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>", re.ASCII)
_MARKUP = re.compile(
    "(<(?:/[a-z]++>|"
    + "".join(
        rf"{name}[\s/>].*?(?:</{name}(?=[\s/>])[^>]*>?|\Z)|" for name in _RAW_TEXT
    )
    + rf"/?[a-z]{_ATTRIBUTES}>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_OPENING = re.compile("<[a-zA-Z!?/]")
_NEEDS_CONTEXT = re.compile(
    f"<(?:{'|'.join([*_FOREIGN, *_PLAIN_TEXT, 'template'])})", re.ASCII | re.IGNORECASE
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_REFERENCE = re.compile(r"&(#?[0-9a-zA-Z]+[;=]?)")
_WHITE_SPACE = re.compile(r"[ \t\n\f\r]+")
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{8})[0-9]*")

# These limits apply only to the caches; pages of any length are parsed in full.
_LONGEST_TEMPLATE = 2_000
_REMEMBERED_CHARACTERS = 30_000_000
_TEMPLATE_BYTES = 16 << 20

# As Python objects, a page's elements can take many times its size in memory, so batches are bounded by HTML size.
_RUN_CHARACTERS = 400_000
_EMPTY_PAGE_CHARACTERS = 200

# Index of the space appended to every page's token list.
_SPACE = -1


class Selector(NamedTuple):
    """A structural element selector. Each part is a lowercase tag with an optional class, e.g. ``div.badge``.

    Attributes:
        target: the element itself.
        inside: any of its ancestors.
        parent: its parent.
        after: its previous sibling.
        label: its parent's previous sibling.
        attribute: return this attribute instead of the element's text.
        caption: its next sibling, where the two are their parent's only children.
        heading: its first child; only the text after that child is returned.

    The direct text of ``label``, falling back to ``after``, ``caption`` or ``heading``, is returned with the
    element. The wildcard ``*`` matches any tag.
    """

    target: str
    inside: str | None = None
    parent: str | None = None
    after: str | None = None
    label: str | None = None
    attribute: str | None = None
    caption: str | None = None
    heading: str | None = None


class ElementFinder:
    """Applies a fixed set of selectors to many pages.

    Each page is split into alternating text and markup tokens. Which tokens make up the matching
    elements depends only on the tag sequence, and a site's pages use few templates, so the tree
    is built once per sequence rather than once per page. Templates usually differ in only a few
    tags, so they share cached readers for elements at the same positions.
    """

    def __init__(self, selectors: Sequence[Selector]):
        self._selectors = tuple(selectors)
        self._parts = {part for selector in selectors for part in selector}
        self._tag_of = lru_cache(maxsize=10_000)(self._read_tag)
        self._shared_tag = lru_cache(maxsize=1_000)(_Tag)
        self._template = cache(self._locate)
        self._shared_reader = cache(self._counted_reader)
        self._text_of = lru_cache(maxsize=10_000)(_text)
        self._characters_seen = self._template_bytes = 0

    def find(
        self, html: str | None
    ) -> list[list[tuple[int, str, str | None, str | None]]]:
        """Return each selector's matches in document order, as (order, tag, label, text) tuples."""
        self._limit_memory(len(html or ""))
        tokens = _tokenize_html(html or "")
        tags = tuple(map(self._tag_of, tokens[1::2]))
        locate = self._template if len(tags) <= _LONGEST_TEMPLATE else self._locate
        selector_readers = locate(tags, None) or locate(
            tags, tuple(map(bool, tokens[2::2]))
        )
        tokens.append(" ")
        get_text = self._text_of
        return [
            [
                (
                    start,
                    name,
                    label_getter and get_text(label_getter(tokens)),
                    (
                        get_text(text_getter(tokens))
                        if text_getter
                        else _get_attribute(tokens[source], selector.attribute)
                    ),
                )
                for start, source, name, label_getter, text_getter in readers
            ]
            for selector, readers in zip(self._selectors, selector_readers)
        ]

    def find_in_runs(self, pages: Iterable[str | None]) -> Iterator[list]:
        """Yield the ``find`` result for every page, in batches of consecutive pages bounded by HTML size."""
        batch, num_chars = [], 0
        for html in pages:
            batch.append(self.find(html))
            num_chars += _EMPTY_PAGE_CHARACTERS + len(html or "")
            if num_chars >= _RUN_CHARACTERS:
                yield batch
                batch, num_chars = [], 0
        if batch:
            yield batch

    def close(self) -> None:
        """Clear the caches. They form a reference cycle with the finder, so a reused worker would retain them."""
        self._forget_texts()
        self._forget_templates()

    def _limit_memory(self, num_chars: int) -> None:
        self._characters_seen += num_chars
        if self._characters_seen > _REMEMBERED_CHARACTERS:
            self._forget_texts()
            self._characters_seen = num_chars
        if self._template_bytes > _TEMPLATE_BYTES:
            self._forget_templates()

    def _forget_texts(self) -> None:
        self._characters_seen = 0
        self._tag_of.cache_clear()
        self._text_of.cache_clear()

    def _forget_templates(self) -> None:
        self._template_bytes = 0
        self._template.cache_clear()
        self._shared_reader.cache_clear()

    def _counted_reader(
        self, start: int, source: int, name: str, label: tuple, text: tuple
    ) -> tuple:
        self._template_bytes += 500 + 40 * (len(label) + len(text))
        return _build_element_reader(start, source, name, label, text)

    def _read_tag(self, markup: str) -> "_Tag":
        match = _TAG.match(markup)
        if not match:
            return _NO_TAG
        name = match[2].lower()
        classes = (
            _WHITE_SPACE.split(_get_attribute(markup, "class") or "")
            if "class" in match[3].lower()
            else ()
        )
        matched_parts = self._parts.intersection(
            ["*", name, *[f"{name}.{class_name}" for class_name in classes]]
        )
        return self._shared_tag(
            name, bool(match[1]) and name != "br", frozenset(matched_parts)
        )

    def _locate(
        self, tags: Sequence["_Tag"], has_text: Sequence[bool] | None
    ) -> list[list[tuple]] | None:
        """Return a reader for each matching element, grouped by selector.

        ``has_text`` flags the tags that are followed by text. It is only needed for pages with an
        unclosed link; for those, the result is None if it is not provided.
        """
        tree = _ElementTree(tags, has_text)
        selector_readers = []
        is_cacheable = len(tags) <= _LONGEST_TEMPLATE
        build_reader = self._shared_reader if is_cacheable else _build_element_reader
        if is_cacheable:
            self._template_bytes += 300 + 8 * (len(tags) + len(has_text or ()))
        if tree.reopened and has_text is None:
            return None
        for selector in self._selectors:
            selector_readers.append([])
            label_rules = [
                (pattern, getter)
                for part, getter in _LABELS.items()
                if (pattern := getattr(selector, part))
            ]
            for element in tree.named:
                if selector.target in element.tag.answers_to and _matches_selector(
                    element, selector, label_rules
                ):
                    label = (
                        tuple(_direct_text_indices(label_rules[0][1](element)))
                        if label_rules
                        else ()
                    )
                    start = (
                        element.first_child.end if selector.heading else element.start
                    )
                    text = (
                        ()
                        if selector.attribute
                        else tuple(tree.pieces(start, element.end))
                    )
                    selector_readers[-1].append(
                        build_reader(
                            element.start,
                            element.source,
                            element.tag.opens,
                            label,
                            text,
                        )
                    )
        if is_cacheable:
            self._template_bytes += sum(map(getsizeof, selector_readers))
        return selector_readers


def _build_element_reader(
    start: int, source: int, name: str, label: tuple, text: tuple
) -> tuple:
    """Return an element's position, start tag index and name, plus getters for its label and text tokens, if any."""
    return (
        start,
        source,
        name,
        itemgetter(*label) if label else None,
        itemgetter(*text) if text else None,
    )


class _Tag:
    """A parsed start or end tag: its effect on the tree and the selector parts it matches."""

    __slots__ = ("opens", "closes", "ends", "spaced", "answers_to")

    def __init__(self, name: str | None, is_end_tag: bool, matched_parts: frozenset):
        self.opens = None if is_end_tag else name
        self.closes = name if is_end_tag and name not in ("body", "html") else None
        self.spaced = self.opens in _BLOCKS or self.opens == "br"
        self.answers_to = matched_parts
        self.ends = [_IMPLIED_ENDS[name]] if self.opens in _IMPLIED_ENDS else []
        if self.opens in _BLOCKS:
            self.ends.append(({"p"}, _SCOPE))
        if self.opens in _HEADINGS:
            self.ends.append((_HEADINGS, _BLOCKS))
        if self.closes:
            scope_tags = (
                {"table"}
                if name == "table" or name in _TABLE_PARTS
                else _SCOPE if name in _BLOCKS else _BLOCKS
            )
            self.ends.append((_HEADINGS if name in _HEADINGS else {name}, scope_tags))


_NO_TAG = _Tag(None, False, frozenset())


class _Element:
    """A tree node spanning tokens ``start`` to ``end``, with its start tag at token index ``source``."""

    __slots__ = (
        "tag",
        "source",
        "start",
        "end",
        "within",
        "parent",
        "previous",
        "first_child",
        "last_child",
    )

    def __init__(self, tag: _Tag, source: int, start: int, parent: "_Element | None"):
        self.tag = tag
        self.source = source
        self.parent = parent
        self.start = self.end = start
        self.previous = self.first_child = self.last_child = None
        self.within = frozenset()
        if parent:
            self.within = (
                parent.within | parent.tag.answers_to
                if parent.tag.answers_to
                else parent.within
            )
            self.previous, parent.first_child, parent.last_child = (
                parent.last_child,
                parent.first_child or self,
                self,
            )


class _ElementTree:
    """A page's element tree. ``named`` lists the elements that match any selector part, in document order."""

    def __init__(self, tags: Sequence[_Tag], has_text: Sequence[bool] | None):
        self.named = []
        self.reopened = False
        self._spaced = set()
        self._stack = [_Element(_NO_TAG, -1, -1, None)]
        self._depths = defaultdict(list)
        active_link = None
        for index, tag in zip(count(1, 2), tags):
            num_closed = (
                1
                if tag.closes and tag.closes == self._stack[-1].tag.opens
                else self._count_ended(tag.ends)
            )
            self._close(num_closed, index)
            if tag.spaced or (tag.closes == "p" and not num_closed):
                self._spaced.add(index + 1)
            if active_link and (
                (tag.opens or tag.closes) == "a" or (tag.opens or tag.closes) in _SCOPE
            ):
                active_link = None
            # Reopen an implicitly closed link around the next inline element or text.
            if (
                active_link
                and tag.opens
                and tag.opens not in _BLOCKS
                and tag.opens not in _RAW_TEXT
            ):
                self._reopen(active_link, index)
            if tag.opens:
                element = self._open(tag, index, index)
                active_link = element if tag.opens == "a" else active_link
            if active_link and (has_text is None or has_text[index // 2]):
                self._reopen(active_link, index)
        self._close(len(self._stack) - 1, 2 * len(tags) + 1)

    def pieces(self, start: int, end: int) -> list[int]:
        """Return the indices of the text tokens between two tags, inserting a space wherever a block starts."""
        indices = [_SPACE]
        for index in range(start + 1, end, 2):
            indices += [_SPACE, index] if index in self._spaced else [index]
        return indices

    def _open(self, tag: _Tag, source: int, index: int) -> _Element:
        element = _Element(tag, source, index, self._stack[-1])
        if tag.answers_to:
            self.named.append(element)
        if tag.opens not in _CHILDLESS:
            self._depths[tag.opens].append(len(self._stack))
            self._stack.append(element)
        return element

    def _reopen(self, link: _Element, index: int) -> None:
        if not self._depths["a"]:
            self.reopened = True
            self._open(link.tag, link.source, index)

    def _close(self, num_elements: int, index: int) -> None:
        for _ in range(num_elements):
            element = self._stack.pop()
            element.end = index
            self._depths[element.tag.opens].pop()

    def _count_ended(self, closing_rules: list[tuple]) -> int:
        """Count the innermost open elements that a tag closes, without scanning the stack."""
        num_open = len(self._stack)
        for names, scope_tags in closing_rules:
            depth = self._innermost(names, num_open)
            if depth and (
                depth == num_open - 1 or depth >= self._innermost(scope_tags, num_open)
            ):
                num_open = depth
        return len(self._stack) - num_open

    def _innermost(self, names: frozenset, depth_limit: int) -> int:
        max_depth = 0
        for name in names:
            if (depths := self._depths.get(name)) and depths[0] < depth_limit:
                max_depth = max(max_depth, depths[bisect_left(depths, depth_limit) - 1])
        return max_depth


def _tokenize_html(html: str) -> list[str]:
    """Split a page into alternating text and markup tokens.

    A few elements change how their content is parsed. In SVG and MathML, ``/>`` closes an element and a
    title is ordinary text. ``<textarea>`` content is plain text, and ``<template>`` content is dropped.
    """
    if not _NEEDS_CONTEXT.search(html):
        return _MARKUP.split(html)
    tokens = []
    offset = 0
    foreign_depth = 0
    template_depth = 0
    while opening := _OPENING.search(html, offset):
        tag = _TAG.match(html, opening.start())
        name, depth_delta = (tag[2].lower(), -1 if tag[1] else 1) if tag else ("", 0)
        if (
            depth_delta > 0
            and (foreign_depth or name in _FOREIGN)
            and name not in _BLOCKS
            and tag[3].endswith("/")
        ):
            markup = [tag[0], "", f"</{name}>"]
            end = tag.end()
            depth_delta = 0
        elif foreign_depth and name == "title":
            markup, end = [tag[0]], tag.end()
        else:
            markup_match = _MARKUP.match(html, opening.start())
            markup = [markup_match[0]]
            end = markup_match.end()
            if depth_delta > 0 and name in _PLAIN_TEXT:
                markup = [
                    tag[0],
                    re.sub(rf"(?i)</{name}[^>]*>?\Z", "", html[tag.end() : end]),
                    f"</{name}>",
                ]
        if not template_depth:
            tokens += [html[offset : opening.start()], *markup]
        offset = end
        foreign_depth = (
            max(foreign_depth + depth_delta, 0) if name in _FOREIGN else foreign_depth
        )
        template_depth = (
            max(template_depth + depth_delta, 0)
            if name == "template"
            else template_depth
        )
    return [*tokens, "" if template_depth else html[offset:]]


def _find_label_element(element: _Element) -> _Element | None:
    last_child = element.parent.last_child
    return (
        last_child if last_child.previous is element and not element.previous else None
    )


# Maps each selector part that can supply a label to a getter for the corresponding element.
_LABELS = {
    "label": attrgetter("parent.previous"),
    "after": attrgetter("previous"),
    "caption": _find_label_element,
    "heading": attrgetter("first_child"),
}


def _matches_selector(
    element: _Element, selector: Selector, label_rules: list[tuple]
) -> bool:
    if selector.parent and selector.parent not in element.parent.tag.answers_to:
        return False
    for pattern, getter in label_rules:
        if (
            not (label_element := getter(element))
            or pattern not in label_element.tag.answers_to
        ):
            return False
    return not selector.inside or selector.inside in element.within


def _direct_text_indices(element: _Element) -> list[int]:
    """Return the indices of an element's own text tokens, excluding those of its descendants."""
    reversed_indices = []
    end = element.end
    child = element.last_child
    while child:
        reversed_indices += range(end - 1, child.end, -2)
        if child.tag.opens == "br":
            reversed_indices.append(_SPACE)
        end, child = child.start, child.previous
    return [_SPACE, *range(element.start + 1, end, 2), *reversed(reversed_indices)]


def _text(pieces: Sequence[str]) -> str:
    text = "".join(pieces)
    if "&" in text:
        text = "".join(map(_unescape_text, pieces))
    return _WHITE_SPACE.sub(" ", text).strip(" ")


def _get_attribute(markup: str, name: str) -> str | None:
    for key, *value_groups in _ATTRIBUTE.findall(_TAG.match(markup)[3]):
        if key.lower() == name:
            return _REFERENCE.sub(_unescape_attribute_reference, "".join(value_groups))
    return None


def _unescape_text(text: str) -> str:
    return unescape(_LONG_NUMBER.sub(r"&#\1", text))


def _unescape_attribute_reference(reference: re.Match) -> str:
    """Decode a character reference, leaving query parameters such as ``&copy=1`` unchanged."""
    return (
        _unescape_text(reference[0])
        if reference[1][0] == "#"
        else html5.get(reference[1], reference[0])
    )
