"""Parse possibly malformed HTML into a flat sequence of tags and text in one linear pass."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Tag names from the HTML standard, grouped by layout and parsing rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)


@dataclass(eq=False)
class Element:
    """An HTML element. `block` is the nearest enclosing block-level element, possibly itself."""

    name: str
    attributes: str
    parent: Element | None
    block: Element = field(init=False)

    def __post_init__(self) -> None:
        self.block = (
            self.parent.block if self.parent and self.name not in BLOCK_TAGS else self
        )


@dataclass
class Page:
    """A parsed page, with its `elements` (root first) and parse `events` in document order.

    An event is (element, text) for a direct text child, or (element, None) for a start or end tag.
    """

    elements: list[Element]
    events: list[tuple[Element, str | None]]


def parse_page(html: str) -> Page:
    """Parse a page, dropping comments, scripts and styles and decoding character references.

    Missing end tags are inferred as in browsers, and unmatched end tags are ignored.
    """
    current = Element("html", "", None)
    page, open_tag_counts = Page([current], []), Counter()

    def close_element(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            page.events.append((current, None))
            open_tag_counts[current.name] -= 1
            current = current.parent

    parts = iter([None, None, None, None, *_MARKUP.split(html.removeprefix("\ufeff"))])
    for _, closing_slash, name, attributes, text in zip(
        parts, parts, parts, parts, parts
    ):
        name = name and name.lower()
        if name and not closing_slash:
            while name in _IMPLICITLY_CLOSED_BY.get(current.block.name, ()):
                close_element(current.block)
            element = Element(name, attributes, current)
            page.elements.append(element)
            page.events.append((element, None))
            if name not in _VOID_TAGS and not _is_self_closing(attributes):
                open_tag_counts[name] += 1
                current = element
        elif name and open_tag_counts[name]:
            element = current
            while element.name != name:
                element = element.parent
            close_element(element)
        if text:
            page.events.append((current, _decode_entities(text)))
    return page


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _decode_entities(text: str) -> str:
    # Avoid Python's digit limit for int parsing; a valid code point needs at most seven digits.
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
