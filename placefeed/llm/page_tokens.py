"""Tokenization of a page into words and tags, with the features that determine their weights.

One feature is the zone: a token's position relative to the element that likely holds the article.
The other is its context: a heading, a paragraph, a link-only block, and so on. Boilerplate (page
furniture), such as a menu or an advert, counts as a single tag with no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from placefeed.llm.html_parsing import BLOCK_TAGS, HEADING_TAGS, Element, parse_page

WORD, TAG = "word", "tag"
MARKED = "marked"
UNMARKED = "unmarked"
LIKELY = "likely"
UNLIKELY = "unlikely"
OPEN = "open"
LINK = "link"
HEADING = "heading"
PARAGRAPH = "paragraph"
OTHER = "other"
FURNITURE = "furniture"
TOKEN_CONTEXTS = (LINK, HEADING, PARAGRAPH, OTHER, FURNITURE)

# Tag names, ARIA roles and common class and id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article articlebody entry post story".split())
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_IDENTIFYING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
# Modifiers such as "has-sidebar" or "tag-cookies" do not describe the element itself.
_MODIFIER = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]", re.I)
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_FLAG = re.compile(r"\shidden(?![\w-])", re.I)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Minimum fraction of the text that an element needs to be an article candidate.
_MIN_SHARE = 0.25
_MIN_MENU_LINKS = 3


class Token(NamedTuple):
    """A tag or a run of `count` words, in or just before the text block at index `block`."""

    feature: tuple[str, str, str]  # WORD or TAG, zone, context
    count: int
    block: int


class Layout:
    """A parsed page: its text `blocks`, and its tokens zoned relative to an article element."""

    def __init__(self, html: str | None) -> None:
        page = parse_page(html or "")
        self._elements = page.elements
        self._names = {
            e: _extract_attribute_words(e.attributes)
            for e in page.elements
            if e.attributes
        }
        in_link = self._subtrees(e for e in page.elements if _is_link(e))
        events = [
            (e, text, len(text.split()) if text else 0) for e, text in page.events
        ]
        self._own_words = Counter()
        for element, _, word_count in events:
            if word_count and element not in in_link:
                self._own_words[element] += word_count
        unlinked_blocks = {element.block for element in self._own_words}
        self._link_blocks = {element.block for element in in_link} - unlinked_blocks
        self._furniture = self._subtrees(self._furniture_roots())
        self._words, self._with_headline = self._totals(self._furniture)
        self._runs, self.blocks = self._read(events)

    def tokens(self) -> list[Token]:
        """Return tokens zoned by the most reliable article signal available."""
        return self.marked_tokens() or self.guessed_tokens() or self.open_tokens()

    def marked_tokens(self) -> list[Token]:
        """Return tokens zoned by the element explicitly marked up as the article, if any."""
        article = self._marked_article()
        return self._tokens(article, MARKED, UNMARKED) if article else []

    def guessed_tokens(self) -> list[Token]:
        """Return tokens zoned by the article inferred from text density, unless it is the body."""
        article = self._guessed_article()
        is_specific = article and article.name not in ("html", "body")
        return self._tokens(article, LIKELY, UNLIKELY) if is_specific else []

    def open_tokens(self) -> list[Token]:
        """Return all tokens in the OPEN zone, without locating the article."""
        return self._tokens(self._elements[0], OPEN, OPEN)

    def _tokens(
        self, article: Element, inside_zone: str, outside_zone: str
    ) -> list[Token]:
        in_article = self._subtrees([article])
        return [
            Token(
                (kind, inside_zone if element in in_article else outside_zone, context),
                count,
                block,
            )
            for element, kind, context, count, block in self._runs
        ]

    def _read(
        self, events: list[tuple[Element, str | None, int]]
    ) -> tuple[list[tuple], list[str]]:
        """Convert parser events into token runs and the text of each block, which may be empty."""
        runs, blocks = [], [[]]
        for element, text, word_count in events:
            if text is None and element.parent not in self._furniture:
                is_break = element.name == "br"
                is_blank_line = is_break and runs and runs[-1][0].name == "br"
                if (element.name in BLOCK_TAGS or is_blank_line) and blocks[-1]:
                    blocks.append([])
                elif is_break:
                    blocks[-1].append(" ")
                runs.append((element, TAG, self._setting(element), 1, len(blocks) - 1))
            elif text is not None and element not in self._furniture:
                blocks[-1].append(text)
                if word_count:
                    runs.append(
                        (
                            element,
                            WORD,
                            self._setting(element),
                            word_count,
                            len(blocks) - 1,
                        )
                    )
        return runs, [" ".join("".join(parts).split()) for parts in blocks]

    def _setting(self, element: Element) -> str:
        if element in self._furniture:
            return FURNITURE
        if element.block in self._link_blocks:
            return LINK
        if element.block.name in HEADING_TAGS:
            return HEADING
        return PARAGRAPH if element.block.name in _PARAGRAPH_TAGS else OTHER

    def _furniture_roots(self) -> Iterator[Element]:
        """Yield elements whose markup indicates boilerplate, except those that wrap the article."""
        word_counts, with_headline = self._totals(set())
        half_page_words = word_counts[self._elements[0]] / 2
        with_main = _with_ancestors(
            e for e in self._elements if e.name in ("body", "main")
        )
        with_article = _with_ancestors(e for e in self._elements if e.name == "article")
        in_article = self._subtrees(filter(self._article_rank, self._elements))
        in_code = self._subtrees(e for e in self._elements if e.name in ("code", "pre"))
        for element in self._elements[1:]:
            keywords = self._names.get(element, ())
            is_header = element.name == "header" or "header" in keywords
            is_boilerplate = (
                element.name in _BOILERPLATE_TAGS
                or (is_header and element not in in_article)
                or (
                    element not in in_code
                    and not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
                )
                or _is_hidden(element.attributes)
            )
            has_content = (
                element in with_article or word_counts[element] > half_page_words
            )
            if is_boilerplate and not (
                element in with_main or (element in with_headline and has_content)
            ):
                yield element

    def _marked_article(self) -> Element | None:
        """Return the highest-ranked element marked up as an article, excluding teasers."""
        root = self._elements[0]
        min_words = _MIN_SHARE * self._words[root] if root in self._with_headline else 0
        candidates = [
            (rank, element in self._with_headline, self._words[element], -index)
            for index, element in enumerate(self._elements)
            if (rank := self._article_rank(element)) and element not in self._furniture
            if self._words[element] >= min_words
            or (rank > 2 and element in self._with_headline)
        ]
        return self._elements[-max(candidates)[-1]] if candidates else None

    def _article_rank(self, element: Element) -> int:
        """Score how explicitly an element is marked up as the article, from 0 to 3."""
        keywords = self._names.get(element, ())
        if element.name == "article":
            return 3
        if element.name in (
            "div",
            "section",
            "td",
        ) and not _ARTICLE_KEYWORDS.isdisjoint(keywords):
            return 2
        return int(element.name == "main")

    def _guessed_article(self) -> Element | None:
        """Return the innermost element with a headline and enough text, else the most text-dense.

        A headline that is separate from the text and comes with a menu is treated as the site name.
        """
        container_words = Counter()
        for element, word_count in self._own_words.items():
            if element not in self._furniture:
                container_words[element.block.parent or element] += word_count
        if not container_words:
            return None
        ((densest, max_words),) = container_words.most_common(1)
        with_headline = (
            e for e in reversed(self._elements) if e in self._with_headline
        )
        if candidate := next(
            (e for e in with_headline if self._words[e] >= _MIN_SHARE * max_words), None
        ):
            links = (self._link_blocks - self._furniture) & self._subtrees([candidate])
            has_child_headline = any(
                e.name == "h1" and e.parent is candidate for e in self._elements
            )
            if has_child_headline or len(links) < _MIN_MENU_LINKS:
                return candidate
        signature = densest.parent, densest.name, densest.attributes
        large_containers = (
            element
            for element, word_count in container_words.items()
            if word_count >= _MIN_SHARE * max_words
        )
        has_matching_siblings = (
            sum((e.parent, e.name, e.attributes) == signature for e in large_containers)
            > 1
        )
        return densest.parent if has_matching_siblings else densest

    def _totals(self, excluded: set[Element]) -> tuple[Counter, set[Element]]:
        """Return subtree word counts (without links or headings) and the elements with an h1."""
        word_counts = Counter(
            {
                element: count
                for element, count in self._own_words.items()
                if element not in excluded and element.block.name not in HEADING_TAGS
            }
        )
        for element in reversed(self._elements[1:]):
            if element in word_counts:
                word_counts[element.parent] += word_counts[element]
        headlines = (e for e in self._elements if e.name == "h1" and e not in excluded)
        return word_counts, _with_ancestors(headlines)

    def _subtrees(self, roots: Iterable[Element]) -> set[Element]:
        found = set(roots)
        for element in self._elements if found else ():
            if element.parent in found:
                found.add(element)
        return found


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the lowercased words in an element's class, id, role and itemprop attributes."""
    names = (
        name
        for value in _IDENTIFYING_ATTRIBUTE.findall(attributes)
        for name in value.strip("\"'").split()
    )
    non_modifiers = (name for name in names if not _MODIFIER.search(name))
    return {
        word.lower() for name in non_modifiers for word in _ATTRIBUTE_WORD.findall(name)
    }


def _is_link(element: Element) -> bool:
    return element.name == "a" and "href" in element.attributes.lower()


def _is_hidden(attributes: str) -> bool:
    return bool(attributes) and bool(
        _HIDDEN_STYLE.search(attributes)
        or _HIDDEN_FLAG.search(_QUOTED.sub("", attributes))
    )
