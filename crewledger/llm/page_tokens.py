"""Tokenize a web page into a sequence of tags and text runs.

Elements identified as boilerplate by their tag, role, class or id, such as menus and ads, collapse to a single tag.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Special token names that do not correspond to an HTML tag: plain text, link text and collapsed boilerplate.
WORDS, LINK_WORDS, FURNITURE = "#words", "#link words", "#furniture"

# Void elements have no end tag, inline elements do not break a line, and boilerplate elements never hold article text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp script small span "
    "strike strong style sub sup time tt u var wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog fieldset footer form header iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)

# Keywords in roles, classes and ids that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

# A class such as "has-sidebar", "comments-open" or "tag-social" describes the page or its subject, not the element.
_MODIFIER_NAMES = frozenset("category closed has no open tag with without".split())

# Tags that sites use to wrap an entire page.
_WRAPPING_TAGS = frozenset(("div", "form"))

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python refuses to parse integers with thousands of digits. Truncating to eight is safe, as that exceeds any code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag or text run. ``count`` is 1 for a tag and the word count for a text run.

    ``text`` is ``None`` at block boundaries. For a text run, ``box`` is the class or id of the nearest enclosing block
    that has one.
    """

    name: str
    count: int
    text: str | None
    box: str = ""


@dataclass(frozen=True)
class Page:
    """A tokenized page. ``declared`` is the token span that the page marks as its article or main content, if any.

    ``focus`` is the span most likely to contain the main text, which may extend beyond it. It is the declared span
    extended to its headline, falling back to the headline's column in a multi-column layout, then to the whole page.
    """

    tokens: list[Token]
    declared: range | None
    focus: range

    @classmethod
    def parse(cls, html: str) -> Page:
        html = _LONG_CHARREF_PATTERN.sub(r"&#\1", html)
        parser = _PageParser(html)
        if wrapper := parser.wrapper():
            parser = _PageParser(html, wrapper)
        outline = _Outline(parser)
        main = outline.main()
        article = outline.article(main)
        column = outline.column()
        declared = article or (
            None if main and column and len(column) < len(main) else main
        )
        focus = (
            outline.from_headline(declared)
            if declared
            else column or range(len(parser.tokens))
        )
        return cls(parser.tokens, declared, focus)


class _Outline:
    """An index of a page's word counts, headlines and articles. "Loose" tokens are those outside any article."""

    def __init__(self, parser: _PageParser) -> None:
        self._tokens = parser.tokens
        self._spans = parser.spans
        self._counts = [token.count * (token.name == WORDS) for token in parser.tokens]
        self._totals = [0, *accumulate(self._counts)]
        self._headlines = sorted(
            span.start for span in parser.spans["headline"] if span
        )
        self._articles = sorted(
            filter(None, parser.spans["article"]), key=lambda span: span.start
        )
        depth_deltas = [0] * len(self._totals)
        for span in self._articles:
            depth_deltas[span.start] += 1
            depth_deltas[span.stop] -= 1
        self._is_loose = [depth == 0 for depth in accumulate(depth_deltas)]
        self._loose_headlines = [
            index for index in self._headlines if self._is_loose[index]
        ]

    def main(self) -> range | None:
        candidates = (
            span
            for span in self._spans["main"]
            if self._has_headline(span) or self._has_most_words(span)
        )
        return max(candidates, key=self._words, default=None)

    def article(self, main: range | None) -> range | None:
        """Return the longest article with a headline in or above it, falling back to one with most of the page's words.

        Teasers and comments also use article tags, so an article with a headline must have more words than the
        non-article text in ``main`` or, without ``main``, below the first loose headline.
        """
        starts = [span.start for span in self._articles]
        under_headline = {bisect_left(starts, index) for index in self._loose_headlines}
        titled_articles = [
            span
            for i, span in enumerate(self._articles)
            if i in under_headline or self._has_headline(span)
        ]
        comparison_span = main or range(
            min(self._loose_headlines, default=len(self._tokens)), len(self._tokens)
        )
        non_article_words = sum(
            self._counts[index] for index in comparison_span if self._is_loose[index]
        )
        candidates = [
            span for span in titled_articles if self._words(span) > non_article_words
        ]
        return max(
            candidates or filter(self._has_most_words, self._articles),
            key=self._words,
            default=None,
        )

    def column(self) -> range | None:
        """Return the longest column with a headline, if its enclosing row has words in other columns."""
        column = max(
            filter(self._has_headline, self._spans["column"]),
            key=self._words,
            default=None,
        )
        rows = (
            row
            for row in self._spans["row"]
            if column and row.start < column.start < row.stop
        )
        row = min(rows, key=len, default=None)
        return column if row and self._words(row) > self._words(column) else None

    def from_headline(self, span: range) -> range:
        """Extend a span that has no headline back to the nearest preceding headline outside any article."""
        preceding = (
            []
            if self._has_headline(span)
            else [index for index in self._loose_headlines if index < span.start]
        )
        return range(max(preceding, default=span.start), span.stop)

    def _words(self, span: range) -> int:
        return self._totals[span.stop] - self._totals[span.start]

    def _has_most_words(self, span: range) -> bool:
        return 2 * self._words(span) > self._totals[-1]

    def _has_headline(self, span: range) -> bool:
        return bisect_left(self._headlines, span.start) < bisect_left(
            self._headlines, span.stop
        )


class _Element(NamedTuple):
    tag: str
    kind: str
    first_token: int
    box: str
    position: tuple[int, int]


class _PageParser(HTMLParser):
    """HTML tokenizer that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self, html: str, wrapper: tuple[int, int] | None = None) -> None:
        super().__init__()
        self.tokens: list[Token] = []
        self.spans: dict[str, list[range]] = defaultdict(list)
        self._wrapper = wrapper
        self._open: list[_Element] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [-1]
        self._furniture_depth: int | None = None
        self._hidden_words: Counter[_Element] = Counter()
        self._hiding_headlines: set[_Element] = set()
        self._hidden_articles: Counter[_Element] = Counter()
        self.feed(html)
        self.close()
        self._end_from(0)

    def wrapper(self) -> tuple[int, int] | None:
        """Return the position of a page wrapper that was misclassified as boilerplate, if any.

        A wrapper contains the headline and most of the page's words. If the page has no headline, article or main
        content elsewhere, containing exactly one article counts the same as containing the headline.
        """
        candidates = set(self._hiding_headlines)
        if not any(self.spans["article"] + self.spans["main"]) and all(
            token.name != "h1" for token in self.tokens
        ):
            single_article_elements = (
                element
                for element, count in self._hidden_articles.items()
                if count == 1
            )
            candidates.update(filter(_may_wrap_page, single_article_elements))
        total_words = self._hidden_words.total() + sum(
            token.count for token in self.tokens if token.name == WORDS
        )
        wrappers = (
            element
            for element in candidates
            if 2 * self._hidden_words[element] > total_words
        )
        return next(
            (element.position for element in wrappers if element.tag != "header"), None
        )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse an unknown ``<![...>`` as a comment, as browsers do."""
        position = self.getpos()
        try:
            return super().parse_marked_section(start, report)
        except AssertionError:
            self.lineno, self.offset = position
            return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag not in INLINE_TAGS and tag not in VOID_TAGS:
            self._end_if_innermost("p")
            if tag in ("li", "td", "option"):
                self._end_if_innermost(tag)
        is_main = tag == "main" or attributes.get("role") == "main"
        if is_main:
            # Reset the boilerplate state in case a preceding element, such as a menu, was left unclosed.
            self._furniture_depth = None
        if self._furniture_depth is None:
            is_boilerplate = (
                not is_main
                and self.getpos() != self._wrapper
                and _is_boilerplate(tag, attributes)
            )
            self._add_tag(FURNITURE if is_boilerplate else tag, tag)
            if is_boilerplate and tag not in VOID_TAGS:
                self._furniture_depth = len(self._open)
        elif tag == "article" and not _is_boilerplate(tag, attributes):
            self._hidden_articles[self._open[self._furniture_depth]] += 1
        if tag in VOID_TAGS:
            return
        kind, container = "inline", self._box()
        if tag not in INLINE_TAGS:
            container = attributes.get("class") or attributes.get("id") or container
            kind = (
                "article"
                if tag == "article"
                else "main" if is_main else self._block_kind(tag, container)
            )
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(tag, kind, len(self.tokens), container, self.getpos())
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS or tag == "p":
            self._end_if_innermost(tag)
        elif self._depths[tag]:
            self._end_from(self._depths[tag][-1])

    def handle_data(self, data: str) -> None:
        count = len(data.split())
        if self._furniture_depth is None or self._is_in_headline():
            self.tokens.append(
                Token(
                    LINK_WORDS if self._depths["a"] else WORDS, count, data, self._box()
                )
            )
        if self._furniture_depth is not None and not self.cdata_elem:
            self._hidden_words[self._open[self._furniture_depth]] += count
            if self._depths["h1"]:
                self._hiding_headlines.add(self._open[self._furniture_depth])

    def _box(self) -> str:
        return self._open[-1].box if self._open else ""

    def _block_kind(self, tag: str, container: str) -> str:
        """Classify a block. Table rows and page wrappers named after a sidebar lay out their children as columns."""
        if tag == "h1":
            return "headline"
        if tag == "tr" or (
            self.getpos() == self._wrapper and "side" in container.lower()
        ):
            return "row"
        return "column" if self._open and self._open[-1].kind == "row" else "block"

    def _is_in_headline(self) -> bool:
        """Check for an open article or main headline, which is kept even though its header is boilerplate."""
        ancestor_depths = (
            depths[-1]
            for depths in (self._depths["article"], self._depths["main"])
            if depths
        )
        h1_depths = self._depths["h1"]
        return bool(h1_depths) and any(
            depth < self._furniture_depth <= h1_depths[-1] for depth in ancestor_depths
        )

    def _end_if_innermost(self, tag: str) -> None:
        """Close an element unless it contains an open block."""
        if self._depths[tag] and self._depths[tag][-1] >= self._block_depths[-1]:
            self._end_from(self._depths[tag][-1])

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, kind, first_token, *_ = self._open.pop()
            self._depths[tag].pop()
            if tag not in INLINE_TAGS:
                self._block_depths.pop()
                self.spans[kind].append(range(first_token, len(self.tokens)))
            if self._furniture_depth is None:
                self._add_tag(tag, tag)
            elif self._furniture_depth == len(self._open):
                self._furniture_depth = None
                self._add_tag(FURNITURE, tag, count=0)

    def _add_tag(self, name: str, tag: str, count: int = 1) -> None:
        self.tokens.append(Token(name, count, "" if tag in INLINE_TAGS else None))


def _may_wrap_page(element: _Element) -> bool:
    return element.tag in _WRAPPING_TAGS and "comment" not in element.box.lower()


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    names = " ".join(
        attributes.get(attribute, "") for attribute in ("role", "class", "id")
    ).split()
    name_parts = (
        {part.lower() for part in _NAME_PARTS.findall(name)} for name in names
    )
    return any(
        parts & BOILERPLATE_NAMES and not parts & _MODIFIER_NAMES
        for parts in name_parts
    )
