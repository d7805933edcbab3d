"""Parse HTML into lines of text, dropping the parts that the markup identifies as boilerplate."""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they render: non-text, block-level and void elements.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "article blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend main "
    "menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements with optional end tags that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply responses share sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_LAYOUT_KEYWORDS = frozenset("footer form header menu nav sidebar".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A line is treated as navigation if more than this fraction of it is link text.
MAX_LINK_DENSITY = 2 / 3


class Page(NamedTuple):
    """The candidate content lines of a page, with their structural metadata.

    ``prose`` holds the line indices of plain paragraphs in declared articles, and ``headlines`` those of ``h1``
    elements. ``boxes`` and ``articles`` hold the line ranges of multi-block containers and of declared articles.
    """

    title: str
    lines: list[str]
    prose: list[int]
    headlines: list[int]
    boxes: list[tuple[int, int]]
    articles: list[tuple[int, int]]


PAGE_SCHEMA = (
    "struct<title:string, lines:array<string>, prose:array<int>, headlines:array<int>, "
    "boxes:array<array<int>>, articles:array<array<int>>>"
)


def parse_page(html: str) -> Page:
    """Parse a full page, tolerating malformed HTML. Character references are decoded and whitespace is collapsed."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page()


@dataclass(slots=True, eq=False)
class _Element:
    """Parser state for one HTML element.

    For an inline element, ``block`` is the enclosing block element. ``family`` is a grouping key shared by sibling
    sections and by siblings with the same tag and class. ``cues`` holds the matched boilerplate tags and keywords.
    """

    tag: str
    block: _Element | None = None
    family: tuple[_Element, str, str] | None = None
    unseen: bool = False
    in_link: bool = False
    in_code: bool = False
    in_article: bool = False
    is_article: bool = False
    is_styled: bool = False
    cues: frozenset[str] = frozenset()
    start: int = 0
    end: int = 0


class _Line(NamedTuple):
    text: str
    block: _Element
    is_links: bool

    @property
    def is_prose(self) -> bool:
        block = self.block
        return block.in_article and (
            block.tag == "h1" or block.tag in _PROSE_TAGS and not block.is_styled
        )

    @property
    def is_heading(self) -> bool:
        return (
            self.block.tag == "h1"
            or self.block.in_article
            and self.block.tag in _HEADING_TAGS
        )

    @property
    def is_menu(self) -> bool:
        return self.is_links and (self.block.tag == "li" or not self.is_prose)


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = [_Element("")]
        self._open_tags = Counter[str]()
        self._closed: list[_Element] = []
        self._lines: list[_Line] = []
        self._title = ""
        self._pending = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            while (
                open_tag := self._block().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_line()
            return
        element = self._describe(tag, {name: value or "" for name, value in attrs})
        if (
            tag in _BLOCK_TAGS or element.cues or element.is_article
        ) and not element.unseen:
            self._end_line()
            element.start = len(self._lines)
        else:
            element.block = self._block()
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._end_line()
            return
        while self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self._title = self._title or data
        elif not element.unseen:
            self._pending.append(data)
            if element.in_link:
                self._link_length += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, because the standard parser fails on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def page(self) -> Page:
        while self._open:
            self._close_innermost()
        content_mask = self._content_marks()
        lines = list(itertools.compress(self._lines, content_mask))
        new_index = [0, *itertools.accumulate(content_mask)]
        ranges = [
            (element, new_index[element.start], new_index[element.end])
            for element in self._closed
        ]
        ranges = [
            (element, start, end) for element, start, end in ranges if start < end
        ]
        # An article may be split across similar sibling containers, so merge them into one range.
        containers: dict[object, tuple[int, int]] = {}
        for element, start, end in ranges:
            key = element.family or element
            containers[key] = (containers[key][0] if key in containers else start, end)
        return Page(
            title=self._title.strip(),
            lines=[line.text for line in lines],
            prose=[i for i, line in enumerate(lines) if line.is_prose],
            headlines=[i for i, line in enumerate(lines) if line.block.tag == "h1"],
            boxes=sorted(
                {
                    span
                    for span in containers.values()
                    if lines[span[0]].block is not lines[span[1] - 1].block
                }
            ),
            articles=[
                (start, end) for element, start, end in ranges if element.is_article
            ],
        )

    def _block(self) -> _Element:
        return self._open[-1].block or self._open[-1]

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        element = _Element(
            tag, unseen=parent.unseen or tag in _NON_TEXT_TAGS, in_link=parent.in_link
        )
        element.in_code = parent.in_code or tag == "code"
        if tag == "section" or attributes.get("class"):
            element.family = (parent, tag, attributes.get("class", ""))
        declares_article = tag == "article"
        if attributes:
            element.unseen |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
            element.in_link |= tag == "a" and "href" in attributes
            element.is_styled = "class" in attributes
            declares_article |= attributes.get("role") == "article"
            if not element.in_code and tag not in ("html", "body", "main"):
                # Ignore heading ids, which are usually slugs of the heading text and do not indicate a role.
                element_id = "" if tag in _HEADING_TAGS else attributes.get("id", "")
                element.cues = _find_boilerplate_keywords(
                    f"{attributes.get('class', '')} {attributes.get('role', '')} {element_id}"
                )
        if tag in _BOILERPLATE_TAGS or (declares_article and parent.in_article):
            element.cues |= {tag}
        element.is_article, element.in_article = (
            declares_article and not parent.in_article,
            declares_article or parent.in_article,
        )
        return element

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.block is None:
            self._end_line()
            element.end = len(self._lines)
            if (
                element.cues
                or element.is_article
                or element.tag not in _PROSE_TAGS
                or element.end - element.start > 1
            ):
                self._closed.append(element)
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _end_line(self) -> None:
        if words := self._pending and "".join(self._pending).split():
            text = " ".join(words)
            is_link_dense = self._link_length > MAX_LINK_DENSITY * (
                len(text) - len(words) + 1
            )
            self._lines.append(_Line(text, self._block(), is_link_dense))
        self._pending, self._link_length = [], 0

    def _content_marks(self) -> list[bool]:
        """Return a mask of the lines that are not boilerplate. Headings in an article's own header are kept.

        If the page has a ``main`` element, everything after it is also boilerplate, as is everything before it except
        headlines.
        """
        boilerplate_deltas, header_deltas = (
            [0] * (len(self._lines) + 1) for _ in range(2)
        )
        main_elements = [
            element
            for element in self._closed
            if element.tag == "main" and element.start < element.end
        ]
        for element in self._furniture(main_elements):
            deltas = (
                header_deltas
                if element.in_article and element.cues == {"header"}
                else boilerplate_deltas
            )
            deltas[element.start] += 1
            deltas[element.end] -= 1
        if main_elements:
            header_deltas[0] += 1
            header_deltas[main_elements[0].start] -= 1
            boilerplate_deltas[main_elements[-1].end] += 1
        return [
            not (in_boilerplate or line.is_menu or in_header and not line.is_heading)
            for line, in_boilerplate, in_header in zip(
                self._lines,
                *map(itertools.accumulate, (boilerplate_deltas, header_deltas)),
            )
        ]

    def _furniture(self, main_elements: list[_Element]) -> Iterator[_Element]:
        """Yield the elements flagged as boilerplate, skipping content wrappers such as a form or a "sidebar-layout".

        A wrapper contains the ``main`` element, or else most of the text plus a headline or every declared article.
        """
        line_stats = [
            (len(line.text), line.block.tag == "h1", line.block.in_article)
            for line in self._lines
        ]
        prefix_sums = [
            list(itertools.accumulate(column)) for column in zip((0, 0, 0), *line_stats)
        ]
        after_main = False
        for element in self._closed:
            if element.cues and not (
                after_main and element.start <= main_elements[0].start
            ):
                length, n_headlines, n_article_lines = (
                    sums[element.end] - sums[element.start] for sums in prefix_sums
                )
                has_content = n_headlines or (
                    0 < n_article_lines == prefix_sums[2][-1]
                    and element.cues <= _LAYOUT_KEYWORDS
                )
                if not (
                    has_content
                    and 2 * length > prefix_sums[0][-1]
                    and element.tag in ("article", "div", "form")
                ):
                    yield element
            after_main = after_main or element in main_elements[-1:]


@functools.lru_cache(maxsize=4096)
def _find_boilerplate_keywords(names: str) -> frozenset[str]:
    return _BOILERPLATE_KEYWORDS.intersection(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        )
    )
