"""Extract selected elements from an HTML page. This is the only per-row Python in page ingestion.

Parsing accepts any input. As in a browser, unclosed elements are closed at the end of the page and
truncated trailing markup is dropped.
"""

import re
import sys
from bisect import bisect_left
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import attrgetter

from tickerloom.market import PLACEHOLDER_TITLE

_COMMENT_PATTERN = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
_CLASS_TOKEN_PATTERN = re.compile(r"\S+", re.ASCII)

# Numeric character references far outside the Unicode range, which HTMLParser may fail to convert.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Fast path for markup that needs no decoding or error recovery: text, then an end or start tag.
# Text-only elements are matched whole. Elements that may contain raw text are left to HTMLParser.
_SIMPLE_MARKUP_PATTERN = re.compile(
    r"""
    (?P<text> [^<&]*+ )
    (?: </ (?P<ended> [a-z][a-z0-9]*+ ) >
      | < (?! script | style | title | textarea | xmp | iframe | no | plaintext )
        (?P<started> [a-z][a-z0-9]*+ ) (?P<attributes> (?: [ ][a-z-]++="[^"<&]*+" )*+ ) >
        (?: (?P<content> [^<&]*+ ) </ (?P=started) > )?
    )
    """,
    re.VERBOSE,
)
_SIMPLE_ATTRIBUTE_PATTERN = re.compile(r' ([a-z-]+)="([^"]*)"')

_TRACKED_TAGS = ("title", "div", "table", "tr", "th", "td")

# In HTML, a new cell or row implicitly closes the previous one.
_IMPLIED_END_TAGS = {"tr": ("tr",), "th": ("th", "td"), "td": ("th", "td")}


@dataclass(frozen=True)
class Selectors:
    """Site-specific ``div`` classes, table ids, and the page title served for unknown keys."""

    label_class: str = "details"
    value_class: str = "value"
    ownership_id: str = "chartTable"
    earnings_id: str = "formattedSalesAndEarningTable"
    placeholder_title: str = PLACEHOLDER_TITLE


@dataclass
class _Element:
    """An HTML element whose text is the ``[start:end]`` slice of the page's text fragments."""

    name: str
    attributes: dict[str, str | None]
    start: int
    end: int = sys.maxsize

    def holds(self, elements: list["_Element"]) -> list["_Element"]:
        key = attrgetter("start")
        first = bisect_left(elements, self.start, key=key)
        return elements[first : bisect_left(elements, self.end, first, key=key)]

    def has_class(self, class_name: str) -> bool:
        classes = self.attributes.get("class") or ""
        return class_name in classes and class_name in _CLASS_TOKEN_PATTERN.findall(
            classes
        )


class _PageParser(HTMLParser):
    """Collect a page's text fragments and its tracked elements, by tag and in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.pieces: list[str] = []
        self.found = {name: [] for name in _TRACKED_TAGS}
        self._open_by_name = {name: [] for name in _TRACKED_TAGS}
        self._all_open: list[_Element] = []
        # Append "<" to flush trailing text, since ``close`` is quadratic on some malformed pages.
        self.feed(
            _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html) + "<"
        )

    def texts_of(self, elements: list[_Element]) -> list[str]:
        return [
            "".join(self.pieces[element.start : element.end]).strip()
            for element in elements
        ]

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in ("script", "style"):
            self.pieces.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in self.found:
            element = self._add_element(tag, attrs, "")
            self._open_by_name[tag].append(element)
            self._all_open.append(element)

    handle_startendtag = handle_starttag

    def _add_element(
        self, tag: str, attrs: list[tuple[str, str | None]], text: str
    ) -> _Element:
        for name in _IMPLIED_END_TAGS.get(tag, ()):
            if self._open_by_name[name]:
                self.handle_endtag(name)
        # Keep the first of duplicate attributes. Each element adds a fragment so starts are unique.
        element = _Element(
            tag, dict(reversed(attrs)) if attrs else {}, len(self.pieces)
        )
        self.pieces.append(text)
        self.found[tag].append(element)
        return element

    def handle_endtag(self, tag: str) -> None:
        open_elements = self._open_by_name.get(tag)
        open_tables = self._open_by_name["table"]
        # An end tag inside a table cannot close an element outside it.
        if open_elements and not (
            open_tables and open_tables[-1].start > open_elements[-1].start
        ):
            start = open_elements[-1].start
            while self._all_open and self._all_open[-1].start >= start:
                self._open_by_name[self._all_open.pop().name].pop().end = len(
                    self.pieces
                )

    def parse_starttag(self, start: int) -> int:
        """Consume simple markup on a regex fast path to avoid HTMLParser's per-tag overhead."""
        pos = start
        while match := _SIMPLE_MARKUP_PATTERN.match(self.rawdata, pos):
            pos = match.end()
            text, end_tag, start_tag, raw_attrs, content = match.groups()
            if text:
                self.pieces.append(text)
            if end_tag:
                self.handle_endtag(end_tag)
            elif start_tag in self.found:
                attrs = (
                    _SIMPLE_ATTRIBUTE_PATTERN.findall(raw_attrs) if raw_attrs else []
                )
                if content is None:
                    self.handle_starttag(start_tag, attrs)
                else:
                    element = self._add_element(start_tag, attrs, content)
                    element.end = len(self.pieces)
            elif content:
                self.pieces.append(content)
        return pos if pos > start else super().parse_starttag(start)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line and column tracking, which is not needed here."""
        return end

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Terminate comments as browsers do, unlike older versions of HTMLParser."""
        comment = _COMMENT_PATTERN.match(self.rawdata, start)
        return comment.end() if comment else -1

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` sections, which can raise in older versions of HTMLParser."""
        return self.parse_bogus_comment(start)


def parse_page(html: str | None, selectors: Selectors) -> dict:
    """Extract the title, the summary labels and values, and both tables' headers and cells."""
    parser = _PageParser(html or "")
    elements = parser.found
    get_texts = parser.texts_of
    page = {"title": next(iter(get_texts(elements["title"][:1])), None)}
    for field, class_name in ("labels", selectors.label_class), (
        "label_values",
        selectors.value_class,
    ):
        page[field] = get_texts(
            [div for div in elements["div"] if div.has_class(class_name)]
        )
    for field, table_id in ("ownership", selectors.ownership_id), (
        "earnings",
        selectors.earnings_id,
    ):
        table = next(
            (t for t in elements["table"] if t.attributes.get("id") == table_id), None
        )
        page[f"{field}_headers"] = table and get_texts(table.holds(elements["th"]))
        page[f"{field}_cells"] = table and [
            get_texts(row.holds(elements["td"]))
            for row in table.holds(elements["tr"])[1:]
        ]
    return page
