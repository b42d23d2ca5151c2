"""Check parsing of individual HTML pages. All markup here, valid or malformed, is synthetic."""

import time
from html.parser import HTMLParser
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_market import write_tables
from tickerloom.operators.page_scan import Selectors, _PageParser, parse_page
from tickerloom.plans.page_loads import extract_pages


def scan(html: str | None) -> dict:
    return parse_page(html, Selectors())


@pytest.mark.parametrize(
    ("html", "values"),
    [
        ("<DIV title='a > b' CLASS=value>1</DIV>", ["1"]),
        ('<div class = "right\tvalue">&nbsp;<b>1 &amp;lt;</b> 2 </div>', ["1 &lt; 2"]),
        (
            '<div class="value-box">1</div><div class="Value">2</div><p class="value">3</p>',
            [],
        ),
        ('<div data-class="value" title="class=value">1</div>', []),
        ('<div class="value">a<div class="value">b</div>c</div>', ["abc", "b"]),
        ('<div class="value">a<!-- </div> --><script>"</div>"</script>b</div>', ["ab"]),
        (
            '<style><div class="value">1</div></style><a href="<div class=value>">2</a>',
            [],
        ),
        ('<div class="value">1 < 2 <3</div>', ["1 < 2 <3"]),
        ('</div></td><div class="value">cut off <spa', ["cut off"]),
        (
            "<!--><div class=value>1</div><!-- x --!><div class=value>2</div><!-- y -->",
            ["1", "2"],
        ),
        ("<a href=/q?x='y><div class=value>1</div>", ["1"]),
        ("<![if x]><![?]><div class=value/ class=x /><div class=value />R&D", ["R&D"]),
    ],
)
def test_extracts_text_from_divs_with_value_class(html, values):
    assert scan(html)["label_values"] == values


def test_uses_first_title_and_first_matching_table():
    table = (
        "<table id=chartTable><tr><th>{}</th></tr><tr></tr><tr><td></td></tr></table>"
    )
    page = scan(
        f"<title> A </title><title>B</title>{table.format('x')}{table.format('y')}"
    )
    assert (page["title"], page["ownership_headers"]) == ("A", ["x"])
    assert page["ownership_cells"] == [[], [""]]
    assert page["earnings_headers"] is page["earnings_cells"] is None


def test_parses_rows_and_cells_without_end_tags():
    page = scan(
        "<div><table id=chartTable><tr><th>a<th>b<tr><td>1</div><td>2<tr><td>3</table>after"
    )
    assert (page["ownership_headers"], page["ownership_cells"]) == (
        ["a", "b"],
        [["1", "2"], ["3"]],
    )


class ValueCollector(HTMLParser):
    """Reference parser that collects the text of value divs using the standard library."""

    def __init__(self, html: str):
        super().__init__()
        self.values, self._open = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self._open.append([])
            if "value" in (dict(attrs).get("class") or "").split():
                self.values.append(self._open[-1])

    def handle_endtag(self, tag):
        if tag == "div" and self._open:
            self._open.pop()

    def handle_data(self, data):
        for texts in [] if self.cdata_elem else self._open:
            texts.append(data)


DIVS = ["<div>", '<div class="a value">', "<DIV\nCLASS=value id='>'>", "<div class>"]
TAGS = [
    "</div>",
    "</DIV >",
    "<span class=value>",
    "</span>",
    "<br/>",
    "<!DOCTYPE html>",
]
NON_CONTENT_FRAGMENTS = [
    "<!-- <div class=value> -->",
    "<script>a</div></script>",
    "<STYLE media=all>b</style>",
]
TEXTS = ["text", " ", "&amp;", "&#47;", "> "]
MALFORMED_FRAGMENTS = ["<", "</", "<!--", "<script", "<a b='", "&#", "9" * 5000]
TABLE_TAGS = ["<table id=chartTable>", "<tr>", "<td>"]

WELL_FORMED_FRAGMENT = st.sampled_from(DIVS + TAGS + NON_CONTENT_FRAGMENTS + TEXTS)
ANY_FRAGMENT = (
    WELL_FORMED_FRAGMENT
    | st.sampled_from(MALFORMED_FRAGMENTS + TABLE_TAGS)
    | st.text(max_size=3)
)


@given(st.lists(WELL_FORMED_FRAGMENT, max_size=25).map("".join))
@settings(max_examples=400, deadline=None, database=None)
def test_parser_matches_stdlib_parser(html):
    expected = ["".join(texts).strip() for texts in ValueCollector(html).values]
    assert scan(html)["label_values"] == expected


@given(st.lists(ANY_FRAGMENT, max_size=25).map("".join))
@settings(max_examples=400, deadline=None, database=None)
def test_parser_handles_arbitrary_input(html):
    assert scan(html).keys() == scan(None).keys()


SIMPLE_FRAGMENTS = [
    *[
        '<table id="chartTable">',
        "<table></table>",
        "</table>",
        "<tr></tr>",
        "</tr>",
        "</td>",
    ],
    *[
        "<td>1</td>",
        "<td></td>",
        "<th>",
        "<th>Mar-24</th>",
        "<b>x</b>",
        "<title>",
        "</title>",
    ],
    *[
        '<div class="value" class="details">',
        '<div id="a>b" class="details">',
        '<div class="">',
    ],
    *[
        '<div class="val&#117;e">',
        '<div class="value"/>',
        "<script>",
        "</script>",
        '<a b="',
    ],
]


@given(
    st.none()
    | st.lists(ANY_FRAGMENT | st.sampled_from(SIMPLE_FRAGMENTS), max_size=40).map(
        "".join
    )
)
@settings(max_examples=600, deadline=None, database=None)
def test_fast_path_matches_stdlib_tag_parsing(html):
    with patch.object(_PageParser, "parse_starttag", HTMLParser.parse_starttag):
        expected = scan(html)
    assert scan(html) == expected


def test_only_irregular_tags_fall_back_to_stdlib_parser():
    rows = '<tr><td class="name">Promoters</td><td>51%</td></tr>' * 50
    original_parse = HTMLParser.parse_starttag
    with patch.object(
        HTMLParser, "parse_starttag", autospec=True, side_effect=original_parse
    ) as parse_spy:
        page = scan(f'<table id="chartTable"><tr><TH>Owner</TH></tr>{rows}</table>')
    assert page["ownership_headers"] == ["Owner"]
    assert page["ownership_cells"] == [["Promoters", "51%"]] * 50
    assert parse_spy.call_count == 1


def test_oversized_character_reference_becomes_replacement_character():
    assert scan(f"<title>a&#{'9' * 5000};b</title>")["title"] == "a�b"


@pytest.mark.parametrize(
    "piece", ["<a b='", "<!--", "<script ", "<div ", "<div></td>", "<div><td>"]
)
def test_large_malformed_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    scan(piece * 40_000)
    assert time.process_time() - start_time < 5


def test_selectors_are_configurable(spark, tmp_path):
    html = '<div class="k">Beta</div><div class="v">1</div><table id="own"><tr><th>Owner</table>'
    folder = write_tables(tmp_path, stock_pages=[{"lookup_key": "A", "html": html}])
    (page,) = extract_pages(spark, folder, Selectors("k", "v", "own")).collect()
    assert (page.labels, page.label_values, page.ownership_headers) == (
        ["Beta"],
        ["1"],
        ["Owner"],
    )
