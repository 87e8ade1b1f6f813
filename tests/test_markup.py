"""Tests for the HTML parser, using synthetic and often deliberately malformed markup."""

import time
from xml.etree import ElementTree

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carsift.functions.markup import ElementFinder, Selector

LINK_SELECTOR = Selector("a", inside="div.box", attribute="href")
VALUES = Selector("span.v", parent="div", after="span.e", label="div")
CELL_HTML = '<div><span class="e"></span><span class="v">1</span></div>'


def found(selector, html):
    return [
        (label, text) for _, _, label, text in ElementFinder([selector]).find(html)[0]
    ]


def select_texts(selector, html):
    return [text for _, text in found(selector, html)]


@pytest.mark.parametrize(
    ("html", "hrefs"),
    [
        (
            "<DIV CLASS=box><A rel=x HREF=/a/>1</A><a href='/b c'>2</a><a href = \"/c>\">3</a>",
            ["/a/", "/b c", "/c>"],
        ),
        (
            '<div class="wide\tbox"><div class=box><p><a href=1>x</a></div><a href=2>y</a></div><a href=3>',
            ["1", "2"],
        ),
        (
            '<div class="boxes"><a href=1></a></div><div class="Box"><a href=2></a></div><p class=box><a href=3>',
            [],
        ),
        (
            "<div class=box><a>x</a><a href>y</a><a href=1 href=2>z</a><a data-href=3></a>",
            [None, "", "1", None],
        ),
        (
            '<div class=box><a href="?a=1&amp;b=2&copy=3&notes&#47;&lt">',
            ["?a=1&b=2&copy=3&notes/<"],
        ),
        ('<div class="b&#111;x"><a href=" /padded ">', [" /padded "]),
        (
            "<div class=box><ul><li><a href=1>x<li><a href=2>y</ul></div><a href=3>",
            ["1", "2"],
        ),
        ("<main><div class=box><a href=1></a></main><a href=2></a>", ["1"]),
        (
            "<div class=box /><a href=1></a></span></p><a href=2></a></body><a href=3>",
            ["1", "2", "3"],
        ),
        (
            "<div class=box><!-- <a href=1> </div> --><!--><a href=2></a><!-- <a href=3>",
            ["2"],
        ),
        (
            "<div class=box><SCRIPT>'</div><a href=1>'</script ><style><a href=2></style><a href=3>",
            ["3"],
        ),
        (
            "<div class=box><textarea><a href=1></textarea><a href=2></a><script><a href=3>",
            ["2"],
        ),
        ('<div class=box><a href=1></a><a href="2><b>', ["1"]),
        ("<div class=box><a href=1></a><a href=2", ["1"]),
        (
            "<div class=box><table><tr><td></div><a href=1></a></table></div><a href=2>",
            ["1"],
        ),
        (
            "<svg><title/><STYLE /><script href='x'/></svg><math><title/></math><div class=box><a href=1>",
            ["1"],
        ),
        (
            "<svg/><div class=box><a href=1></a><svg></svg><style/><a href=2></style><a href=3>",
            ["1", "3"],
        ),
        (
            "<div class=box><template><template></template></div><a href=1></template><a href=2>",
            ["2"],
        ),
        (
            "<div class=box><ul><li><a href=1>x<li>y</a><li>z<li><a href=2><li><b></b></ul>",
            ["1", "1", "2", "2"],
        ),
        ("<div class=box><table><td><a href=1>x<td>y</table>z", ["1"]),
    ],
)
def test_link_extraction_matches_browser_parsing(html, hrefs):
    assert select_texts(LINK_SELECTOR, html) == hrefs


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<h1>1590 cm<sup>3</sup></h1>", ["1590 cm3"]),
        ("<h1>a<br>b<div>c</div>d</br>e</h1>", ["a b cd e"]),
        ("<h1>\n a \t\f\r b&#32; c </h1><h1></h1>", ["a b c", ""]),
        (
            "<h1>&nbsp;a&amp;lt; &#322; 1 < 2 &unknown;</h1>",
            ["\xa0a&lt; ł 1 < 2 &unknown;"],
        ),
        ("<h1>a<!-- b --><script>c</script>d &am<b></b>p;</h1>", ["ad &amp;"]),
        ("<h1>a<h2>b</h2><h1>c</h3>d<h1>e", ["a", "c", "e"]),
        ("<title><h1>a</h1></title><h1><b>b</h1>c", ["b"]),
        ("<h1>a</p>b</h1><h1><p>c</p>d</h1>", ["a b", "cd"]),
        (
            "<h1>a<TEXTAREA><b>&amp;</h1></textarea >c<template>d</template></h1>",
            ["a<b>&</h1>c"],
        ),
        (
            "<h1><svg><title>Icon </title><style>g {}</style><path/></svg>a</h1>",
            ["Icon a"],
        ),
    ],
)
def test_extracts_element_text(html, expected):
    assert select_texts(Selector("h1"), html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f"<div> Own <i>child</i>text </div> text between <!-- --> {CELL_HTML}",
            [("Own text", "1")],
        ),
        (f"<div><b>Bold</b></div>{CELL_HTML}", [("", "1")]),
        (f"<div>Two<br>lines</div>{CELL_HTML}", [("Two lines", "1")]),
        (f"<p>open<div>Label</div>{CELL_HTML}", [("Label", "1")]),
        (
            '<div>Label</div><div><span class="e"></span><span class="v">cut',
            [("Label", "cut")],
        ),
        (f"<div>Label</div><hr>{CELL_HTML}", []),
        (f"<div>Label</div><script></script>{CELL_HTML}", []),
        (f"<span>Label</span>{CELL_HTML}", []),
        ('<div>Label</div><div><span class="v">1</span></div>', []),
        (
            '<div>Label</div><div><b><span class="e"></span><span class="v">1</span></b></div>',
            [],
        ),
    ],
)
def test_extracts_labelled_values(html, expected):
    assert found(VALUES, html) == expected


def test_unclosed_cells_and_definitions_are_parsed_as_siblings():
    assert found(Selector("dd", after="dt"), "<dl><dt>A<dd>1<dt>B<dd>2</dl>") == [
        ("A", "1"),
        ("B", "2"),
    ]
    assert found(
        Selector("td", after="th"), "<table><tr><th>A<td>1<tr><th>B<td>2</table>"
    ) == [("A", "1"), ("B", "2")]


def test_extracts_heading_and_caption_labels():
    assert found(Selector("li", heading="b"), "<li><b>A</b> 1 cm<sup>3</sup><li>2") == [
        ("A", "1 cm3")
    ]
    assert found(
        Selector("b", caption="i"), "<p><b>1</b> <i>A</i><p><b>2</b><i>B</i><i>C</i>"
    ) == [("A", "1")]


def test_parse_time_is_linear_in_nesting_depth():
    def measure_parse_time(depth):
        html = "<p><object><div class=box>" + "<div><a href=x></a></b>" * depth
        start_time = time.thread_time()
        assert len(select_texts(LINK_SELECTOR, html)) == depth
        return time.thread_time() - start_time

    assert measure_parse_time(40_000) < 100 * measure_parse_time(2_000)


def test_large_page_is_parsed_without_truncation():
    html = (
        "<div class=box>" + "<p><span>filler <a href=x>y</a>" * 20_000 + "<a href=last>"
    )
    assert select_texts(LINK_SELECTOR, html)[-2:] == ["x", "last"]


def _element_strategy(children):
    tag_names = st.sampled_from(["div", "div", "span"])
    classes = st.sampled_from(["", "e", "v", "e v"])
    return st.builds(
        '<{0} class="{1}">{2}</{0}>'.format,
        tag_names,
        classes,
        st.lists(children, max_size=4).map("".join),
    )


@given(
    st.lists(
        st.recursive(st.sampled_from(["a", "b"]), _element_strategy, max_leaves=30),
        max_size=5,
    ).map("".join)
)
def test_parser_matches_elementtree_on_well_formed_markup(html):
    root = ElementTree.fromstring(f"<root>{html}</root>")
    parents = {child: node for node in root.iter() for child in node}
    previous_siblings = {
        current: previous
        for node in root.iter()
        for previous, current in zip(node, node[1:])
    }
    expected = []
    for node in root.iter("span"):
        label = previous_siblings.get(parents[node])
        if (
            "v" in node.get("class").split()
            and label is not None
            and label.tag == "div"
        ):
            label_text = (label.text or "") + "".join(
                child.tail or "" for child in label
            )
            expected.append((label_text, "".join(node.itertext())))
    actual = found(Selector("span.v", label="div"), html)
    assert [(label, text.replace(" ", "")) for label, text in actual] == expected


_FRAGMENTS = "< > </ / = \" ' <!-- --> <script> </script> <div </div> <p> <li> <a &# & ; x class=v <span".split()
_FRAGMENTS += "<svg> </svg> <title <title/> <textarea </textarea <template> </template> <a> </a> </p> <td>".split()


@given(
    st.lists(st.sampled_from([*_FRAGMENTS, " ", "9" * 5000]), max_size=40).map("".join)
)
def test_parser_does_not_raise_on_arbitrary_markup(html):
    ElementFinder(
        [LINK_SELECTOR, VALUES, Selector("*", after="*"), Selector("*", heading="*")]
    ).find(html)
