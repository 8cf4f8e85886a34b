"""Tests for the HTML parser, on hand-written markup and against the standard library's parser on generated pages."""

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions.markup import Page
from tests.support import brute_force


def texts(markup: str, tag: str) -> list[str]:
    page = Page(markup)
    return [page.text(element) for element in page.all(tag)]


def test_ignores_comments_scripts_and_styles():
    markup = "<td>a<!-- <td>b</td> -->c<SCRIPT type=x>'<td>d</td>'</script ><style>td {}</style></td>"
    assert texts(markup, "td") == ["ac"]


def test_entities_are_decoded_once_and_tag_case_is_ignored():
    assert texts("<TD>&nbsp;O&#x27;Ek &amp;amp; &lt;td&gt; 1 < 2</Td>", "td") == [
        "O'Ek &amp; <td> 1 < 2"
    ]


def test_attribute_values_can_contain_brackets_and_quotes():
    page = Page(
        """<div title="a>b" data-class=no CLASS = 'x  y' alt=it's>z</div><div class=xy></div>"""
    )
    assert [page.text(div) for div in page.all("div", css_class="y")] == ["z"]


def test_cell_and_row_end_tags_are_optional():
    page = Page("<table><tr><td>a<td>b<tr><td>c</table>d")
    assert [
        [page.text(cell) for cell in page.all("td", row)] for row in page.all("tr")
    ] == [["a", "b"], ["c"]]


def test_cell_text_includes_nested_tables():
    assert texts(
        "<table><tr><td>a<table><tr><td>b</td></tr></table>c</td></tr></table>", "td"
    ) == ["abc", "b"]


_LEAVES = st.sampled_from(
    [
        "a",
        " b ",
        "&amp;",
        "&nbsp;",
        "<br>",
        "<br/>",
        "<!-- <a>x</a> -->",
        "<script><a></script>",
    ]
)
_WRAPPERS = st.sampled_from(
    [
        '<div class="p q">{}</div>',
        "<SPAN>{}</span>",
        '<a href="?a>b">{}</a>',
        "<b>{}</b>",
        "<table><tr><td>{}</td></tr></table>",
    ]
)
_PAGES = st.recursive(
    _LEAVES,
    lambda inner: st.builds(
        str.format, _WRAPPERS, st.lists(inner, max_size=4).map("".join)
    ),
)


@settings(database=None, deadline=None)
@given(_PAGES, st.sampled_from(["div", "span", "a", "td"]))
def test_matches_stdlib_parser(markup, tag):
    assert texts(markup, tag) == list(
        map(brute_force.text, brute_force.find(brute_force.parse_html(markup), tag))
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "td",
                "tr",
                "<td>",
                "</tr>",
                "=",
                '"',
                "<!--",
                "&#",
                "9" * 5000,
            ]
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    # This markup is synthetic and intentionally malformed.
    texts("".join(fragments), "td")
