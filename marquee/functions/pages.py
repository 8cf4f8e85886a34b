"""UDFs that extract arrays of plain text from crawled pages. Downstream Spark expressions interpret the values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.arrow import map_texts
from marquee.functions.markup import Element, Page

_TEXT = pa.string()
_CELL_TYPE = pa.struct([("text", _TEXT), ("links", pa.list_(_TEXT))])
_ROW_TYPE = pa.struct([("text", _TEXT), ("cells", pa.list_(_CELL_TYPE))])
_ROW_SPAN_TYPE = pa.struct([("first_row", pa.int32()), ("row_count", pa.int32())])
_TABLES_TYPE = pa.struct(
    [
        ("rows", pa.list_(_ROW_TYPE)),
        ("first_table", _ROW_SPAN_TYPE),
        ("sections", pa.map_(_TEXT, _ROW_SPAN_TYPE)),
    ]
)
_MONEY_LINES_TYPE = pa.list_(pa.struct([("text", _TEXT), ("money", _TEXT)]))
_ARTICLES_TYPE = pa.list_(
    pa.struct([("date", _TEXT), ("title", _TEXT), ("body", _TEXT)])
)


def _row(page: Page, row: Element) -> tuple:
    cells = [
        (page.text(cell), [page.text(link) for link in page.all("a", cell)])
        for cell in page.all("td", row)
    ]
    return page.text(row), cells


def _next_table_span(page: Page, after_index: int) -> tuple[int, int] | None:
    table = next((table for table in page.all("table") if table > after_index), None)
    if table is None:
        return None
    return 1 + sum(row < table for row in page.all("tr")), len(page.all("tr", table))


def extract_tables(body: Column | str, headings: Sequence[str] = ()) -> Column:
    """Extract all table rows from a page, along with the row spans of selected tables.

    `rows` holds each row's text and its `td` cells, each with its text and link texts. `first_table` is the row span
    of the page's first table. `sections` maps each heading found on the page (case-insensitive) to the span of the
    first table after it. A span is null if there is no such table. Use `get_table_rows` to get the rows in a span.
    """

    def parse_page(markup: str) -> tuple:
        page = Page(markup)
        text_nodes = [text.lower() for text in page.pieces()] if headings else []
        sections = [
            (heading, _next_table_span(page, text_nodes.index(heading.lower())))
            for heading in headings
            if heading.lower() in text_nodes
        ]
        return (
            [_row(page, row) for row in page.all("tr")],
            _next_table_span(page, 0),
            sections,
        )

    return map_texts(body, parse_page, _TABLES_TYPE)


def get_table_rows(tables: Column, span: Column) -> Column:
    """Return the rows in a span of an `extract_tables` result, or null if the span is null."""
    return F.slice(tables["rows"], span["first_row"], span["row_count"])


def extract_money_lines(body: Column | str, css_classes: Sequence[str]) -> Column:
    """Extract the text and first amount string of every line item in the first div of each CSS class."""

    def parse_page(markup: str) -> tuple:
        page = Page(markup)
        return tuple(
            [
                (page.text(line), page.text(page.first("span", line, "money")))
                for line in page.all(
                    "div", page.first("div", css_class=css_class), "a-section"
                )
            ]
            for css_class in css_classes
        )

    return map_texts(
        body,
        parse_page,
        pa.struct([(css_class, _MONEY_LINES_TYPE) for css_class in css_classes]),
    )


def _parse_review(page: Page, article: Element) -> tuple:
    summaries = (
        div
        for div in page.all("div", article)
        if page.attribute(div, "data-testid") == "review-summary"
    )
    title = page.text(page.first("h3", next(summaries, None)))
    paragraphs = page.pieces(page.first("div", article, "review-body"))
    return (
        page.text(page.first("li", article, "review-date")),
        title or "",
        "\n".join(filter(None, paragraphs)),
    )


def extract_reviews(body: Column | str) -> Column:
    """Extract each review's date string, title and body, in document order. A missing title or body becomes ''."""

    def parse_page(markup: str) -> list[tuple]:
        page = Page(markup)
        return [
            _parse_review(page, article)
            for article in page.all("article", css_class="user-review-item")
        ]

    return map_texts(body, parse_page, _ARTICLES_TYPE)
