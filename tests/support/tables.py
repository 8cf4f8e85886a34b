"""Helpers for writing small raw tables in tests."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marquee.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

CRAWL_START = datetime(2025, 10, 1)


def append_table_file(data_dir: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table's directory. Missing columns are written as null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so write then rename to keep streams from reading a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables, creating empty ones for any not provided."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_fetch_log_rows(*entries: tuple) -> list[dict]:
    """Build `fetch_log` rows with increasing timestamps from (kind, key, body) or (kind, key, body, status) tuples."""
    return [
        {
            "fetch_id": index,
            "kind": kind,
            "request_key": key,
            "fetched_at": CRAWL_START + timedelta(minutes=index),
            "http_status": status[0] if status else 200,
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for index, (kind, key, body, *status) in enumerate(entries)
    ]


def make_us_title_tables(**titles: str | None) -> dict[str, list[dict]]:
    """Build `title_basics` and `title_akas` rows that define each ID as a 2020 US movie with the given title."""
    return {
        "title_basics": [
            {
                "tconst": tconst,
                "title_type": "movie",
                "primary_title": title,
                "start_year": "2020",
            }
            for tconst, title in titles.items()
        ],
        "title_akas": [
            {"title_id": tconst, "seq_no": 1, "region_code": "US"} for tconst in titles
        ],
    }


def render_html_table(*rows: Iterable[str]) -> str:
    rendered_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in rendered_rows) + "</table>"


def render_box_office_page(
    performance: Iterable[tuple] = (), summary: Iterable[tuple] = ()
) -> str:
    """Render a box office page from (label, amount) tuples, omitting the money span when the amount is None."""

    def render_section(css_class: str, lines: Iterable[tuple]) -> str:
        inner_html = "".join(
            f'<div class="a-section x"><span>{label}</span>'
            + ("" if amount is None else f'<b><span class="money">{amount}</span></b>')
            + "</div>"
            for label, amount in lines
        )
        return f'<div class="a-section {css_class}">{inner_html}</div>'

    return render_section("performance-summary-table", performance) + render_section(
        "summary-values", summary
    )


def review_page(*reviews: tuple) -> str:
    """Render a review page from (date, title, body) tuples, omitting fields that are None."""
    templates = (
        '<ul><li class="item review-date">{}</li></ul>',
        '<div data-testid="review-summary"><a><h3>{}</h3></a></div>',
        '<div class="review-body">{}</div>',
    )
    articles = (
        "".join(
            template.format(text)
            for template, text in zip(templates, review, strict=True)
            if text is not None
        )
        for review in reviews
    )
    return "".join(
        f'<article class="card user-review-item">{article}</article>'
        for article in articles
    )


def bindings(*rows: dict) -> dict:
    """Build a knowledge graph (SPARQL) response with one binding per dict of variable values."""
    return {
        "results": {
            "bindings": [
                {name: {"value": value} for name, value in row.items()} for row in rows
            ]
        }
    }
