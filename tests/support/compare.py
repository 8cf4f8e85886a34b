"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marquee.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(
    result: DataFrame | list[dict], key: str, column: str | None = None
) -> dict:
    """Map each key to its row, or to the value of `column` if given. Keys must be unique."""
    rows = collect_rows(result) if isinstance(result, DataFrame) else result
    indexed = {row[key]: row[column] if column else row for row in rows}
    assert len(indexed) == len(rows), f"{key} repeats"
    return indexed


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the raw tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        corpus_tables = [
            name
            for name in ("documents", "embeddings")
            if (Path(data_dir) / f"{name}.parquet").exists()
        ]
        for name in [*SCHEMAS, *corpus_tables]:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        sort_columns = sorted(
            value, key=lambda name: (isinstance(value[name], float | list), name)
        )
        return "row", [(name, _sort_key(value[name])) for name in sort_columns]
    if isinstance(value, list):
        return "list", [_sort_key(element) for element in value]
    if isinstance(value, float):
        return "number", float(f"{value:.6g}")
    return (
        ("null", 0)
        if value is None
        else ("number" if isinstance(value, int) else "other", value)
    )


def _is_close(actual, expected) -> bool:
    if isinstance(expected, dict) and isinstance(actual, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], expected[name]) for name in expected
        )
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(result: DataFrame | list[dict], expected: list[dict]) -> None:
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"found    {str(actual_row)[:600]}\nexpected {str(expected_row)[:600]}"
