"""Parsing of credit lists serialized as Python literals, such as "[{'id': 7, 'name': None}]".

Nearly all values are `repr` output that Spark can validate, convert to JSON and parse without leaving the JVM.
The rest fall back to `ast.literal_eval`. Neither path executes the input as code.
"""

import ast
import warnings

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, inline, lit, replace

from marquee.functions.arrow import map_texts

_ENTRIES_TYPE = pa.list_(
    pa.struct([("id", pa.int64()), ("name", pa.string()), ("job", pa.string())])
)

_INTEGER = r"-?(?:0|[1-9][0-9]{0,17}+)"
_JSON_REPLACEMENTS = {
    ": None": ": null",
    ": True": ": true",
    ": False": ": false",
    "\\x": "\\u00",
}


def _build_string_pattern(without: str, escapes: str) -> str:
    escape_pattern = rf"""\\(?:['"nrt{escapes}]|x\p{{XDigit}}{{2}}|u(?![dD][89a-fA-F])\p{{XDigit}}{{4}})"""
    unescaped_patterns = {
        quote: rf"[^{quote}{without}\\\x00-\x1f]*+" for quote in "'\""
    }
    return "|".join(
        f"{quote}{chars}(?:{escape_pattern}{chars})*+{quote}"
        for quote, chars in unescaped_patterns.items()
    )


# JSON conversion must not alter a name or job, so the JVM path excludes those containing a colon or literal backslash.
_EXTRACTED_STRING = _build_string_pattern(without=":", escapes="")
_IGNORED_STRING = _build_string_pattern(without="", escapes=r"\\")
_FIELD = (
    rf"'(?:id': (?:{_INTEGER}|None)"
    rf"|(?:name|job)': (?:{_EXTRACTED_STRING}|None)"
    rf"|(?!id'|name'|job')\w++': (?:{_IGNORED_STRING}|{_INTEGER}(?:\.[0-9]{{1,20}}+)?|None|True|False))"
)
_ENTRY = rf"\{{(?:{_FIELD}(?:, {_FIELD})*+)?+\}}"
_JSON_COMPATIBLE_LIST = rf"\A\[(?:{_ENTRY}(?:, {_ENTRY})*+)?+\]\z"


def _parse_json_entries(literal: Column) -> Column:
    for python_token, json_token in _JSON_REPLACEMENTS.items():
        literal = replace(literal, lit(python_token), lit(json_token))
    options = {
        "allowSingleQuotes": "true",
        "allowBackslashEscapingAnyCharacter": "true",
    }
    return from_json(
        literal, "array<struct<id: bigint, name: string, job: string>>", options
    )


def _text_or_none(value: object) -> str | None:
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _id_or_none(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def parse_dict_list(literal: str) -> list[dict] | None:
    """Parse a Python literal, returning None unless the entire string is a valid list of dicts."""
    try:
        with warnings.catch_warnings(action="ignore"):
            entries = ast.literal_eval(literal)
    except (
        SyntaxError,
        ValueError,
        TypeError,
        MemoryError,
        RecursionError,
        OverflowError,
    ):
        return None
    return (
        entries
        if isinstance(entries, list)
        and all(isinstance(entry, dict) for entry in entries)
        else None
    )


def read_entries(literal: str) -> list[tuple] | None:
    """Parse a list-of-dicts literal into (id, name, job) tuples, or return None if it is malformed."""
    entries = parse_dict_list(literal)
    return entries and [
        (
            _id_or_none(entry.get("id")),
            _text_or_none(entry.get("name")),
            _text_or_none(entry.get("job")),
        )
        for entry in entries
    ]


def explode_entries(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of list literals into `id`, `name` and `job`, one row per entry. Malformed lists are dropped."""
    literal = col(column)
    other_cols = [name for name in df.columns if name != column]
    is_json_compatible = literal.rlike(_JSON_COMPATIBLE_LIST)
    json_df = df.where(is_json_compatible).select(
        *other_cols, inline(_parse_json_entries(literal))
    )
    return json_df.union(
        df.where(~is_json_compatible).select(
            *other_cols, inline(map_texts(literal, read_entries, _ENTRIES_TYPE))
        )
    )
