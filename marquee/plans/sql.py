"""Shared DuckDB SQL fragments for the reference queries that tests compare job output against.

The reference queries prioritize readability over scalability and share no code with the jobs they verify.
"""


def trim(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def marker_to_null(text: str) -> str:
    """Build SQL that converts the title database's missing-value marker to null."""
    return rf"nullif({text}, '\N')"


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    """Build SQL that parses `text` as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({trim(text)}, '[+-]?[0-9]+') THEN try_cast({trim(text)} AS {data_type}) END"


def number(text: str) -> str:
    """Build SQL that parses `text` as a finite double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trim(text)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim(text)}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_timestamp(text: str, pattern: str, timestamp_format: str) -> str:
    """Build SQL that parses `text` as a timestamp, or null if it is invalid or does not fully match `pattern`."""
    value = f"try_strptime({text}, '{timestamp_format}')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({value}) > 0 THEN {value} END"


def parse_iso_date(text: str) -> str:
    """Build SQL that parses a date such as '2011-05-06', or null if invalid."""
    return (
        "("
        + parse_timestamp(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")
        + ")::DATE"
    )


def parse_long_date(text: str) -> str:
    """Build SQL that parses a date such as 'May 6, 2011', or null if invalid."""
    return (
        "("
        + parse_timestamp(text, "[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}", "%b %d, %Y")
        + ")::DATE"
    )


def items(text: str) -> str:
    """Build SQL that splits a comma-separated string into trimmed, non-empty items."""
    return f"[{trim('piece')} FOR piece IN string_split(coalesce({text}, ''), ',') IF {trim('piece')} <> '']"


def safe_ln(value: str) -> str:
    """Build SQL for the natural logarithm, or null for non-positive values."""
    return f"ln(CASE WHEN {value} > 0 THEN {value} END)"


def latest_json(kind: str) -> str:
    """Build a subquery for the latest successful response per key, with its body as `doc` if it is valid JSON."""
    return f"""(
        SELECT request_key, fetched_at, fetch_id, CASE WHEN json_valid(body) THEN body END AS doc
        FROM fetch_log WHERE kind = '{kind}' AND http_status = 200
        QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""


def json_elements(kind: str, path: str) -> str:
    """Build a subquery that unnests a JSON path of each latest response into `element` and its 1-based `place`."""
    return f"""(
        SELECT request_key, fetched_at, fetch_id, unnest(found) AS element, generate_subscripts(found, 1) AS place
        FROM (SELECT *, json_extract(doc, '{path}') AS found FROM {latest_json(kind)}))"""


LISTED_MOVIES_SQL = f"""
SELECT *, coalesce({parse_long_date("release_date")}, {parse_iso_date("release_date")}) AS release_day FROM movie_budgets
"""
