"""Parsing of JSON payloads that may be truncated or malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, json_array_length, lit, when


def parse_payload(body: Column | str, schema: str) -> Column:
    """Parse a JSON body with `schema`, returning null unless the entire body is a single well-formed value.

    On its own, `from_json` returns partial results for malformed input and ignores trailing content. To validate the
    body, wrap it as the first of two array elements and check the array length, which only requires a token scan.
    """
    is_valid_json = json_array_length(concat(lit("["), body, lit(",0]"))) == 2
    return when(is_valid_json, from_json(body, schema, {"allowSingleQuotes": "false"}))
