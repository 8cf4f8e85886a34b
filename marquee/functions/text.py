"""Cleaning and normalization of titles, names and comma-separated lists."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    when,
)

# Characters with the Unicode White_Space property. By default, Spark's trim only removes the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "Unknown"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trimmed(text), lit(""))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_unknown(text: Column | str) -> Column:
    """Replace null with 'Unknown'."""
    return coalesce(text, lit(UNKNOWN))


def title_key(title: Column | str) -> Column:
    """Trim and lowercase a title for use as a join key across sources."""
    return lower(trimmed(title))


def items(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty items. Null yields an empty array."""
    return array_remove(transform(split(or_empty(text), ","), trimmed), "")


def distinct_ids(id_list: Column | str) -> Column:
    """Split a comma-separated list into distinct ids, without trimming them. Null yields an empty array."""
    return array_distinct(array_remove(split(or_empty(id_list), ","), ""))


def join_or_null(texts: Column | str, separator: str) -> Column:
    """Join an array of strings with `separator`, or return null if the array is empty."""
    return when(size(texts) > 0, array_join(texts, separator))


def name_tokens(names: Column | str) -> Column:
    """Convert comma-separated names to one token per name: 'Ann Lee, Bo Ek' becomes 'Ann_Lee Bo_Ek'."""
    name_array = split(or_empty(names), ",")
    return array_join(
        transform(name_array, lambda name: translate(trimmed(name), " ", "_")), " "
    )


def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFKD")


def ascii_slug(title: Column | str) -> Column:
    """Build an ASCII slug by dropping accents and punctuation and replacing whitespace with '-'."""
    decomposed = arrow_udf(_normalize_nfkd, "string")(make_valid_utf8(title))
    ascii_title = regexp_replace(decomposed, r"[^A-Za-z0-9_\s-]+", "")
    return regexp_replace(trimmed(ascii_title), r"\s+", "-")


def word_slug(title: Column | str) -> Column:
    """Build a Unicode slug by joining words with '-'. Colons and apostrophes are removed without splitting words."""
    return btrim(
        regexp_replace(translate(title, ":'", ""), r"[^\p{L}\p{N}]+", "-"), lit("-")
    )
