"""Parsing of numbers and dollar amounts from strings. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_substr, translate, when

from marquee.functions.text import trimmed

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign as an integer. Values that overflow `data_type` become null."""
    return regexp_substr(trimmed(text), lit(_INTEGER)).try_cast(data_type)


def to_number(text: Column | str) -> Column:
    """Parse a finite double with optional sign, fraction and exponent. Values like 'NaN' and '1,200' become null."""
    number = regexp_substr(trimmed(text), lit(_DECIMAL)).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def plain_amount(text: Column | str) -> Column:
    """Parse an amount such as '$1,200'. Any character other than digits, '$' and commas, even a sign, yields null."""
    return regexp_substr(translate(text, "$,", ""), lit(r"\A[0-9]+\z")).try_cast(
        "bigint"
    )


def signed_amount(text: Column | str) -> Column:
    """Parse an amount with an optional sign and surrounding whitespace, such as ' -$5 '."""
    return to_integer(translate(text, "$,", ""))


def first_amount(text: Column | str) -> Column:
    """Extract the first dollar amount from free text such as '$17,000,000 (prints cost $5,000 more)'."""
    return plain_amount(regexp_substr(text, lit(r"\$[0-9,]+")))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def outlier_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds (Tukey's fences), 1.5 * IQR beyond the quartiles."""
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
