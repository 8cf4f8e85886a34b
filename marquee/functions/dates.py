"""Strict date parsing. Invalid dates and strings that do not exactly match the expected format become null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, substring, try_to_date

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_HOUR = "(?:[01][0-9]|2[0-3])"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"


def _full_match_or_null(text: Column | str, pattern: str) -> Column:
    return regexp_substr(text, lit(rf"\A{pattern}\z"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse an ISO date such as '2011-05-06'."""
    return _full_match_or_null(text, _ISO_DATE).try_cast("date")


def parse_month_name_date(text: Column | str) -> Column:
    """Parse a date such as 'May 6, 2011' or 'May 06, 2011'."""
    return try_to_date(
        _full_match_or_null(text, _MONTH + " [0-9]{1,2}, " + _YEAR), "MMM d, yyyy"
    )


def any_date(text: Column | str) -> Column:
    """Parse a month-name or ISO date. The budget list contains both formats."""
    return coalesce(parse_month_name_date(text), parse_iso_date(text))


def hour_stamp_date(text: Column | str) -> Column:
    """Extract the date from an hourly timestamp such as '2025120100'."""
    return try_to_date(
        substring(_full_match_or_null(text, _YEAR + "[0-9]{4}" + _HOUR), 1, 8),
        "yyyyMMdd",
    )


def utc_timestamp(text: Column | str) -> Column:
    """Parse a string such as '2025-12-23T09:21:22Z' as a UTC `timestamp_ntz`, regardless of the session time zone."""
    timestamp_str = _full_match_or_null(
        text, f"{_ISO_DATE}T{_HOUR}:[0-5][0-9]:[0-5][0-9]Z"
    )
    return substring(timestamp_str, 1, 19).try_cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Build a date literal, cast from a string to avoid time zone shifts."""
    return lit(day.isoformat()).cast("date")


def is_summer(month: Column) -> Column:
    """Return whether a release month is in the summer season (May to August)."""
    return month.between(5, 8)


def is_holiday(month: Column) -> Column:
    """Return whether a release month is in the holiday season (November and December)."""
    return month.between(11, 12)
