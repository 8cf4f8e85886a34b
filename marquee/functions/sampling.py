"""Deterministic splits and samples based on a hash of the row id, unaffected by other rows, ordering or retries."""

from pyspark.sql import Column
from pyspark.sql.functions import conv, md5, substring, when

SPLITS = ("train", "test")


def _hash_below_fraction(
    hex_digits: Column, num_digits: int, fraction: float
) -> Column:
    return conv(hex_digits, 16, 10).cast("int") < round(fraction * 16**num_digits)


def assign_split(row_id: Column, test_fraction: float) -> Column:
    """Assign about `test_fraction` of ids to 'test' and the rest to 'train', using the first four MD5 hex digits."""
    hash_prefix = substring(md5(row_id.cast("string")), 1, 4)
    return when(_hash_below_fraction(hash_prefix, 4, test_fraction), "test").otherwise(
        "train"
    )


def in_sample(row_id: Column, fraction: float) -> Column:
    """Return true for about `fraction` of ids, using the last two MD5 hex digits to be independent of the split."""
    return _hash_below_fraction(
        substring(md5(row_id.cast("string")), 31, 2), 2, fraction
    )
