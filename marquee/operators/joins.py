"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup_df` onto `df`. Null join keys never match.

    Adaptive query execution splits a skewed key across tasks only if both sides are shuffled directly below the join
    and nothing downstream relies on the join's partitioning. A plain join with a table just aggregated by the same
    key reuses that table's shuffle, which disables skew handling. Null-safe equality partitions by different
    expressions, so the join stays splittable. Spark's size check decides whether to broadcast `lookup_df` instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    right_df = lookup_df.dropna(subset=join_keys).withColumnsRenamed(aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(right_df, join_conditions, how).drop(*aliases.values())
