"""Mapping array elements through a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from marquee.operators.joins import lookup_join


def collect_in_order(
    value: Column, order_by: Column | str, condition: Column | None = None
) -> Column:
    """Aggregate a group's values into an array sorted by `order_by`, optionally filtering rows by `condition`."""
    entry = struct(order_by, value.alias("value"))
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["value"]


def map_array_elements(
    df: DataFrame,
    key: str,
    array_cols: Sequence[str],
    lookup_df: DataFrame,
    replacement: Column,
) -> DataFrame:
    """Replace every element of `array_cols` with `replacement`, preserving order and duplicates.

    `key` must uniquely identify a row. `lookup_df` has one row per `element`. `replacement` may reference `element`
    and the lookup columns, which are null for unmatched elements. Null arrays become empty arrays. Elements are only
    ever collected per row, and the row's other columns are shuffled with just its first element.
    """
    passthrough_cols = [
        name for name in df.columns if name != key and name not in array_cols
    ]

    def tag_elements(name: str) -> Column:
        entries = transform(
            name,
            lambda element: struct(lit(name).alias("list"), element.alias("element")),
        )
        return coalesce(entries, array())

    exploded_df = df.select(
        "*",
        posexplode_outer(concat(*map(tag_elements, array_cols))).alias(
            "_place", "_entry"
        ),
    ).select(
        key,
        "_place",
        col("_entry.list").alias("_list"),
        "_entry.element",
        when(coalesce("_place", lit(0)) == 0, struct(key, *passthrough_cols)).alias(
            "_row"
        ),
    )
    mapped_arrays = [
        collect_in_order(replacement, "_place", col("_list") == name).alias(name)
        for name in array_cols
    ]
    regrouped_df = (
        lookup_join(exploded_df, lookup_df, "element")
        .groupBy(key)
        .agg(first("_row", True).alias("_row"), *mapped_arrays)
    )
    return regrouped_df.select(
        *(
            col("_row")[name].alias(name) if name in passthrough_cols else name
            for name in df.columns
        )
    )
