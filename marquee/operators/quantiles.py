"""Exact quantiles for groups of any size.

Spark's `percentile` is exact but holds all distinct values of a group in one task. For large groups, histogram
passes first narrow down a bracket around each quantile. Clamping values outside the brackets to a bracket boundary
then preserves the quantiles while bounding the number of distinct values passed to `percentile`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    struct,
    transform,
    when,
)

from marquee.operators.joins import lookup_join
from marquee.sources.scratch import materialize

MAX_VALUES = 250_000
_NUM_BINS = 4096


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    quantiles: dict[str, float],
    *aggregates: Column,
    weight: Column | None = None,
    max_values: int = MAX_VALUES,
    largest_group: float = math.inf,
) -> DataFrame:
    """Return one row per group, with the named quantiles of its non-null values and any extra aggregates.

    The p-quantile of n sorted values is at position p * (n - 1), interpolated linearly; each row counts `weight`
    times. No task holds more than `max_values` values per group and quantile. The input is scanned more than once,
    so materialize it first if it is expensive. Passing a known upper bound on rows per group as `largest_group` can
    skip the scan for large groups.
    """
    df = df.withColumns(
        {
            "_value": value.cast("double"),
            "_weight": lit(1) if weight is None else weight,
        }
    )
    probabilities = list(quantiles.values())
    values_df = df.select(*group_cols, "_value", "_weight").dropna(subset="_value")
    brackets_df = (
        _brackets(values_df, group_cols, probabilities, max_values)
        if largest_group > max_values
        else None
    )
    if brackets_df is not None:
        df = lookup_join(df, brackets_df, group_cols).withColumn(
            "_value", _snap_to_bracket_bounds(col("_value"), col("_brackets"))
        )
    percentiles = percentile("_value", probabilities, col("_weight"))
    return df.groupBy(*group_cols).agg(
        *(percentiles[idx].alias(name) for idx, name in enumerate(quantiles)),
        *aggregates,
    )


def overall_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    weight: Column | None = None,
    max_values: int = MAX_VALUES,
) -> list[float | None]:
    """Return exact quantiles of all non-null values, or None for each quantile if there are no such values."""
    flagged_df = df.withColumn("_is_known", value.isNotNull())
    quantiles = {
        f"q{idx}": probability for idx, probability in enumerate(probabilities)
    }
    quantiles_df = exact_quantiles(
        flagged_df,
        ["_is_known"],
        value,
        quantiles,
        weight=weight,
        max_values=max_values,
    )
    return next(
        (list(row[1:]) for row in quantiles_df.collect() if row["_is_known"]),
        [None] * len(probabilities),
    )


def _snap_to_bracket_bounds(value: Column, brackets: Column) -> Column:
    clamped = transform(
        brackets,
        lambda bracket: when(value >= bracket["low"], least(value, bracket["high"])),
    )
    return when(
        value.isNotNull(),
        coalesce(array_max(clamped), array_min(brackets["low"]), value),
    )


def _brackets(
    values_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: list[float],
    max_values: int,
) -> DataFrame | None:
    """Return narrow brackets around the quantiles of each large group, or None if no group is large."""
    large_groups_df = (
        values_df.groupBy(*group_cols)
        .agg(*_bracket_aggregates())
        .where(col("rows") > max_values)
    )
    if large_groups_df.isEmpty():
        return None
    positions = array_distinct(
        array(
            *((col("weight") - 1) * float(probability) for probability in probabilities)
        )
    )
    weight_below = lit(0).cast("bigint").alias("below")
    brackets_df = materialize(
        large_groups_df.select(
            *group_cols,
            explode(positions).alias("place"),
            weight_below,
            "rows",
            "low",
            "high",
        )
    )
    is_too_wide = (col("rows") > max_values) & (col("low") < col("high"))
    while not brackets_df.where(is_too_wide).isEmpty():
        narrowed_df = _narrow_brackets(
            values_df, group_cols, brackets_df.where(is_too_wide)
        )
        brackets_df = materialize(
            brackets_df.where(~is_too_wide).unionByName(narrowed_df)
        )
    return brackets_df.groupBy(*group_cols).agg(
        collect_list(struct("low", "high")).alias("_brackets")
    )


def _bracket_aggregates() -> list[Column]:
    return [
        count("*").alias("rows"),
        F.sum("_weight").alias("weight"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    ]


def _narrow_brackets(
    values_df: DataFrame, group_cols: Sequence[str], brackets_df: DataFrame
) -> DataFrame:
    """Narrow each bracket to the bin containing its target position. `below` is the total weight below a bracket."""
    value = col("_value")
    low = col("low")
    high = col("high")
    # Scale the values down first if the bracket width would overflow.
    scale = when(high - low < float("inf"), 1.0).otherwise(0.5)
    bin_no = floor(
        (value * scale - low * scale) / (high * scale - low * scale) * _NUM_BINS
    ).alias("bin_no")
    in_bracket_df = lookup_join(values_df, brackets_df, group_cols, "inner").where(
        value.between(low, high)
    )
    running_window = Window.partitionBy(*group_cols, "place").orderBy("bin_no")
    bins_df = (
        in_bracket_df.groupBy(*group_cols, "place", "below", bin_no)
        .agg(*_bracket_aggregates())
        .withColumn(
            "below", col("below") + F.sum("weight").over(running_window) - col("weight")
        )
        .where(
            (col("below") <= ceil("place"))
            & (col("below") + col("weight") > floor("place"))
        )
    )
    # A position between two bins has converged: it lies between the lower bin's maximum and the upper bin's minimum.
    return bins_df.groupBy(*group_cols, "place").agg(
        F.min("below").alias("below"),
        when(count("*") == 1, F.min("rows")).otherwise(0).alias("rows"),
        least(F.min("high"), F.max("low")).alias("low"),
        greatest(F.min("high"), F.max("low")).alias("high"),
    )
