"""Exact median of the values pooled across a group's sets, such as all revenues of an actor's movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode, shiftright

from marquee.operators.joins import lookup_join
from marquee.operators.ordering import with_row_index
from marquee.operators.quantiles import exact_quantiles
from marquee.sources.scratch import materialize

DIGIT_BITS = 5


def pooled_median(
    members_df: DataFrame,
    group_cols: Sequence[str],
    values_df: DataFrame,
    set_key: str,
    digit_bits: int = DIGIT_BITS,
) -> DataFrame:
    """Compute the `median` for each group in `members_df` that has at least one value.

    `members_df` has one row per group and set, with the membership's multiplicity in `times`. `values_df` has one
    row per set and `value`, with the value's frequency in `copies`.

    Small sets are joined directly to their members. Joining a large set would fan out to all of its values, so
    groups with a large set find their middle values by radix selection instead. Either way, a membership row matches
    at most 2 ** digit_bits rows per join.
    """
    large_sets_df = (
        values_df.groupBy(set_key)
        .count()
        .where(col("count") > 2**digit_bits)
        .select(set_key)
    )
    if large_sets_df.isEmpty():
        return _median_of_pairs(members_df, group_cols, values_df, set_key)
    large_groups_df = materialize(
        lookup_join(members_df, large_sets_df, set_key, "left_semi")
        .select(*group_cols)
        .distinct()
    )
    join_medians_df = _median_of_pairs(
        lookup_join(members_df, large_groups_df, group_cols, "left_anti"),
        group_cols,
        values_df,
        set_key,
    )
    search_medians_df = _median_by_search(
        lookup_join(members_df, large_groups_df, group_cols, "left_semi"),
        group_cols,
        values_df,
        set_key,
        digit_bits,
    )
    return join_medians_df.unionByName(search_medians_df)


def _median_of_pairs(
    members_df: DataFrame, group_cols: Sequence[str], values_df: DataFrame, set_key: str
) -> DataFrame:
    pairs_df = lookup_join(members_df, values_df, set_key, "inner")
    return exact_quantiles(
        pairs_df,
        group_cols,
        col("value"),
        {"median": 0.5},
        weight=col("times") * col("copies"),
    )


def _median_by_search(
    members_df: DataFrame,
    group_cols: Sequence[str],
    values_df: DataFrame,
    set_key: str,
    digit_bits: int,
) -> DataFrame:
    """Rank the distinct values, then find the ranks of each group's two middle values by radix selection.

    Each search tracks the `prefix` of digits resolved so far and `place`, the target's position among the group's
    values with that prefix. All groups share the counts per set and prefix, which avoids the join fan-out.
    """
    members_df = materialize(members_df)
    values_df = lookup_join(
        values_df, members_df.select(set_key).distinct(), set_key, "left_semi"
    )
    rank_lookup_df = materialize(
        with_row_index(values_df.select("value").distinct(), ["value"], "number")
    )
    ranked_df = materialize(
        lookup_join(values_df, rank_lookup_df, "value", "inner").drop("value")
    )
    total_weight = F.sum(col("times") * col("copies")).alias("weight")
    total_copies = F.sum("copies").alias("copies")

    totals_df = (
        lookup_join(
            members_df, ranked_df.groupBy(set_key).agg(total_copies), set_key, "inner"
        )
        .groupBy(*group_cols)
        .agg(total_weight)
    )
    middle_positions = array(shiftright(col("weight") - 1, 1), shiftright("weight", 1))
    search_df = totals_df.select(
        *group_cols,
        posexplode(middle_positions).alias("side", "place"),
        lit(0).cast("bigint").alias("prefix")
    )

    running_window = Window.partitionBy(*group_cols, "side").orderBy("longer")
    for shift in reversed(range(0, rank_lookup_df.count().bit_length(), digit_bits)):
        prefix = shiftright("number", shift + digit_bits)
        next_prefix = shiftright("number", shift)
        counts_df = ranked_df.groupBy(
            set_key, prefix.alias("prefix"), next_prefix.alias("longer")
        ).agg(total_copies)
        candidates_df = lookup_join(
            lookup_join(members_df, search_df, group_cols, "inner"),
            counts_df,
            [set_key, "prefix"],
            "inner",
        )
        search_df = materialize(
            candidates_df.groupBy(*group_cols, "side", "place", "longer")
            .agg(total_weight)
            .withColumn(
                "place",
                col("place") - F.sum("weight").over(running_window) + col("weight"),
            )
            .where((col("place") >= 0) & (col("place") < col("weight")))
            .select(*group_cols, "side", "place", col("longer").alias("prefix"))
        )
    middle_values_df = lookup_join(
        search_df,
        rank_lookup_df.withColumnRenamed("number", "prefix"),
        "prefix",
        "inner",
    )
    return middle_values_df.groupBy(*group_cols).agg(avg("value").alias("median"))
