"""Pearson correlation for many column pairs in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    isnotnull,
    lit,
    posexplode,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from marquee.operators.small_tables import create_small_df


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return `feature_a`, `feature_b`, `pair_count` and `correlation` for each pair of column names.

    Each pair uses only the rows where both values are present. The correlation is null if either column is constant.
    """
    structs_sql = ", ".join(
        f"named_struct('a', double(`{a}`), 'b', double(`{b}`))" for a, b in pairs
    )
    points_df = df.select(
        posexplode(expr(f"array({structs_sql})")).alias("pair_no", "point")
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    clamped_pearson = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    correlations_df = (
        points_df.select("pair_no", "point.*")
        .dropna()
        .groupBy("pair_no")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary, clamped_pearson).alias("correlation"),
        )
    )
    pairs_df = create_small_df(
        df.sparkSession,
        [(idx, a, b) for idx, (a, b) in enumerate(pairs)],
        "pair_no int, feature_a string, feature_b string",
    )
    is_diagonal = (col("feature_a") == col("feature_b")) & isnotnull("correlation")
    return pairs_df.join(correlations_df, "pair_no", "left").select(
        "feature_a",
        "feature_b",
        coalesce("pair_count", lit(0)).alias("pair_count"),
        when(is_diagonal, 1.0).otherwise(col("correlation")).alias("correlation"),
    )
