"""Rolling and cumulative aggregations over date windows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, floor, sequence, unix_date

from marquee.operators.joins import lookup_join


def with_window_aggregates(
    df: DataFrame,
    key: str,
    end_col: str,
    days: int,
    events: DataFrame,
    date_col: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add per-key event aggregates over the inclusive window [`end_col` - `days`, `end_col`], defaulting to 0.

    Dates are bucketed into window-sized periods, so each window overlaps at most two periods and the range join
    becomes an equi-join on key and period. Windows are deduplicated before the join, so each event joins to at most
    two windows per day of a period, regardless of how many rows its key has.
    """

    def to_period(date: Column) -> Column:
        return floor(unix_date(date) / (days + 1))

    window_start = date_sub(end_col, days)
    overlapping_periods = explode(
        sequence(to_period(window_start), to_period(col(end_col)))
    ).alias("_period")
    windows = (
        df.select(key, end_col)
        .dropna()
        .distinct()
        .select(key, end_col, overlapping_periods)
    )
    aggregated = (
        lookup_join(
            events.withColumn("_period", to_period(col(date_col))),
            windows,
            [key, "_period"],
            "inner",
        )
        .where(col(date_col).between(window_start, col(end_col)))
        .groupBy(key, end_col)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return lookup_join(df, aggregated, [key, end_col]).fillna(0, list(aggregates))


def compute_prior_totals(
    df: DataFrame, keys: Sequence[str], date_col: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Return cumulative sums per key and date, excluding the current date; null if there are no earlier dates.

    Rows are pre-aggregated by day, so each window partition has at most one row per date, even for skewed keys.
    """
    daily_totals = df.groupBy(*keys, date_col).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_totals.select(
        *keys,
        date_col,
        *(F.sum(name).over(prior_window).alias(name) for name in amounts)
    )
