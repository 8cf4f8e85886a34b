"""Pre-release search interest, updated incrementally as new and revised readings arrive."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, lit, pmod

from marquee.operators.joins import lookup_join
from marquee.plans.signals.interest import (
    PERIOD_KEY,
    first_period,
    get_latest_readings,
    with_window_readings,
)
from marquee.plans.titles.matching import load_listed_movies
from marquee.sources.outputs import Outputs, Table, collect_aggregates
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables
from marquee.streaming.running import run_updates

TABLE = "live_interest"

# The bucket is part of the periods table's key, so this must not change for an existing output directory.
KEYWORD_BUCKETS = 256


def _bucket(keyword_col: str) -> Column:
    return pmod(F.hash(keyword_col), lit(KEYWORD_BUCKETS)).alias("bucket")


def recompute_changed_windows(
    changed_periods: DataFrame, movies: DataFrame, periods: Table
) -> DataFrame:
    """Recompute interest metrics for movies whose window overlaps a changed period.

    Movies and periods are stored sorted by keyword bucket, so the scans skip unaffected buckets.
    """

    def shift_periods(*offsets: int) -> DataFrame:
        shifted_period = explode(
            array(*(col("period") + offset for offset in offsets))
        ).alias("period")
        return changed_periods.select("keyword", shifted_period).distinct()

    bucket_filter = col("bucket").isin(
        collect_aggregates(changed_periods, buckets=collect_set("bucket"))["buckets"]
    )
    keyed_movies = movies.where(bucket_filter).withColumns(
        {"keyword": col("title"), "period": first_period()}
    )
    affected_movies = lookup_join(
        keyed_movies, shift_periods(-1, 0), PERIOD_KEY, "left_semi"
    ).select("row_id", "title", "release_day")
    window_periods = (
        periods.read(shift_periods(-1, 0, 1)).where(bucket_filter).drop("bucket")
    )
    windows = with_window_readings(affected_movies, col("title"), window_periods).where(
        col("days_read") > 0
    )
    return windows.select("row_id", "day_count", "interest_average")


def stream_prerelease_interest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream readings and upsert each listed movie's search interest for the month before its release.

    The state holds each keyword's latest reading per day, grouped by period, so it does not grow when a keyword is
    polled again. A window spans two periods and a micro-batch may update only one, so periods are also stored in a table.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    periods = outputs.table(f"{TABLE}_periods")
    averages = outputs.table(TABLE)

    @cache
    def load_bucketed_movies(version: int | None) -> DataFrame:
        movies = load_listed_movies(tables).select(
            _bucket("title"), "row_id", "title", "release_day"
        )
        return materialize(movies.orderBy("bucket"))

    def upsert_batch(batch_df: DataFrame) -> None:
        changed_periods = periods.upsert(
            batch_df.select(_bucket("keyword"), "*"), ["bucket", *PERIOD_KEY]
        )
        movies = load_bucketed_movies(tables.version("movie_budgets"))
        averages.upsert(
            recompute_changed_windows(changed_periods, movies, periods), ["row_id"]
        )

    readings = tables.stream("search_interest", files_per_batch)
    run_updates(get_latest_readings(readings), upsert_batch, outputs, TABLE, every)
    return averages.read()
