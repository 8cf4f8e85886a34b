"""Search interest in the month before a release.

Readings are by far the largest input, so they are shuffled only once. Dates are bucketed into window-length periods,
and each keyword and period is aggregated into one row with an array slot per day. A window spans at most two
adjacent periods, so each movie needs two equi-joins instead of a range join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    date_sub,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    size,
    unix_date,
    when,
    year,
)

from marquee.functions.dates import date_literal
from marquee.operators.joins import lookup_join
from marquee.operators.resume import backfill_column
from marquee.plans.titles.matching import load_listed_movies
from marquee.sources.outputs import Outputs
from marquee.sources.tables import Tables

AS_OF = date(2026, 1, 1)
WINDOW_DAYS = 30

# No search data is available before this year.
FIRST_SEARCH_YEAR = 1991

PERIOD_KEY = ("keyword", "period")

_PERIOD_DAYS = WINDOW_DAYS + 1

# Distinguishes a day whose latest reading is null from a day with no readings. Cannot collide with a 32-bit value.
_NULL_SENTINEL = 2**32


def in_search_era() -> Column:
    """Check that `release_day` is non-null and falls in or after `FIRST_SEARCH_YEAR`."""
    return year("release_day") >= FIRST_SEARCH_YEAR


def _period_and_slot(day: Column | str) -> dict[str, Column]:
    epoch_day = unix_date(day)
    return {
        "period": floor(epoch_day / _PERIOD_DAYS),
        "slot": pmod(epoch_day, lit(_PERIOD_DAYS)),
    }


def first_period() -> Column:
    """Return the period containing the start of the window before `release_day`."""
    return _period_and_slot(date_sub("release_day", WINDOW_DAYS))["period"]


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return one row per `keyword` and `period`, with each day's latest reading in `slots`. Supports streaming."""
    slots_sql = ", ".join(
        f"max_by(reading, fetched_at) FILTER (WHERE slot = {slot})"
        for slot in range(_PERIOD_DAYS)
    )
    slot_columns = {
        **_period_and_slot("interest_date"),
        "reading": coalesce("interest", lit(_NULL_SENTINEL)),
    }
    return (
        readings.withColumns(slot_columns)
        .groupBy(*PERIOD_KEY)
        .agg(expr(f"array({slots_sql})").alias("slots"))
    )


def with_window_readings(
    movies: DataFrame, keyword: Column, periods: DataFrame
) -> DataFrame:
    """Aggregate a keyword's `get_latest_readings` output over `release_day` and the 30 days before it.

    Adds `days_read` (days with a reading), `day_count` (days with a non-null one) and `interest_average` (0 if none).
    """
    keyed_movies = movies.withColumns(
        {"keyword": keyword, **_period_and_slot(date_sub("release_day", WINDOW_DAYS))}
    )
    with_first_period = lookup_join(
        keyed_movies, periods.withColumnRenamed("slots", "first_slots"), PERIOD_KEY
    )
    with_both_periods = lookup_join(
        with_first_period.withColumn("period", col("period") + 1), periods, PERIOD_KEY
    )
    period_slices = [
        F.slice("first_slots", col("slot") + 1, _PERIOD_DAYS),
        F.slice("slots", 1, col("slot")),
    ]
    window_readings = array_compact(
        concat(*(coalesce(slots, array()) for slots in period_slices))
    )
    values = array_remove("window", _NULL_SENTINEL)
    total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return with_both_periods.withColumn("window", window_readings).select(
        *movies.columns,
        size("window").alias("days_read"),
        size(values).alias("day_count"),
        (total / greatest(size(values), lit(1))).alias("interest_average"),
    )


def with_interest(
    movies: DataFrame, keyword: Column, readings: DataFrame, as_of: date = date.max
) -> DataFrame:
    """Add `interest_average`, the keyword's mean daily interest over `release_day` and the 30 days before it.

    Uses the latest reading per day and skips nulls; the average is 0 if no values remain. It is null if
    `release_day` is null, or is after `as_of` so that the window is still incomplete.
    """
    average = when(
        col("release_day") <= date_literal(as_of), col("interest_average")
    ).alias("interest_average")
    return with_window_readings(movies, keyword, get_latest_readings(readings)).select(
        *movies.columns, average
    )


def prerelease_interest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Average the search interest of each listed movie since 1991 over the month before its release.

    Reruns keep existing averages and backfill only the missing ones, such as those for movies released
    since the previous `as_of` date.
    """
    tables = Tables(spark, data_dir)

    def compute_interest(movies: DataFrame) -> DataFrame:
        return with_interest(movies, col("title"), tables["search_interest"], as_of)

    table = Outputs(spark, output_dir).table("prerelease_interest")
    backfilled = backfill_column(
        table,
        load_listed_movies(tables).where(in_search_era()),
        "row_id",
        "interest_average",
        compute_interest,
    )
    return backfilled.select("row_id", "release_day", "interest_average")
