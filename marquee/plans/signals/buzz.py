"""Combine the pre-release signals into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff

from marquee.functions.dates import parse_month_name_date
from marquee.operators.time_windows import with_window_aggregates
from marquee.plans.collection.movie_api import load_dated_us_movies
from marquee.plans.signals.encyclopedia import normalize_edits
from marquee.plans.signals.interest import WINDOW_DAYS, with_interest
from marquee.sources.tables import Tables


def _aggregate_edit_buzz(movies: DataFrame, edits: DataFrame) -> DataFrame:
    daily_edits = (
        normalize_edits(edits)
        .groupBy("article", "edit_date", "editor")
        .agg(count_distinct("rev_id").alias("edits"))
    )
    aggregates = {
        "edit_count": F.sum("edits"),
        "unique_editors": count_distinct("editor"),
    }
    edit_counts = with_window_aggregates(
        movies,
        "article",
        "release_day",
        WINDOW_DAYS,
        daily_edits,
        "edit_date",
        aggregates,
    )
    return edit_counts.select("tconst", "release_day", *aggregates)


def _aggregate_review_buzz(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    review_day = parse_month_name_date("review_date").alias("day")
    daily_reviews = reviews.groupBy("tconst", review_day).agg(
        count_distinct("review_id").alias("reviews")
    )
    reviews_in_window = movies.join(daily_reviews, "tconst").where(
        datediff("release_day", "day").between(0, WINDOW_DAYS)
    )
    return reviews_in_window.groupBy("tconst").agg(
        F.sum("reviews").alias("review_count")
    )


def prerelease_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join article edits, review counts and search interest for the month before each US movie's release."""
    tables = Tables(spark, data_dir)
    movies = load_dated_us_movies(tables).select(
        "tconst", col("primary_title").alias("article"), "release_day"
    )
    interest = with_interest(movies, col("article"), tables["search_interest"]).select(
        "tconst", "interest_average"
    )
    return (
        _aggregate_edit_buzz(movies, tables["page_edits"])
        .join(_aggregate_review_buzz(movies, tables["user_reviews"]), "tconst", "left")
        .join(interest, "tconst")
        .fillna(0, "review_count")
    )
