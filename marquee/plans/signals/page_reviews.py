"""Reviews parsed from crawled review pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    posexplode_outer,
    size,
    transform,
    when,
)

from marquee.functions.dates import parse_month_name_date
from marquee.functions.pages import extract_reviews
from marquee.operators.joins import lookup_join
from marquee.operators.resume import backfill_column
from marquee.plans.titles.matching import load_matched_movies
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_latest_pages
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

REVIEW_LISTS_TABLE = "prerelease_reviews"


def _parse_review_pages(
    fetch_log: DataFrame, title_ids: DataFrame | None = None
) -> DataFrame:
    articles = transform(
        extract_reviews("body"),
        lambda article: article.withField(
            "date", parse_month_name_date(article["date"])
        ),
    )
    pages = get_latest_pages(fetch_log, "review_page", title_ids)
    return pages.select(col("request_key").alias("tconst"), articles.alias("articles"))


def _reviews_until_release(articles: Column, release_day: Column) -> Column:
    cutoff_pos = array_position(
        transform(articles, lambda article: article["date"] > release_day), True
    )
    prerelease_articles = when(
        cutoff_pos > 0, F.slice(articles, 1, cutoff_pos.cast("int") - 1)
    ).otherwise(articles)
    reviews = transform(prerelease_articles, lambda article: article.dropFields("date"))
    return coalesce(when(release_day.isNotNull(), reviews), array())


def with_page_reviews(movies: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add `reviews`: each title and body on the `tconst` page that precedes the first review after `release_day`."""
    joined = lookup_join(
        movies, _parse_review_pages(fetch_log, movies.select("tconst")), "tconst"
    )
    return joined.withColumn(
        "reviews", _reviews_until_release(col("articles"), col("release_day"))
    ).drop("articles")


@releasing_copies()
def prerelease_reviews_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listed movie with its page's reviews as of release day. Assumes pages are sorted oldest first.

    Reruns read pages only for movies with no review list yet; an empty list counts as already processed.
    """
    tables = Tables(spark, data_dir)
    table = Outputs(spark, output_dir).table(REVIEW_LISTS_TABLE)
    movies = materialize(load_matched_movies(tables))
    backfilled = backfill_column(
        table,
        movies,
        "row_id",
        "reviews",
        lambda df: with_page_reviews(df, tables["fetch_log"]),
    )
    return backfilled.select(
        "row_id", "tconst", size("reviews").alias("review_count"), "reviews"
    )


def complete_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all crawled reviews that have a non-empty title and body."""
    pages = _parse_review_pages(Tables(spark, data_dir)["fetch_log"])
    reviews = pages.select(
        "tconst", posexplode_outer("articles").alias("place", "article")
    ).select(
        "tconst",
        (col("place") + 1).alias("article_no"),
        col("article.date").alias("review_day"),
        "article.title",
        "article.body",
    )
    return reviews.where((col("title") != "") & (col("body") != ""))
