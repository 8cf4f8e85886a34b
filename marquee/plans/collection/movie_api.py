"""Parse movie API payloads: title ID mappings, release dates, financials, votes and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    size,
    substring_index,
    try_add,
    when,
)

from marquee.functions.dates import parse_iso_date
from marquee.functions.text import or_empty
from marquee.operators.joins import lookup_join
from marquee.plans.titles.catalog import load_us_movies
from marquee.sources.delimited import read_csv
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_latest_payloads
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

_FIND_SCHEMA = "movie_results array<struct<id: bigint, release_date: string>>, tv_results array<struct<id: bigint>>"
_REVIEW_PAGE_SCHEMA = """
    total_pages bigint,
    results array<struct<author: string, author_details: struct<rating: double>, created_at: string, content: string>>
"""
_REVIEW_PAGE_KEY_PATTERN = r"\A(-?[0-9]+)/([1-9][0-9]*)\z"

DEFAULT_AUTHOR = "Anonymous"


def _parse_find_responses(fetch_log: DataFrame) -> DataFrame:
    responses = get_latest_payloads(fetch_log, "find", _FIND_SCHEMA).select(
        col("request_key").alias("tconst"), "payload.*"
    )
    return responses.withColumn("movie", get("movie_results", 0))


def _with_details(df: DataFrame, fetch_log: DataFrame, schema: str) -> DataFrame:
    """Add the movie payload fields in `schema`, joining on `api_id`."""
    details = get_latest_payloads(fetch_log, "movie", schema).select(
        "request_key", "payload.*"
    )
    keyed = df.withColumn("request_key", col("api_id").cast("string"))
    return lookup_join(keyed, details, "request_key").drop("request_key")


def with_api_match(movies: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add `api_id` and `release_day` from the API's first movie match for each `tconst`; null if unmatched."""
    match_cols = col("movie.id").alias("api_id"), parse_iso_date(
        "movie.release_date"
    ).alias("release_day")
    return movies.join(
        _parse_find_responses(fetch_log).select("tconst", *match_cols), "tconst", "left"
    )


def load_dated_us_movies(tables: Tables) -> DataFrame:
    """Load US movies that have a `release_day` in the API, with their `api_id`. Materialized for repeated reads."""
    return materialize(
        with_api_match(load_us_movies(tables), tables["fetch_log"]).where(
            isnotnull("release_day")
        )
    )


def with_api_financials(movies: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add the `budget` and `revenue` that the API reports for `api_id`, including zeros."""
    return _with_details(movies, fetch_log, "budget bigint, revenue bigint")


def _extract_api_ids(fetch_log: DataFrame) -> DataFrame:
    is_movie = size("movie_results") > 0
    is_series = size("tv_results") > 0
    return _parse_find_responses(fetch_log).select(
        "tconst",
        when(is_movie, col("movie.id"))
        .otherwise(get("tv_results", 0)["id"])
        .alias("api_id"),
        when(is_movie, "movie").when(is_series, "tv").alias("id_kind"),
    )


def _get_reachable_review_pages(fetch_log: DataFrame) -> DataFrame:
    """Return the review pages reachable by paginating from page 1 while `page_no` < `total_pages`.

    No iteration is needed: the cutoff is the lowest page after page 1 that is not the next page of a parseable page.
    """
    pages = materialize(
        get_latest_payloads(fetch_log, "movie_reviews", _REVIEW_PAGE_SCHEMA)
        .where(isnotnull("payload"))
        .select(
            regexp_extract("request_key", _REVIEW_PAGE_KEY_PATTERN, 1).alias("api_key"),
            regexp_extract("request_key", _REVIEW_PAGE_KEY_PATTERN, 2)
            .try_cast("int")
            .alias("page_no"),
            "payload.*",
        )
        .where(isnotnull("page_no"))
    )
    page_no = col("page_no")
    next_page_no = try_add(page_no, lit(1)).alias("page_no")
    next_pages = pages.where(page_no < col("total_pages")).select(
        "api_key", next_page_no
    )
    orphan_pages = pages.where(page_no > 1).join(
        next_pages, ["api_key", "page_no"], "left_anti"
    )
    cutoffs = orphan_pages.groupBy("api_key").agg(F.min("page_no").alias("end"))
    return lookup_join(pages, cutoffs, "api_key").where(
        isnull("end") | (page_no < col("end"))
    )


def api_release_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write US movies with their release dates from the movie API."""
    tables = Tables(spark, data_dir)
    movies = with_api_match(load_us_movies(tables), tables["fetch_log"]).drop("api_id")
    return (
        Outputs(spark, output_dir)
        .publish("api_release_dates", movies)
        .select("tconst", "release_day")
    )


def api_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write US movies with their API ID from the `find` payload and budget and revenue from the `movie` payload."""
    tables = Tables(spark, data_dir)
    movies_with_ids = with_api_match(load_us_movies(tables), tables["fetch_log"]).drop(
        "release_day"
    )
    movies = with_api_financials(movies_with_ids, tables["fetch_log"])
    return (
        Outputs(spark, output_dir)
        .publish("api_financials", movies)
        .select("tconst", "api_id", "budget", "revenue")
    )


def api_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map title IDs to API IDs, preferring movies over series, and add the API's title, release date and votes."""
    fetch_log = Tables(spark, data_dir)["fetch_log"]
    schema = "title string, release_date string, vote_average double, vote_count bigint"
    return _with_details(_extract_api_ids(fetch_log), fetch_log, schema)


@releasing_copies()
def api_reviews_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the paginated API reviews for all titles into one CSV export, then read it back and return it."""
    fetch_log = Tables(spark, data_dir)["fetch_log"]
    titles = _extract_api_ids(fetch_log).select(
        "tconst", col("api_id").cast("string").alias("api_key")
    )
    pages = lookup_join(
        titles, _get_reachable_review_pages(fetch_log), "api_key", "inner"
    )
    reviews = pages.select(
        "tconst", "page_no", posexplode("results").alias("place", "review")
    ).select(
        "tconst",
        "page_no",
        (col("place") + 1).alias("item_no"),
        coalesce("review.author", lit(DEFAULT_AUTHOR)).alias("author"),
        "review.author_details.rating",
        substring_index(or_empty("review.created_at"), "T", 1).alias("review_date"),
        or_empty("review.content").alias("content"),
    )
    export_dir = Outputs(spark, output_dir).export_csv("api_reviews_csv", reviews)
    # The exported string columns have no nulls, so any null read back from CSV was an empty string.
    return read_csv(spark, export_dir, reviews.schema).fillna("")
