"""Load and clean movie results and cast and crew credits from the public catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, year

from marquee.functions.dates import parse_iso_date
from marquee.functions.literals import explode_entries
from marquee.functions.numbers import flag, to_number
from marquee.functions.text import title_key
from marquee.operators.small_tables import explode_named_entries
from marquee.sources.tables import Tables

ACTOR_ROLE = "actor"
DIRECTOR = "director"

CUTOFF_YEAR = 2020
HIT_RATING = 7.0

CATALOG_KEY = ("title_key", "release_year")

_METRIC_COLUMNS = ("revenue", "vote_average", "vote_count")


def load_catalog_results(tables: Tables, hit_rating: float = HIT_RATING) -> DataFrame:
    """Load catalog rows with an ID, a valid date and numeric metrics, and derive `is_hit` from the rating."""
    parsed_movies = tables["catalog_movies"].select(
        "movie_id",
        parse_iso_date("release_date").alias("release_day"),
        *(to_number(name).alias(name) for name in _METRIC_COLUMNS)
    )
    return parsed_movies.dropna().withColumn(
        "is_hit", flag(col("vote_average") >= hit_rating)
    )


def load_historical_results(
    tables: Tables, cutoff_year: int = CUTOFF_YEAR, hit_rating: float = HIT_RATING
) -> DataFrame:
    """Load the results of movies released before the cutoff year, used to build track records."""
    results = load_catalog_results(tables, hit_rating).withColumn(
        "release_year", year("release_day")
    )
    return results.where(col("release_year") < cutoff_year).select(
        "movie_id", "release_year", *_METRIC_COLUMNS, "is_hit"
    )


def load_credits(tables: Tables, *roles: str) -> DataFrame:
    """Load `movie_id`, `credit_role`, `person_id` and `person_name` for each credit in `roles` (default: both)."""
    role_columns = {ACTOR_ROLE: "cast_list", DIRECTOR: "crew_list"}
    credit_lists = explode_named_entries(
        "credit_role",
        {role: {"literal": col(role_columns[role])} for role in roles or role_columns},
    )
    entries = explode_entries(
        tables["catalog_credits"].select("movie_id", credit_lists), "literal"
    )
    has_role = (col("credit_role") == ACTOR_ROLE) | (col("job") == "Director")
    return entries.where(isnotnull("id") & has_role).select(
        "movie_id",
        "credit_role",
        col("id").alias("person_id"),
        col("name").alias("person_name"),
    )


def load_catalog_ids(tables: Tables) -> DataFrame:
    """Load the distinct `movie_id` values for each `title_key` and `release_year`."""
    catalog_ids = tables["catalog_movies"].select(
        title_key("title").alias("title_key"),
        year(parse_iso_date("release_date")).alias("release_year"),
        "movie_id",
    )
    return catalog_ids.dropna().distinct()


def with_catalog_key(movies: DataFrame) -> DataFrame:
    """Add `title_key` and `release_year`, the keys for joining listed movies to the result of `load_catalog_ids`."""
    return movies.withColumns(
        {"title_key": title_key("title"), "release_year": year("release_day")}
    )


def catalog_history(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    hit_rating: float = HIT_RATING
) -> DataFrame:
    """Parse and clean catalog movies released before the cutoff year; flag those rated at least `hit_rating` as hits."""
    return load_historical_results(Tables(spark, data_dir), cutoff_year, hit_rating)


def credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog's cast and crew lists into one row per acting or directing credit."""
    return load_credits(Tables(spark, data_dir))
