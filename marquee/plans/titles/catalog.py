"""Tables derived solely from the title database."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    explode,
    min_by,
    row_number,
    struct,
    when,
)

from marquee.functions.numbers import to_integer
from marquee.functions.text import distinct_ids
from marquee.operators.lists import collect_in_order
from marquee.operators.small_tables import explode_named_entries
from marquee.sources.outputs import Outputs, Table, collect_aggregates
from marquee.sources.tables import Tables

FIRST_YEAR = 2015
LAST_YEAR = 2025

# A hit has more than HIT_VOTES votes and a rating of at least HIT_RATING. A flop is below either flop threshold.
HIT_VOTES, HIT_RATING = 10_000, 7.0
FLOP_VOTES, FLOP_RATING = 1_000, 5.0
MAX_LEAD_ACTORS = 3


def load_feature_films(tables: Tables) -> DataFrame:
    """Load titles of type movie, casting `start_year` and `runtime_minutes` to integers."""
    movies = tables["title_basics"].where(col("title_type") == "movie")
    return movies.withColumns(
        {name: to_integer(name, "int") for name in ("start_year", "runtime_minutes")}
    )


def load_billed_actors(tables: Tables) -> DataFrame:
    """Load the principals credited as an actor or actress."""
    return tables["title_principals"].where(col("category").isin("actor", "actress"))


def explode_crew_members(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each row's crew lists into one row per `role` ('director' or 'writer') and distinct `nconst`."""
    roles = {"director": {"ids": col("directors")}, "writer": {"ids": col("writers")}}
    ids_by_role = df.select(*keep_cols, explode_named_entries("role", roles))
    return ids_by_role.select(
        *keep_cols, "role", explode(distinct_ids("ids")).alias("nconst")
    )


def load_us_movies(
    tables: Tables, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Load movies in the inclusive year range that have a US title, keeping the first US title by `seq_no`."""
    first_us_titles = (
        tables["title_akas"]
        .where(col("region_code") == "US")
        .groupBy(col("title_id").alias("tconst"))
        .agg(
            min_by(
                struct(col("title").alias("us_title"), "is_original_title"), "seq_no"
            ).alias("first")
        )
    )
    movies = load_feature_films(tables).where(
        col("start_year").between(first_year, last_year)
    )
    return movies.join(first_us_titles, "tconst").select(
        "tconst", "primary_title", "start_year", "first.*"
    )


def get_catalog_table(outputs: Outputs) -> Table:
    """Return the US movie catalog output table, which downstream jobs enrich with more columns."""
    return outputs.table("us_movie_catalog")


def us_movie_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Write the catalog of recent movies with a US title, which defines the scope of the revenue jobs."""
    movies = load_us_movies(Tables(spark, data_dir), first_year, last_year)
    return get_catalog_table(Outputs(spark, output_dir)).replace(movies)


def _load_lead_actors(tables: Tables) -> DataFrame:
    billing = row_number().over(Window.partitionBy("tconst").orderBy("seq_no"))
    leads = (
        load_billed_actors(tables)
        .withColumn("billing", billing)
        .where(col("billing") <= MAX_LEAD_ACTORS)
    )
    return leads.groupBy("tconst").agg(
        array_join(collect_in_order(col("nconst"), "billing"), ",").alias("actors")
    )


def rating_label_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each rated movie Hit, Average or Flop by rating and vote count, for analyses without financial data.

    Each row includes the IDs of the movie's directors and three top-billed actors. Label counts are reported.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    tables.require_columns("title_basics", ["average_rating", "num_votes"])
    rating = col("average_rating")
    votes = col("num_votes")
    target = (
        when((votes > HIT_VOTES) & (rating >= HIT_RATING), "Hit")
        .when((votes < FLOP_VOTES) | (rating < FLOP_RATING), "Flop")
        .otherwise("Average")
    )
    labelled = (
        load_feature_films(tables)
        .dropna(subset=["start_year", "runtime_minutes", "average_rating", "num_votes"])
        .select(
            "tconst",
            "primary_title",
            "start_year",
            "runtime_minutes",
            "genres",
            rating,
            votes,
        )
        .withColumn("target", target)
        .join(tables["title_crew"].select("tconst", "directors"), "tconst", "left")
        .join(_load_lead_actors(tables), "tconst", "left")
    )
    published = outputs.publish("rating_label_dataset", labelled)
    counts = {
        label: count_if(col("target") == label) for label in ("Hit", "Average", "Flop")
    }
    outputs.report("rating_label_dataset", **collect_aggregates(published, **counts))
    return published


def crew_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies directed and written by each person. A null name means it is missing from `name_basics`."""
    tables = Tables(spark, data_dir)
    movie_crews = tables["title_crew"].join(
        load_feature_films(tables), "tconst", "left_semi"
    )
    credit_counts = (
        explode_crew_members(movie_crews)
        .groupBy("nconst")
        .agg(
            count_if(col("role") == "director").alias("directed_count"),
            count_if(col("role") == "writer").alias("written_count"),
        )
    )
    with_names = credit_counts.join(tables["name_basics"], "nconst", "left")
    return with_names.select(
        "nconst", "primary_name", "directed_count", "written_count"
    )
