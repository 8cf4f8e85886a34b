"""Match budget records, which identify movies only by title and release date, to title IDs and crews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, split, year

from marquee.functions.dates import any_date
from marquee.functions.text import join_or_null, title_key
from marquee.operators.joins import lookup_join
from marquee.operators.lists import map_array_elements
from marquee.operators.matching import match_nearest_year
from marquee.plans.titles.catalog import load_feature_films
from marquee.sources.outputs import Outputs, collect_aggregates
from marquee.sources.tables import Tables


def load_listed_movies(tables: Tables) -> DataFrame:
    """Load the budget table and add `release_day`, the parsed release date (null if unparseable)."""
    return tables["movie_budgets"].withColumn("release_day", any_date("release_date"))


def with_title_id(movies: DataFrame, tables: Tables) -> DataFrame:
    """Add `tconst` and `matched_year` by matching on normalized title and the year nearest to `release_day`."""
    candidates = load_feature_films(tables).select(
        title_key("primary_title").alias("name"),
        col("start_year").alias("year"),
        col("tconst").alias("id"),
    )
    matched = match_nearest_year(
        movies, title_key("title"), year("release_day"), candidates
    )
    return matched.withColumns(
        {"tconst": col("match.id"), "matched_year": col("match.year")}
    ).drop("match")


def load_matched_movies(tables: Tables) -> DataFrame:
    """Load the budget table with `release_day`, `tconst` and `matched_year` added."""
    return with_title_id(load_listed_movies(tables), tables)


def with_crew_names(movies: DataFrame, key_col: str, tables: Tables) -> DataFrame:
    """Add `director_names` and `writer_names` for each `tconst`, falling back to the ID when a name is missing."""
    crew_cols = {
        "director_names": split("directors", ","),
        "writer_names": split("writers", ","),
    }
    with_ids = (
        lookup_join(movies, tables["title_crew"], "tconst")
        .withColumns(crew_cols)
        .drop("directors", "writers")
    )
    names = tables["name_basics"].withColumnRenamed("nconst", "element")
    with_names = map_array_elements(
        with_ids, key_col, list(crew_cols), names, coalesce("primary_name", "element")
    )
    return with_names.withColumns({name: join_or_null(name, ",") for name in crew_cols})


def budget_title_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each budget record to a title ID by title and nearest year, and add its directors and writers.

    The output table keeps all budget columns. The job fails if the input and output row counts differ.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    input_rows = tables["movie_budgets"].count()
    matched = with_crew_names(load_matched_movies(tables), "row_id", tables)
    published = outputs.publish("budget_title_match", matched, expected_rows=input_rows)
    counts = collect_aggregates(
        published, unmatched_rows=count_if(isnull("tconst")), output_rows=count("*")
    )
    outputs.report("budget_title_match", input_rows=input_rows, **counts)
    return published.select(
        "row_id", "tconst", "matched_year", "director_names", "writer_names"
    )
