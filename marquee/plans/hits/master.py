"""The master table: one cleaned and labelled row per row of the budget table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnotnull,
    lit,
    month,
    size,
    when,
    year,
)

from marquee.functions.sampling import assign_split
from marquee.functions.text import UNKNOWN, blank_to_null, items, or_unknown
from marquee.plans.people.prior_gross import with_prior_gross
from marquee.plans.signals.interest import AS_OF, in_search_era, with_interest
from marquee.plans.titles.matching import (
    load_listed_movies,
    with_crew_names,
    with_title_id,
)
from marquee.sources.outputs import Outputs
from marquee.sources.tables import Tables

# A hit grosses at least this multiple of its budget.
HIT_GROSS_MULTIPLE = 2
TEST_FRACTION = 0.3

_DETAIL_COLUMNS = (
    "genre",
    "creative_type",
    "franchise",
    "production_companies",
    "production_countries",
    "languages",
)

# Master table columns other than the ID and the label.
DESCRIPTIVE_COLUMNS = (
    "title",
    "release_day",
    "release_year",
    "release_month",
    "budget",
    "worldwide_gross",
    "roi",
    "runtime_minutes",
    *_DETAIL_COLUMNS,
    "director_names",
    "writer_names",
    "interest_average",
)


def clean_movies(movies: DataFrame) -> DataFrame:
    """Set blank strings and non-positive runtimes to null; add release year and month, `roi` and `success_class`."""
    budget = when(col("budget") > 0, col("budget"))
    gross = col("worldwide_gross")
    is_hit = gross >= HIT_GROSS_MULTIPLE * budget.cast("decimal(20, 0)")
    return movies.withColumns(
        {
            **{name: blank_to_null(name) for name in ("title", *_DETAIL_COLUMNS)},
            "release_year": year("release_day"),
            "release_month": month("release_day"),
            "runtime_minutes": when(col("runtime_minutes") > 0, col("runtime_minutes")),
            "roi": (gross.cast("double") - budget) / budget,
            "success_class": is_hit.cast("int"),
        }
    )


def filter_labelled(movies: DataFrame) -> DataFrame:
    """Keep only movies with a non-null label."""
    return movies.where(isnotnull("success_class"))


def hit_split() -> Column:
    """Assign labelled movies to the 'train' or 'test' split; unlabelled movies get null."""
    return when(
        isnotnull("success_class"), assign_split(col("row_id"), TEST_FRACTION)
    ).alias("split")


def genres() -> Column:
    """Return a movie's genres as an array, defaulting to ['Unknown'] if it has none."""
    genre_array = items("genre")
    return when(size(genre_array) > 0, genre_array).otherwise(array(lit(UNKNOWN)))


def primary_genre() -> Column:
    """Return a movie's first genre, or 'Unknown' if it has none."""
    return or_unknown(get(items("genre"), 0)).alias("primary_genre")


def load_cleaned_movies(tables: Tables) -> DataFrame:
    """Load and clean the budget table, producing the master table columns that need no other table."""
    return clean_movies(load_listed_movies(tables))


def _load_movies_with_interest(tables: Tables, as_of: date) -> DataFrame:
    movies = with_interest(
        load_listed_movies(tables), col("title"), tables["search_interest"], as_of
    )
    return movies.withColumn(
        "interest_average", when(in_search_era(), col("interest_average"))
    )


def load_movie_metrics(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Load cleaned movies with `interest_average`, producing the master table columns that need no title matching."""
    return clean_movies(_load_movies_with_interest(tables, as_of))


def load_matched_metrics(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Load the master table columns, with each movie's `tconst` in place of the crew names."""
    movies = clean_movies(
        with_title_id(_load_movies_with_interest(tables, as_of), tables)
    )
    available_cols = [name for name in DESCRIPTIVE_COLUMNS if name in movies.columns]
    return movies.select("row_id", "tconst", *available_cols, "success_class")


def tracked_figures(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Load the scoring inputs: `load_matched_metrics` without the title, plus the crew's prior grosses."""
    return with_prior_gross(load_matched_metrics(tables, as_of).drop("title"), tables)


def build_master_table(matched: DataFrame, tables: Tables) -> DataFrame:
    """Build the master table by adding crew names to the output of `load_matched_metrics`."""
    return with_crew_names(matched, "row_id", tables).select(
        "row_id", *DESCRIPTIVE_COLUMNS, "success_class"
    )


def load_tables_with_budgets(
    data_dir: str, outputs: Outputs, budgets: str | None
) -> Tables:
    """Load the raw tables, overriding `movie_budgets` with the output table named by `budgets`, if given."""
    return Tables(
        outputs.spark,
        data_dir,
        {"movie_budgets": outputs.table(budgets).read()} if budgets else None,
    )


def movie_master_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    budgets: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the master table for the dashboard and classifiers: budgets, details, crew, interest and the hit label.

    It is published only if its row count matches that of the budget table. `budgets` names a table in `output_dir` to
    use in place of the raw budget table, such as `completed_budgets`.
    """
    outputs = Outputs(spark, output_dir)
    tables = load_tables_with_budgets(data_dir, outputs, budgets)
    master = build_master_table(load_matched_metrics(tables, as_of), tables)
    return outputs.publish(
        "movie_master_table", master, tables["movie_budgets"].count()
    )
