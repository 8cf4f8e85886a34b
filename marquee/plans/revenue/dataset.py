"""Build the revenue model's dataset and its train/test splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull, translate

from marquee.functions.sampling import SPLITS, assign_split
from marquee.functions.text import name_tokens
from marquee.functions.vectors import or_zeros
from marquee.plans.collection.financials import backfill_budget_and_revenue
from marquee.plans.collection.knowledge_graph import with_cast_members
from marquee.plans.collection.movie_api import load_dated_us_movies
from marquee.plans.signals.review_cutoffs import with_stop_id
from marquee.plans.signals.review_vectors import (
    VECTOR_LENGTH,
    mean_vector,
    with_vector_sums,
)
from marquee.plans.titles.catalog import load_feature_films
from marquee.plans.titles.matching import with_crew_names
from marquee.session import map_concurrently, run_concurrently
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

TEST_FRACTION = 0.2

NAME_FIELDS = ("director_names", "writer_names", "cast_members")
DATASET_COLUMNS = (
    "tconst",
    "start_year",
    "runtime_minutes",
    "genres",
    "budget",
    "revenue",
    *NAME_FIELDS,
)


def revenue_split() -> Column:
    """Assign each row to the 'train' or 'test' split based on its `tconst`."""
    return assign_split(col("tconst"), TEST_FRACTION).alias("split")


def get_movies_with_revenue(dated_movies: DataFrame, tables: Tables) -> DataFrame:
    """Return the budget, revenue, year, runtime and genres of the dated US movies with non-null revenue."""
    financials = backfill_budget_and_revenue(dated_movies, tables["fetch_log"])
    movies_with_revenue = financials.where(isnotnull("revenue")).select(
        "tconst", "start_year", "budget", "revenue"
    )
    return movies_with_revenue.join(
        load_feature_films(tables).select("tconst", "runtime_minutes", "genres"),
        "tconst",
    )


def _with_name_tokens(movies_with_crew: DataFrame, tables: Tables) -> DataFrame:
    cast_text = translate(array_join("cast_members", ","), "[]'\"", "")
    movies_with_cast = with_cast_members(
        movies_with_crew, tables["fetch_log"]
    ).withColumn("cast_members", cast_text)
    return movies_with_cast.withColumns(
        {name: name_tokens(name) for name in NAME_FIELDS}
    ).select(*DATASET_COLUMNS)


def build_revenue_rows(dated_movies: DataFrame, tables: Tables) -> DataFrame:
    """Build the DATASET_COLUMNS for the dated US movies with non-null revenue."""
    return _with_name_tokens(
        with_crew_names(
            get_movies_with_revenue(dated_movies, tables), "tconst", tables
        ),
        tables,
    )


@releasing_copies()
def regression_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join financials, title metadata, crew and cast for US movies with known revenue; each name becomes one token.

    The title and crew joins are saved as intermediate tables, and the result is written as both Parquet and CSV.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    movies = outputs.publish(
        "regression_titles",
        get_movies_with_revenue(load_dated_us_movies(tables), tables),
    )
    movies_with_crew = outputs.publish(
        "regression_crews", with_crew_names(movies, "tconst", tables)
    )
    dataset = outputs.publish(
        "regression_dataset", _with_name_tokens(movies_with_crew, tables)
    )
    outputs.export_csv("regression_dataset_csv", dataset)
    return dataset


def _sum_review_vectors(dated_movies: DataFrame, reviews: DataFrame) -> DataFrame:
    vector_sums = with_vector_sums(
        materialize(with_stop_id(dated_movies, reviews)), reviews
    ).where(col("vector_count") > 0)
    return vector_sums.select("tconst", "vector_count", "vector_sum")


def publish_splits(tables: Tables, outputs: Outputs) -> DataFrame:
    """Write `revenue_train` and `revenue_test`, and return the union of the stored tables, labeled by `split`."""
    dated_movies = load_dated_us_movies(tables)
    movies, vector_sums = run_concurrently(
        tables.spark,
        lambda: materialize(build_revenue_rows(dated_movies, tables)),
        lambda: materialize(_sum_review_vectors(dated_movies, tables["user_reviews"])),
    )
    review_mean = or_zeros(mean_vector(), VECTOR_LENGTH).alias("review_mean")
    movies_with_vectors = movies.join(vector_sums, "tconst", "left").fillna(
        0, "vector_count"
    )
    dataset = movies_with_vectors.select(
        *DATASET_COLUMNS, revenue_split(), "vector_count", review_mean
    )
    train, test = map_concurrently(
        tables.spark,
        lambda split: outputs.publish(
            f"revenue_{split}", dataset.where(col("split") == split)
        ),
        SPLITS,
    )
    return train.union(test)


def read_stored_splits(outputs: Outputs) -> DataFrame | None:
    """Read and union the splits written by `publish_splits`, or return None if either is missing."""
    train, test = (outputs.table(f"revenue_{split}") for split in SPLITS)
    return train.read().union(test.read()) if train.exists() and test.exists() else None


@releasing_copies()
def train_test_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each movie's mean pre-release review vector to the revenue dataset and write an 80/20 train/test split."""
    outputs = Outputs(spark, output_dir)
    dataset = publish_splits(Tables(spark, data_dir), outputs)
    split_counts = dict(dataset.groupBy("split").count().collect())
    outputs.report(
        "train_test_export",
        **{f"{split}_rows": split_counts.get(split, 0) for split in SPLITS},
    )
    return dataset.select("tconst", "split", "revenue", "vector_count", "review_mean")
