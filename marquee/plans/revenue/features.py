"""Features for the revenue model. All statistics and vocabularies are fitted on the train split only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    nullif,
    stddev_pop,
    struct,
    when,
)

from marquee.operators.quantiles import exact_quantiles
from marquee.operators.small_tables import explode_named_entries
from marquee.operators.tfidf import TfIdf
from marquee.plans.collection.movie_api import load_dated_us_movies
from marquee.plans.revenue.dataset import (
    NAME_FIELDS,
    get_movies_with_revenue,
    build_revenue_rows,
    revenue_split,
)
from marquee.sources.outputs import Outputs, collect_aggregates
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables

# Maps each numeric feature to its source column in the dataset.
NUMERIC_FEATURES = {
    "budget": "budget",
    "runtime": "runtime_minutes",
    "year": "start_year",
}

# English function words that carry no information about a movie.
STOP_WORDS = ("an", "and", "as", "at", "by", "for", "in", "of", "on", "or", "the", "to")

DEFAULT_TFIDF = TfIdf(
    fields=("genres", *NAME_FIELDS), stop_words=STOP_WORDS, max_terms=5000
)


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the train split, the only rows that statistics and models may be fitted on."""
    return df.where(col("split") == "train")


def with_imputed_features(df: DataFrame) -> DataFrame:
    """Add `<feature>_filled` for each of NUMERIC_FEATURES, imputing nulls and zeros with the train median."""
    nonzero_values = {
        name: nullif(col(column).cast("double"), lit(0.0))
        for name, column in NUMERIC_FEATURES.items()
    }
    train_values = filter_train_split(df).select(
        explode_named_entries(
            "feature",
            {name: {"value": nonzero_values[name]} for name in NUMERIC_FEATURES},
        )
    )
    medians = dict(
        exact_quantiles(
            train_values, ["feature"], col("value"), {"median": 0.5}
        ).collect()
    )
    return df.withColumns(
        {
            f"{name}_filled": coalesce(nonzero_values[name], lit(medians.get(name)))
            for name in NUMERIC_FEATURES
        }
    )


def with_scaled_features(imputed: DataFrame) -> DataFrame:
    """Add `<feature>_scaled`, the imputed value standardized with the train mean and standard deviation."""

    def build_scaling_stats(column: str) -> Column:
        stddev = when(F.min(column) < F.max(column), stddev_pop(column)).otherwise(1.0)
        return struct(avg(column).alias("mean"), stddev.alias("deviation"))

    train_stats = collect_aggregates(
        filter_train_split(imputed),
        **{name: build_scaling_stats(f"{name}_filled") for name in NUMERIC_FEATURES},
    )
    return imputed.withColumns(
        {
            f"{name}_scaled": (col(f"{name}_filled") - lit(mean)) / scale
            for name, (mean, scale) in train_stats.items()
        }
    )


def scaled_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing budget, runtime and year with the train median, then standardize using train statistics."""
    tables = Tables(spark, data_dir)
    movies = get_movies_with_revenue(load_dated_us_movies(tables), tables)
    dataset = materialize(
        movies.select("tconst", revenue_split(), *NUMERIC_FEATURES.values())
    )
    return with_scaled_features(with_imputed_features(dataset)).drop(
        *NUMERIC_FEATURES.values()
    )


def name_tfidf(
    spark: SparkSession, data_dir: str, *, tfidf: TfIdf = DEFAULT_TFIDF
) -> DataFrame:
    """Compute TF-IDF weights for each movie's genres, directors, writers and cast, giving rare names more weight.

    `data_dir` may contain either the raw tables or the output of `regression_dataset`.
    """
    tables = Tables(spark, data_dir)
    stored_table = Outputs(spark, data_dir).table("regression_dataset")
    columns = ["tconst", revenue_split(), *tfidf.fields]
    if "fetch_log" not in tables and stored_table.exists():
        dataset = stored_table.read().select(*columns)
    else:
        dataset = materialize(
            build_revenue_rows(load_dated_us_movies(tables), tables).select(*columns)
        )
    return tfidf.weights(
        dataset, "tconst", tfidf.vocabulary(filter_train_split(dataset))
    ).drop("term_no")
