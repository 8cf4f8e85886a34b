"""Market statistics for the movies in the budget list: distributions, correlations and hit rates."""

import math
from collections.abc import Callable, Iterable
from datetime import date
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from marquee.functions.dates import is_holiday, is_summer
from marquee.functions.numbers import outlier_fences
from marquee.functions.sampling import in_sample
from marquee.operators.correlation import compute_correlations
from marquee.operators.quantiles import exact_quantiles
from marquee.operators.small_tables import (
    explode_named_entries,
    create_small_df,
    with_rank,
)
from marquee.plans.hits.features import RuntimeImputer, numeric_features
from marquee.plans.hits.master import (
    load_cleaned_movies,
    hit_split,
    filter_labelled,
    load_movie_metrics,
    primary_genre,
    tracked_figures,
)
from marquee.plans.signals.interest import AS_OF
from marquee.session import run_concurrently
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables

RAW_METRICS = ("budget", "worldwide_gross", "roi", "interest_average")
DISTRIBUTION_COLUMNS = (*RAW_METRICS, "runtime_minutes")
CORRELATED_COLUMNS = (*DISTRIBUTION_COLUMNS, "release_year", "release_month")

PLOTTED_FEATURES = ("log_budget", "log_interest", "release_year", "writer_avg_gross")
PLOT_SAMPLE_FRACTION = 0.1

# Factors bucketed at their median, mapped to their source columns.
BUCKETED_FACTORS = {
    "budget": "budget",
    "interest": "interest_average",
    "director": "director_prior_gross",
    "writer": "writer_prior_gross",
}

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def _unpivot_features(movies: DataFrame, columns: Iterable[str]) -> DataFrame:
    return movies.select(
        explode_named_entries(
            "feature", {name: {"value": col(name).cast("double")} for name in columns}
        )
    )


def yearly_budgets(movies: DataFrame, row_count: float = math.inf) -> DataFrame:
    """Return the movie count and summary statistics of positive budgets for each release year."""
    budget = when(col("budget") > 0, col("budget"))
    quartiles = {"q1_budget": 0.25, "median_budget": 0.5, "q3_budget": 0.75}
    return exact_quantiles(
        movies.where(isnotnull("release_year")),
        ["release_year"],
        budget,
        quartiles,
        count("*").alias("movie_count"),
        count(budget).alias("budget_count"),
        F.min(budget).alias("min_budget"),
        F.max(budget).alias("max_budget"),
        avg(budget).alias("mean_budget"),
        largest_group=row_count,
    ).select(
        "release_year",
        "movie_count",
        "budget_count",
        "min_budget",
        *quartiles,
        "max_budget",
        "mean_budget",
    )


def genre_returns(movies: DataFrame, row_count: float = math.inf) -> DataFrame:
    """Aggregate labelled movies by primary genre: mean budget and gross, mean and median ROI, and hit rate."""
    mean_columns = {
        "mean_budget": "budget",
        "mean_gross": "worldwide_gross",
        "mean_roi": "roi",
    }
    return exact_quantiles(
        filter_labelled(movies).select("*", primary_genre()),
        ["primary_genre"],
        col("roi"),
        {"median_roi": 0.5},
        count("*").alias("movie_count"),
        *(avg(column).alias(name) for name, column in mean_columns.items()),
        avg("success_class").alias("hit_rate"),
        largest_group=row_count,
    ).select("primary_genre", "movie_count", *mean_columns, "median_roi", "hit_rate")


def outlier_counts(movies: DataFrame, row_count: float = math.inf) -> DataFrame:
    """Return quartiles, IQR fences and outlier counts for DISTRIBUTION_COLUMNS. Scans `movies` more than once."""
    values = _unpivot_features(movies, DISTRIBUTION_COLUMNS)
    value = col("value")
    lower_fence, upper_fence = outlier_fences(col("q1"), col("q3"))
    probabilities = {"q1": 0.25, "q3": 0.75}
    value_count = count(value).alias("value_count")
    quartiles = exact_quantiles(
        values, ["feature"], value, probabilities, value_count, largest_group=row_count
    )
    fences = quartiles.select(
        "feature",
        "value_count",
        "q1",
        "q3",
        lower_fence.alias("lower_fence"),
        upper_fence.alias("upper_fence"),
    )
    # `fences` has one row per column, so it is always small enough to broadcast.
    counts = (
        values.join(broadcast(fences), "feature")
        .groupBy(*fences.columns)
        .agg(
            count_if(value < lower_fence).alias("low_count"),
            count_if(value > upper_fence).alias("high_count"),
        )
    )
    features = create_small_df(
        movies.sparkSession,
        [(name,) for name in DISTRIBUTION_COLUMNS],
        "feature string",
    )
    return features.join(counts, "feature", "left").fillna(
        0, ["value_count", "low_count", "high_count"]
    )


def column_correlations(movies: DataFrame) -> DataFrame:
    """Return the full correlation matrix of CORRELATED_COLUMNS by computing the upper triangle and mirroring it."""
    upper_triangle = compute_correlations(
        movies, list(combinations_with_replacement(CORRELATED_COLUMNS, 2))
    )
    swapped_pair = struct(
        col("feature_b").alias("feature_a"), col("feature_a").alias("feature_b")
    )
    symmetric_pairs = array_distinct(
        array(struct("feature_a", "feature_b"), swapped_pair)
    )
    return upper_triangle.select(inline(symmetric_pairs), "pair_count", "correlation")


def compute_class_correlations(
    cleaned_movies: DataFrame, load_enriched_movies: Callable[[], DataFrame]
) -> DataFrame:
    """Rank raw metrics and numeric features by their correlation with `success_class`, most positive first.

    The runtime imputer is fitted on `cleaned_movies` concurrently with `load_enriched_movies`, which returns those
    movies with search interest and prior grosses added.
    """
    movies, imputer = run_concurrently(
        cleaned_movies.sparkSession,
        load_enriched_movies,
        lambda: RuntimeImputer.learn(cleaned_movies),
    )
    features = [value.alias(name) for name, value in numeric_features().items()]
    labelled_features = filter_labelled(imputer.apply(movies)).select(
        *RAW_METRICS, *features, "success_class"
    )
    correlations = compute_correlations(
        labelled_features,
        [(name, "success_class") for name in labelled_features.columns[:-1]],
    )
    per_feature = correlations.select(
        col("feature_a").alias("feature"), "pair_count", "correlation"
    )
    return with_rank(
        per_feature,
        [isnull("correlation"), -col("correlation"), col("feature")],
        "feature_rank",
    )


def compute_factor_hit_rates(movies: DataFrame) -> DataFrame:
    """Return the hit rate and median ROI of labelled movies per factor level. Scans `movies` more than once."""
    values = _unpivot_features(movies, BUCKETED_FACTORS.values())
    medians = dict(
        exact_quantiles(values, ["feature"], col("value"), {"median": 0.5}).collect()
    )

    def bucket_by_median(column: str) -> Column:
        return (
            when(isnull(column), "unknown")
            .when(col(column) > medians.get(column), "high")
            .otherwise("low")
        )

    month = col("release_month")
    season = (
        when(month.isNull(), "unknown")
        .when(is_summer(month), "summer")
        .when(is_holiday(month), "holiday")
    )
    levels = {
        "franchise": when(isnotnull("franchise"), "yes").otherwise("no"),
        "season": season.otherwise("other"),
        **{
            factor: bucket_by_median(column)
            for factor, column in BUCKETED_FACTORS.items()
        },
    }
    per_factor = explode_named_entries(
        "factor", {factor: {"factor_level": level} for factor, level in levels.items()}
    )
    return exact_quantiles(
        movies.select(per_factor, "success_class", "roi"),
        ["factor", "factor_level"],
        col("roi"),
        {"median_roi": 0.5},
        count("*").alias("movie_count"),
        avg("success_class").alias("hit_rate"),
    ).select("factor", "factor_level", "movie_count", "hit_rate", "median_roi")


def budgets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count and exact budget summary statistics for each release year."""
    return yearly_budgets(load_cleaned_movies(Tables(spark, data_dir)))


def approx_budget_quartiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the yearly quartiles of budget and gross in a single pass, using mergeable quantile sketches."""
    movies = load_cleaned_movies(Tables(spark, data_dir)).where(
        isnotnull("release_year")
    )
    values = movies.unpivot(
        "release_year", ["budget", "worldwide_gross"], "measure_name", "value"
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    quartile_columns = [
        quartiles[index].alias(name)
        for index, name in enumerate(("approx_q1", "approx_median", "approx_q3"))
    ]
    positive_values = values.where(col("value") > 0)
    return positive_values.groupBy("release_year", "measure_name").agg(
        count("*").alias("value_count"), *quartile_columns
    )


def genre_roi_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize budget, gross, ROI and hit rate by genre, and write the underlying rows to `movie_returns`."""
    movies = filter_labelled(load_cleaned_movies(Tables(spark, data_dir)))
    outputs = Outputs(spark, output_dir)
    movie_returns = movies.select(
        "row_id", "title", "genre", "budget", "worldwide_gross", "roi", "success_class"
    )
    return outputs.publish(
        "genre_roi_summary",
        genre_returns(outputs.publish("movie_returns", movie_returns)),
    )


def numeric_outliers(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the quartiles and IQR fences of each numeric column, and count the outliers."""
    return outlier_counts(
        materialize(
            load_movie_metrics(Tables(spark, data_dir), as_of).select(
                *DISTRIBUTION_COLUMNS
            )
        )
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Correlate every pair of the master table's numeric columns, using the rows where both are non-null."""
    return column_correlations(load_movie_metrics(Tables(spark, data_dir), as_of))


def target_correlations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rank the numeric features by their correlation with the hit label."""
    tables = Tables(spark, data_dir)
    return compute_class_correlations(
        load_cleaned_movies(tables), lambda: tracked_figures(tables, as_of)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of hits and flops in the train and test splits, which gives the baseline accuracy."""
    movies = filter_labelled(load_cleaned_movies(Tables(spark, data_dir)))
    counts = movies.groupBy(hit_split(), "success_class").agg(
        count("*").alias("movie_count")
    )
    return counts.withColumn(
        "share",
        col("movie_count") / F.sum("movie_count").over(Window.partitionBy("split")),
    )


def pair_plot_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = PLOT_SAMPLE_FRACTION,
    as_of: date = AS_OF
) -> DataFrame:
    """Sample labelled movies deterministically and return points for a six-panel pair plot of the top features."""
    sample = filter_labelled(tracked_figures(Tables(spark, data_dir), as_of)).where(
        in_sample(col("row_id"), share)
    )
    features = numeric_features()
    panels = [
        struct(
            lit(x).alias("feature_x"),
            lit(y).alias("feature_y"),
            features[x].cast("double").alias("value_x"),
            features[y].cast("double").alias("value_y"),
        )
        for x, y in combinations(PLOTTED_FEATURES, 2)
    ]
    return sample.select("row_id", inline(array(*panels)), "success_class")


def hit_rate_by_factor(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Break down hit rate and median ROI by franchise, season, budget, search interest and crew prior gross."""
    movies = filter_labelled(tracked_figures(Tables(spark, data_dir), as_of))
    required_columns = [
        "franchise",
        "release_month",
        *BUCKETED_FACTORS.values(),
        "success_class",
        "roi",
    ]
    return compute_factor_hit_rates(materialize(movies.select(*required_columns)))
