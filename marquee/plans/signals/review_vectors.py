"""Features built from the sentence embeddings of each movie's pre-release user reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, transform, when

from marquee.functions.vectors import finite_or_null, or_zeros
from marquee.operators.joins import lookup_join
from marquee.operators.moments import principal_components
from marquee.operators.vector_sums import sum_vectors
from marquee.plans.collection.movie_api import load_dated_us_movies
from marquee.plans.signals.review_cutoffs import (
    CUTOFF,
    get_reviews_before_cutoff,
    with_stop_id,
)
from marquee.plans.titles.matching import load_matched_movies
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

VECTOR_LENGTH = 384
NUM_COMPONENTS = 32


def valid_embedding() -> Column:
    """Return `embedding` if it has the expected length and only finite values, otherwise null."""
    return finite_or_null("embedding", VECTOR_LENGTH)


def with_vector_sums(
    movies: DataFrame, reviews: DataFrame, vector: Column | None = None
) -> DataFrame:
    """Add `vector_count` and `vector_sum` (null if there are no vectors) for the reviews before each movie's `stop_id`.

    `vector` is the expression for a review's vector and defaults to its stored embedding.
    """
    vector = valid_embedding() if vector is None else vector
    vector_sums = sum_vectors(
        get_reviews_before_cutoff(movies, reviews),
        ["tconst"],
        vector,
        VECTOR_LENGTH,
        running_over="stop_id",
    )
    return lookup_join(
        movies, vector_sums.where(col("vector_count") > 0), CUTOFF
    ).fillna(0, "vector_count")


def mean_vector() -> Column:
    """Return `vector_sum` divided by `vector_count`, or null if there are no vectors."""
    return when(
        col("vector_count") > 0,
        transform("vector_sum", lambda total: total / col("vector_count")),
    )


def with_review_components(
    movies: DataFrame, reviews: DataFrame, components: int = NUM_COMPONENTS
) -> DataFrame:
    """Add `vector_count` and `review_pca`, the principal components of the mean review vector before `stop_id`."""
    vector_sums = with_vector_sums(movies, reviews)
    vector_means = materialize(
        vector_sums.withColumn("review_mean", mean_vector()).drop("vector_sum")
    )
    review_pca = principal_components(
        vector_means, col("review_mean"), VECTOR_LENGTH, components
    )
    return vector_means.withColumn("review_pca", review_pca).drop("review_mean")


@releasing_copies()
def review_vector_sums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the pre-release review embeddings of each US movie with a release date, capturing both tone and volume."""
    tables = Tables(spark, data_dir)
    reviews = tables["user_reviews"]
    vector_sums = with_vector_sums(
        materialize(with_stop_id(load_dated_us_movies(tables), reviews)), reviews
    )
    movies = vector_sums.withColumn(
        "review_vector", or_zeros("vector_sum", VECTOR_LENGTH)
    ).drop("vector_sum", "stop_id")
    published = Outputs(spark, output_dir).publish("review_vector_sums", movies)
    return published.select("tconst", "vector_count", "review_vector")


@releasing_copies()
def review_pca_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    components: int = NUM_COMPONENTS
) -> DataFrame:
    """Project each listed movie's mean pre-release review embedding onto the top principal components."""
    tables = Tables(spark, data_dir)
    reviews = tables["user_reviews"]
    movies = materialize(
        with_stop_id(load_matched_movies(tables), reviews).select("row_id", *CUTOFF)
    )
    features = with_review_components(movies, reviews, components).select(
        "row_id", "vector_count", "review_pca"
    )
    return Outputs(spark, output_dir).publish("review_pca_features", features)
