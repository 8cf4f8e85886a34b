"""Text preparation and encoding for each movie's pre-release user reviews."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    size,
    struct,
    transform,
)

from marquee.functions.text import blank_to_null, or_empty
from marquee.functions.vectors import or_zeros, l2_normalize
from marquee.models.sentences import hashed_word_sums, token_vector_sums
from marquee.operators.joins import lookup_join
from marquee.operators.lists import collect_in_order
from marquee.plans.signals.page_reviews import (
    REVIEW_LISTS_TABLE,
    prerelease_reviews_collect,
)
from marquee.plans.signals.review_cutoffs import (
    CUTOFF,
    get_reviews_before_cutoff,
    with_stop_id,
)
from marquee.plans.signals.review_vectors import VECTOR_LENGTH, with_vector_sums
from marquee.plans.titles.matching import load_matched_movies
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import materialize
from marquee.sources.tables import MissingInputError, Tables

REVIEW_TEXTS_TABLE = "review_texts"


def _load_movies_with_cutoffs(tables: Tables) -> DataFrame:
    return materialize(
        with_stop_id(load_matched_movies(tables), tables["user_reviews"]).select(
            "row_id", *CUTOFF
        )
    )


def _reviews_per_cutoff(movies: DataFrame, tables: Tables) -> DataFrame:
    """Return one row for each pair of a distinct movie cutoff and a review that precedes it."""
    texts = tables["user_reviews"].select(
        "review_id", "tconst", *(or_empty(c).alias(c) for c in ("title", "body"))
    )
    prerelease_reviews = get_reviews_before_cutoff(movies, texts).withColumnRenamed(
        "stop_id", "nearest_stop"
    )
    joined = lookup_join(
        prerelease_reviews, movies.select(*CUTOFF).distinct(), "tconst", "inner"
    )
    return joined.where(col("nearest_stop") <= col("stop_id")).drop("nearest_stop")


def _format_review_text(review: Column) -> Column:
    return concat(review["title"], lit(". "), review["body"])


def _format_blob_line(review: Column) -> Column:
    return array_join(array_remove(array(review["title"], review["body"]), ""), " ")


def review_blob(reviews: Column | str) -> Column:
    """Concatenate each review's non-empty title and body into one string, with reviews separated by newlines."""
    return array_join(transform(reviews, _format_blob_line), "\n")


def _text_columns() -> list[Column]:
    return [
        size("reviews").cast("bigint").alias("review_count"),
        transform("reviews", _format_review_text).alias("review_texts"),
        review_blob("reviews").alias("review_blob"),
    ]


def _texts_per_cutoff(movies: DataFrame, tables: Tables) -> DataFrame:
    sorted_reviews = collect_in_order(struct("title", "body"), "review_id").alias(
        "reviews"
    )
    return (
        _reviews_per_cutoff(movies, tables)
        .groupBy(*CUTOFF)
        .agg(sorted_reviews)
        .select(*CUTOFF, *_text_columns())
    )


def prerelease_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each listed movie's pre-release reviews into an array and a concatenated string for a sentence encoder.

    All of a movie's text is held in one row. If that row would be too large, use `prerelease_review_rows`.
    """
    tables = Tables(spark, data_dir)
    movies = _load_movies_with_cutoffs(tables)
    texts = lookup_join(movies, _texts_per_cutoff(movies, tables), CUTOFF).fillna(
        {"review_count": 0, "review_blob": ""}
    )
    return texts.withColumn("review_texts", coalesce("review_texts", array())).drop(
        "stop_id"
    )


def prerelease_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed movie and pre-release review, which scales to any number of reviews per title."""
    tables = Tables(spark, data_dir)
    movies = _load_movies_with_cutoffs(tables)
    reviews = lookup_join(movies, _reviews_per_cutoff(movies, tables), CUTOFF, "inner")
    return reviews.select(
        "row_id",
        "tconst",
        "review_id",
        _format_review_text(struct("title", "body")).alias("review_text"),
    )


def crawled_review_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    from_saved_lists: bool = False
) -> DataFrame:
    """Build encoder input texts from the pre-release reviews on each listed movie's crawled page.

    Review lists are written by `prerelease_reviews_collect`; with `from_saved_lists`, existing lists are reused and
    no pages are read. To encode the texts, pass the output directory to `review_text_encoding` as `data_dir`.
    """
    outputs = Outputs(spark, output_dir)
    if not from_saved_lists:
        prerelease_reviews_collect(spark, data_dir, outputs.folder)
    texts = (
        outputs.table(REVIEW_LISTS_TABLE)
        .read()
        .select("row_id", "tconst", *_text_columns())
    )
    return outputs.publish(
        REVIEW_TEXTS_TABLE,
        texts.withColumn("has_text", blank_to_null("review_blob").isNotNull()),
    )


def _compute_review_vectors(
    spark: SparkSession, data_dir: str, sum_token_vectors: Callable[[Column], Column]
) -> DataFrame:
    """Return each movie's L2-normalized sum of review token vectors. Uses raw tables, falling back to saved texts."""
    tables = Tables(spark, data_dir)
    texts_table = Outputs(spark, data_dir).table(REVIEW_TEXTS_TABLE)
    if "user_reviews" not in tables and texts_table.exists():
        vector_sums = texts_table.read().withColumn(
            "vector_sum", sum_token_vectors(blank_to_null("review_blob"))
        )
    else:
        vector = sum_token_vectors(blank_to_null("text"))
        texts = tables["user_reviews"].select(
            "review_id", "tconst", concat_ws(" ", "title", "body").alias("text")
        )
        vector_sums = with_vector_sums(_load_movies_with_cutoffs(tables), texts, vector)
    return vector_sums.select(
        "row_id",
        "tconst",
        or_zeros(l2_normalize("vector_sum"), VECTOR_LENGTH).alias("review_vector"),
    )


def review_text_encoding(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Encode each listed movie's pre-release review text with a pretrained sentence model; blank text yields zeros.

    Reviews are encoded without truncation, then mean-pooled over all of the movie's tokens and L2-normalized.
    `model_dir` is required because the model is not bundled with this library. `data_dir` may contain either the
    raw tables or the output of `crawled_review_texts`.
    """
    if model_dir is None:
        raise MissingInputError(
            "Set model_dir to a pretrained sentence model; review_word_hashes works without one"
        )
    return _compute_review_vectors(
        spark,
        data_dir,
        lambda text: token_vector_sums(spark, text, VECTOR_LENGTH, model_dir),
    )


def review_word_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-hash each listed movie's pre-release review words into 384 L2-normalized counts; blank text yields zeros.

    No model is required. The vectors capture word overlap between movies' reviews, not semantic similarity.
    """
    return _compute_review_vectors(
        spark, data_dir, lambda text: hashed_word_sums(text, VECTOR_LENGTH)
    )
