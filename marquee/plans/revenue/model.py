"""Train and evaluate the ridge regression model for revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from marquee.models.metrics import regression_errors
from marquee.models.ridge import decorrelate, ridge_predictions
from marquee.operators.tfidf import TfIdf
from marquee.plans.revenue.dataset import publish_splits, read_stored_splits
from marquee.plans.revenue.features import (
    NUMERIC_FEATURES,
    DEFAULT_TFIDF,
    filter_train_split,
    with_imputed_features,
)
from marquee.plans.signals.review_vectors import VECTOR_LENGTH
from marquee.session import run_concurrently
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables

ALPHA = 1.0


def _build_dense_features(dataset: DataFrame) -> tuple[DataFrame, int]:
    """Return the movies with a `dense` vector (standardized numeric features and review vector) and its size."""
    imputed = with_imputed_features(dataset)
    numeric_features = array(
        *(zeroifnull(f"{name}_filled") for name in NUMERIC_FEATURES)
    )
    dense, dense_size = decorrelate(
        filter_train_split(imputed),
        concat(numeric_features, "review_mean"),
        len(NUMERIC_FEATURES) + VECTOR_LENGTH,
    )
    return imputed.withColumn("dense", dense), dense_size


def _build_tfidf_features(dataset: DataFrame, tfidf: TfIdf) -> DataFrame:
    """Build `terms` for each movie that has any: (feature index, TF-IDF weight) pairs, with one index range per field."""
    field_index = array_position(lit(list(tfidf.fields)), col("field_name")) - 1
    entry = struct(
        (field_index * tfidf.max_terms + col("term_no")).cast("int").alias("place"),
        "weight",
    )
    weights = tfidf.weights(
        dataset, "tconst", tfidf.vocabulary(filter_train_split(dataset))
    )
    return materialize(
        weights.groupBy("tconst").agg(sort_array(collect_list(entry)).alias("terms"))
    )


def predict_revenue(
    dataset: DataFrame, alpha: float = ALPHA, tfidf: TfIdf = DEFAULT_TFIDF
) -> DataFrame:
    """Fit on the train split and return `tconst`, `split`, `revenue` and `predicted_revenue` for both splits."""
    (movies, dense_size), tfidf_features = run_concurrently(
        dataset.sparkSession,
        lambda: _build_dense_features(dataset),
        lambda: _build_tfidf_features(dataset, tfidf),
    )
    tfidf_size = len(tfidf.fields) * tfidf.max_terms
    dense_indices = F.slice(
        sequence(lit(tfidf_size), lit(tfidf_size + dense_size)), 1, dense_size
    )
    features = (
        movies.join(tfidf_features, "tconst", "left")
        .withColumn("terms", coalesce("terms", array()))
        .withColumns(
            {
                "places": concat("terms.place", dense_indices),
                "values": concat("terms.weight", "dense"),
            }
        )
        .select("tconst", "split", "revenue", "places", "values")
    )
    predictions = ridge_predictions(
        features, tfidf_size + dense_size, col("split") == "train", "revenue", alpha
    )
    return predictions.withColumnRenamed("prediction", "predicted_revenue")


def compute_revenue_errors(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per split for the model and for a baseline that always predicts the train mean."""
    train_mean = filter_train_split(predictions).agg(avg("revenue")).scalar()
    return regression_errors(
        predictions, "split", "revenue", "predicted_revenue", train_mean
    )


def _publish_predictions(
    tables: Tables, outputs: Outputs, alpha: float, tfidf: TfIdf
) -> DataFrame:
    dataset = (
        None
        if "fetch_log" in tables
        else read_stored_splits(Outputs(tables.spark, tables.data_dir))
    )
    if dataset is None:
        dataset = publish_splits(tables, outputs)
    return outputs.publish(
        "revenue_predictions", predict_revenue(dataset, alpha, tfidf)
    )


def revenue_ridge_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alpha: float = ALPHA,
    tfidf: TfIdf = DEFAULT_TFIDF,
) -> DataFrame:
    """Predict revenue by ridge regression on genres, cast and crew, budget, runtime, year and review vectors.

    The model reads persisted train and test tables. They are rebuilt from the raw tables or, if `data_dir` has none,
    loaded from the `train_test_export` output in that directory. The report contains the test error metrics.
    """
    outputs = Outputs(spark, output_dir)
    predictions = _publish_predictions(Tables(spark, data_dir), outputs, alpha, tfidf)
    test_metrics = (
        compute_revenue_errors(predictions).where(col("split") == "test").first()
    )
    outputs.report(
        "revenue_ridge_model",
        **{name: test_metrics and test_metrics[name] for name in ("rmse", "mae", "r2")},
    )
    return predictions


def revenue_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    alpha: float = ALPHA,
    tfidf: TfIdf = DEFAULT_TFIDF,
) -> DataFrame:
    """Evaluate the ridge model on both splits against a baseline that always predicts the train mean."""
    outputs = Outputs(spark, output_dir)
    predictions = _publish_predictions(Tables(spark, data_dir), outputs, alpha, tfidf)
    return outputs.publish("revenue_model_metrics", compute_revenue_errors(predictions))
