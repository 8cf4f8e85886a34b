"""Ridge regression on high-dimensional, mostly sparse features."""

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, avg, col, count, lit, struct
from pyspark.sql.types import StructType

from marquee.functions.vectors import project_vector
from marquee.operators.moments import compute_moments, principal_axes
from marquee.sources.outputs import collect_aggregates
from marquee.sources.scratch import materialize

_TOLERANCE = 1e-5
_MAX_ITERATIONS = 2000


def decorrelate(train_df: DataFrame, vector: Column, length: int) -> tuple[Column, int]:
    """Standardise `vector` and project it onto the principal axes of `train_df`. Return the result and its length.

    Rotating the features changes neither the fit nor the penalty of a ridge model, and zero-variance axes get no
    weight anyway. However, the solver converges in far fewer passes when the dense features are uncorrelated.
    """
    moments = compute_moments(train_df, vector, length)
    scales = moments.scales()
    _, axes = principal_axes(moments.covariance / (scales[:, None] * scales))
    return project_vector(vector, moments.mean, axes / scales[:, None]), axes.shape[1]


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Materialize `df`, replacing `places` (indices) and `values` with a sparse `features` vector."""
    passthrough_df = df.drop("places", "values")
    # Spark SQL has no sparse vector constructor, but a struct with VectorUDT's storage layout reads back as a vector.
    vector_struct = struct(lit(0), lit(num_features), "places", "values").cast(
        VectorUDT.sqlType().toNullable()
    )
    schema = StructType(list(passthrough_df.schema)).add("features", VectorUDT())
    return materialize(
        df.select(*passthrough_df.columns, vector_struct.alias("features")), schema
    )


def _penalty_rows(
    spark: SparkSession, num_features: int, alpha: float, total_weight: int
) -> DataFrame:
    """Build one row per feature whose weighted squared error is `alpha` times that feature's squared coefficient."""
    weight = total_weight / num_features
    penalty_df = spark.range(num_features, numPartitions=1).select(
        lit(0.0).alias("label"),
        lit(weight).alias("weight"),
        array("id").alias("places"),
        array(lit(math.sqrt(alpha / weight))).alias("values"),
    )
    return _with_features(penalty_df, num_features + 1)


def ridge_predictions(
    df: DataFrame, num_features: int, is_train: Column, label: str, alpha: float
) -> DataFrame:
    """Add a `prediction` from the model minimising squared training errors plus `alpha` times squared coefficients.

    Each row has `num_features` features, stored as `values` at the ascending indices in `places`. The intercept is not
    regularised. Predictions are null if there are no training rows.

    The L2 penalty is applied by augmenting the data with extra rows rather than through Spark's `regParam`. The optimum
    is the same, but the solver scales each feature by its standard deviation, and only augmentation includes the
    penalty in that scaling. With thousands of rare terms, this more than halves the number of passes. The extra rows
    have the same total weight as the data, which also keeps the intercept's column of ones well scaled.
    """
    intercept = {
        "places": array_append("places", num_features),
        "values": array_append("values", 1.0),
    }
    features_df = _with_features(df.withColumns(intercept), num_features + 1)
    train_df = features_df.where(is_train)
    stats = collect_aggregates(
        train_df, count=count("*"), low=F.min(label), high=F.max(label), mean=avg(label)
    )
    if stats["low"] == stats["high"]:
        return features_df.withColumn(
            "prediction", lit(stats["low"]).cast("double")
        ).drop("features")

    centred_df = train_df.select(
        (col(label) - stats["mean"]).alias("label"),
        lit(1.0).alias("weight"),
        "features",
    )
    augmented_df = centred_df.unionByName(
        _penalty_rows(df.sparkSession, num_features, alpha, stats["count"])
    )
    estimator = LinearRegression(
        weightCol="weight",
        fitIntercept=False,
        solver="l-bfgs",
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    predictions_df = estimator.fit(augmented_df).transform(features_df)
    return predictions_df.withColumn(
        "prediction", col("prediction") + stats["mean"]
    ).drop("features")
