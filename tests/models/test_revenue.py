"""Tests comparing the ridge regression model with its closed-form solution."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marquee.operators.small_tables import create_small_df
from marquee.plans.revenue.model import (
    predict_revenue,
    compute_revenue_errors,
    revenue_model_metrics,
    revenue_ridge_model,
)
from tests.support.brute_force import compute_exact_ridge_predictions
from tests.support.compare import index_by_key


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def assert_matches_exact_ridge(predictions, data_dir: str) -> dict:
    movies = compute_exact_ridge_predictions(data_dir).join(
        predictions.toPandas().set_index("tconst")["predicted_revenue"]
    )
    splits = dict(list(movies.groupby("split")))
    for split_df in splits.values():
        assert (
            root_mean_square(split_df.exact - split_df.predicted_revenue)
            < 0.005 * splits["train"].revenue.std()
        )
    return splits


def test_predictions_and_reported_test_error(spark, datasets, outputs):
    predictions = revenue_ridge_model(spark, datasets["sample"], outputs.folder)
    test_df = assert_matches_exact_ridge(predictions, datasets["sample"])["test"]
    report = outputs.document("revenue_ridge_model_report").read()
    assert report["rmse"] == pytest.approx(
        root_mean_square(test_df.revenue - test_df.predicted_revenue)
    )
    assert outputs.table("revenue_test").read().count() == len(test_df)


def test_metrics_match_saved_predictions_and_test_labels_do_not_leak(
    spark, datasets, outputs
):
    metrics = index_by_key(
        revenue_model_metrics(spark, datasets["odd"], outputs.folder), "split"
    )
    predictions = outputs.table("revenue_predictions").read()
    splits = assert_matches_exact_ridge(predictions, datasets["odd"])
    for name, split_df in splits.items():
        residuals = split_df.revenue - split_df.predicted_revenue
        variance = split_df.revenue.var(ddof=0)
        assert metrics[name] == {
            "split": name,
            "row_count": len(split_df),
            "rmse": pytest.approx(root_mean_square(residuals)),
            "mae": pytest.approx(residuals.abs().mean()),
            "r2": (
                pytest.approx(1 - (residuals**2).mean() / variance)
                if variance
                else None
            ),
            "baseline_rmse": pytest.approx(
                root_mean_square(split_df.revenue - splits["train"].revenue.mean())
            ),
        }

    test_df = outputs.publish(
        "revenue_test",
        outputs.table("revenue_test").read().withColumn("revenue", lit(1e15)),
    )
    rerun_predictions = revenue_ridge_model(spark, outputs.folder)
    assert max(index_by_key(rerun_predictions, "tconst", "revenue").values()) == 1e15
    assert_matches_exact_ridge(rerun_predictions, datasets["odd"])
    assert set(
        index_by_key(predict_revenue(test_df), "tconst", "predicted_revenue").values()
    ) == {None}


def test_error_metrics_with_no_training_rows_or_zero_variance(spark):
    schema = "split string, revenue double, predicted_revenue double"
    assert compute_revenue_errors(
        create_small_df(spark, [("test", 1.0, None)], schema)
    ).collect() == [("test", 1, *[None] * 4)]
    constant_df = create_small_df(spark, [("train", 3.0, 1.0)] * 2, schema)
    assert compute_revenue_errors(constant_df).collect() == [
        ("train", 2, 2, 2, None, 0)
    ]
