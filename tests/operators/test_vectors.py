"""Tests comparing vector sums, moments and principal components with NumPy."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from marquee.functions.vectors import from_matrix, to_matrix
from marquee.operators.moments import compute_moments, principal_components
from marquee.operators.small_tables import create_small_df
from marquee.operators.vector_sums import _sum_sorted_runs, sum_vectors
from tests.support.compare import assert_same_rows, index_by_key


@pytest.fixture(autouse=True)
def tiny_batches(configure):
    """Use small Arrow batches so that rows with the same key span batch boundaries."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})


def test_grouped_and_running_vector_sums(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            str(rng.choice(list("aaabcdef"))),
            int(rng.integers(12)),
            rng.normal(size=3).tolist() if n % 5 else None,
        )
        for n in range(400)
    ] + [("none", 0, None)]
    df = create_small_df(spark, rows, "key string, step int, v array<double>")

    def compute_total(key: str, step: int) -> dict:
        vectors = [
            vector
            for row_key, row_step, vector in rows
            if row_key == key and row_step <= step and vector
        ]
        return {
            "key": key,
            "vector_count": len(vectors),
            "vector_sum": np.sum([[0.0] * 3, *vectors], axis=0).tolist(),
        }

    assert_same_rows(
        sum_vectors(df, ["key"], col("v"), 3),
        [compute_total(key, 99) for key in {row[0] for row in rows}],
    )
    expected_running = [
        compute_total(key, step) | {"step": step}
        for key, step in {row[:2] for row in rows}
    ]
    assert_same_rows(
        sum_vectors(df, ["key"], col("v"), 3, running_over="step"), expected_running
    )


def test_summing_large_batch_has_low_peak_memory():
    num_rows, dim, offset = 10_000, 384, 0
    steps = np.arange(num_rows)
    ones = from_matrix(np.ones((num_rows, dim)))
    batch = pa.record_batch(
        {
            "key": steps // 999,
            "step": steps,
            "vector_count": [1] * num_rows,
            "vector_sum": ones,
        }
    )
    tracemalloc.start()
    try:
        for chunk in _sum_sorted_runs(iter([batch]), ["key", "step"], ["key"], dim):
            assert (
                to_matrix(chunk["vector_sum"], dim).T
                == steps[offset : offset + len(chunk)] % 999 + 1
            ).all()
            offset += len(chunk)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert offset == num_rows and peak_bytes < batch.nbytes / 3


def test_moments_report_zero_variance_for_constant_dimension(spark):
    matrix = np.column_stack(
        [np.random.default_rng(1).normal(5, 2, (90, 2)), np.full(90, 0.1)]
    )
    moments = compute_moments(
        create_small_df(spark, [(row,) for row in matrix.tolist()], "v array<double>"),
        col("v"),
        3,
    )
    assert moments.count == 90
    assert moments.mean == pytest.approx(matrix.mean(axis=0))
    assert moments.covariance == pytest.approx(np.cov(matrix.T, ddof=0))
    assert moments.scales()[2] == 1


def test_pca_zeroes_components_beyond_rank_and_treats_null_as_zero_vector(spark):
    df = create_small_df(
        spark,
        [(0, None), (1, [3.0, 4.0, 0.0]), (2, [6.0, 8.0, 0.0])],
        "id int, v array<double>",
    )
    actual = index_by_key(
        df.withColumn("pca", principal_components(df, col("v"), 3, components=4)),
        "id",
        "pca",
    )
    assert np.array([actual[row_id] for row_id in range(3)]) == pytest.approx(
        np.outer([-5, 0, 5], [1, 0, 0, 0])
    )
