"""Tests for exact quantiles, using low thresholds to exercise the code paths for large groups."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr

from marquee.operators.pooled_median import pooled_median
from marquee.operators.quantiles import exact_quantiles, overall_quantiles
from marquee.operators.small_tables import create_small_df
from tests.support.compare import index_by_key

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "highest": 1.0}


@pytest.mark.parametrize("max_values", [10, 10**6])
def test_weighted_quantiles_are_exact_for_any_distribution(spark, max_values):
    rng = np.random.default_rng(0)
    groups = {
        "long tail": np.exp(rng.normal(0, 5, 1501)),
        "two values": np.repeat([0.0, 1.0], 200),
        "constant": np.full(50, 7.0),
        "dense cluster": np.append(1e9 + rng.random(600) * 1e3, [-1e12, 1e12]),
        "single": np.array([3.0]),
    }
    weights = {name: 1 + np.arange(len(values)) % 2 for name, values in groups.items()}
    rows = [
        (name, float(v), int(w))
        for name in groups
        for v, w in zip(groups[name], weights[name], strict=True)
    ]
    null_rows = [("long tail", None, 1), ("no values", None, 1)]
    df = create_small_df(spark, rows + null_rows, "name string, v double, w bigint")

    group_size = count("*").alias("size")
    result_df = exact_quantiles(
        df,
        ["name"],
        col("v"),
        QUANTILES,
        group_size,
        weight=col("w"),
        max_values=max_values,
    )
    actual = index_by_key(result_df, "name")
    assert actual["no values"] == {"name": "no values", "size": 1} | dict.fromkeys(
        QUANTILES
    )
    for name, values in groups.items():
        expected = np.quantile(
            np.repeat(values, weights[name]), list(QUANTILES.values())
        )
        assert [actual[name][quantile] for quantile in QUANTILES] == pytest.approx(
            expected, rel=1e-15
        ), name


def test_overall_quantiles_handle_extreme_values_and_empty_input(spark):
    extreme_values = expr(
        "CASE id WHEN 0 THEN -1.7e308d WHEN 100 THEN 1.7e308d ELSE id * 1e300d END"
    )
    assert overall_quantiles(
        spark.range(101), extreme_values, [0.25, 1.0], max_values=10
    ) == [25 * 1e300, 1.7e308]
    assert overall_quantiles(spark.range(0), col("id"), [0.5]) == [None]


@pytest.mark.parametrize("digit_bits", [3, 10])
def test_pooled_median_matches_brute_force_median(spark, digit_bits):
    rng = np.random.default_rng(1)
    set_sizes = {0: 200, 1: 60} | dict.fromkeys(range(2, 12), 2)
    values = [
        (set_id, float(value), int(rng.integers(1, 4)))
        for set_id, size in set_sizes.items()
        for value in rng.choice(np.arange(-50, 400), size, replace=False)
    ]
    memberships = [
        (person, int(set_id), int(rng.integers(1, 30)))
        for person in range(40)
        for set_id in rng.choice(14, rng.integers(1, 5), replace=False)
    ]
    pooled = {}
    for person, set_id, membership_count in memberships:
        for _, value, value_count in (row for row in values if row[0] == set_id):
            pooled.setdefault(person, []).extend(
                [value] * membership_count * value_count
            )

    result_df = pooled_median(
        create_small_df(spark, memberships, "person int, set_id int, times bigint"),
        ["person"],
        create_small_df(spark, values, "set_id int, value double, copies bigint"),
        "set_id",
        digit_bits,
    )
    assert index_by_key(result_df, "person", "median") == {
        person: np.median(samples) for person, samples in pooled.items()
    }
