"""Tests for concurrent step execution."""

import time

import pytest

from marquee.session import MAX_CONCURRENT_STEPS, map_concurrently


def test_map_concurrently_preserves_order_and_propagates_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "nightly")
    results = map_concurrently(
        spark, lambda index: (index, sc.getLocalProperty("purpose")), range(20)
    )
    sc.setLocalProperty("purpose", None)
    assert results == [(index, "nightly") for index in range(20)]


def test_map_concurrently_cancels_pending_steps_on_failure(spark):
    started_steps = []
    total_steps = 4 * MAX_CONCURRENT_STEPS

    def run_step(index: int) -> None:
        started_steps.append(index)
        if index == 1:
            raise ValueError("broken")
        time.sleep(2)

    with pytest.raises(ValueError, match="broken"):
        map_concurrently(spark, run_step, range(total_steps))
    assert len(started_steps) < total_steps
