"""Tests that interrupted jobs resume without data loss or reprocessing."""

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from marquee.operators.resume import append_missing, backfill_column
from tests.support.compare import index_by_key


def test_append_resumes_after_last_committed_batch(spark, outputs):
    table = outputs.table("runs")
    ids_df = spark.range(60)

    def fail_on_second_batch(batch):
        return batch.withColumn(
            "run", raise_error("stop").cast("int") if table.exists() else lit(1)
        )

    with pytest.raises(Exception, match="stop"):
        append_missing(table, ids_df, "id", fail_on_second_batch, batch_size=20)
    committed_rows = index_by_key(table.read(), "id")
    assert 0 < len(committed_rows) < 60

    result_df = append_missing(
        table,
        ids_df,
        "id",
        lambda batch: batch.withColumn("run", lit(2)),
        batch_size=25,
    )
    assert index_by_key(result_df, "id", "run") == {
        id: 1 if id in committed_rows else 2 for id in range(60)
    }
    assert (
        append_missing(
            table, ids_df, "id", lambda _: pytest.fail("nothing is left to compute")
        ).count()
        == 60
    )


def test_backfill_updates_only_missing_values(spark, outputs):
    table = outputs.table("values")
    backfill_column(
        table,
        spark.range(2),
        "id",
        "v",
        lambda df: df.withColumn("v", expr("if(id = 0, 'old', null)")),
    )
    backfilled_df = backfill_column(
        table, spark.range(3), "id", "v", lambda df: df.withColumn("v", lit("new"))
    )
    assert index_by_key(backfilled_df, "id", "v") == {0: "old", 1: "new", 2: "new"}
