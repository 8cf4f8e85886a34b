"""Global running totals and row indices without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from marquee.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], counts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total, including the current row, for each integer expression in `counts`.

    `order_by` must have no ties. Rows are range-partitioned and summed within each partition, then offset by the
    subtotals of the preceding partitions. The partitions are materialized first because their boundaries come from
    a sample and could change on recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {"_slice": spark_partition_id(), **counts}
        )
    )
    subtotals = (
        partitioned_df.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .collect()
    )
    subtotals_by_id = {subtotal["_slice"]: subtotal for subtotal in subtotals}
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_running_total(name: str) -> Column:
        sums = (
            subtotals_by_id[idx][name] if idx in subtotals_by_id else 0
            for idx in range(max(subtotals_by_id, default=0))
        )
        offsets_sql = ", ".join(f"{offset}L" for offset in accumulate(sums, initial=0))
        return expr(f"array({offsets_sql})[_slice]") + F.sum(name).over(running_window)

    return partitioned_df.withColumns(
        {name: build_running_total(name) for name in counts}
    ).drop("_slice")


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by `order_by`."""
    return with_running_totals(df, order_by, {output_col: lit(1)}).withColumn(
        output_col, col(output_col) - 1
    )
