"""Element-wise sums of vectors by key.

Spark sorts and shuffles the rows; NumPy sums consecutive rows with equal keys in each Arrow batch. Map-side partial
aggregation means a hot key shuffles only one vector per task, and each task holds at most one batch in memory.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from marquee.functions.arrow import limit_arrow_batch_size
from marquee.functions.vectors import from_matrix, split_batches, to_matrix


def sum_vectors(
    df: DataFrame,
    keys: Sequence[str],
    vector: Column,
    length: int,
    running_over: str | None = None,
) -> DataFrame:
    """Return the `vector_count` and `vector_sum` of the non-null vectors for each key. Keys must not be null.

    If `running_over` is set, return one row per key and value of that column, with cumulative totals up to and
    including that value.
    """
    limit_arrow_batch_size(df.sparkSession)
    group_cols = [*keys, running_over] if running_over else list(keys)
    vectors = df.select(*group_cols, vector.alias("vector_sum"))
    counted = vectors.select(
        *group_cols,
        isnotnull("vector_sum").cast("bigint").alias("vector_count"),
        "vector_sum"
    )
    schema = counted.withColumn(
        "vector_sum", col("vector_sum").cast("array<double>")
    ).schema.toNullable()
    sum_runs = partial(_sum_sorted_runs, steps=group_cols, length=length)
    partial_sums = counted.sortWithinPartitions(*group_cols).mapInArrow(
        partial(sum_runs, restart_at=group_cols), schema
    )
    shuffled = partial_sums.repartition(*keys).sortWithinPartitions(*group_cols)
    return shuffled.mapInArrow(partial(sum_runs, restart_at=keys), schema)


def _run_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_run_start = np.zeros(batch.num_rows, dtype=bool)
    is_run_start[0] = True
    for key in keys:
        is_run_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_run_start


def _sum_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    steps: Sequence[str],
    restart_at: Sequence[str],
    length: int,
) -> Iterator[pa.RecordBatch]:
    """Group sorted batches by the `steps` columns and yield running totals that reset when `restart_at` changes."""
    carryover = None
    for batch in split_batches(batches, length):
        group_keys = batch.select(steps)
        totals = np.column_stack(
            [batch["vector_count"].to_numpy(), to_matrix(batch["vector_sum"], length)]
        )
        if carryover is not None:
            group_keys = pa.concat_batches([carryover[0], group_keys])
            totals = np.vstack([carryover[1], totals])
        run_starts = np.flatnonzero(_run_start_mask(group_keys, steps))
        group_keys = group_keys.take(run_starts)
        totals = np.add.reduceat(totals, run_starts)
        for run_index in np.flatnonzero(~_run_start_mask(group_keys, restart_at)):
            totals[run_index] += totals[run_index - 1]
        # Carry over the last group, since it may continue in the next batch.
        carryover = group_keys[-1:], totals[-1:]
        yield _to_record_batch(group_keys[:-1], totals[:-1])
    if carryover is not None:
        yield _to_record_batch(*carryover)


def _to_record_batch(group_keys: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
    batch = group_keys.append_column(
        "vector_count", pa.array(totals[:, 0].astype(np.int64))
    )
    return batch.append_column("vector_sum", from_matrix(totals[:, 1:]))
