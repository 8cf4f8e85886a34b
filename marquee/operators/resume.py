"""Incremental processing that lets long-running jobs resume after an interruption."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from marquee.operators.ordering import with_row_index
from marquee.sources.outputs import Table
from marquee.sources.scratch import materialize, releasing_copies

BATCH_SIZE = 5_000_000
BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class BatchSource:
    """A large input table and a function that selects the subset pending rows need, tagged with their `BATCH_COLUMN`."""

    rows: DataFrame
    needed_by: Callable[[DataFrame], DataFrame]


def _materialize_by_batch(rows: DataFrame) -> DataFrame:
    return materialize(rows.hint("rebalance", BATCH_COLUMN), partition_by=BATCH_COLUMN)


@releasing_copies()
def append_missing(
    table: Table,
    rows: DataFrame,
    key: str,
    compute: Callable[..., DataFrame],
    batch_size: int = BATCH_SIZE,
    sources: Sequence[BatchSource] = (),
) -> DataFrame:
    """Compute and append the rows whose key is not yet in the table, and return the whole table.

    Work is committed in batches of at most `batch_size` rows, so an interruption loses at most one batch. `compute`
    receives a batch and the matching subset of each source. Each source is read only once and partitioned by batch.
    """
    table_exists = table.exists()
    pending_df = materialize(
        rows.join(table.read(), key, "left_anti") if table_exists else rows
    )
    num_batches = math.ceil(pending_df.count() / batch_size)
    if num_batches <= 1 and not table_exists:
        table.append(compute(pending_df, *(source.rows for source in sources)))
    elif num_batches:
        batched_df = with_row_index(pending_df, [key], BATCH_COLUMN).withColumn(
            BATCH_COLUMN, expr(f"{BATCH_COLUMN} div {batch_size}")
        )
        pending_df = _materialize_by_batch(batched_df)
        input_dfs = [
            pending_df,
            *(
                _materialize_by_batch(source.needed_by(pending_df))
                for source in sources
            ),
        ]
        for batch_no in range(num_batches):
            with releasing_copies():
                table.append(
                    compute(
                        *(
                            df.where(col(BATCH_COLUMN) == batch_no).drop(BATCH_COLUMN)
                            for df in input_dfs
                        )
                    )
                )
    return table.read()


def backfill_column(
    table: Table,
    rows: DataFrame,
    key: str,
    column: str,
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the table with `rows` plus `column`, reusing stored non-null values and computing the rest."""
    if not table.exists():
        return table.replace(compute(rows))
    existing_df = table.read().where(isnotnull(column)).select(key, column)
    computed_df = compute(rows.join(existing_df, key, "left_anti"))
    return table.replace(computed_df.unionByName(rows.join(existing_df, key)))
