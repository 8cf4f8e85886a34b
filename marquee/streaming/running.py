"""Helpers for running streaming queries and committing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from marquee.sources.outputs import Outputs


def run_stream(
    writer: DataStreamWriter, outputs: Outputs, name: str, every: str | None
) -> None:
    """Process all available files and return, or keep running if `every` sets a trigger interval such as '1 minute'."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{outputs.folder}/{name}_checkpoint")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()


def run_updates(
    aggregates: DataFrame,
    process_batch: Callable[[DataFrame], object],
    outputs: Outputs,
    name: str,
    every: str | None,
) -> None:
    """Run a streaming aggregation in update mode, passing each micro-batch's updated groups to `process_batch`.

    Each updated group carries its full new value, not a delta. If `process_batch` upserts it, the write is idempotent:
    a micro-batch replayed after a failure rewrites the same rows without double counting.
    """
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    run_stream(writer, outputs, name, every)
