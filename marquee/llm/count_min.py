"""A distributed count-min sketch whose width scales with the data.

Each key maps to one shard, and to one counter per row of that shard. Tasks build partial sketches, which are summed
per shard. A key's estimate is the minimum of its counters, and never undercounts unless they saturate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from marquee.llm.arrays import changes, to_list_array, mix64
from marquee.llm.batches import ColumnBatch, map_partitions

DEPTH = 3
MAX_COUNT = 255

_COUNTERS_PER_KEY = 8


@dataclass(frozen=True)
class CountMin:
    """The layout of a sketch: each shard has `DEPTH` rows of 2 ** `width_bits` counters, which saturate at 255."""

    shards: int
    width_bits: int = 21

    @classmethod
    def sized_for(cls, num_keys: int) -> "CountMin":
        """Size a sketch for `num_keys` keys, so that about one in 600 is overestimated."""
        return cls(max(1, math.ceil(num_keys * _COUNTERS_PER_KEY / 2**cls.width_bits)))

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard-local counter indices, with one column per key."""
        hashes = mix64(keys.view(np.uint64))
        width = 1 << self.width_bits
        rows = [
            row * width + (hashes >> row * self.width_bits) % width
            for row in range(DEPTH)
        ]
        return np.stack(rows).view(np.int64)

    def _sketch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        """Yield sparse partial sketches (non-zero counters only), since each task sees a small fraction of the keys."""
        for batch in batches:
            keys = batch["key"].to_numpy()
            cells, inverse = np.unique(
                keys % self.shards << 32 | self._cells(keys), return_inverse=True
            )
            counts = np.bincount(
                inverse.ravel(), np.tile(batch["count"].to_numpy(), DEPTH)
            ).clip(0, MAX_COUNT)
            starts = np.flatnonzero(changes(cells >> 32))
            offsets = np.append(starts, len(cells))
            yield {
                "shard": cells[starts] >> 32,
                "cells": to_list_array(cells.astype(np.int32), offsets),
                "counts": to_list_array(counts.astype(np.int16), offsets),
            }

    def sketch(self, key_counts: DataFrame) -> DataFrame:
        """Build the merged `counters` of each `shard` from rows with a 64-bit `key` and a `count`."""

        def merge_shard(
            shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counters = np.zeros(DEPTH << self.width_bits, np.int64)
            for batch in batches:
                cells, counts = (
                    batch[name].flatten().to_numpy().astype(np.int64)
                    for name in ("cells", "counts")
                )
                np.add.at(counters, cells, counts)
            saturated = counters.clip(0, MAX_COUNT, out=counters).astype(np.uint8)
            yield pa.record_batch(
                {"shard": [shard[0].as_py()], "counters": [saturated.tobytes()]}
            )

        schema = "shard bigint, cells array<int>, counts array<smallint>"
        partial_sketches = map_partitions(
            key_counts.select("key", "count"), self._sketch_partition, schema
        )
        return partial_sketches.groupBy("shard").applyInArrow(
            merge_shard, "shard bigint, counters binary"
        )

    def at_least(self, df: DataFrame, sketch: DataFrame, min_count: int) -> DataFrame:
        """Keep rows whose `key` has an estimated count >= `min_count`, with a few false positives but no false negatives.

        Each shard's rows are processed in a single task, so exclude known hot keys beforehand to avoid skew.
        """

        def filter_shard(rows: pa.Table, shard_sketch: pa.Table) -> pa.Table:
            if not len(shard_sketch):
                return rows.drop_columns("shard").slice(0, 0)
            counters = np.frombuffer(shard_sketch["counters"][0].as_buffer(), np.uint8)
            estimates = counters[self._cells(rows["key"].to_numpy())].min(axis=0)
            return rows.drop_columns("shard").filter(
                pc.greater_equal(estimates, min_count)
            )

        by_shard = df.withColumn("shard", pmod("key", lit(self.shards))).groupBy(
            "shard"
        )
        return by_shard.cogroup(sketch.groupBy("shard")).applyInArrow(
            filter_shard, df.schema
        )
