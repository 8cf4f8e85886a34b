"""Pack many small records of 64-bit values into binary blocks to reduce the number of rows Spark shuffles."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.arrays import changes, mix64, to_byte_buffer
from marquee.llm.batches import ColumnBatch

BLOCK_SCHEMA = "shard bigint, block binary"

_RECORDS_PER_BLOCK = 256
_BUFFER_RECORDS = 1 << 18


def columns_to_records(*columns: np.ndarray) -> np.ndarray:
    """Stack columns of 64-bit values into a matrix with one record per row."""
    return np.stack([column.view(np.int64) for column in columns], axis=1)


def pack(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize records into binary blocks, beginning a new block at each index in `starts`."""
    offsets = np.append(starts, len(records)) * records.shape[1] * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack(blocks: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize blocks into records of `width` values each, skipping null blocks."""
    blocks = blocks.drop_null()
    if not len(blocks):
        return np.empty((0, width), np.int64)
    combined = (
        blocks.combine_chunks() if isinstance(blocks, pa.ChunkedArray) else blocks
    )
    return to_byte_buffer(combined)[0].view(np.int64).reshape(-1, width)


def pack_blocks(
    keys: np.ndarray, records: np.ndarray, key_column: str = "shard"
) -> ColumnBatch:
    """Group records by key and pack them into rows of a key and a size-bounded `block`."""
    order = keys.astype(np.min_scalar_type(keys.max(initial=0))).argsort(kind="stable")
    keys = keys.take(order)
    is_start = changes(keys)
    is_start[::_RECORDS_PER_BLOCK] = True
    return {
        key_column: keys[is_start],
        "block": pack(records.take(order, axis=0), np.flatnonzero(is_start)),
    }


def shard_count(total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to hold `total_size`, at least one."""
    return max(1, math.ceil(total_size / shard_size))


def shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign each key to a shard by hash partitioning."""
    return (mix64(keys.view(np.uint64)) % np.uint64(shards)).view(np.int64)


def coalesce_chunks(
    chunks: Iterable[np.ndarray], min_records: int = _BUFFER_RECORDS
) -> Iterator[np.ndarray]:
    """Concatenate consecutive chunks until they reach `min_records`. The last may be smaller, but none is empty."""
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk)
        if size >= min_records:
            yield np.concatenate(pending)
            pending, size = [], 0
    if size:
        yield np.concatenate(pending)


def repartition_by_shard(blocks: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition blocks by shard and sort each partition by shard, then by `sort_columns`."""
    return blocks.repartition("shard").sortWithinPartitions("shard", *sort_columns)


def read_groups(
    batches: Iterator[pa.RecordBatch], width: int, *key_columns: str
) -> Iterator[tuple[list[int], Iterator[np.ndarray]]]:
    """Group consecutive blocks by `key_columns`, yielding each key and an iterator over its records, batch by batch."""

    def iter_runs(batch: pa.RecordBatch) -> Iterator[tuple[list[int], np.ndarray]]:
        key_arrays = [batch[name].to_numpy() for name in key_columns]
        for start, end in pairwise(
            [*np.flatnonzero(changes(*key_arrays)).tolist(), len(batch)]
        ):
            yield [int(column[start]) for column in key_arrays], unpack(
                batch["block"][start:end], width
            )

    for key, group in groupby(
        (run for batch in batches for run in iter_runs(batch)), itemgetter(0)
    ):
        yield key, map(itemgetter(1), group)
