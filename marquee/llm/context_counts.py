"""Next-symbol counts for each context, stored as a distributed table that grows with the corpus.

Counts are stored under the full context key, so an unseen context has none. Only a bounded number of the most frequent
contexts are broadcast; the rest are joined to the texts that need them. The table is sharded, and the shard count
scales with the corpus to keep the shard size bounded.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    log2,
    octet_length,
    shiftright,
    zeroifnull,
)

from marquee.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from marquee.llm.batches import ColumnBatch, map_partitions, share, slice_by_bytes
from marquee.llm.bit_contexts import (
    HISTORY_LENGTH,
    PrefixCode,
    extract_contexts,
    extract_events,
)
from marquee.llm.blocks import (
    BLOCK_SCHEMA,
    pack_blocks,
    repartition_by_shard,
    coalesce_chunks,
    read_groups,
    columns_to_records,
    shard_count,
    shards_of,
    unpack,
)
from marquee.llm.corpus import sanitized_text
from marquee.sources.scratch import materialize

_SLICE_BYTES = 1 << 20
_PENDING_KEYS = 1 << 20
_TEXT_BYTES_PER_SHARD = 2 << 20
_EVENTS_PER_SHARD = 1 << 16
_COUNTER_BYTES = 16

_FREQUENT_EVENTS = 1 << 20
_FREQUENT_FROM = 16
_EVENTS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Counters:
    """An in-memory subset of the count table: sorted `PrefixCode.pairs` and exclusive prefix sums of their counts."""

    pairs: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Counters":
        """Build counters from count table rows in any order, ignoring duplicates."""
        return cls.of_records(unpack(rows["block"], 2))

    @classmethod
    def of_records(cls, records: np.ndarray) -> "Counters":
        """Build counters from (pair, count) records in any order, ignoring duplicates."""
        pairs = records[:, 0].view(np.uint64)
        order = pairs.argsort()
        order = order[changes(pairs[order])]
        return cls(pairs[order], lengths_to_offsets(records[:, 1][order]))

    def followers(self, requests: np.ndarray) -> Iterator[np.ndarray]:
        """Expand each (key, context) request into one (key, pair, count) record per pair of that context."""
        for start in range(0, len(requests), _EVENTS_PER_STEP):
            chunk = requests[start : start + _EVENTS_PER_STEP]
            keys, contexts = chunk.take(chunk[:, 1].argsort(), axis=0).view(np.uint64).T
            span_starts, lengths = self.spans(contexts)
            indices = concat_ranges(span_starts, lengths)
            yield columns_to_records(
                keys.repeat(lengths),
                self.pairs[indices],
                self.sums[indices + 1] - self.sums[indices],
            )

    def holds(self, contexts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the contexts present in these counters."""
        if not len(self.pairs):
            return np.zeros(len(contexts), bool)
        return (
            self.pairs.take(self.pairs.searchsorted(contexts << 8), mode="clip") >> 8
            == contexts
        )

    def spans(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's start index and number of pairs. Consecutive duplicates are looked up once."""
        run_starts = np.flatnonzero(changes(contexts))
        min_pairs = contexts.take(run_starts) << 8
        repeats = np.diff(run_starts, append=len(contexts))
        starts = self.pairs.searchsorted(min_pairs)
        return starts.repeat(repeats), (
            self.pairs.searchsorted(min_pairs | 255, side="right") - starts
        ).repeat(repeats)


def answer_counts(
    code: PrefixCode, parts: Sequence[Counters], pairs: np.ndarray, own: int = 0
) -> np.ndarray:
    """Count each bit value (column) at each decision (row) of the pairs' codewords, given the pair's context.

    A symbol seen in the context counts toward the pair's bits until their codewords diverge. `own` is subtracted from
    those matching counts.
    """
    depths = code.depths_of(pairs)
    ranks = (pairs & 255).view(np.int64)
    offsets = lengths_to_offsets(depths + 1)
    unmatched = np.arange(len(pairs))
    divergence_counts = np.zeros(offsets[-1], np.int64)
    for part in parts:
        starts, lengths = part.spans(pairs.take(unmatched) >> 8)
        pair_ids = unmatched.repeat(lengths)
        indices = concat_ranges(starts, lengths)
        prefix_lengths = code.shared.take(
            (ranks << 8).take(pair_ids) | part.pairs.take(indices).view(np.int64) & 255
        )
        # An unpickled array has its own copy of its dtype, which makes `np.add.at` 30x slower without this view.
        pair_counts = (part.sums[1:].take(indices) - part.sums.take(indices)).view(
            np.int64
        )
        np.add.at(
            divergence_counts, offsets.take(pair_ids) + prefix_lengths, pair_counts
        )
        unmatched = unmatched[lengths == 0]
    pair_ids = lengths_to_segment_ids(depths)
    sums = divergence_counts.cumsum()
    indices = np.arange(len(pair_ids)) + pair_ids
    match_counts = np.maximum(
        (sums.take(offsets[1:] - 1).take(pair_ids) - sums.take(indices)).astype(
            np.float32
        )
        - own,
        0,
    )
    bits = code.bits.take(
        (code.offsets.take(code.ranks.argsort().take(ranks)) - offsets[:-1]).take(
            pair_ids
        )
        + indices
    )
    counts = np.empty(2 * len(indices), np.float32)
    bit_indices = np.arange(0, 2 * len(indices), 2) + bits
    counts[bit_indices], counts[bit_indices ^ 1] = match_counts, divergence_counts.take(
        indices
    )
    return counts.reshape(-1, 2)


@dataclass(frozen=True)
class FrequentEvents:
    """A bounded set of events whose contexts are all common, sorted by descending frequency."""

    events: np.ndarray

    def _slots_of(self, events: np.ndarray) -> np.ndarray:
        hash_bits = (2 * len(self.events)).bit_length() + 1
        return ((events ^ events >> 29) * GOLDEN_GAMMA >> 64 - hash_bits).view(np.int64)

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = self._slots_of(self.events)
        indices = np.full(slots.max() + 1, len(slots) - 1, np.int32)
        np.minimum.at(indices, slots, np.arange(len(slots), dtype=np.int32))
        return indices

    @cached_property
    def _displaced(self) -> tuple[pd.Index, np.ndarray]:
        """Events whose hash slot collides with a more frequent event, and their indices followed by a -1 sentinel."""
        indices = np.flatnonzero(
            self._slots.take(self._slots_of(self.events)) != np.arange(len(self.events))
        )
        return pd.Index(self.events.take(indices)), np.append(indices, -1).astype(
            np.int32
        )

    def places(self, events: np.ndarray) -> np.ndarray:
        """Return each event's index in `self.events`, or -1 if it is not found."""
        if not len(self.events):
            return np.full(len(events), -1, np.int32)
        indices = np.empty(len(events), np.int32)
        is_miss = np.empty(len(events), bool)
        for start in range(0, len(events), _EVENTS_PER_STEP):
            chunk = slice(start, start + _EVENTS_PER_STEP)
            self._slots.take(
                self._slots_of(events[chunk]), mode="clip", out=indices[chunk]
            )
            np.not_equal(
                self.events.take(indices[chunk]), events[chunk], out=is_miss[chunk]
            )
        misses, (overflow_events, overflow_indices) = (
            np.flatnonzero(is_miss),
            self._displaced,
        )
        indices[misses] = overflow_indices.take(
            overflow_events.get_indexer(events.take(misses))
        )
        return indices


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    order = records[:, 0].argsort(kind="stable")
    records = records.take(order, axis=0)
    np.cumsum(records[:, 1], out=records[:, 1])
    sums = records.take(np.flatnonzero(np.roll(changes(records[:, 0]), -1)), axis=0)
    sums[:, 1] = np.diff(sums[:, 1], prepend=0)
    return sums


def _iter_partial_sums(
    parts: Iterable[np.ndarray], max_keys: float = np.inf
) -> Iterator[np.ndarray]:
    """Sum (key, count) records by key, flushing whenever the number of distinct keys reaches `max_keys`."""
    sums = np.empty((0, 2), np.int64)
    for records in coalesce_chunks(parts, _PENDING_KEYS // 2):
        sums = _sum_by_key(np.concatenate([sums, records]))
        if len(sums) >= max_keys:
            yield sums
            sums = np.empty((0, 2), np.int64)
    if len(sums):
        yield sums


def _count_partition_events(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    slices = (
        batch["text"][rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )
    chunks = (
        columns_to_records(*np.unique(extract_events(texts)[0], return_counts=True))
        for texts in slices
    )
    return (
        pack_blocks(shards_of(sums[:, 0], shards), sums)
        for sums in _iter_partial_sums(chunks, _PENDING_KEYS)
    )


def _merge_event_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for _, chunks in read_groups(batches, 2, "shard"):
        for sums in _iter_partial_sums(chunks):
            yield {"event": sums[:, 0], "count": sums[:, 1]}


def _count_partition_pairs(
    code: PrefixCode, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    def iter_pair_counts() -> Iterator[np.ndarray]:
        for event_counts in coalesce_chunks(
            columns_to_records(batch["event"].to_numpy(), batch["count"].to_numpy())
            for batch in batches
        ):
            for pairs in code.pairs(event_counts[:, 0].astype(np.uint64)):
                yield _sum_by_key(
                    columns_to_records(pairs, event_counts[:, 1]).take(
                        pairs.argsort(), axis=0
                    )
                )

    for sums in _iter_partial_sums(iter_pair_counts(), _PENDING_KEYS):
        yield pack_blocks(shards_of(sums[:, 0].view(np.uint64) >> 8, shards), sums)


def _merge_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Merge each shard's counts and bucket them by `use`: the log of the context's mean count, ties broken by shard."""
    for (shard,), chunks in read_groups(batches, 2, "shard"):
        for sums in _iter_partial_sums(chunks):
            starts = np.flatnonzero(changes(sums[:, 0] >> 8))
            lengths = np.diff(starts, append=len(sums))
            buckets = (
                16 * np.log2(np.add.reduceat(sums[:, 1], starts) / lengths)
            ).astype(np.int64)
            blocks = pack_blocks(
                (16 * buckets + shard % 16).repeat(lengths), sums, "use"
            )
            yield {"shard": np.full(len(blocks["use"]), shard), **blocks}


def estimate_text_shards(docs: DataFrame) -> int:
    """Estimate the shard count that keeps shard size bounded for data that grows with the total text size."""
    total_bytes = docs.agg(
        zeroifnull(F.sum(octet_length(col("text").cast("string"))))
    ).first()[0]
    return shard_count(total_bytes, _TEXT_BYTES_PER_SHARD)


def count_events(docs: DataFrame) -> DataFrame:
    """Return the `count` of each `event` across all texts, without deduplicating input rows."""
    partial_counts = map_partitions(
        docs.select(sanitized_text().alias("text")),
        partial(_count_partition_events, estimate_text_shards(docs)),
        BLOCK_SCHEMA,
    )
    return materialize(
        map_partitions(
            repartition_by_shard(partial_counts),
            _merge_event_counts,
            "event bigint, count bigint",
        ),
        repetitive=False,
    )


def count_symbols(events: DataFrame) -> np.ndarray:
    """Return the counts of all 256 symbols, given the output of `count_events`."""
    symbol = shiftright("event", 8 * HISTORY_LENGTH).bitwiseAND(255)
    counts = dict(events.groupBy(symbol).agg(F.sum("count")).collect())
    return np.array([counts.get(symbol, 0) for symbol in range(256)])


def find_uncommon_contexts(
    common: Counters, events: np.ndarray, key_indices: np.ndarray, keys: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield (key, context) records for contexts not in `common`. `key_indices` holds each event's index in `keys`."""
    for event_contexts in extract_contexts(events):
        contexts = np.sort(event_contexts)
        contexts = contexts[changes(contexts)]
        uncommon = contexts[~common.holds(contexts)]
        if len(uncommon):
            context_indices = pd.Index(uncommon).get_indexer(event_contexts)
            event_indices = np.flatnonzero(context_indices >= 0)
            requests = np.sort(
                context_indices.take(event_indices) << 32
                | key_indices.take(event_indices)
            )
            requests = requests[changes(requests)]
            yield columns_to_records(
                keys.take(requests & 2**32 - 1), uncommon.take(requests >> 32)
            )


def _select_most_used(
    rows: DataFrame, usage: Column, size: Column, budget: int
) -> tuple[DataFrame, bool]:
    """Return the rows in the highest `usage` buckets whose total size fits `budget`, and whether all rows fit."""
    buckets = sorted(rows.groupBy(usage).agg(F.sum(size)).collect(), reverse=True)
    num_selected = int((np.cumsum([total for _, total in buckets]) <= budget).sum())
    return (
        (rows, True)
        if num_selected == len(buckets)
        else (rows.where(usage > buckets[num_selected][0]), False)
    )


def _select_frequent_events(events: DataFrame, common: Counters) -> FrequentEvents:
    candidates = events.where(col("count") >= _FREQUENT_FROM)
    selected, _ = _select_most_used(
        candidates, floor(16 * log2("count")), lit(1), _FREQUENT_EVENTS
    )
    top_events = (
        selected.toArrow()
        .sort_by([("count", "descending")])["event"]
        .to_numpy()
        .view(np.uint64)
    )
    return FrequentEvents(
        top_events[
            np.logical_and.reduce(
                [common.holds(contexts) for contexts in extract_contexts(top_events)]
            )
        ]
    )


def _lookup_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Join streamed lookup requests to their counts, holding one shard's counts in memory at a time."""
    shard_counters = {}
    for (shard, is_request), chunks in read_groups(batches, 2, "shard", "asking"):
        if not is_request:
            shard_counters = {shard: Counters.of_records(np.concatenate(list(chunks)))}
        elif shard in shard_counters:
            for requests in chunks:
                yield from shard_counters[shard].followers(requests)


@dataclass(frozen=True)
class ContextCounts:
    """The full count table, with broadcasts of its `common` subset (as `Counters`) and the `FrequentEvents`.

    Each table row is a `block` of (pair, count) records, and all pairs of a context are in the same `shard`.
    `all_common` is True if the common subset covers the whole table.
    """

    table: DataFrame
    shards: int
    common: Broadcast
    all_common: bool
    frequent: Broadcast

    @classmethod
    def of(
        cls, events: DataFrame, code: PrefixCode, common_counts: int
    ) -> "ContextCounts":
        """Aggregate the output of `count_events`. The common subset holds at most `common_counts` pairs in total."""
        spark = events.sparkSession
        shards = shard_count(events.count(), _EVENTS_PER_SHARD)
        partial_counts = map_partitions(
            events, partial(_count_partition_pairs, code, shards), BLOCK_SCHEMA
        )
        table = materialize(
            map_partitions(
                repartition_by_shard(partial_counts),
                _merge_pair_counts,
                f"{BLOCK_SCHEMA}, use bigint",
            ),
            repetitive=False,
        )
        selected, all_common = _select_most_used(
            table, col("use"), length("block"), common_counts * _COUNTER_BYTES
        )
        common = Counters.of(selected.select("block").toArrow())
        frequent = _select_frequent_events(events, common)
        return cls(
            table.drop("use"),
            shards,
            share(spark, common),
            all_common,
            share(spark, frequent),
        )

    def fetch(
        self,
        rows: DataFrame,
        build_requests: Callable[
            [Counters, FrequentEvents, Iterator[pa.RecordBatch]], Iterator[np.ndarray]
        ],
        partitioner: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Look up counts for the `find_uncommon_contexts` records that `build_requests` derives from `rows`.

        Returns blocks of `Counters.followers` records, sharded by request key using `partitioner`.
        """
        shards = self.shards
        common = self.common
        frequent = self.frequent

        def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for records in coalesce_chunks(
                build_requests(common.value, frequent.value, batches)
            ):
                yield pack_blocks(shards_of(records[:, 1], shards), records)

        def lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            return (
                pack_blocks(partitioner(records[:, 0]), records)
                for records in coalesce_chunks(_lookup_shard_counts(batches))
            )

        requests = map_partitions(rows, pack_requests, BLOCK_SCHEMA).withColumn(
            "asking", lit(1)
        )
        counts_and_requests = self.table.withColumn("asking", lit(0)).unionByName(
            requests
        )
        return map_partitions(
            repartition_by_shard(counts_and_requests, "asking"),
            lookup_counts,
            BLOCK_SCHEMA,
        )
