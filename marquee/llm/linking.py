"""Connected components within groups, without materializing all pairs or running one task per group.

Each member is a `node` in a group, with a `weight` (its memory cost), a `priority` and any columns the link predicate
needs. Already connected members are never compared, so a group of similar members costs one comparison and yields one
edge per member. A group too large for one task is split into blocks, and its *pivot*, the highest-priority member, is
replicated to each. Members connected to the pivot within their block are transitively connected to each other. Only
the remaining members probe the other blocks, so no edge that would merge two components is missed.

A *cell* is the set of rows with the same (`group`, `block`, `party`) key, where `party` is the probe bucket, or -1 in
the within-block pass. Rows flagged `visiting` are the probe side, and the block's own rows are the build side.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marquee.llm.arrays import changes, concat_ranges
from marquee.llm.batches import ColumnBatch, map_partitions
from marquee.llm.components import connected_components
from marquee.operators.joins import lookup_join
from marquee.sources.scratch import materialize, materialized

# Takes a batch of members and returns a vectorized predicate that checks which pairs of row indices are linked.
LinkPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_CELL_KEYS = ("group", "block", "party")


def _cell_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(changes(*(batch[name].to_numpy() for name in _CELL_KEYS)))


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no cell crosses a batch boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_start = _cell_starts(combined)[-1]
        pending = [combined.slice(last_start)]
        if last_start:
            yield combined.slice(0, last_start)
    yield from pending


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair with union-find. A row's label is the lowest row index in its component."""
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _link_cells(
    test: LinkPredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Compare each member with the later build rows in its cell, skipping connected pairs. Vectorized across cells.

    In a cross-block cell, only probe rows are iterated, because the build rows were already compared with each other.
    """
    for batch in _align_batches_to_cells(batches):
        predicate = test(batch)
        starts = _cell_starts(batch)
        ends = np.append(starts[1:], len(batch))
        roots = batch["root"].to_numpy()
        build_starts = starts + np.add.reduceat(
            batch["visiting"].to_numpy(zero_copy_only=False).astype(int), starts
        )
        probe_ends = np.where(
            batch["party"].to_numpy()[starts] < 0, ends - 1, build_starts
        )

        cell_ids = np.repeat(np.arange(len(starts)), ends - starts)
        order = np.lexsort((roots, cell_ids))
        same_root = np.flatnonzero(~changes(cell_ids[order], roots[order]))
        labels = _union_components(
            np.arange(len(batch)), order[same_root - 1], order[same_root]
        )

        cursors = starts.copy()
        active = np.flatnonzero(starts < probe_ends)
        while len(active):
            candidate_starts = np.maximum(cursors[active] + 1, build_starts[active])
            counts = ends[active] - candidate_starts
            left = np.repeat(cursors[active], counts)
            right = concat_ranges(candidate_starts, counts)
            disconnected = labels[left] != labels[right]
            left = left[disconnected]
            right = right[disconnected]
            is_match = predicate(left, right)
            cursors[active] += 1
            active = active[cursors[active] < probe_ends[active]]
            if is_match.any():
                labels = _union_components(labels, left[is_match], right[is_match])
                active = active[
                    np.maximum.reduceat(labels, starts)[active] > starts[active]
                ]

        changed = np.flatnonzero(roots != roots[labels])
        yield {
            "group": batch["group"].take(changed),
            "node": roots[changed],
            "root": roots[labels[changed]],
        }


def _links(cell_members: DataFrame, group: str, test: LinkPredicate) -> DataFrame:
    order = (*_CELL_KEYS, desc("visiting"), desc("priority"), desc("node"))
    cells = (
        cell_members.withColumnRenamed(group, "group")
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*order)
    )
    edges = map_partitions(
        cells, partial(_link_cells, test), "group bigint, node bigint, root bigint"
    )
    return edges.withColumnRenamed("group", group)


def _node_bucket(count_col: str) -> Column:
    """Hash each node to a bucket, reading the number of buckets from `count_col`."""
    return pmod(xxhash64("node", lit(count_col)), coalesce(count_col, lit(1))).cast(
        "int"
    )


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0), col(count_col).cast("int") - 1)


def _links_across_blocks(
    members: DataFrame, group: str, test: LinkPredicate, block_weight: int
) -> DataFrame:
    """Probe all other blocks with the members not connected to the pivot, in buckets of about `block_weight`."""
    disconnected = col("root") != col("pivot")
    bucket_counts = (
        members.where(disconnected)
        .groupBy(group)
        .agg(ceil(F.sum("weight") / block_weight).alias("parties"))
    )
    unresolved = lookup_join(members, materialize(bucket_counts), group, "inner")
    probe_side = (
        unresolved.where(disconnected)
        .withColumns({"party": _node_bucket("parties"), "visiting": lit(True)})
        .withColumn("block", explode(_all_buckets("blocks")))
        .where(col("block") != _node_bucket("blocks"))
    )
    build_side = unresolved.withColumns(
        {"block": _node_bucket("blocks"), "visiting": lit(False)}
    )
    return _links(
        probe_side.unionByName(
            build_side.withColumn("party", explode(_all_buckets("parties")))
        ),
        group,
        test,
    )


@materialized
def connect_within_groups(
    members: DataFrame, group: str, test: LinkPredicate, block_weight: int
) -> DataFrame:
    """Compute connected components from the edges within each `group`. Return the `root` of each non-root `node`."""
    num_blocks = ceil(F.sum("weight") / block_weight).alias("blocks")
    pivot = max_by("node", struct("priority", "node")).alias("pivot")
    large_groups = materialize(
        members.groupBy(group).agg(num_blocks).where(col("blocks") > 1)
    )
    large_groups = materialize(
        lookup_join(members, large_groups, group, "inner")
        .groupBy(group, "blocks")
        .agg(pivot)
    )

    block_ids = when(col("node") == col("pivot"), _all_buckets("blocks")).otherwise(
        array(_node_bucket("blocks"))
    )
    cell_members = (
        lookup_join(members, large_groups, group)
        .withColumn("block", explode(block_ids))
        .drop("blocks", "pivot", "weight")
    )
    cell_members = cell_members.withColumns(
        {"party": lit(-1), "visiting": lit(False), "root": col("node")}
    )
    edges = _links(cell_members, group, test)
    if not large_groups.isEmpty():
        edges = materialize(edges)
        split_members = lookup_join(members, large_groups, group, "inner").join(
            edges, [group, "node"], "left"
        )
        split_members = materialize(
            split_members.withColumn("root", coalesce("root", "node"))
        )
        edges = edges.union(
            _links_across_blocks(split_members, group, test, block_weight)
        )
    return connected_components(edges)
