"""Train many gradient-boosted models in shared passes over the data, for cross-validation.

`GBTClassifier` scans the data once per level of every tree of every model. Here, a single pass sums the residuals for
the next level of all models, and Spark reduces the partial sums by model. The loss, thresholds and split selection
match `GBTClassifier`, so the trees are identical unless two splits have the same gain up to rounding error.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from marquee.functions.arrow import limit_arrow_batch_size
from marquee.functions.vectors import to_matrix
from marquee.models.classifiers import BoostingParams, TrainingSet
from marquee.models.thresholds import Thresholds
from marquee.operators.small_tables import create_small_df
from marquee.session import map_concurrently

# Residuals are quantized to integer multiples of this unit, so their sums are exact and independent of partitioning.
_RESIDUAL_UNIT = 2.0**-32
_BLOCKS_PER_TASK = 16
_TREES_PER_LINEAGE = 10


class Holdout(NamedTuple):
    """A train/validation split: the training filter, the training row count and the validation filter."""

    is_fitted: Column
    count: int
    is_held_out: Column


class FitSpec(NamedTuple):
    """A model to train: its holdout index, its hyperparameters and the tree counts at which to evaluate it."""

    holdout: int
    settings: BoostingParams
    tree_counts: Sequence[int]


@dataclass(frozen=True)
class _Block:
    """One partition's rows for one holdout, the `fitted` training rows first, with each fit's current `margins`."""

    holdout: int
    fitted: int
    signs: np.ndarray
    codes: np.ndarray
    thresholds: Thresholds
    margins: dict[int, np.ndarray]


class _Tree(NamedTuple):
    """A regression tree. Each split (leaf, feature, last left bin, side) moves a leaf's smaller side to a new leaf."""

    splits: list[tuple[int, int, int, bool]]
    values: np.ndarray


def _assign_leaves(
    splits: Sequence[tuple], bins: dict[int, np.ndarray], num_rows: int
) -> np.ndarray:
    leaves = np.zeros(num_rows, np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, last_bin, moves_left) in enumerate(splits, 1):
        move_mask = (
            bins[feature] <= last_bin if moves_left else bins[feature] > last_bin
        )
        leaves += (move_mask & (leaves == leaf)).view(np.uint8) * leaves.dtype.type(
            new_leaf - leaf
        )
    return leaves


class _TreeBuilder:
    """Builds a tree one level at a time from split statistics for the leaves numbered `first_new` and above."""

    def __init__(self, settings: BoostingParams, thresholds: Thresholds) -> None:
        self.settings = settings
        self.candidates = thresholds.candidates
        self.splits, self.first_new, self.depth = [], 0, 0
        self.sums, self.totals = {}, {}

    def grow(self, new_leaf_stats: np.ndarray) -> bool:
        """Split the newest leaves and their siblings where this reduces variance. Return whether to keep growing."""
        level_stats = dict(enumerate(new_leaf_stats, self.first_new))
        for new_leaf in range(max(1, self.first_new), len(self.splits) + 1):
            sibling = self.splits[new_leaf - 1][0]
            level_stats[sibling] = self.sums[sibling] - level_stats[new_leaf]
        self.sums, self.first_new, self.depth = (
            level_stats,
            len(self.splits) + 1,
            self.depth + 1,
        )
        for leaf, stats in level_stats.items():
            self.totals[leaf] = stats[:, 0]
            if self.depth <= self.settings.max_depth:
                self._split(leaf, stats[:, 1:], stats[:, :1] - stats[:, 1:])
        return self.depth < self.settings.max_depth and self.first_new <= len(
            self.splits
        )

    def _split(self, leaf: int, left: np.ndarray, right: np.ndarray) -> None:
        valid_splits = np.flatnonzero(
            np.minimum(left[0], right[0]) >= self.settings.min_leaf_rows
        )
        (left_counts, left_sums), (right_counts, right_sums) = (
            left[:, valid_splits],
            right[:, valid_splits],
        )
        gains = (
            left_counts
            * right_counts
            * (left_sums / left_counts - right_sums / right_counts) ** 2
        )
        if gains.any():
            best_split = valid_splits[gains.argmax()]
            moves_left = bool(left[0, best_split] < right[0, best_split])
            smaller, larger = (left, right) if moves_left else (right, left)
            self.splits.append((leaf, *self.candidates[best_split], moves_left))
            self.totals |= {
                leaf: larger[:, best_split],
                len(self.splits): smaller[:, best_split],
            }

    def tree(self, weight: float) -> _Tree:
        """Return the finished tree, with each leaf's value set to its mean residual times `weight`."""
        counts, sums = np.array(
            [self.totals[leaf] for leaf in range(len(self.totals))]
        ).T
        return _Tree(
            self.splits, sums / np.maximum(counts, 1) * _RESIDUAL_UNIT * weight
        )


def _compute_split_stats(
    growing: dict[int, tuple], is_first_tree: bool, block: _Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row counts and residual sums for each growing tree's new leaves, in total and left of each threshold."""
    codes = block.codes[:, : block.fitted]
    bins = block.thresholds.unpack(codes)
    for fit_id in growing.keys() & block.margins.keys():
        splits, first_new = growing[fit_id]
        leaves = _assign_leaves(splits, bins, block.fitted)
        rows = np.flatnonzero(leaves >= first_new) if splits else slice(block.fitted)
        signs = block.signs[rows]
        residuals = (
            signs
            if is_first_tree
            else 4 * signs / (1 + np.exp(2 * signs * block.margins[fit_id][rows]))
        )
        leaf_offsets = leaves[rows].astype(np.intp) - first_new
        quantized = np.rint(residuals / _RESIDUAL_UNIT)
        selected_codes = [code[rows] for code in codes]
        yield fit_id, block.thresholds.left_sums(
            selected_codes, quantized, leaf_offsets, len(splits) + 1 - first_new
        )


def _update_margins(trees: dict[int, list[_Tree]], block: _Block) -> _Block:
    """Return a copy of the block with the given trees' predictions added to its margins."""
    bins = block.thresholds.unpack(block.codes)
    margins = {}
    for fit_id in trees.keys() & block.margins.keys():
        predictions = (
            tree.values.take(_assign_leaves(tree.splits, bins, len(block.signs)))
            for tree in trees[fit_id]
        )
        margins[fit_id] = sum(predictions, block.margins[fit_id])
    return replace(block, margins=margins)


def _block_confusion_counts(
    fits: Sequence[FitSpec], trees: list[list[_Tree]], block: _Block
) -> Iterator[tuple[tuple, np.ndarray]]:
    offsets = 4 * (np.arange(len(block.signs)) >= block.fitted) + (block.signs > 0)
    for fit_id in block.margins:
        for variant, num_trees in enumerate(fits[fit_id].tree_counts):
            margins = _update_margins(
                {fit_id: trees[fit_id][:num_trees]}, block
            ).margins[fit_id]
            for held_out, counts in enumerate(
                np.bincount(offsets + 2 * (margins > 0), minlength=8).reshape(2, 4)
            ):
                if counts.any():
                    yield (fit_id, variant, bool(held_out)), counts


def _pack_partition(
    thresholds: Sequence[Thresholds], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers = [([], []) for _ in thresholds]
    for batch in batches:
        matrix = to_matrix(batch["vector"], len(thresholds[0].edges))
        signs = batch["sign"].to_numpy()
        if not np.isfinite(matrix).all() or (np.abs(signs) != 1).any():
            raise ValueError(
                "Model inputs must be finite, and success_class must be 0 or 1"
            )
        for holdout_id, holdout_thresholds in enumerate(thresholds):
            codes = holdout_thresholds.pack(matrix)
            for buffer, subset in zip(
                buffers[holdout_id], ("fitted", "held_out"), strict=True
            ):
                mask = batch[f"{subset}_{holdout_id}"].to_numpy(zero_copy_only=False)
                buffer.append((signs[mask], codes[:, mask]))
    for holdout_id, (train, held_out) in enumerate(buffers):
        if train:
            signs, codes = (
                np.concatenate(chunks, axis=-1).tobytes()
                for chunks in zip(*train, *held_out, strict=True)
            )
            num_train = sum(len(chunk_signs) for chunk_signs, _ in train)
            yield pa.record_batch(
                {
                    "holdout": [holdout_id],
                    "fitted": [num_train],
                    "signs": [signs],
                    "codes": [codes],
                }
            )


def _build_blocks(
    df: DataFrame,
    holdouts: Sequence[Holdout],
    thresholds: Sequence[Thresholds],
    fits: Sequence[FitSpec],
) -> RDD:
    """Pack the rows into blocks with zero margins, partitioned evenly across cores."""
    columns = [
        vector_to_array("features").alias("vector"),
        expr("tinyint(2 * success_class - 1) AS sign"),
    ]
    for index, holdout in enumerate(holdouts):
        columns += [
            holdout.is_fitted.alias(f"fitted_{index}"),
            holdout.is_held_out.alias(f"held_out_{index}"),
        ]
    schema = "holdout bigint, fitted bigint, signs binary, codes binary"
    packed_df = df.select(*columns).mapInArrow(
        partial(_pack_partition, thresholds), schema
    )
    indexed_rdd = packed_df.withColumn(
        "block_no", spark_partition_id() * len(holdouts) + col("holdout")
    ).rdd

    def decode_block(row: tuple) -> _Block:
        holdout_id, num_train, signs, codes = row
        codes = np.frombuffer(codes, np.uint16).reshape(
            len(thresholds[holdout_id].bundles), len(signs)
        )
        margins = {
            fit_id: np.zeros(len(signs))
            for fit_id, fit in enumerate(fits)
            if fit.holdout == holdout_id
        }
        return _Block(
            holdout_id,
            num_train,
            np.frombuffer(signs, np.int8),
            codes,
            thresholds[holdout_id],
            margins,
        )

    num_blocks = indexed_rdd.getNumPartitions() * len(holdouts)
    num_cores = indexed_rdd.context.defaultParallelism
    num_partitions = min(
        num_blocks, num_cores * math.ceil(num_blocks / (num_cores * _BLOCKS_PER_TASK))
    )
    return (
        indexed_rdd.map(lambda row: (row.block_no, row[:-1]))
        .partitionBy(num_partitions)
        .values()
        .map(decode_block)
    )


def _grow_trees(
    initial_blocks: RDD, thresholds: Sequence[Thresholds], fits: Sequence[FitSpec]
) -> list[list[_Tree]]:
    """Train all fits together and return the trees for each."""

    # Cache blocks as plain tuples so executors can deserialize them without this package installed.
    def to_tuple(block: _Block) -> tuple:
        return block.holdout, block.fitted, block.signs, block.codes, block.margins

    def from_tuple(fields: tuple) -> _Block:
        return _Block(*fields[:-1], thresholds[fields[0]], fields[-1])

    trees = [[] for _ in fits]
    cached_rdds = []
    blocks = initial_blocks
    try:
        for iteration in range(max(fit.settings.n_trees for fit in fits)):
            active_fits = {
                fit_id: fit
                for fit_id, fit in enumerate(fits)
                if iteration < fit.settings.n_trees
            }
            # Periodically recompute the margins from the initial blocks to keep the RDD lineage short.
            source, offset = (
                (blocks, iteration - 1)
                if iteration % _TREES_PER_LINEAGE
                else (initial_blocks, 0)
            )
            updated = source.map(
                partial(
                    _update_margins,
                    {fit_id: trees[fit_id][offset:] for fit_id in active_fits},
                )
            )
            cached_rdds.append(
                updated.map(to_tuple).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
            blocks = cached_rdds[-1].map(from_tuple)
            growing = builders = {
                fit_id: _TreeBuilder(fit.settings, thresholds[fit.holdout])
                for fit_id, fit in active_fits.items()
            }
            while growing:
                tree_states = {
                    fit_id: (list(builder.splits), builder.first_new)
                    for fit_id, builder in growing.items()
                }
                partial_stats = blocks.flatMap(
                    partial(_compute_split_stats, tree_states, iteration == 0)
                )
                stats = partial_stats.reduceByKey(
                    add, math.isqrt(partial_stats.getNumPartitions())
                ).collectAsMap()
                growing = {
                    fit_id: builder
                    for fit_id, builder in growing.items()
                    if builder.grow(stats[fit_id])
                }
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            for fit_id, builder in builders.items():
                trees[fit_id].append(
                    builder.tree(builder.settings.learning_rate if iteration else 1.0)
                )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def shared_confusion_counts(
    train: TrainingSet, holdouts: Sequence[Holdout], fits: Sequence[FitSpec]
) -> DataFrame:
    """Train all fits and count `tp`, `fp`, `fn` and `tn` by `fit`, `variant` (`tree_counts` index) and `held_out`."""
    spark = train.rows.sparkSession
    limit_arrow_batch_size(spark)
    subsets = [
        replace(train, rows=train.rows.where(holdout.is_fitted), count=holdout.count)
        for holdout in holdouts
    ]
    thresholds = map_concurrently(spark, Thresholds.of, subsets)
    blocks = _build_blocks(train.rows, holdouts, thresholds, fits)
    counts = (
        blocks.flatMap(
            partial(
                _block_confusion_counts, fits, _grow_trees(blocks, thresholds, fits)
            )
        )
        .reduceByKey(add)
        .collect()
    )
    schema = "fit int, variant int, held_out boolean, tn bigint, fn bigint, fp bigint, tp bigint"
    return create_small_df(
        spark, [(*key, *cells.tolist()) for key, cells in counts], schema
    )
