"""Candidate split thresholds and feature binning for decision trees."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from marquee.models.classifiers import SEED, TrainingSet

# Spark ML's trees discretize a feature into at most 32 bins, using quantiles from a sample of about 10,000 rows.
_MAX_BINS = 32
_QUANTILE_ROWS = 10_000

_CELLS_PER_CODE = 1024


def _sample_quantile_rows(df: DataFrame, fraction: float) -> DataFrame:
    """Sample the rows that Spark ML uses to compute quantiles. Only the JVM sampler reproduces the same sample."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _nonzero_entries(row: tuple) -> list[tuple[int, float]]:
    values = row[0].toArray()
    indices = np.flatnonzero(values)
    return list(zip(indices.tolist(), values[indices].tolist(), strict=True))


def _compute_bin_edges(counts: Counter, num_rows: float, num_bins: int) -> list[float]:
    """Return midpoints that form roughly equal-frequency bins. Rows missing from `counts` are treated as zeros."""
    if (zero_count := num_rows - counts.total()) > 1e-9:
        counts[0.0] = zero_count
    edges = []
    cumulative_count = 0.0
    target = num_rows / num_bins
    for lower, upper in pairwise(sorted(counts)):
        cumulative_count += counts[lower]
        if len(counts) <= num_bins or abs(cumulative_count - target) < abs(
            cumulative_count + counts[upper] - target
        ):
            edges.append((lower + upper) / 2)
            target += num_rows / num_bins
    return edges


@dataclass(frozen=True)
class Thresholds:
    """Bin `edges` per feature, and `bundles` of features whose bin indices are packed into one mixed-radix code.

    One histogram over a code covers every feature in its bundle. Features without edges are not bundled.
    """

    edges: list[list[float]]
    bundles: list[list[int]]

    @classmethod
    def of(cls, train: TrainingSet) -> Self:
        """Compute the candidate thresholds that Spark ML's trees would use for this training set."""
        fraction = min(1, _QUANTILE_ROWS / max(1, train.count))
        num_bins = min(_MAX_BINS, train.count)
        entries_rdd = _sample_quantile_rows(
            train.rows.select("features"), fraction
        ).rdd.flatMap(_nonzero_entries)
        sample_size = fraction * train.count
        edges_by_feature = (
            entries_rdd.groupByKey()
            .mapValues(
                lambda values: _compute_bin_edges(
                    Counter(values), sample_size, num_bins
                )
            )
            .collectAsMap()
        )
        edges = [
            edges_by_feature.get(feature_idx, [])
            for feature_idx in range(len(train.inputs.names))
        ]
        bundles = []
        num_cells = math.inf
        for feature_idx, size in (
            (feature_idx, len(bin_edges) + 1)
            for feature_idx, bin_edges in enumerate(edges)
            if bin_edges
        ):
            if num_cells * size > _CELLS_PER_CODE:
                bundles.append([])
                num_cells = 1
            bundles[-1].append(feature_idx)
            num_cells *= size
        return cls(edges, bundles)

    @property
    def candidates(self) -> list[tuple[int, int]]:
        """All candidate splits, as (feature index, last bin left of the split) pairs."""
        return [
            (feature_idx, last_bin)
            for feature_idx, edges in enumerate(self.edges)
            for last_bin in range(len(edges))
        ]

    def _sizes(self, bundle: list[int]) -> list[int]:
        return [len(self.edges[feature_idx]) + 1 for feature_idx in bundle]

    def pack(self, matrix: np.ndarray) -> np.ndarray:
        """Bin a feature matrix and pack it into codes of shape (bundles, rows)."""
        codes = np.empty((len(self.bundles), len(matrix)), np.uint16)
        for code, bundle in zip(codes, self.bundles, strict=True):
            bins = [
                np.searchsorted(self.edges[feature_idx], matrix[:, feature_idx])
                for feature_idx in bundle
            ]
            code[:] = np.ravel_multi_index(bins, self._sizes(bundle))
        return codes

    def unpack(self, codes: np.ndarray) -> dict[int, np.ndarray]:
        """Decode packed codes into bin indices for each feature that has edges."""
        bins = {}
        for code, bundle in zip(codes, self.bundles, strict=True):
            for feature_idx, size in zip(
                bundle[::-1], self._sizes(bundle)[::-1], strict=True
            ):
                quotient = code // size
                bins[feature_idx], code = (code - quotient * size).astype(
                    np.uint8
                ), quotient
        return bins

    def left_sums(
        self,
        codes: Sequence[np.ndarray],
        values: np.ndarray,
        group_ids: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Return each group's row count and sum of `values`: first in total, then left of each candidate split."""

        def build_histogram(cell_ids: np.ndarray, width: int) -> np.ndarray:
            sums = [
                np.bincount(cell_ids, weights, num_groups * width).reshape(
                    num_groups, width
                )
                for weights in (None, values)
            ]
            return np.stack(sums, axis=1, dtype=float)

        sums = [build_histogram(group_ids, 1)]
        offsets = group_ids * _CELLS_PER_CODE
        for code, sizes in zip(codes, map(self._sizes, self.bundles), strict=True):
            joint_hist = build_histogram(offsets + code, _CELLS_PER_CODE)[
                :, :, : math.prod(sizes)
            ]
            for size in sizes:
                joint_hist = joint_hist.reshape(num_groups, 2, size, -1)
                sums.append(joint_hist[:, :, :-1].sum(axis=3).cumsum(axis=2))
                joint_hist = joint_hist.sum(axis=2)
        return np.concatenate(sums, axis=2)
