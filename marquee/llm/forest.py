"""Approximate maximum inner product search with a locality-sensitive hashing (LSH) forest.

Each tree hashes a vector to a bit string, one bit per random hyperplane; the smaller the angle between two vectors,
the longer their common prefix tends to be. A tree is stored as a sorted array of these hashes. A query finds its
longest prefix match, then shortens the prefix in all trees in lockstep and scores the newly matched candidates
(Bawa et al., "LSH Forest", 2005). It stops once any vector better than its k-th best would have been found with the
target probability. Hard queries therefore use shorter prefixes, falling back to a full scan if necessary.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, zeroifnull

from marquee.llm.arrays import concat_ranges
from marquee.llm.search import (
    TOLERANCE,
    Matches,
    Vectors,
    top_k_matches,
    search_in_blocks,
    prepare_vectors,
    compute_exact_scores,
)

HASH_BITS = 32

_ROW_BITS = 22
_TREE_BITS = 63 - HASH_BITS - _ROW_BITS


class LSHForest:
    """The LSH index of one block, stored as a single sorted array of bit-packed (tree, hash, row) entries."""

    def __init__(self, block: Vectors, trees: int, seed: int) -> None:
        shape = (trees, block.values.shape[1], HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._entries = self.spell(block)
        self._entries |= np.arange(len(block.ids))
        self._entries.sort(axis=1)
        self._entries = self._entries.ravel()

    def spell(self, vectors: Vectors) -> np.ndarray:
        """Hash the vectors into a (trees, vectors) array of index entries, leaving the row bits unset."""
        directions = vectors.directions().astype(np.float32)
        entries = np.empty((len(self._planes), len(directions)), np.int64)
        for tree, planes in enumerate(self._planes):
            hashes = np.packbits(directions @ planes > 0).view(">u4").astype(np.int64)
            entries[tree] = (tree << HASH_BITS | hashes) << _ROW_BITS
        return entries

    def descend(self, query_hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the query's insertion point in each tree, and the length of its longest prefix match with any row."""
        positions = self._entries.searchsorted(query_hashes)
        differing_bits = (
            self._entries.take([positions - 1, positions], mode="clip") ^ query_hashes
        )
        return (
            positions,
            HASH_BITS - (int(differing_bits.min()) >> _ROW_BITS).bit_length(),
        )

    def subtrees(
        self, query_hashes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of entries in each tree that share the query's first `depth` bits."""
        suffix_mask = (1 << (HASH_BITS - depth + _ROW_BITS)) - 1
        return self._entries.searchsorted(
            query_hashes & ~suffix_mask
        ), self._entries.searchsorted(query_hashes | suffix_mask, "right")

    def rows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the row indices of the entries in the given ranges."""
        return self._entries[concat_ranges(starts, ends - starts)] & (
            (1 << _ROW_BITS) - 1
        )


@dataclass(frozen=True)
class LSHForestSearch:
    """Top-k search within one block. `recall` is the minimum probability of finding each true neighbour."""

    trees: int
    recall: float
    seed: int

    def _is_sure(
        self, threshold: float, query_norm: float, block: Vectors, depth: int
    ) -> bool:
        """Check whether searching `depth`-bit prefixes meets the recall target for scores of at least `threshold`."""
        cosine = threshold / query_norm / block.norms[0 if threshold > 0 else -1]
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - collision_prob**depth) ** self.trees < 1 - self.recall

    def __call__(
        self, queries: Vectors, block: Vectors, thresholds: np.ndarray, k: int
    ) -> Matches:
        forest = LSHForest(block, self.trees, self.seed)
        matches = []
        for query_idx, query_hashes in enumerate(forest.spell(queries).T):
            threshold = thresholds[query_idx]
            query_norm = queries.norms[query_idx]
            unvisited = block.ids != queries.ids[query_idx]
            candidates, scores = np.zeros(0, int), np.zeros(0)
            starts, max_depth = forest.descend(query_hashes)
            ends = starts
            for depth in range(max_depth, -1, -1):
                new_starts, new_ends = forest.subtrees(query_hashes, depth)
                matched = np.zeros_like(unvisited)
                matched[
                    forest.rows(
                        np.append(new_starts, ends), np.append(starts, new_ends)
                    )
                ] = True
                starts = new_starts
                ends = new_ends
                new_rows = np.flatnonzero(matched & unvisited)
                unvisited[new_rows] = False
                candidates = np.append(candidates, new_rows)
                scores = np.append(
                    scores,
                    block.values.take(new_rows, axis=0) @ queries.values[query_idx],
                )
                if len(scores) >= k:
                    threshold = max(threshold, np.partition(scores, -k)[-k])
                meets_threshold = (
                    scores >= threshold - TOLERANCE * query_norm * block.norms[0]
                )
                candidates = candidates[meets_threshold]
                scores = scores[meets_threshold]
                if self._is_sure(threshold, query_norm, block, depth):
                    break
            matches.append(
                top_k_matches(
                    block,
                    k,
                    compute_exact_scores(
                        queries, block, np.full(len(candidates), query_idx), candidates
                    ),
                )
            )
        return top_k_matches(block, k, *matches)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    recall: float = 0.93,
    trees: int = 64,
    seed: int = 0,
    block_rows: int = 32_768,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's approximate top k by inner product: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    All rows are indexed, with one forest per block of vectors of similar norm, and each true neighbour is found with
    probability at least `recall`. Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never
    matches its own id, ties go to the smaller id, and all candidates are returned if there are fewer than k. Shorter
    vectors are zero-padded. Rows are excluded if the id is null, or if the vector is null, zero or contains a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    if not 0 < trees <= 1 << _TREE_BITS or not 0 < block_rows <= 1 << _ROW_BITS:
        raise ValueError(
            f"A forest has 1 to {1 << _TREE_BITS} trees and 1 to {1 << _ROW_BITS} rows"
        )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vectors = df.select("vec_id", col("embedding").cast("array<double>"))
        return prepare_vectors(vectors).where(col("norm") > 0)

    search = LSHForestSearch(trees, recall, seed)
    return search_in_blocks(
        select_valid_vectors(queries),
        select_valid_vectors(candidates),
        k,
        search,
        block_rows,
        block_queries,
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` matches that appear in `approximate`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
