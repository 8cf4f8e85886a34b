"""Exact maximum inner product search (MIPS) over buckets of vectors with similar norms.

An inner product is the product of two norms and a cosine, so a query's current k-th best score gives a cosine threshold
for each bucket. If it exceeds one, the bucket is skipped. A high threshold bounds each coordinate of a normalized
candidate to a narrow interval, allowing pruning on the query's largest coordinates. Otherwise only norm-based pruning
applies. The remaining candidates are scored exactly
(Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015).
"""

import numpy as np
from pyspark.sql import DataFrame

from marquee.llm.search import (
    TOLERANCE,
    Matches,
    Vectors,
    top_k_matches,
    search_in_blocks,
    prepare_vectors,
    compute_exact_scores,
)

BUCKET_ROWS = 512
COORDINATE_COSINE = 0.85
FOCUS_COORDINATES = 4

_MIN_BUCKET_ROWS = 32
_LENGTH_RATIO = 0.9
_ANGLE_TOLERANCE = 1e-6


def bucket_by_norm(norms: np.ndarray) -> list[slice]:
    """Split descending norms into buckets that fit the CPU cache, starting a new one when the norm drops by 10%."""
    buckets, start = [], 0
    while start < len(norms):
        num_similar = np.count_nonzero(
            norms[start : start + BUCKET_ROWS] >= _LENGTH_RATIO * norms[start]
        )
        buckets.append(
            slice(start, min(start + max(num_similar, _MIN_BUCKET_ROWS), len(norms)))
        )
        start = buckets[-1].stop
    return buckets


def feasible_by_coordinates(
    queries: np.ndarray, min_cosines: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Return a mask of the directions (columns) that may meet the cosine threshold of each normalized query (rows).

    A feasible direction's angle to any axis differs from the query's by at most the arccosine of the threshold.
    """
    focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(queries, focus_dims, axis=1).clip(-1, 1))
    max_deviation = np.arccos(min_cosines.clip(-1, 1))[:, None]
    lower_bounds = np.cos(np.minimum(angles + max_deviation, np.pi)) - _ANGLE_TOLERANCE
    upper_bounds = np.cos(np.maximum(angles - max_deviation, 0)) + _ANGLE_TOLERANCE
    coordinates = directions.T[focus_dims]
    return (
        (coordinates >= lower_bounds[:, :, None])
        & (coordinates <= upper_bounds[:, :, None])
    ).all(axis=1)


def search_buckets(
    queries: Vectors, block: Vectors, floors: np.ndarray, k: int
) -> Matches:
    """Search a block's buckets by descending norm, raising each query's score threshold as matches are found."""
    query_values = queries.values.astype(np.float64)
    query_directions = queries.directions()
    values = block.values.astype(np.float64)
    directions = block.directions()
    floors = floors.copy()
    top_matches = compute_exact_scores(
        queries, block, np.zeros(0, int), np.zeros(0, int)
    )
    for bucket in bucket_by_norm(block.norms):
        max_scores = queries.norms * block.norms[bucket.start]
        min_scores = floors - TOLERANCE * max_scores
        min_cosines = np.divide(
            min_scores,
            max_scores,
            out=np.where(min_scores > 0, np.inf, -np.inf),
            where=max_scores > 0,
        )

        coord_query_idx = np.flatnonzero(
            (min_cosines >= COORDINATE_COSINE) & (min_cosines <= 1)
        )
        feasible = feasible_by_coordinates(
            query_directions[coord_query_idx],
            min_cosines[coord_query_idx],
            directions[bucket],
        )
        rows, columns = np.nonzero(
            feasible & (queries.ids[coord_query_idx, None] != block.ids[bucket])
        )
        coord_matches = compute_exact_scores(
            queries, block, coord_query_idx[rows], bucket.start + columns
        )

        norm_query_idx = np.flatnonzero(min_cosines < COORDINATE_COSINE)
        min_norm = (
            max(min_cosines[norm_query_idx].min(initial=1), 0)
            * block.norms[bucket.start]
        )
        candidate_slice = slice(
            bucket.start,
            bucket.start + np.count_nonzero(block.norms[bucket] >= min_norm),
        )
        non_self_mask = queries.ids[norm_query_idx, None] != block.ids[candidate_slice]
        products = np.where(
            non_self_mask,
            query_values[norm_query_idx] @ values[candidate_slice].T,
            -np.inf,
        )
        thresholds = min_scores[norm_query_idx]
        if products.shape[1] > k and len(unset := np.flatnonzero(np.isinf(thresholds))):
            thresholds[unset] = (
                np.partition(products[unset], -k, axis=1)[:, -k]
                - TOLERANCE * max_scores[norm_query_idx[unset]]
            )
        rows, columns = np.nonzero(non_self_mask & (products >= thresholds[:, None]))
        norm_matches = compute_exact_scores(
            queries, block, norm_query_idx[rows], bucket.start + columns
        )

        query_idx, _, scores = top_matches = top_k_matches(
            block, k, top_matches, coord_matches, norm_matches
        )
        kth_idx = (
            k
            - 1
            + np.flatnonzero(
                query_idx[k - 1 :] == query_idx[: max(len(query_idx) - k + 1, 0)]
            )
        )
        floors[query_idx[kth_idx]] = np.maximum(
            floors[query_idx[kth_idx]], scores[kth_idx]
        )
    return top_matches


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_rows: int = 16_384,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the k largest inner products per query as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Integer vectors get exact integer scores.
    Self-matches by id are excluded, ties go to the smaller id, and with fewer than k candidates all are returned.
    Vectors with fewer dimensions are zero-padded. Rows with a null id, a null vector, a null or non-finite component,
    or a squared norm that overflows the score type are dropped. For duplicate ids, the lexicographically smallest
    vector is used.
    """
    prepared = prepare_vectors(queries), prepare_vectors(candidates)
    return search_in_blocks(*prepared, k, search_buckets, block_rows, block_queries)
