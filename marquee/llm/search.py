"""Shared block-partitioned vector search: each task searches one candidate block for one query block.

Candidates are sorted by norm and split into blocks. All queries search the block with the largest norms first. The
k-th best score from that block is a lower bound (`floor`) for the rest: a query skips blocks whose norms are too small
to reach it, and the remaining blocks return only matches that do.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    when,
)
from pyspark.sql.types import IntegralType

from marquee.llm.arrays import changes
from marquee.operators.ordering import with_row_index
from marquee.sources.scratch import materialize

# Relative tolerance applied to every bound, so rounding errors never prune a potential tie.
TOLERANCE = 1e-9

_MAX_INTEGER_VECTOR_NORM = 3e9
_PRODUCTS_PER_STEP = 1 << 20

# Query row indices, candidate row indices and their scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """A task's in-memory vectors, sorted by descending norm."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "Vectors":
        """Build from an Arrow table, zero-padding vectors to `dimensions`."""
        components = pc.list_flatten(table["vector"]).to_numpy()
        values = np.zeros((len(table), dimensions), components.dtype)
        values[
            np.arange(dimensions)
            < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        ] = components
        return cls(table["id"].to_numpy(), values, table["norm"].to_numpy())

    def directions(self) -> np.ndarray:
        """Return the L2-normalized vectors, leaving zero vectors unchanged."""
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


# (queries, candidate block, minimum score per query, k) -> top k matches per query. Lower scores may be omitted.
BlockSearch = Callable[[Vectors, Vectors, np.ndarray, int], Matches]


def compute_exact_scores(
    queries: Vectors, block: Vectors, query_idx: np.ndarray, match_idx: np.ndarray
) -> Matches:
    """Compute exact inner products for the given pairs, summing in component order so equal vectors always tie."""
    step = max(1, _PRODUCTS_PER_STEP // queries.values.shape[1])
    chunks = [
        slice(start, start + step) for start in range(0, len(query_idx) or 1, step)
    ]
    sums = [
        (queries.values[query_idx[c]] * block.values[match_idx[c]])
        .cumsum(axis=1)[:, -1]
        .copy()
        for c in chunks
    ]
    return query_idx, match_idx, np.concatenate(sums)


def top_k_matches(block: Vectors, k: int, *matches: Matches) -> Matches:
    """Return the top k matches per query, ordered by query, descending score and candidate id."""
    query_idx, match_idx, scores = map(np.concatenate, zip(*matches, strict=True))
    order = np.lexsort((block.ids[match_idx], -scores, query_idx))
    positions = np.arange(len(order))
    top_idx = order[
        positions - np.maximum.accumulate(positions * changes(query_idx[order])) < k
    ]
    return query_idx[top_idx], match_idx[top_idx], scores[top_idx]


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Return `id`, `vector` and `norm` for valid rows, keeping the lexicographically smallest vector per id."""
    is_integral = isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
    vector = col("embedding").cast("array<bigint>" if is_integral else "array<double>")
    norm = sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )
    vectors = df.select(
        col("vec_id").cast("bigint").alias("id"),
        vector.alias("vector"),
        norm.alias("norm"),
    )
    valid = vectors.where(
        col("id").isNotNull()
        & (col("norm") < (_MAX_INTEGER_VECTOR_NORM if is_integral else math.inf))
    )
    return _limit_per_group(valid, Window.partitionBy("id").orderBy("vector"), 1).drop(
        "rank"
    )


def _limit_per_group(df: DataFrame, window: Window, limit: int) -> DataFrame:
    """Keep the first `limit` rows per group. Spark applies the limit per task before the shuffle, avoiding skew."""
    return df.withColumn("rank", row_number().over(window)).where(col("rank") <= limit)


def _search_blocks(
    queries: DataFrame, candidates: DataFrame, k: int, search_fn: BlockSearch
) -> DataFrame:
    score_type = candidates.schema["vector"].dataType.elementType.simpleString()

    def search_cogroup(query_table: pa.Table, block_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(block_table):
            return pa.table({})
        query_table, block_table = (
            t.sort_by([("norm", "descending"), ("id", "ascending")])
            for t in (query_table, block_table)
        )
        dimensions = max(
            1,
            *(
                pc.max(pc.list_value_length(t["vector"])).as_py()
                for t in (query_table, block_table)
            ),
        )
        query_vectors = Vectors.of(query_table, dimensions)
        block = Vectors.of(block_table, dimensions)
        query_idx, match_idx, scores = search_fn(
            query_vectors, block, query_table["floor"].to_numpy(), k
        )
        return pa.table(
            {
                "query_id": query_vectors.ids[query_idx],
                "vec_id": block.ids[match_idx],
                "score": scores,
            }
        )

    cogrouped = queries.groupBy("query_block", "block").cogroup(
        candidates.groupBy("query_block", "block")
    )
    return cogrouped.applyInArrow(
        search_cogroup, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search_fn: BlockSearch,
    block_rows: int,
    block_queries: int,
) -> DataFrame:
    """Return the top k matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must come from `prepare_vectors`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if (
        queries.schema["vector"].dataType.elementType
        != candidates.schema["vector"].dataType.elementType
    ):
        raise ValueError(
            "Queries and candidates must both have whole or both have fractional components"
        )
    # Among duplicate vectors, only the k smallest ids other than the query's own can be returned.
    pruned = materialize(
        _limit_per_group(
            candidates, Window.partitionBy("vector").orderBy("id"), k + 1
        ).drop("rank")
    )
    ordered = with_row_index(pruned, [col("norm").desc(), "id"], "place")
    blocks = materialize(
        ordered.withColumn("block", expr(f"int(place div {block_rows})")).drop("place")
    )
    max_norms = materialize(
        blocks.where(col("block") > 0)
        .groupBy("block")
        .agg(F.max("norm").alias("longest"))
    )

    queries = materialize(queries)
    num_query_blocks = max(1, math.ceil(queries.count() / block_queries))
    queries = queries.withColumn(
        "query_block", pmod(F.hash("id"), lit(num_query_blocks))
    )
    blocks = blocks.withColumn(
        "query_block", explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )

    first_pass_queries = queries.withColumns({"block": lit(0), "floor": lit(-math.inf)})
    matches = materialize(
        _search_blocks(
            first_pass_queries, blocks.where(col("block") == 0), k, search_fn
        )
    )
    if last_block := max_norms.count():
        kth_score = when(count("*") == k, F.min("score").cast("double")).alias("floor")
        second_pass_queries = (
            queries.join(
                matches.groupBy(col("query_id").alias("id")).agg(kth_score),
                "id",
                "left",
            )
            .fillna({"floor": -math.inf})
            .withColumn("block", explode(sequence(lit(1), lit(last_block))))
            .join(max_norms, "block")
            .where(col("norm") * col("longest") * (1 + TOLERANCE) >= col("floor"))
        )
        matches = matches.union(
            _search_blocks(
                second_pass_queries, blocks.where(col("block") > 0), k, search_fn
            )
        )
    rank_window = Window.partitionBy("query_id").orderBy(col("score").desc(), "vec_id")
    return _limit_per_group(matches, rank_window, k).select(
        "query_id", "rank", "vec_id", "score"
    )
