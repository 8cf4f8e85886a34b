import math
import os

import numpy as np
import pytest

from marquee.llm.corpus import read_embeddings
from marquee.llm.forest import (
    LSHForest,
    LSHForestSearch,
    measure_recall,
    nearest_neighbours,
)
from marquee.llm.queries import approximate_neighbours, top_inner_products
from marquee.llm.search import Vectors
from marquee.llm.sql import TOP_INNER_PRODUCTS_SQL
from marquee.llm.top_k import exact_top_k, feasible_by_coordinates, search_buckets
from marquee.operators.small_tables import create_small_df
from tests.llm.support import run_sql, read_sample_rows, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows


def table(spark, rows, element_type: str = "double"):
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[dict]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_indices = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        for rank, index in enumerate(top_indices, 1):
            rows.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": ids[index].item(),
                    "score": scores[index].item(),
                }
            )
    return rows


def make_clustered_vectors(seed: int, n_rows: int, dimensions: int = 12) -> np.ndarray:
    """Generate vectors clustered around a few directions, with norms spanning two orders of magnitude."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, dimensions))[rng.integers(8, size=n_rows)]
    return (centroids + 0.2 * rng.normal(size=(n_rows, dimensions))) * rng.lognormal(
        size=(n_rows, 1)
    )


def build_vectors(ids: np.ndarray, values: np.ndarray) -> Vectors:
    norms = np.linalg.norm(values, axis=1)
    order = np.argsort(-norms, kind="stable")
    return Vectors(ids[order], values[order], norms[order])


def pairs(rows: list[dict]) -> set:
    return {(row["query_id"], row["vec_id"]) for row in rows}


def test_top_inner_products_match_sql(spark, sample):
    assert_same_rows(
        top_inner_products(spark, sample), run_sql(TOP_INNER_PRODUCTS_SQL, sample)
    )


@pytest.mark.parametrize("seed", range(20))
def test_pruning_preserves_top_k_with_ties_zeros_and_negative_scores(seed):
    values = np.floor(
        make_clustered_vectors(seed, 300, 1 + seed % 5) * (1 + seed)
    ).astype(int)
    k = (1, 3, 20, 250, 400)[seed // 4]
    values[::17] = 0
    ids = np.arange(300)
    queries = build_vectors(ids[::5], values[::5])
    block = build_vectors(ids, values)
    query_indices, match_indices, _ = search_buckets(
        queries, block, np.full(60, -np.inf), k
    )
    expected = brute_force_top_k(dict(enumerate(values)), range(0, 300, 5), k)
    assert set(
        zip(queries.ids[query_indices], block.ids[match_indices], strict=True)
    ) == pairs(expected)


def test_coordinate_bounds_prune_most_candidates_at_high_cosine_threshold():
    unit_vectors = build_vectors(
        np.arange(500), make_clustered_vectors(0, 500)
    ).directions()
    feasible = feasible_by_coordinates(
        unit_vectors[:50], np.full(50, 0.95), unit_vectors
    )
    assert feasible[unit_vectors[:50] @ unit_vectors.T >= 0.95].all()
    assert feasible.mean() < 0.3


def test_exact_search_handles_duplicate_vectors_across_blocks(spark):
    values = np.floor(make_clustered_vectors(1, 900) * 10).astype(int)
    values[::3] = values[np.abs(values).sum(axis=1).argmax()]
    vectors_df = table(spark, enumerate(values.tolist()), "bigint")
    result_df = exact_top_k(
        vectors_df.where("vec_id % 7 = 0"),
        vectors_df,
        10,
        block_rows=100,
        block_queries=50,
    )
    assert_same_rows(
        result_df, brute_force_top_k(dict(enumerate(values)), range(0, 900, 7), 10)
    )


def test_lsh_forest_meets_target_recall_on_sample(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_sample_rows(data_dir, "embeddings")
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    result_df = approximate_neighbours(spark, data_dir)
    actual = collect_rows(result_df)
    recall = len(pairs(actual) & pairs(expected)) / len(expected)
    assert len(actual) == len(expected) and recall >= 0.93
    assert all(
        row["score"] == pytest.approx(vectors[row["query_id"]] @ vectors[row["vec_id"]])
        for row in actual
    )
    vectors_df = read_embeddings(spark, data_dir)
    assert measure_recall(
        result_df, exact_top_k(vectors_df.where("vec_id % 20 = 0"), vectors_df, 20)
    ) == pytest.approx(recall)


def test_lsh_forest_meets_target_recall_across_blocks_with_varying_norms(spark):
    values = make_clustered_vectors(2, 1500)
    vectors_df = table(spark, enumerate(values.tolist()))
    actual = collect_rows(
        nearest_neighbours(
            vectors_df.where("vec_id % 20 = 0"),
            vectors_df,
            20,
            block_rows=100,
            block_queries=40,
        )
    )
    expected = brute_force_top_k(dict(enumerate(values)), range(0, 1500, 20), 20)
    assert len(actual) == len(expected) and len(
        pairs(actual) & pairs(expected)
    ) >= 0.93 * len(expected)


def test_lsh_forest_visits_few_candidates_for_easy_query(monkeypatch):
    block = build_vectors(
        np.arange(4000),
        build_vectors(np.arange(4000), make_clustered_vectors(3, 4000)).directions(),
    )
    visited, get_rows = set(), LSHForest.rows
    monkeypatch.setattr(
        LSHForest,
        "rows",
        lambda *args: (visited.update(get_rows(*args)), get_rows(*args))[1],
    )
    LSHForestSearch(64, 0.93, 0)(
        build_vectors(block.ids[:1], block.values[:1]), block, np.array([-np.inf]), 5
    )
    assert 5 <= len(visited) < 600


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_handles_edge_case_rows(spark, search):
    valid_vectors = {
        0: [1.0, 2.0],
        1: [1.0, 2.0],
        2: [-3.0, 0.0],
        3: [1.0, 1.0],
        4: [0.0, 0.0],
        5: [0.0, 0.0],
    }
    rows = [
        (0, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [1.0, 1.0]),
        (3, [9.0, 9.0]),
    ]
    rows += [
        (4, [0.0, 0.0]),
        (5, []),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
    ]
    vectors_df = with_clashing_columns(table(spark, [*rows, (None, [5.0, 5.0])]))
    if search is nearest_neighbours:
        del valid_vectors[4], valid_vectors[5]
    assert_same_rows(
        search(vectors_df, vectors_df, 20, block_rows=2),
        brute_force_top_k(valid_vectors, valid_vectors, 20),
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_returns_no_matches_without_queries_or_candidates(spark, search):
    single_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        collect_rows(search(single_df, empty_df, 3))
        == collect_rows(search(empty_df, single_df, 3))
        == collect_rows(search(single_df, single_df, 3))
        == []
    )
