import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.components import connected_components
from marquee.llm.linking import connect_within_groups
from marquee.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from marquee.llm.queries import near_duplicate_groups
from marquee.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from marquee.operators.small_tables import create_small_df
from tests.llm.support import (
    make_corpus,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support.compare import assert_same_rows, index_by_key, collect_rows


def shingles(text: str | None, size: int) -> set:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(rows: list[tuple], shingle_size: int) -> list[dict]:
    shingle_sets, labels = [shingles(row[1], shingle_size) for row in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = []
    for row, shingle_set, label in zip(rows, shingle_sets, labels, strict=True):
        ids = [
            other[0]
            for other, other_label in zip(rows, labels, strict=True)
            if other_label == label and other[0] is not None
        ]
        min_id = min(ids, default=None)
        expected.append(
            {
                "doc_id": row[0],
                "n_shingles": len(shingle_set),
                "component_id": min_id,
                "kept": row[0] == min_id,
            }
        )
    return expected


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicate_groups_match_sql(spark, sample):
    assert_same_rows(
        near_duplicate_groups(spark, sample), run_sql(NEAR_DUPLICATE_GROUPS_SQL, sample)
    )


def test_splitting_groups_into_blocks_preserves_components(spark):
    rng = random.Random(0)
    base_text = generate_text(0, 100)
    texts = [apply_random_edits(base_text, rng.randint(0, 9), rng) for _ in range(150)]
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    texts += [generate_text(n, 100) for n in range(1, 40)] + [
        f"{base_text} {generate_text(n, 26)}" for n in range(40, 80)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    result_df = find_near_duplicates(
        make_corpus(spark, rows),
        SimilarityConfig(shingle_words=2, block_postings=8, block_bytes=12_000),
    )
    assert_same_rows(result_df, brute_force_similar_pairs(rows, 2))


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        "a b c d e",
        "A  b c\nd e f",
        "a b c d x",
        "k",
        "K",
        "k k",
        "É",
        "é",
        "p q p",
        "q p q",
    ]
    result_df = find_near_duplicates(
        make_corpus(spark, enumerate(texts)), SimilarityConfig(shingle_words=2)
    )
    assert index_by_key(result_df, "doc_id", "component_id") == dict(
        enumerate([0, 0, 2, 3, 3, 5, 6, 7, 8, 8])
    )


def test_collision_rate_matches_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair}w{n}" for n in range(start, start + 90))
        for pair in range(300)
        for start in (0, 10)
    ]
    postings = (
        config.sketch(pa.array(texts))["postings"]
        .flatten()
        .to_numpy()
        .reshape(300, 2, -1)
    )
    collisions = (postings[:, 0] == postings[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * config.coordinates, abs=1)
    assert collisions.std() == pytest.approx(
        np.sqrt(0.16 * config.coordinates), rel=0.2
    )
    assert collisions.min() >= config.match_threshold > config.coordinates / 2


def test_large_group_of_similar_members_needs_linear_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(rows):
        return lambda left, right: (comparisons.add(len(left)), left >= 0)[1]

    members_df = spark.range(5000).selectExpr(
        "id AS node", "0L AS team", "1 AS weight", "0.0D AS priority"
    )
    roots = index_by_key(
        connect_within_groups(members_df, "team", make_match_all_predicate, 100),
        "node",
        "root",
    )
    assert len(roots) == 4999 and len(set(roots.values())) == 1
    assert comparisons.value == 4999


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [edge for edge in zip(nodes, nodes[1:]) if edge[1] != nodes[120]]
    roots = index_by_key(
        connected_components(create_small_df(spark, edges, "node bigint, root bigint")),
        "node",
        "root",
    )
    expected = {
        node: min(chain)
        for chain in (nodes[:120], nodes[120:])
        for node in chain
        if node != min(chain)
    }
    assert roots == expected


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        find_near_duplicates(odd_docs), brute_force_similar_pairs(edge_case_rows(), 5)
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert (
        sorted(str(row["doc_id"]) for row in collect_rows(deduplicated_df))
        == "-8 1 2 3 4 5 6 7 7 None".split()
    )


def test_empty_input_returns_no_groups(no_docs):
    assert collect_rows(find_near_duplicates(no_docs)) == []
