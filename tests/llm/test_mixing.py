import math
from collections import Counter, defaultdict

import pytest

from marquee.llm.mixing import golden_stride, mix_sources
from marquee.llm.queries import source_mix, build_training_mix
from marquee.operators.small_tables import create_small_df
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def reference_mixing_targets(
    sizes: dict, budget_ratio: float = 1.5, max_epochs: int = 2
) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, budget_ratio * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(mix_rows: list[dict], documents: list[tuple]) -> None:
    assert Counter((row["doc_id"], row["size"]) for row in mix_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in documents
    )
    sizes, totals = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(sizes)
    for row in mix_rows:
        totals[row["source"]] += row["taken"]
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert all(
        abs(totals[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_every_source_meets_its_target(spark, sample):
    documents = [
        (row["doc_id"], row["text"], row["source"]) for row in read_sample_rows(sample)
    ]
    assert_meets_targets(collect_rows(source_mix(spark, sample)), documents)


def test_handles_edge_case_rows(odd_docs):
    mix = build_training_mix(odd_docs)
    mix_rows = collect_rows(mix.taken())
    assert_meets_targets(
        mix_rows,
        [(doc_id, text, source) for doc_id, text, _, source in edge_case_rows()],
    )
    mixed_df = mix.arrange(odd_docs)
    assert mixed_df.columns == odd_docs.columns
    expected_copies = Counter()
    for row in mix_rows:
        expected_copies[row["doc_id"]] += row["size"] and math.floor(
            row["taken"] / row["size"] + 0.5
        )
    assert Counter(row["doc_id"] for row in collect_rows(mixed_df)) == expected_copies


def test_blocks_have_equal_size_and_every_prefix_matches_target_proportions(
    spark, configure
):
    docs_df = make_corpus(
        spark,
        [(n, generate_text(n, 5 + n % 40), None, "abcd"[n % 4]) for n in range(600)],
    )
    weights_df = create_small_df(
        spark, [("a", 6.0), ("b", 3.0), ("c", 1.0)], "source string, weight double"
    )
    pieces = collect_rows(
        mix_sources(docs_df, weights_df, max_epochs=3, block_words=16).pieces
    )
    pieces_by_slot = defaultdict(list)
    for piece in pieces:
        pieces_by_slot[piece["slot"]].append(piece)
    assert sorted(pieces_by_slot) == list(range(len(pieces_by_slot)))
    assert (
        sum(
            sum(piece["words"] for piece in block) != 16
            for block in pieces_by_slot.values()
        )
        <= 3
    )
    block_counts = Counter()
    for slot in range(len(pieces_by_slot)):
        (source,) = {piece["source"] for piece in pieces_by_slot[slot]}
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - (slot + 1) * share) < 4
            for name, share in {"a": 0.6, "b": 0.3, "c": 0.1}.items()
        )
    assert "d" not in block_counts

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rerun_df = mix_sources(
        docs_df.repartition(5), weights_df, max_epochs=3, block_words=16
    ).pieces.drop("row")
    assert_same_rows(
        rerun_df,
        [
            {name: value for name, value in piece.items() if name != "row"}
            for piece in pieces
        ],
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 100, 30_030, 10**12])
def test_golden_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_stride(slots), slots) == 1
    assert slots < 1000 or golden_stride(slots) / slots == pytest.approx(
        0.618, abs=0.002
    )


def test_empty_input_returns_empty_mix(no_docs):
    assert collect_rows(build_training_mix(no_docs).taken()) == []
