import random
from itertools import groupby

import pytest

from marquee.llm.count_min import CountMin
from marquee.llm.queries import substring_dedup
from marquee.llm.sql import SUBSTRING_DEDUP_SQL
from marquee.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    run_sql,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, index_by_key, collect_rows

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text", "removed")


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[dict]:
    def extract_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids, expected = {}, []
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(extract_windows(split_words(text)), doc_id)
    for doc_id, text, *_ in rows:
        words = split_words(text)
        starts = [
            n
            for n, window in enumerate(extract_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        expected.append(
            dict(
                zip(
                    COLUMNS,
                    (doc_id, len(words), len(removed_positions), kept_text, spans),
                    strict=True,
                )
            )
        )
    return expected


def test_substring_dedup_matches_sql(spark, sample):
    assert_same_rows(
        substring_dedup(spark, sample), run_sql(SUBSTRING_DEDUP_SQL, sample)
    )


@pytest.mark.parametrize(
    ("size", "sketch"), [(1, None), (7, None), (8, CountMin(shards=3, width_bits=4))]
)
def test_finds_all_duplicates_despite_sketch_collisions(spark, size, sketch):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("abcA", k=rng.randrange(60))) for _ in range(300)]
    rows = list(zip(rng.sample(range(1000), 300), texts, strict=True))
    result_df = remove_repeated_passages(
        make_corpus(spark, rows), window=size, sketch=sketch
    )
    assert_same_rows(
        result_df.select(*COLUMNS), brute_force_substring_dedup(rows, size)
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passages = [generate_text(0, 50), generate_text(1, 49), ""]
    rows = [
        (n, f"{generate_text(n, 20)} open{n} {passages[n % 3]} close{n}")
        for n in range(302, 2, -1)
    ]
    removed_counts = index_by_key(
        remove_repeated_passages(make_corpus(spark, rows)), "doc_id", "n_removed"
    )
    assert removed_counts == {n: 50 if n % 3 == 0 and n > 3 else 0 for n, _ in rows}


def test_count_min_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS key", "1 AS count")
    count_min = CountMin(shards=4, width_bits=17)
    sketch = count_min.sketch(
        keys_df.union(keys_df.where("id < 1000")).union(
            keys_df.where("id = 0").replace(1, 255, "count")
        )
    )
    candidate_ids = set(index_by_key(count_min.at_least(keys_df, sketch, 2), "id"))
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) < 1200


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (9, f"{generate_text(2, 60_000)}\nand more"),
        (10, generate_text(1, 80).replace(" ", "\t ")),
    ]
    result_df = remove_repeated_passages(
        with_clashing_columns(make_corpus(spark, rows))
    )
    assert_same_rows(result_df.select(*COLUMNS), brute_force_substring_dedup(rows, 50))
    assert "_starts" in result_df.columns


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(remove_repeated_passages(no_docs)) == []
