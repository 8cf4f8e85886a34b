import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from marquee.llm.crf import LinearChain
from marquee.llm.language import identify_languages, train_language_model
from marquee.llm.queries import language_id
from marquee.llm.sampling import sample_excerpts
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import index_by_key, collect_rows

# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ka lo mi ren tu sa",
    "bb": "zür ö ch mi ng sa",
    "cc": "да не по ли ka",
}


@pytest.fixture(scope="module")
def labelled(spark):
    languages = enumerate(list(SYLLABLES) * 30)
    return make_corpus(
        spark,
        [(n, generate_text(n, 40, SYLLABLES[lang]), lang) for n, lang in languages],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=40)


@pytest.mark.parametrize("stickiness", [0, 12])
def test_forward_backward_matches_brute_force(stickiness):
    rng, lengths = np.random.default_rng(0), [7, 1, 4]
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    start = 0
    for length in lengths:
        positions = np.arange(start, start + length)
        paths = np.array(list(itertools.product(range(3), repeat=length)))
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
        start += length
    chain = LinearChain(emissions, transitions, np.isin(np.arange(12), [0, 7, 8]))
    assert chain.marginals() == pytest.approx(marginals, abs=1e-4)
    assert chain.expected_transitions() == pytest.approx(transition_counts, abs=1e-4)


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample)}
    predictions = index_by_key(language_id(spark, sample), "doc_id")
    assert predictions.keys() == labels.keys()
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == set(
        held_out
    )
    assert (
        np.mean(
            [predictions[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out]
        )
        > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_mixed_language_text_has_one_span_per_segment(spark, model):
    segments = [("aa", 30), ("cc", 20), ("bb", 5000)]
    text = " ".join(
        generate_text(900 + num_words, num_words, SYLLABLES[lang])
        for lang, num_words in segments
    )
    (row,) = collect_rows(identify_languages(make_corpus(spark, [(1, text)]), model))
    assert [span["lang"] for span in row["lang_spans"]] == ["aa", "cc", "bb"]
    assert [span["end"] for span in row["lang_spans"]] == pytest.approx(
        [30, 50, 5050], abs=2
    )
    assert (row["lang_pred"], row["score"]) == (
        "bb",
        pytest.approx(5000 / 5050, abs=0.01),
    )


def test_sample_is_bounded_and_independent_of_ids_and_partitioning(labelled):
    docs = labelled.withColumnRenamed("lang", "label")
    excerpts = sample_excerpts(docs, 30, 50)
    assert sorted(label for label, _ in excerpts) == sorted(list(SYLLABLES) * 10)
    assert all(0 < len(text) <= 50 for _, text in excerpts)
    assert (
        sample_excerpts(
            docs.withColumn("doc_id", -col("doc_id")).repartition(3), 30, 50
        )
        == excerpts
    )


def test_duplicates_do_not_affect_sample(spark):
    unique_rows = [
        (lang, generate_text(n, 20, SYLLABLES[lang]))
        for lang, size in (("aa", 40), ("bb", 4))
        for n in range(size)
    ]
    docs = spark.createDataFrame(unique_rows, "label string, text string")
    duplicates = spark.createDataFrame(
        [unique_rows[0], unique_rows[-1]] * 3000, docs.schema
    )
    excerpts = sample_excerpts(docs.union(duplicates), 20, 50)
    assert sorted(label for label, _ in excerpts) == ["aa"] * 10 + ["bb"] * 4
    assert excerpts == sample_excerpts(docs, 20, 50)


def test_handles_edge_case_rows(spark, odd_docs, model):
    rows = collect_rows(
        identify_languages(odd_docs, train_language_model(odd_docs, steps=20))
    )
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"] in ("aa", "bb"))
            == has_letter
            == bool(row["lang_spans"])
            == (row["score"] > 0)
        )
        assert row["_fields"] == "_fields"
    assert index_by_key(
        identify_languages(make_corpus(spark, [(1, "12 ?! €")]), model),
        "doc_id",
        "lang_pred",
    ) == {1: "und"}


def test_language_is_undetermined_without_training_labels(spark, no_docs, model):
    assert collect_rows(identify_languages(no_docs, model)) == []
    (row,) = collect_rows(
        identify_languages(
            make_corpus(spark, [(1, "kalo")]), train_language_model(no_docs)
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
