"""Tests for row numbering, category encoding, TF-IDF and correlations."""

import math

import pytest
from pyspark.sql.functions import col, desc, lit

from marquee.operators.correlation import compute_correlations
from marquee.operators.encoding import UNSEEN_CODE, CategoryIndexer, one_hot
from marquee.operators.ordering import with_running_totals
from marquee.operators.small_tables import create_small_df
from marquee.operators.tfidf import TfIdf
from tests.support.compare import index_by_key


def test_running_totals_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals_df = with_running_totals(
        spark.range(500).repartition(5), [desc("id")], {"n": lit(1), "sum": col("id")}
    )
    assert sorted(totals_df.collect()) == [
        (id, 500 - id, sum(range(id, 500))) for id in range(500)
    ]


@pytest.mark.parametrize("max_inline", [2, 100])
def test_category_codes_follow_code_point_order_whether_inlined_or_joined(
    spark, max_inline
):
    rows = [(1, ["b", "Z", "b"], ["𝔊"]), (2, ["é"], ["ｚ"]), (3, ["Z"], ["ｚ"])]
    df = create_small_df(spark, rows, "id int, tags array<string>, kinds array<string>")
    indexer = CategoryIndexer(df, ["tags", "kinds"], max_inline)
    encoded_df = indexer.encode(df, "id").withColumn(
        "flags", one_hot("tags", indexer.count("tags"))
    )
    expected = [
        (1, [1, 0, 1], [1], [1, 1, 0]),
        (2, [2], [0], [0, 0, 1]),
        (3, [0], [0], [1, 0, 0]),
    ]
    assert sorted(encoded_df.collect()) == expected
    restored_indexer = CategoryIndexer.from_table(indexer.table(), ["tags"], max_inline)
    new_df = create_small_df(
        spark, [(4, ["é", "A", "Z", "b"])], "id int, tags array<string>"
    )
    assert restored_indexer.encode(new_df, "id").first().tags == [2, UNSEEN_CODE, 0, 1]
    assert index_by_key(
        indexer.table().where("category = 'kinds'"), "code", "value"
    ) == {0: "ｚ", 1: "𝔊"}


def test_tfidf_keeps_most_frequent_training_terms(spark):
    texts = [
        (1, "The cat, CAT and a dog"),
        (2, "dog ant"),
        (3, "bee"),
        (4, None),
        (5, "cat unseen"),
    ]
    df = create_small_df(spark, texts, "id int, words string")
    tfidf = TfIdf(["words"], ["the", "and"], max_terms=3)
    weights_df = tfidf.weights(df, "id", tfidf.vocabulary(df.where("id < 5")))
    cat_weight = 2 * (math.log(5 / 2) + 1)
    dog_weight = math.log(5 / 3) + 1
    actual = {(row.id, row.term): row.weight for row in weights_df.collect()}
    assert set(actual) == {(1, "cat"), (1, "dog"), (2, "dog"), (2, "ant"), (5, "cat")}
    assert actual[1, "cat"] == pytest.approx(
        cat_weight / math.hypot(cat_weight, dog_weight)
    )
    assert actual[5, "cat"] == pytest.approx(1)


def test_tfidf_optionally_removes_english_stop_words(spark):
    df = create_small_df(spark, [("cats because they would purr",)], "words string")
    assert set(
        index_by_key(
            TfIdf(["words"], ["purr"], max_terms=9, english=True).vocabulary(df), "term"
        )
    ) == {"cats"}


def test_correlation_is_null_for_zero_variance(spark):
    rows = [
        (1.0, -2.0, 0.1, None),
        (2.0, -4.0, 0.1, None),
        (4.0, -8.0, 0.1, 1.0),
        (None, 3.0, 0.1, None),
    ]
    df = create_small_df(
        spark, rows, "x double, opposite double, constant double, once double"
    )
    correlations_df = compute_correlations(df, [("x", column) for column in df.columns])
    assert {row.feature_b: row[2:] for row in correlations_df.collect()} == {
        "x": (3, 1.0),
        "opposite": (3, pytest.approx(-1)),
        "constant": (3, None),
        "once": (1, None),
    }
