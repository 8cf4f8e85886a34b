"""Tests for classifiers, cross-validation and feature selection on synthetic data with known patterns."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, inline, reverse

from marquee.models.classifiers import (
    BoostingParams,
    Classifier,
    DecisionTreeParams,
    LabeledDataset,
    RandomForestParams,
)
from marquee.models.metrics import confusion_counts, metric_columns
from marquee.models.selection import _NaiveBayes, select_inputs
from marquee.models.validation import Folds, Trial, _aggregate_fold_scores
from marquee.operators.small_tables import create_small_df
from tests.support.compare import index_by_key

STUMPS = BoostingParams(n_trees=3, max_depth=1, learning_rate=1.0)


@pytest.fixture(scope="module")
def examples(spark) -> LabeledDataset:
    """Build a dataset labeled positive when `middle` is null or in (0.3, 0.7). Other features are uninformative."""
    rng = random.Random(0)
    features = [
        [rng.random(), rng.random() if row_id % 9 else None, 1.0, None]
        for row_id in range(502)
    ]
    rows = [
        (row_id, int(values[1] is None or 0.3 < values[1] < 0.7), values)
        for row_id, values in enumerate(features)
    ]
    df = create_small_df(
        spark, rows, "row_id bigint, success_class int, inputs array<double>"
    )
    return LabeledDataset(df, ["noise", "middle", "constant", "a.`missing`"])


def test_loaded_model_matches_fitted_model_and_resolves_features_by_name(
    examples, outputs
):
    fitted = Classifier.fit(STUMPS, examples, ["middle", "absent"])
    fitted.save(outputs.output("model"))
    reordered = LabeledDataset(
        examples.rows.withColumn("inputs", reverse("inputs")), examples.names[::-1]
    )
    loaded = Classifier.load_boosted(outputs.output("model"))
    assert index_by_key(loaded.score(reordered), "row_id") == index_by_key(
        fitted.score(examples), "row_id"
    )
    assert loaded.importances() == [("middle", 1.0), ("absent", 0.0)]
    assert loaded.settings == STUMPS


def test_scores_projects_from_raw_feature_columns(spark, examples):
    projects_df = create_small_df(
        spark, [("inside", 0.5), ("outside", 0.9)], "project string, middle double"
    )
    scored_df = Classifier.fit(DecisionTreeParams(), examples).score(
        LabeledDataset.from_columns(projects_df, ["middle"])
    )
    assert index_by_key(scored_df, "project", "predicted_class") == {
        "inside": 1,
        "outside": 0,
    }


@pytest.mark.parametrize(
    "train_rows, probability", [("success_class = 0", 0.0), ("false", 0.5)]
)
def test_single_class_or_empty_training_set_gives_constant_probability(
    examples, train_rows, probability
):
    classifier = Classifier.fit(DecisionTreeParams(), examples.where(expr(train_rows)))
    assert set(
        index_by_key(classifier.score(examples), "row_id", "hit_probability").values()
    ) == {probability}


def test_folds_are_evenly_sized_and_shared_fit_preserves_scores(examples):
    folds = Folds(examples, count=3)
    trials = [Trial(replace(STUMPS, n_trees=n_trees)) for n_trees in (1, 2, 3)]
    assert index_by_key(
        folds.examples.rows.groupBy("fold").count(), "fold", "count"
    ) == {0: 168, 1: 167, 2: 167}
    shared_scores = folds.evaluate(trials)
    separate_folds = Folds(examples, count=3)
    assert shared_scores[:2] == [
        separate_folds.evaluate([trial])[0] for trial in trials[:2]
    ]
    assert shared_scores[0].cv_f1_mean != shared_scores[1].cv_f1_mean


@pytest.mark.parametrize("size", [3000, 30_000])
def test_multi_partition_fits_share_data_passes_and_match_separate_fits(
    spark, monkeypatch, size
):
    columns = [
        "id % 7 AS a",
        "hash(-id) / 1e9 AS b",
        "nullif(hash(id, 1) % 50, 3) AS c",
        "1 AS constant",
    ]
    df = spark.range(size).selectExpr(
        "id AS row_id", *columns, "array(concat('kind_', id % 13)) AS flags"
    )
    df = df.withColumn(
        "success_class", expr("int(a + b * b + nvl(c, 9) / 20 + hash(row_id) % 5 > 4)")
    )
    folds = Folds(
        LabeledDataset.from_columns(df, ["a", "b", "c", "constant"]).with_flag_names(),
        count=2,
    )
    deep_params = BoostingParams(
        n_trees=3, max_depth=3, min_leaf_rows=60, partition_rows=size // 3
    )
    stump_trials = [
        Trial(replace(deep_params, n_trees=n_trees, max_depth=1)) for n_trees in (2, 12)
    ]
    trial_groups = [stump_trials, [Trial(deep_params)], [Trial(deep_params, share=0.8)]]
    train = folds.rows_for(Trial(deep_params))
    separate_scores = [
        pair
        for group in trial_groups
        for fold in (0, 1)
        for pair in folds._score_fold(train, group, fold)
    ]

    monkeypatch.setattr(
        Classifier,
        "fit_assembled",
        lambda *_: pytest.fail("A fit made passes of its own"),
    )
    trials = [trial for group in trial_groups for trial in group]
    expected = [
        _aggregate_fold_scores(
            score for scored_trial, score in separate_scores if scored_trial == trial
        )
        for trial in trials
    ]
    assert folds.evaluate(trials) == expected


def test_feature_selection_detects_non_monotonic_effect(examples):
    candidates = select_inputs(Folds(examples))
    first_step = {
        candidate.feature: candidate
        for candidate in candidates
        if candidate.step_no == 1
    }
    assert first_step.keys() == set(examples.names)
    assert (
        first_step["middle"].is_chosen
        and first_step["middle"].f1 > 0.9 > first_step["noise"].f1
    )


def test_feature_selection_stores_only_flags_sparsely_and_combines_them_with_numeric_features(
    spark,
):
    columns = [
        "int(id % 2 = 0 OR id % 3 = 0) AS success_class",
        "id % 2 AS odd",
        "1 AS constant",
    ]
    df = spark.range(600).selectExpr(
        "id AS row_id", *columns, "if(id % 3 = 0, array('is_third'), null) AS flags"
    )
    naive_bayes = _NaiveBayes(
        Folds(LabeledDataset.from_columns(df, ["odd", "constant"]).with_flag_names())
    )
    assert naive_bayes._rows.select(inline("cells")).count() == 200
    assert (
        naive_bayes.f1_with_each(["odd"])["is_third"]
        == naive_bayes.f1_with_each(["odd", "is_third"])["constant"]
        == 1
    )


def test_fit_is_independent_of_cluster_size(spark, monkeypatch):
    columns = [
        "id AS row_id",
        "int(id % 7 + hash(id) % 3 > 3) AS success_class",
        "id % 7 AS a",
        "hash(-id) AS b",
    ]

    def fit_and_predict(parallelism: int):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        dataset = LabeledDataset.from_columns(
            spark.range(60_000, numPartitions=parallelism).selectExpr(*columns),
            ["a", "b"],
        )
        train = dataset.for_fitting(partition_rows=25_000)
        assert (train.rows.count(), train.rows.rdd.getNumPartitions()) == (60_000, 3)
        return (
            Classifier.fit_assembled(RandomForestParams(n_trees=5), train)
            .score(dataset)
            .orderBy("row_id")
            .toArrow()
        )

    assert fit_and_predict(1) == fit_and_predict(2)


def test_high_cardinality_flags_stay_sparse_and_predictive_flag_is_selected(spark):
    flags_expr = "array(concat('rare_', id % 3000), if(id % 3 = 0, 'telling', concat('idle_', id % 2))) AS flags"
    df = spark.range(6000).selectExpr(
        "id AS row_id", "int(id % 3 = 0) AS success_class", "0 AS number", flags_expr
    )
    wide_dataset = LabeledDataset.from_columns(df, ["number"]).with_flag_names()
    vector = wide_dataset.for_fitting(10_000).rows.first().features
    assert (vector.size, len(vector.indices)) == (3004, 2)
    candidates = select_inputs(Folds(wide_dataset))
    assert [
        (candidate.feature, candidate.f1)
        for candidate in candidates
        if candidate.is_chosen
    ] == [("telling", 1)]
    univariate_f1 = {
        candidate.feature: candidate.f1
        for candidate in candidates
        if candidate.step_no == 1
    }
    assert len(univariate_f1) == 3004 and univariate_f1["number"] == univariate_f1[
        "rare_1"
    ] == pytest.approx(2 / 3 * 0.8)


def test_undefined_class_metric_counts_as_zero_in_weighted_average(spark):
    predictions_df = create_small_df(
        spark,
        [(1, 0), (0, 0), (0, 0), (0, 0)],
        "success_class int, predicted_class int",
    )
    metric_names = (
        "hit_precision",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )
    actual = (
        confusion_counts(predictions_df, [])
        .select(*metric_columns(*metric_names))
        .first()
    )
    assert tuple(actual) == (None, 0.75, 0.75 * 0.75, 0.75, pytest.approx(0.75 * 6 / 7))
