"""Tests for rule-based and saved-model scoring of planned films with untransformed inputs."""

import math

import pytest

from marquee.models.classifiers import BoostingParams, Classifier, LabeledDataset
from marquee.operators.small_tables import create_small_df
from marquee.plans.hits.planned import score_planned_films
from marquee.plans.hits.scoring import DECISION_FEATURES, DECISION_MODEL
from tests.support.compare import index_by_key

PLANNED_MOVIES = [
    (1, None, None, None, None),
    (2, 200.0, "1980", 1, True),
    (3, 200.0, "2026", 0, False),
    (4, 500.0000001, "1979", 0, False),
    (5, 0.1, "soon", 0, False),
    (6, math.nan, None, 0, False),
]
EXPECTED_INVALID_FIELDS = {
    1: None,
    2: None,
    3: None,
    4: "budget",
    5: "year",
    6: "budget",
}

# Default director, writer and interest values contribute 1.5 + 0.75 + 0.5 points; a budget of 50 adds 1 point.
EXPECTED_RULE_SCORES = {1: 0.375, 2: 0.875, 3: 0.675, 4: None, 5: None, 6: None}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    schema = "row_id bigint, budget double, year string, is_franchise int, is_action_or_adventure boolean"
    create_small_df(spark, PLANNED_MOVIES, schema).write.parquet(
        str(tmp_path / "planned_films.parquet")
    )
    return str(tmp_path)


def test_missing_model_falls_back_to_rule_scoring_and_reports_it(
    spark, data_dir, outputs
):
    scores = score_planned_films(spark, data_dir, outputs.folder)
    assert index_by_key(scores, "row_id", "problem") == EXPECTED_INVALID_FIELDS
    assert index_by_key(scores, "row_id", "hit_probability") == pytest.approx(
        EXPECTED_RULE_SCORES
    )
    assert index_by_key(scores, "row_id", "expected_roi")[1] == pytest.approx(37.5)
    assert outputs.document("score_planned_films_report").read() == {
        "scored_by": "rule",
        "plans": 6,
        "with_problem": 3,
    }


def test_planned_films_are_converted_to_saved_model_features(spark, data_dir, outputs):
    """The model learns that a film is a hit if and only if it is an action film with a budget over 100 million."""
    feature_exprs = [
        "ln((id + 1) * 1e6) AS log_budget",
        "if(id % 2 = 0, array('genre_Action'), array()) AS flags",
    ]
    movies = spark.range(400).selectExpr(
        "id AS row_id", "int(id >= 100 AND id % 2 = 0) AS success_class", *feature_exprs
    )
    model = Classifier.fit(
        BoostingParams(n_trees=2),
        LabeledDataset.from_columns(movies, ["log_budget"]),
        DECISION_FEATURES,
    )
    model.save(outputs.output(DECISION_MODEL))
    scores = score_planned_films(spark, data_dir, outputs.folder)
    assert index_by_key(scores, "row_id", "predicted_class") == {
        1: 0,
        2: 1,
        3: 0,
        4: None,
        5: None,
        6: None,
    }
    assert index_by_key(scores, "row_id", "rule_probability") == pytest.approx(
        EXPECTED_RULE_SCORES
    )
    assert outputs.document("score_planned_films_report").read()["scored_by"] == "model"
