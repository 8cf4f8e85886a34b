"""End-to-end tests of the model jobs on raw sample tables: held-out accuracy and consistency across outputs."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from marquee.cli import run_job
from marquee.jobs import JOBS
from marquee.models.classifiers import BoostingParams, Classifier
from marquee.models.validation import SearchSpace
from marquee.plans.hits.classifiers import Experiment
from marquee.plans.hits.sql import HIT_FEATURES_SQL, RULE_SCORES_SQL
from marquee.session import map_concurrently
from marquee.sources.outputs import Outputs
from tests.support.compare import index_by_key, run_sql
from tests.support.laws import area_under_roc
from tests.support.tables import append_table_file, read_table

TINY_BOOSTING = BoostingParams(n_trees=2, max_depth=2)
TINY_SEARCH_SPACE = SearchSpace(n_trees=(1, 2), max_depth=(1, 2), learning_rate=(0.3,))
JOB_OPTIONS = {
    "hit_model_training": {"space": TINY_SEARCH_SPACE},
    "boosting_search": {"space": TINY_SEARCH_SPACE},
    "hyperparameter_heatmap": {
        "depths": (1, 2),
        "learning_rates": (0.1, 0.3),
        "settings": TINY_BOOSTING,
    },
    "validation_curve": {"tree_counts": (1, 4)},
    "learning_curve": {"percents": (10, 100), "settings": TINY_BOOSTING},
    "forward_selection": {},
    "hit_decision_tree": {},
    "hit_random_forest": {},
    "hit_boosted_trees": {},
    "feature_importances": {},
    "model_confusion": {},
    "model_curves": {},
    "unlabelled_movie_scores": {},
    "what_if_scores": {},
    "hit_features": {},
}
MODELS = ("decision_tree", "random_forest", "boosted_trees")


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> dict[str, Outputs]:
    return {
        name: Outputs(spark, str(tmp_path_factory.mktemp(name))) for name in JOB_OPTIONS
    }


@pytest.fixture(scope="module")
def results(spark, datasets, written) -> dict[str, pd.DataFrame]:
    def run(name: str) -> pd.DataFrame:
        return run_job(
            spark,
            JOBS[name],
            datasets["sample"],
            written[name].folder,
            **JOB_OPTIONS[name],
        ).toPandas()

    return dict(
        zip(JOB_OPTIONS, map_concurrently(spark, run, JOB_OPTIONS), strict=True)
    )


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_outputs_are_complete_for_edge_case_and_empty_datasets(
    spark, datasets, dataset
):
    job_names = [
        "hit_model_training",
        "model_confusion",
        "learning_curve",
        "unlabelled_movie_scores",
        "what_if_scores",
    ]
    training, confusion, curve, scores, scenarios = map_concurrently(
        spark,
        lambda name: JOBS[name](
            spark, datasets[dataset], **JOB_OPTIONS[name]
        ).toPandas(),
        job_names,
    )
    split_counts = Counter(
        movie["split"] for movie in run_sql(HIT_FEATURES_SQL, datasets[dataset])
    )
    assert len(training) == 8 and all(
        row.row_count == split_counts[row.split] for row in training.itertuples()
    )
    assert (
        len(confusion) == 12 and confusion.movie_count.sum() == 3 * split_counts["test"]
    )
    assert curve.train_rows.max() == pytest.approx(0.8 * split_counts["train"])
    assert scores.hit_probability.between(0, 1).sum() == split_counts[None]
    assert scenarios.hit_probability.between(0, 1).sum() == 7 * split_counts[None]
    rule_scores = index_by_key(
        run_sql(RULE_SCORES_SQL, datasets[dataset]), "row_id", "hit_probability"
    )
    planned = scenarios[scenarios.scenario == "as_planned"]
    assert list(planned.rule_probability) == pytest.approx(
        [rule_scores[row_id] for row_id in planned.row_id]
    )


def held_out(results, model: str) -> pd.DataFrame:
    return results[f"hit_{model}"].query("split == 'test'")


def test_model_inputs_exclude_target_columns(results, written):
    inputs = index_by_key(written["hit_features"].table("model_inputs").read(), "name")
    assert len(inputs) == 17 + len(results["hit_features"].genre_flags[0])
    assert "genre_Action" in inputs and not {
        "log_worldwide_gross",
        "success_class",
        "row_id",
    } & set(inputs)


@pytest.mark.parametrize("model", MODELS)
def test_classifiers_beat_chance_on_held_out_movies(results, model):
    scores = results[f"hit_{model}"]
    assert sorted(scores.row_id) == sorted(
        results["hit_features"].dropna(subset="success_class").row_id
    )
    assert scores.hit_probability.between(0, 1).all()
    assert (scores.predicted_class == (scores.hit_probability > 0.5)).all()
    assert area_under_roc(held_out(results, model)) > 0.65


@pytest.mark.parametrize("model", MODELS)
def test_confusion_matrix_and_roc_curve_match_predictions(results, model):
    test_df = held_out(results, model)
    error_count = (test_df.success_class != test_df.predicted_class).sum()
    cells = results["model_confusion"].query("model == @model")
    assert len(cells) == 4
    for cell in cells.itertuples():
        class_df = test_df[test_df.success_class == cell.actual_class]
        count = (class_df.predicted_class == cell.predicted_class).sum()
        error_share = np.nan if cell.outcome.startswith("true") else count / error_count
        assert (cell.movie_count, cell.actual_total) == (count, len(class_df))
        assert cell.error_share == pytest.approx(error_share, nan_ok=True)

    curve = results["model_curves"].query("model == @model").sort_values("point_no")
    cum_counts = (
        pd.crosstab(test_df.hit_probability, test_df.success_class)
        .sort_index(ascending=False)
        .cumsum()
    )
    assert list(curve.point_no) == list(range(1, len(cum_counts) + 1))
    assert (list(curve.tp), list(curve.fp)) == (
        list(cum_counts[1]),
        list(cum_counts[0]),
    )
    auc = np.trapezoid([0, *curve.true_positive_rate], [0, *curve.false_positive_rate])
    assert auc == pytest.approx(area_under_roc(test_df))


def test_stored_features_reproduce_model_but_raw_tables_take_precedence(
    spark, results, written, tables
):
    def get_importances(df: pd.DataFrame) -> dict[str, float]:
        return dict(zip(df.feature, df.boosted_importance, strict=True))

    from_stored = JOBS["feature_importances"](
        spark, written["hit_features"].folder
    ).toPandas()
    assert get_importances(from_stored) == pytest.approx(
        get_importances(results["feature_importances"])
    )

    with_empty_raw_tables = Outputs(spark, tables())
    with_empty_raw_tables.publish(
        "hit_features", written["hit_features"].table("hit_features").read()
    )
    assert Experiment.read(spark, with_empty_raw_tables.folder).examples.rows.isEmpty()


def test_feature_importances_are_ranked_and_sum_to_one(results, written):
    top_features = results["feature_importances"].sort_values("importance_rank")
    assert list(top_features.importance_rank) == list(range(1, 16))
    assert (
        top_features.boosted_importance.is_monotonic_decreasing
        and "log_interest" in list(top_features.feature[:5])
    )
    all_importances = (
        written["feature_importances"].table("input_importances").read().toPandas()
    )
    assert dict(all_importances.groupby("model").importance.sum()) == dict.fromkeys(
        MODELS, pytest.approx(1)
    )


def test_training_metrics_match_saved_predictions(results, written):
    outputs = written["hit_model_training"]
    predictions = outputs.table("model_predictions").read().toPandas()
    metrics = results["hit_model_training"].set_index(["model", "split"])
    assert len(metrics) == 8
    for key, df in predictions.groupby(["model", "split"]):
        confusion = (
            pd.crosstab(df.success_class, df.predicted_class)
            .reindex(columns=[0, 1], fill_value=0)
            .to_numpy()
        )
        correct = confusion.diagonal()
        actual = confusion.sum(axis=1)
        predicted = confusion.sum(axis=0)
        class_metrics = [
            correct / np.maximum(predicted, 1),
            correct / actual,
            2 * correct / (actual + predicted),
        ]
        expected = [
            len(df),
            correct.sum() / len(df),
            *np.average(class_metrics, axis=1, weights=actual),
        ]
        assert list(metrics.loc[key]) == pytest.approx(expected)


def test_training_saves_tuned_model_with_inputs_and_hyperparameters(results, written):
    outputs = written["hit_model_training"]
    tuned = Classifier.load_boosted(outputs.output("tuned_model"))
    assert tuned.inputs == list(
        results["forward_selection"].sort_values("step_no").feature
    )
    assert outputs.table("tuned_importances").read().count() == len(tuned.inputs)
    metrics_row = (
        outputs.table("model_metrics").read().where("model = 'boosted_tuned'").first()
    )
    assert json.loads(metrics_row.settings)["n_trees"] == tuned.model.getNumTrees


def test_forward_selection_adds_best_feature_while_f1_improves(results, written):
    selected = results["forward_selection"].sort_values("step_no")
    attempts = (
        written["forward_selection"].table("selection_attempts").read().toPandas()
    )
    *best_scores, last_score = attempts.groupby("step_no").f1.max()
    assert list(selected.f1) == best_scores == sorted(set(best_scores))
    assert last_score <= best_scores[-1] and best_scores[-1] > 0.62


def test_grid_search_includes_best_random_search_params(results, written):
    search = results["boosting_search"].set_index(
        ["n_trees", "max_depth", "learning_rate"]
    )
    random_df, grid_df = (
        search[search.search_stage == stage] for stage in ("random", "grid")
    )
    assert (
        len(random_df),
        len(grid_df),
        random_df.is_best.sum(),
        grid_df.is_best.sum(),
    ) == (4, 4, 1, 1)
    assert grid_df.cv_f1_mean[random_df.is_best.idxmax()] == random_df.cv_f1_mean.max()
    saved_model = Classifier.load_boosted(
        written["boosting_search"].output("tuned_model")
    ).model
    assert (
        saved_model.getNumTrees,
        saved_model.getMaxDepth(),
        saved_model.getStepSize(),
    ) == grid_df.is_best.idxmax()


def test_heatmap_and_curves(results):
    heatmap = results["hyperparameter_heatmap"].sort_values("cell_rank")
    assert (
        list(heatmap.cell_rank) == [1, 2, 3, 4]
        and heatmap.cv_f1_mean.is_monotonic_decreasing
    )
    train_rows = (results["hit_features"].split == "train").sum()
    train_sizes = results["learning_curve"].set_index("size_pct").train_rows
    assert dict(train_sizes) == {
        10: pytest.approx(0.08 * train_rows, abs=1),
        100: pytest.approx(0.8 * train_rows),
    }
    curve = results["validation_curve"].set_index("n_trees")
    assert (
        sorted(curve.index) == [1, 4]
        and 0.55 < curve.cv_f1_mean[4] < curve.train_f1_mean[4] <= 1
    )


def test_unlabelled_movies_are_scored_and_franchises_score_higher(results):
    unlabelled_movies = results["hit_features"][
        results["hit_features"].success_class.isna()
    ]
    scores = results["unlabelled_movie_scores"].merge(unlabelled_movies, on="row_id")
    assert (
        len(scores) == len(unlabelled_movies) == len(results["unlabelled_movie_scores"])
    )
    assert list(scores.expected_roi) == pytest.approx(
        list(180 * scores.hit_probability - 30)
    )
    assert scores.groupby("is_franchise").hit_probability.mean().is_monotonic_increasing


def test_unseen_genre_does_not_change_saved_model_scores(
    spark, datasets, tables, results, written
):
    table_names = ("movie_budgets", "title_basics", "title_crew", "search_interest")
    data_dir = tables(
        **{name: read_table(datasets["sample"], name) for name in table_names}
    )
    append_table_file(
        data_dir,
        "movie_budgets",
        [
            {
                "row_id": -1,
                "genre": "AAA",
                "creative_type": "AAA",
                "runtime_minutes": 999,
            }
        ],
    )
    before = results["what_if_scores"].set_index(["row_id", "scenario"]).hit_probability
    after = JOBS["what_if_scores"](
        spark, data_dir, written["what_if_scores"].folder
    ).toPandas()
    after = after.set_index(["row_id", "scenario"]).hit_probability
    assert after.drop(-1, level="row_id").to_dict() == before.to_dict()
    assert after.loc[-1].between(0, 1).sum() == 7


def test_what_if_scenarios_change_hit_probability(results):
    scenarios = results["what_if_scores"]
    assert len(scenarios) == 7 * len(results["unlabelled_movie_scores"])
    means = scenarios.groupby("scenario")[
        ["hit_probability", "rule_probability"]
    ].mean()
    assert (means.loc[["as_franchise", "full_interest"]] > means.loc["as_planned"]).all(
        axis=None
    )
    assert means.rule_probability[
        ["half_budget", "as_planned", "double_budget"]
    ].is_monotonic_increasing
