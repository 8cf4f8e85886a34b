"""Model quality checks with default job settings on the largest sample. These tests take minutes to run."""

import os

import pytest

from marquee.jobs import JOBS

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    features_dir = str(tmp_path_factory.mktemp("features"))
    features_df = JOBS["hit_features"](
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), features_dir
    )
    assert features_df.where("split = 'train'").count() >= 5000
    return lambda name: (
        features_df if name == "hit_features" else JOBS[name](spark, features_dir)
    ).toPandas()


def test_grid_search_includes_large_models_and_meets_f1_threshold(run):
    grid = run("boosting_search").query("search_stage == 'grid'")
    assert grid.n_trees.max() >= 40 and grid.cv_f1_mean.max() >= 0.62


def test_best_heatmap_cell_meets_f1_threshold(run):
    assert run("hyperparameter_heatmap").cv_f1_mean.max() >= 0.62


@pytest.mark.parametrize(
    "name, axis", [("validation_curve", "n_trees"), ("learning_curve", "size_pct")]
)
def test_curves_improve_and_meet_f1_threshold(run, name, axis):
    first_f1, *_, last_f1 = run(name).sort_values(axis).cv_f1_mean
    assert first_f1 < last_f1 >= 0.62


def test_franchise_and_interest_are_top_features(run):
    selected = run("forward_selection")
    assert "is_franchise" in list(selected.feature) and selected.f1.max() >= 0.62
    ranked_features = list(
        run("feature_importances").sort_values("importance_rank").feature
    )
    assert (
        "log_interest" in ranked_features[:5] and "is_franchise" in ranked_features[:10]
    )


def test_every_trained_model_beats_majority_class_baseline(run):
    baseline_accuracy = (
        run("hit_features")
        .query("split == 'test'")
        .success_class.value_counts(normalize=True)
        .max()
    )
    assert (
        run("hit_model_training").query("split == 'test'").accuracy.min()
        >= baseline_accuracy + 0.04
    )
