"""Hyperparameter tuning and feature selection by five-fold cross-validation, using only the train split."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from marquee.models.classifiers import BoostingParams, Classifier
from marquee.models.selection import select_inputs
from marquee.models.validation import (
    Folds,
    SearchSpace,
    Trial,
    TrialScore,
    search_hyperparameters,
)
from marquee.operators.small_tables import create_small_df
from marquee.plans.hits.classifiers import DEFAULT_MODEL_SETTINGS, Experiment
from marquee.plans.signals.interest import AS_OF
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import releasing_copies

SEARCH_SPACE = SearchSpace()


def _load_train_folds(spark: SparkSession, data_dir: str, as_of: date) -> Folds:
    return Folds(Experiment.read(spark, data_dir, as_of).side("train"))


def publish_feature_selection(folds: Folds, outputs: Outputs) -> DataFrame:
    """Select features; write every attempt to `selection_attempts` and the chosen ones to `selected_features`."""
    schema = "step_no int, feature string, f1 double, is_chosen boolean"
    attempts = create_small_df(outputs.spark, select_inputs(folds), schema)
    outputs.publish("selection_attempts", attempts)
    return outputs.publish(
        "selected_features", attempts.where("is_chosen").drop("is_chosen")
    )


def publish_hyperparameter_search(
    experiment: Experiment,
    folds: Folds,
    outputs: Outputs,
    space: SearchSpace,
    features: Sequence[str] = (),
) -> tuple[DataFrame, BoostingParams, Classifier]:
    """Tune hyperparameters, write `search_results`, and save the best model, refit on all train rows, as `tuned_model`."""
    stages = search_hyperparameters(folds, space, features)
    best_params = stages[-1].best()
    tuned = Classifier.fit_assembled(
        best_params, folds.rows_for(Trial(best_params, inputs=tuple(features)))
    )
    tuned.save(outputs.output("tuned_model"), experiment.preparation.save)
    results = []
    for stage in stages:
        for index, (candidate, score) in enumerate(stage.scores.items(), 1):
            params = candidate.n_trees, candidate.max_depth, candidate.learning_rate
            results.append(
                (
                    stage.name,
                    index,
                    *params,
                    score.cv_f1_mean,
                    score.cv_f1_std,
                    candidate == stage.best(),
                )
            )
    schema = """search_stage string, candidate_no int, n_trees int, max_depth int, learning_rate double,
        cv_f1_mean double, cv_f1_std double, is_best boolean"""
    return (
        outputs.publish(
            "search_results", create_small_df(outputs.spark, results, schema)
        ),
        best_params,
        tuned,
    )


@releasing_copies()
def forward_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run greedy forward selection, adding the best feature at each step until validation F1 stops improving."""
    return publish_feature_selection(
        _load_train_folds(spark, data_dir, as_of), Outputs(spark, output_dir)
    )


@releasing_copies()
def boosting_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    space: SearchSpace = SEARCH_SPACE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Tune the boosted trees by random search, then grid search around the best candidate, and save the best model."""
    experiment = Experiment.read(spark, data_dir, as_of)
    return publish_hyperparameter_search(
        experiment, Folds(experiment.side("train")), Outputs(spark, output_dir), space
    )[0]


@releasing_copies()
def hyperparameter_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    depths: Sequence[int] = (2, 4, 6),
    learning_rates: Sequence[float] = (0.05, 0.1, 0.3),
    settings: BoostingParams = DEFAULT_MODEL_SETTINGS.boosted_trees,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute and rank cross-validated F1 for each combination of tree depth and learning rate."""
    grid = list(product(depths, learning_rates))
    trials = [
        Trial(replace(settings, max_depth=depth, learning_rate=rate))
        for depth, rate in grid
    ]
    scores = dict(
        zip(
            grid,
            _load_train_folds(spark, data_dir, as_of).evaluate(trials),
            strict=True,
        )
    )
    ranked = sorted(scores, key=lambda cell: (-scores[cell].cv_f1_mean, cell))
    return create_small_df(
        spark,
        [
            (*cell, scores[cell].cv_f1_mean, scores[cell].cv_f1_std, rank)
            for rank, cell in enumerate(ranked, 1)
        ],
        "max_depth int, learning_rate double, cv_f1_mean double, cv_f1_std double, cell_rank int",
    )


def _build_score_curve(
    folds: Folds, x_col: str, trials: Mapping[int, Trial]
) -> DataFrame:
    """Evaluate the trials and return one row per trial with its x-axis value and scores."""
    points = [
        (x, *score)
        for x, score in zip(trials, folds.evaluate(list(trials.values())), strict=True)
    ]
    schema = ", ".join(
        [f"{x_col} int", *(f"{name} double" for name in TrialScore._fields)]
    )
    return create_small_df(folds.examples.rows.sparkSession, points, schema)


@releasing_copies()
def validation_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    tree_counts: Sequence[int] = (5, 10, 20, 40),
    settings: BoostingParams = DEFAULT_MODEL_SETTINGS.boosted_trees,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute training and cross-validated F1 by number of trees; a widening gap indicates overfitting."""
    trials = {
        n_trees: Trial(replace(settings, n_trees=n_trees)) for n_trees in tree_counts
    }
    return _build_score_curve(
        _load_train_folds(spark, data_dir, as_of), "n_trees", trials
    ).drop("train_rows")


@releasing_copies()
def learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 20, 30, 40, 50, 60, 70, 80, 90, 100),
    settings: BoostingParams = DEFAULT_MODEL_SETTINGS.boosted_trees,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute training and cross-validated F1 by training set size, to show whether more data would help."""
    trials = {percent: Trial(settings, share=percent / 100) for percent in percents}
    return _build_score_curve(
        _load_train_folds(spark, data_dir, as_of), "size_pct", trials
    )
