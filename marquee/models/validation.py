"""Cross-validation and hyperparameter search for boosted trees."""

import math
import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import product
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    lit,
    pmod,
    transform,
    xxhash64,
)

from marquee.functions.numbers import flag
from marquee.models.classifiers import (
    SEED,
    BoostingParams,
    Classifier,
    LabeledDataset,
    TrainingSet,
)
from marquee.models.metrics import f1_per_variant, metric_columns
from marquee.models.shared_boosting import FitSpec, Holdout, shared_confusion_counts
from marquee.operators.ordering import with_row_index
from marquee.session import run_concurrently
from marquee.sources.scratch import materialize

FOLDS = 5


@dataclass(frozen=True)
class Trial:
    """Hyperparameters to cross-validate, with the fraction of training rows and the features to use (default: all)."""

    settings: BoostingParams
    share: float = 1.0
    inputs: tuple[str, ...] = ()


class FoldScore(NamedTuple):
    """Scores of a model fitted with one fold held out. F1 is 0 for an empty split."""

    train_rows: int
    train_f1: float
    held_out_f1: float


class TrialScore(NamedTuple):
    """Means and population standard deviations of a trial's scores across folds."""

    train_rows: float
    train_f1_mean: float
    train_f1_std: float
    cv_f1_mean: float
    cv_f1_std: float


def _aggregate_fold_scores(scores: Iterable[FoldScore]) -> TrialScore:
    train_sizes, train_f1, held_out_f1 = zip(*scores, strict=True)
    return TrialScore(
        fmean(train_sizes),
        fmean(train_f1),
        pstdev(train_f1),
        fmean(held_out_f1),
        pstdev(held_out_f1),
    )


class Folds:
    """Training rows, shuffled by a hash of their ids and assigned round-robin to equal-sized folds."""

    def __init__(self, train: LabeledDataset, count: int = FOLDS) -> None:
        shuffled_df = with_row_index(
            train.rows, [xxhash64("row_id"), "row_id"], "position"
        )
        folds_df = shuffled_df.withColumn(
            "fold", pmod("position", lit(count)).cast("int")
        )
        self.examples = replace(train, rows=materialize(folds_df))
        self.count = count
        self._assembled = cache(self.examples.for_fitting)
        self._scores: dict[Trial, TrialScore] = {}

    def rows_for(self, trial: Trial) -> TrainingSet:
        """Return all rows with the trial's feature vectors, assembled once per partition size and feature set."""
        return self._assembled(trial.settings.partition_rows, trial.inputs)

    def evaluate(self, trials: Sequence[Trial]) -> list[TrialScore]:
        """Cross-validate the trials, running all fits concurrently.

        Scores are cached per trial. Trials that differ only in tree count form a group that shares one fit per fold,
        because a smaller boosted model is a prefix of a larger one. If the data fits in one partition, each fit is a
        single task's workload and runs independently; otherwise, the fits share their passes over the data.
        """
        trial_groups = defaultdict(list)
        for trial in sorted(
            set(trials) - set(self._scores), key=lambda trial: trial.settings.n_trees
        ):
            trial_groups[_without_tree_count(trial)].append(trial)
        # Schedule the longest fits first to avoid stragglers.
        longest_first = sorted(
            trial_groups.values(), key=lambda group: -_total_tree_depth(group[-1])
        )
        jobs, groups_by_dataset = [], defaultdict(list)
        for group in longest_first:
            train, partition_rows = (
                self.rows_for(group[-1]),
                group[-1].settings.partition_rows,
            )
            if train.count > partition_rows:
                groups_by_dataset[partition_rows, group[-1].inputs].append(group)
            else:
                jobs += [
                    partial(self._score_fold, train, group, fold)
                    for fold in range(self.count)
                ]
        jobs += [
            partial(self._score_together, groups)
            for groups in groups_by_dataset.values()
        ]
        fold_scores = defaultdict(list)
        for scores in run_concurrently(self.examples.rows.sparkSession, *jobs):
            for trial, score in scores:
                fold_scores[trial].append(score)
        self._scores |= {
            trial: _aggregate_fold_scores(scores)
            for trial, scores in fold_scores.items()
        }
        return [self._scores[trial] for trial in trials]

    def _holdout(self, train: TrainingSet, fraction: float, fold: int) -> Holdout:
        row_limit = math.ceil(fraction * train.count)
        is_held_out = col("fold") == fold
        is_train = ~is_held_out & (col("position") < row_limit)
        return Holdout(
            is_train, row_limit - len(range(fold, row_limit, self.count)), is_held_out
        )

    def _score_fold(
        self, train: TrainingSet, trials: list[Trial], fold: int
    ) -> list[tuple[Trial, FoldScore]]:
        """Fit the last (largest) trial with one fold held out, and score every trial from its staged predictions."""
        largest_trial = trials[-1]
        is_train, count, is_held_out = self._holdout(train, largest_trial.share, fold)
        fold_train = replace(train, rows=train.rows.where(is_train), count=count)
        classifier = Classifier.fit_assembled(largest_trial.settings, fold_train)
        staged_df = _with_staged_predictions(
            classifier, train.rows.where(is_train | is_held_out), _tree_counts(trials)
        )
        metrics_df = f1_per_variant(
            staged_df.withColumn("held_out", is_held_out), col("classes"), ["held_out"]
        )
        return _collect_fold_scores(trials, metrics_df.collect())

    def _score_together(
        self, trial_groups: list[list[Trial]]
    ) -> list[tuple[Trial, FoldScore]]:
        """Like `_score_fold`, but score all folds of trial groups on the same dataset, using shared passes."""
        train = self.rows_for(trial_groups[0][-1])
        splits = list(
            product(
                sorted({group[-1].share for group in trial_groups}), range(self.count)
            )
        )
        runs = list(product(trial_groups, range(self.count)))
        fit_specs = [
            FitSpec(
                splits.index((group[-1].share, fold)),
                group[-1].settings,
                _tree_counts(group),
            )
            for group, fold in runs
        ]
        counts_df = shared_confusion_counts(
            train, [self._holdout(train, *split) for split in splits], fit_specs
        )
        metrics_by_fit = defaultdict(list)
        for row in counts_df.select(
            "fit", "variant", "held_out", *metric_columns("row_count", "weighted_f1")
        ).collect():
            metrics_by_fit[row.fit].append(row)
        return [
            score
            for idx, (group, _) in enumerate(runs)
            for score in _collect_fold_scores(group, metrics_by_fit[idx])
        ]


def _collect_fold_scores(
    trials: list[Trial], metric_rows: Iterable[Row]
) -> list[tuple[Trial, FoldScore]]:
    scores = dict.fromkeys(trials, FoldScore(0, 0.0, 0.0))
    for row in metric_rows:
        trial = trials[row.variant]
        if row.held_out:
            scores[trial] = scores[trial]._replace(held_out_f1=row.weighted_f1)
        else:
            scores[trial] = scores[trial]._replace(
                train_rows=row.row_count, train_f1=row.weighted_f1
            )
    return list(scores.items())


def _tree_counts(trials: list[Trial]) -> list[int]:
    return [trial.settings.n_trees for trial in trials]


def _without_tree_count(trial: Trial) -> Trial:
    return replace(trial, settings=replace(trial.settings, n_trees=0))


def _total_tree_depth(trial: Trial) -> int:
    return trial.settings.n_trees * trial.settings.max_depth


def _with_staged_predictions(
    classifier: Classifier, df: DataFrame, tree_counts: list[int]
) -> DataFrame:
    """Add `classes`, the predicted class at each tree count. Counts must ascend and end with the full model."""
    model = classifier.model
    prefix_lengths = tree_counts[:-1]
    df = model.transform(df)
    classes = array(col("prediction").cast("int"))
    if not prefix_lengths:
        return df.withColumn("classes", classes)
    weights = model.treeWeights[: prefix_lengths[-1]]
    for idx, tree in enumerate(model.trees[: len(weights)]):
        df = tree.setPredictionCol(f"tree_{idx}").transform(df)
    tree_scores = array(
        *(weight * col(f"tree_{idx}") for idx, weight in enumerate(weights))
    )

    def predict_at_stage(count: Column) -> Column:
        return flag(
            aggregate(
                F.slice(tree_scores, 1, count),
                lit(0.0),
                lambda margin, score: margin + score,
            )
            > 0
        )

    return df.withColumn(
        "classes", concat(transform(lit(prefix_lengths), predict_at_stage), classes)
    )


@dataclass(frozen=True)
class SearchSpace:
    """Candidate values for each hyperparameter, in ascending order, and the number of random draws."""

    n_trees: Sequence[int] = (20, 40, 60)
    max_depth: Sequence[int] = (2, 3, 4)
    learning_rate: Sequence[float] = (0.05, 0.1, 0.2, 0.3)
    draws: int = 4


@dataclass(frozen=True)
class SearchStage:
    """The hyperparameters evaluated in one search stage, in order, with their scores."""

    name: str
    scores: dict[BoostingParams, TrialScore]

    def best(self) -> BoostingParams:
        """Return the hyperparameters with the highest cross-validated F1. Ties go to the earliest candidate."""
        return max(self.scores, key=lambda params: self.scores[params].cv_f1_mean)


def _value_and_neighbour(values: Sequence, selected: object) -> Sequence:
    start = max(0, min(values.index(selected), len(values) - 2))
    return values[start : start + 2]


def search_hyperparameters(
    folds: Folds, space: SearchSpace, features: Sequence[str] = ()
) -> list[SearchStage]:
    """Run a random search, then a grid search over the best tree count and depth and one neighbour of each."""

    def run_stage(name: str, combinations: Iterable[tuple]) -> SearchStage:
        candidates = [BoostingParams(*combination) for combination in combinations]
        scores = folds.evaluate(
            [Trial(params, inputs=tuple(features)) for params in candidates]
        )
        return SearchStage(name, dict(zip(candidates, scores, strict=True)))

    param_grid = list(product(space.n_trees, space.max_depth, space.learning_rate))
    random_stage = run_stage(
        "random",
        random.Random(SEED).sample(param_grid, min(space.draws, len(param_grid))),
    )
    best_params = random_stage.best()
    tree_counts = _value_and_neighbour(space.n_trees, best_params.n_trees)
    depths = _value_and_neighbour(space.max_depth, best_params.max_depth)
    return [
        random_stage,
        run_stage("grid", product(tree_counts, depths, [best_params.learning_rate])),
    ]
