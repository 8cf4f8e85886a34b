"""Train three tree-based classifiers on the full feature set and build model comparison tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marquee.models.classifiers import (
    BoostingParams,
    Classifier,
    DecisionTreeParams,
    LabeledDataset,
    RandomForestParams,
    ClassifierParams,
)
from marquee.models.metrics import (
    unpivot_confusion_counts,
    confusion_counts,
    threshold_curves,
)
from marquee.operators.small_tables import create_small_df
from marquee.plans.hits.features import (
    FeaturePreprocessor,
    to_examples,
    build_feature_table,
    prepare_movies,
)
from marquee.plans.signals.interest import AS_OF
from marquee.session import run_concurrently
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

TOP_FEATURE_COUNT = 15


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the three classifiers. Field names are used as model names in the results."""

    decision_tree: DecisionTreeParams
    random_forest: RandomForestParams
    boosted_trees: BoostingParams


DEFAULT_MODEL_SETTINGS = ModelSettings(
    DecisionTreeParams(), RandomForestParams(), BoostingParams()
)


@dataclass(frozen=True)
class Experiment:
    """Features for all movies in the budget list, computed once per run and reused for fitting and scoring."""

    examples: LabeledDataset
    preparation: FeaturePreprocessor

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        as_of: date = AS_OF,
        all_inputs: bool = True,
    ) -> Self:
        """Compute features from the raw tables in `data_dir`, or load its `hit_features` output if they are absent.

        Genre flag names are collected only when `all_inputs` is true.
        """
        tables = Tables(spark, data_dir)
        saved_outputs = Outputs(spark, data_dir)
        if (
            "movie_budgets" not in tables
            and saved_outputs.table("hit_features").exists()
        ):
            examples = to_examples(saved_outputs.table("hit_features").read())
            preprocessor = FeaturePreprocessor.load(
                saved_outputs.output("feature_preparation")
            )
        else:
            movies, preprocessor = prepare_movies(tables, as_of)
            examples = to_examples(build_feature_table(movies))
            examples = replace(examples, rows=materialize(examples.rows))
        return cls(examples.with_flag_names() if all_inputs else examples, preprocessor)

    def side(self, *splits: str) -> LabeledDataset:
        """Return the examples in the given splits ('train' or 'test')."""
        return self.examples.where(col("split").isin(*splits))

    def fit(self, models: ModelSettings) -> dict[str, Classifier]:
        """Fit the models concurrently, using only the train split."""
        settings, train = vars(models), self.side("train")
        train_by_partition_size = {
            size: train.for_fitting(size)
            for size in {params.partition_rows for params in settings.values()}
        }
        fit_tasks = [
            partial(
                Classifier.fit_assembled,
                params,
                train_by_partition_size[params.partition_rows],
            )
            for params in settings.values()
        ]
        return dict(
            zip(
                settings,
                run_concurrently(train.rows.sparkSession, *fit_tasks),
                strict=True,
            )
        )

    def predict(self, classifiers: Mapping[str, Classifier], *splits: str) -> DataFrame:
        """Union all classifiers' predictions on the given splits, with the classifier name in the `model` column."""
        predictions = [
            classifier.score(self.side(*splits)).withColumn("model", lit(name))
            for name, classifier in classifiers.items()
        ]
        return reduce(DataFrame.union, predictions)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, settings: ClassifierParams, as_of: date
) -> DataFrame:
    experiment = Experiment.read(spark, data_dir, as_of)
    return Classifier.fit(settings, experiment.side("train")).score(
        experiment.side("train", "test")
    )


def hit_decision_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: DecisionTreeParams = DEFAULT_MODEL_SETTINGS.decision_tree,
    as_of: date = AS_OF,
) -> DataFrame:
    """Classify the labelled movies as hit or flop with a single decision tree, the most interpretable model."""
    return _fit_and_predict(spark, data_dir, settings, as_of)


def hit_random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: RandomForestParams = DEFAULT_MODEL_SETTINGS.random_forest,
    as_of: date = AS_OF,
) -> DataFrame:
    """Classify the labelled movies as hit or flop with a random forest."""
    return _fit_and_predict(spark, data_dir, settings, as_of)


def hit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingParams = DEFAULT_MODEL_SETTINGS.boosted_trees,
    as_of: date = AS_OF,
) -> DataFrame:
    """Classify the labelled movies as hit or flop with gradient-boosted trees."""
    return _fit_and_predict(spark, data_dir, settings, as_of)


def build_importance_table(
    spark: SparkSession, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return one (`model`, `feature`, `importance`) row per classifier and feature."""
    rows = [
        (name, *entry)
        for name, classifier in classifiers.items()
        for entry in classifier.importances()
    ]
    return create_small_df(
        spark, rows, "model string, feature string, importance double"
    )


@releasing_copies()
def feature_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: ModelSettings = DEFAULT_MODEL_SETTINGS,
    top: int = TOP_FEATURE_COUNT,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank the top features by boosted-tree importance, alongside their importance in the other two models."""
    classifiers = Experiment.read(spark, data_dir, as_of).fit(models)
    outputs = Outputs(spark, output_dir)
    outputs.publish("input_importances", build_importance_table(spark, classifiers))
    tree, forest, boosted = (
        dict(classifiers[name].importances()) for name in vars(models)
    )
    top_features = sorted(boosted, key=lambda name: (-boosted[name], name))[:top]
    ranking = create_small_df(
        spark,
        [
            (rank, name, tree[name], forest[name], boosted[name])
            for rank, name in enumerate(top_features, 1)
        ],
        """importance_rank int, feature string,
        tree_importance double, forest_importance double, boosted_importance double""",
    )
    return outputs.publish("feature_importances", ranking)


def _publish_test_predictions(
    experiment: Experiment, models: ModelSettings, outputs: Outputs
) -> DataFrame:
    return outputs.publish(
        "test_predictions", experiment.predict(experiment.fit(models), "test")
    )


@releasing_copies()
def model_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: ModelSettings = DEFAULT_MODEL_SETTINGS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each classifier's confusion matrix and dominant error type on the test split."""
    outputs = Outputs(spark, output_dir)
    predictions = _publish_test_predictions(
        Experiment.read(spark, data_dir, as_of), models, outputs
    )
    model_names = create_small_df(
        spark, [(name,) for name in vars(models)], "model string"
    )
    counts = confusion_counts(predictions, ["model"], model_names)
    return outputs.publish(
        "model_confusion", unpivot_confusion_counts(counts, ["model"])
    )


@releasing_copies()
def model_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: ModelSettings = DEFAULT_MODEL_SETTINGS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each classifier's full ROC and precision-recall curves on the test split."""
    outputs = Outputs(spark, output_dir)
    predictions = _publish_test_predictions(
        Experiment.read(spark, data_dir, as_of), models, outputs
    )
    return outputs.publish("model_curves", threshold_curves(predictions, "model"))
