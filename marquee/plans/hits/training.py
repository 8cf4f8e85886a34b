"""End-to-end training pipeline, from the raw tables to a saved, tuned model."""

import json
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.sampling import SPLITS
from marquee.models.classifiers import BoostingParams, Classifier
from marquee.models.metrics import CONFUSION_CELLS, confusion_counts, metric_columns
from marquee.models.validation import Folds, SearchSpace
from marquee.operators.small_tables import create_small_df
from marquee.plans.hits.classifiers import (
    DEFAULT_MODEL_SETTINGS,
    ModelSettings,
    Experiment,
    build_importance_table,
)
from marquee.plans.hits.tuning import (
    SEARCH_SPACE,
    publish_hyperparameter_search,
    publish_feature_selection,
)
from marquee.plans.signals.interest import AS_OF
from marquee.session import run_concurrently
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import releasing_copies

TUNED_MODEL_NAME = "boosted_tuned"


@releasing_copies()
def hit_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: ModelSettings = DEFAULT_MODEL_SETTINGS,
    space: SearchSpace = SEARCH_SPACE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train a decision tree, a random forest, and untuned and tuned boosted trees, and evaluate them on both splits.

    The tuned model uses the features from forward selection and the best hyperparameters from the search. Besides the
    outputs of those steps, the job writes `model_predictions`, `tuned_importances`, and `model_metrics`, which also
    records each model's hyperparameters, features and confusion counts.
    """
    experiment = Experiment.read(spark, data_dir, as_of)
    outputs = Outputs(spark, output_dir)

    def tune() -> tuple[BoostingParams, Classifier]:
        folds = Folds(experiment.side("train"))
        selected_features = [
            step.feature
            for step in sorted(publish_feature_selection(folds, outputs).collect())
        ]
        return publish_hyperparameter_search(
            experiment, folds, outputs, space, selected_features
        )[1:]

    (best_params, tuned), untuned = run_concurrently(
        spark, tune, lambda: experiment.fit(models)
    )
    settings = {**vars(models), TUNED_MODEL_NAME: best_params}
    classifiers = {**untuned, TUNED_MODEL_NAME: tuned}
    outputs.publish(
        "tuned_importances", build_importance_table(spark, {TUNED_MODEL_NAME: tuned})
    )
    predictions = outputs.publish(
        "model_predictions", experiment.predict(classifiers, *SPLITS)
    )

    runs = create_small_df(
        spark,
        [
            (name, split, json.dumps(asdict(settings[name])), classifiers[name].inputs)
            for name in settings
            for split in SPLITS
        ],
        "model string, split string, settings string, inputs array<string>",
    )
    metrics = metric_columns(
        "row_count", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"
    )
    counts = confusion_counts(predictions, ["model", "split"], runs)
    published = outputs.publish("model_metrics", counts.select("*", *metrics))
    return published.drop("settings", "inputs", *CONFUSION_CELLS)
