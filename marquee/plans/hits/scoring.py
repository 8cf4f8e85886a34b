"""Batch scoring of unlabelled movies with a saved model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from marquee.models.classifiers import BoostingParams, Classifier
from marquee.operators.small_tables import explode_named_entries
from marquee.plans.hits.classifiers import DEFAULT_MODEL_SETTINGS, Experiment
from marquee.plans.hits.features import (
    FeaturePreprocessor,
    to_examples,
    build_feature_table,
)
from marquee.plans.hits.master import tracked_figures
from marquee.plans.hits.rule import expected_roi, with_rule_score
from marquee.plans.signals.interest import AS_OF
from marquee.sources.outputs import Output, Outputs
from marquee.sources.scratch import releasing_copies
from marquee.sources.tables import Tables

# Features that a studio can provide when deciding whether to make a movie.
DECISION_FEATURES = (
    "is_franchise",
    "release_year",
    "writer_avg_gross",
    "log_interest",
    "log_budget",
    "genre_Action",
)
DECISION_MODEL = "decision_model"


def _fit_and_save(
    experiment: Experiment,
    settings: BoostingParams,
    inputs: Sequence[str],
    output: Output,
) -> None:
    Classifier.fit(settings, experiment.side("train"), inputs).save(
        output, experiment.preparation.save
    )


@releasing_copies()
def unlabelled_movie_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inputs: Sequence[str] = DECISION_FEATURES,
    settings: BoostingParams = DEFAULT_MODEL_SETTINGS.boosted_trees,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict the hit probability, class and expected ROI of each unlabelled movie.

    The model is saved as `decision_model` and reloaded before scoring, so the scores match the persisted model.
    """
    experiment = Experiment.read(spark, data_dir, as_of, all_inputs=not inputs)
    outputs = Outputs(spark, output_dir)
    artifact = outputs.output(DECISION_MODEL)
    _fit_and_save(experiment, settings, inputs, artifact)
    scores = Classifier.load_boosted(artifact).score(
        experiment.examples.where(isnull("success_class"))
    )
    columns = ["row_id", "hit_probability", "predicted_class", expected_roi()]
    return outputs.publish("movie_scores", scores.select(*columns))


def with_scenarios(movies: DataFrame) -> DataFrame:
    """Explode each movie into one row per `scenario`: the baseline, or one studio-controlled input overridden."""
    baseline = {
        "budget": col("budget").cast("double"),
        "franchise": col("franchise"),
        "interest_average": col("interest_average"),
        "release_month": col("release_month"),
    }
    overrides = {
        "as_planned": {},
        "half_budget": {"budget": baseline["budget"] / 2},
        "double_budget": {"budget": baseline["budget"] * 2},
        "as_franchise": {"franchise": coalesce("franchise", lit("new"))},
        "full_interest": {"interest_average": lit(100.0)},
        "summer_release": {"release_month": lit(7)},
        "holiday_release": {"release_month": lit(12)},
    }
    scenarios = explode_named_entries(
        "scenario", {name: {**baseline, **cols} for name, cols in overrides.items()}
    )
    return movies.select(
        *(name for name in movies.columns if name not in baseline), scenarios
    )


@releasing_copies()
def what_if_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "what_if_model",
    settings: BoostingParams = DEFAULT_MODEL_SETTINGS.boosted_trees,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score each unlabelled movie under alternative budget, franchise, search interest and release season scenarios.

    Each scenario is scored by the heuristic rule and by the saved boosted `model` in `output_dir`, which is fitted on
    all features if it does not exist. Category codes, runtime medians and outlier fences are loaded with the model, so
    movies added later do not change existing scores. Unseen categories are encoded as -1.
    """
    outputs = Outputs(spark, output_dir)
    artifact = outputs.output(model)
    if not artifact.exists():
        _fit_and_save(Experiment.read(spark, data_dir, as_of), settings, (), artifact)
    unlabelled_movies = tracked_figures(Tables(spark, data_dir), as_of).where(
        isnull("success_class")
    )
    rule_scored = with_rule_score(
        with_scenarios(FeaturePreprocessor.load(artifact).apply(unlabelled_movies))
    )
    extra_cols = "scenario", "rule_probability"
    scenarios = build_feature_table(
        rule_scored.withColumnRenamed("hit_probability", "rule_probability"),
        *extra_cols,
    )
    scores = Classifier.load_boosted(artifact).score(
        to_examples(scenarios, *extra_cols)
    )
    columns = [
        "row_id",
        "scenario",
        "hit_probability",
        "predicted_class",
        expected_roi(),
        "rule_probability",
    ]
    return outputs.publish("what_if_scores", scores.select(*columns))
