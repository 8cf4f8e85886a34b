"""Validation and scoring of a studio's planned films, from a table of untransformed inputs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnull, lit, log1p, when

from marquee.functions.numbers import flag
from marquee.models.classifiers import Classifier, LabeledDataset
from marquee.plans.hits.rule import expected_roi, rule_score, rule_prediction
from marquee.plans.hits.scoring import DECISION_MODEL
from marquee.sources.outputs import Outputs, collect_aggregates
from marquee.sources.tables import Tables

log = logging.getLogger(__name__)

PLANS_TABLE = "planned_films"


class NumericInput(NamedTuple):
    """A numeric input's default for missing values and its inclusive valid range."""

    default: float
    low: float
    high: float


# Units: millions of dollars (budget, director's and writer's prior grosses), search interest, minutes and year.
NUMERIC_INPUTS = {
    "budget": NumericInput(50, 0.1, 500),
    "director": NumericInput(100, 0, 2000),
    "writer": NumericInput(75, 0, 1500),
    "interest": NumericInput(50, 0, 100),
    "runtime": NumericInput(120, 60, 240),
    "year": NumericInput(2024, 1980, 2026),
}
BOOLEAN_INPUTS = (
    "is_franchise",
    "is_summer_release",
    "is_holiday_release",
    "is_action_or_adventure",
)

_SCORE_COLUMNS = (
    "rule_probability",
    "hit_probability",
    "predicted_class",
    "expected_roi",
)


def _validate_plans(plans: DataFrame) -> DataFrame:
    """Fill in defaults and set `problem` to the name of the first numeric input that is out of range or malformed."""
    missing = {
        name: lit(None)
        for name in (*NUMERIC_INPUTS, *BOOLEAN_INPUTS)
        if name not in plans.columns
    }
    numerics = [
        when(isnull(name), float(spec.default))
        .otherwise(col(name).try_cast("double"))
        .alias(name)
        for name, spec in NUMERIC_INPUTS.items()
    ]
    booleans = [
        col(name).try_cast("boolean").eqNullSafe(True).alias(name)
        for name in BOOLEAN_INPUTS
    ]
    errors = [
        when(flag(col(name).between(low, high)) == 0, name)
        for name, (_, low, high) in NUMERIC_INPUTS.items()
    ]
    return (
        plans.withColumns(missing)
        .select("row_id", *numerics, *booleans)
        .withColumn("problem", coalesce(*errors))
    )


def _to_examples(plans: DataFrame) -> LabeledDataset:
    """Convert validated plans to a classifier dataset in the units of the feature table."""
    features = {
        "log_budget": F.log(col("budget") * 1e6),
        "director_avg_gross": log1p(col("director") * 1e6),
        "writer_avg_gross": log1p(col("writer") * 1e6),
        "log_interest": log1p("interest"),
        "runtime_minutes": col("runtime"),
        "release_year": col("year"),
        **{name: col(name).cast("double") for name in BOOLEAN_INPUTS[:-1]},
    }
    flags = when(col("is_action_or_adventure"), lit(["genre_Action"]))
    return LabeledDataset(
        plans.withColumns({"inputs": array(*features.values()), "flags": flags}),
        list(features),
    )


def score_plans(plans: DataFrame, model: Classifier | None) -> DataFrame:
    """Return rule and model scores for valid plans, and `problem` with null scores for invalid ones.

    Plans need a `row_id` and may have any of the `NUMERIC_INPUTS` and `BOOLEAN_INPUTS`. Each plan is scored
    independently. If `model` is None, the rule is used as a fallback.
    """
    amounts_millions = [col(name) for name in ("budget", "director", "writer")]
    prediction = rule_prediction(
        rule_score(
            amounts_millions, col("interest"), [col(name) for name in BOOLEAN_INPUTS]
        )
    )
    rule_scored = _validate_plans(plans).withColumn(
        "rule_probability", prediction["hit_probability"]
    )
    scored = (
        model.score(_to_examples(rule_scored))
        if model
        else rule_scored.withColumns(prediction)
    )
    score_cols = [
        when(isnull("problem"), col(name)).alias(name) for name in _SCORE_COLUMNS
    ]
    return scored.select("*", expected_roi()).select("row_id", "problem", *score_cols)


def score_planned_films(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = DECISION_MODEL
) -> DataFrame:
    """Validate and score `planned_films` with a saved model, falling back to the heuristic rule if there is none.

    The only other input is the `model` in `output_dir`, which `unlabelled_movie_scores` saves. Invalid plans stay in
    the result with null scores. The report records whether the model or the rule was used.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    tables.require_columns(PLANS_TABLE, ["row_id"])
    artifact = outputs.output(model)
    classifier = Classifier.load_boosted(artifact) if artifact.exists() else None
    if classifier is None:
        log.warning(
            "There is no model in %s; the plans are scored by the rule of thumb",
            artifact.path,
        )
    published = outputs.publish(
        "planned_film_scores",
        score_plans(spark.read.parquet(tables.path(PLANS_TABLE)), classifier),
    )
    counts = collect_aggregates(
        published, plans=count("*"), with_problem=count("problem")
    )
    outputs.report(
        "score_planned_films", scored_by="model" if classifier else "rule", **counts
    )
    return published
