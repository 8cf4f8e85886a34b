"""A heuristic rule that scores movies when there is no trained model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    zeroifnull,
)

from marquee.functions.dates import is_holiday, is_summer
from marquee.functions.numbers import flag
from marquee.functions.text import items
from marquee.models.metrics import CONFUSION_CELLS, metric_columns
from marquee.operators.small_tables import create_small_df
from marquee.plans.hits.master import filter_labelled, tracked_figures
from marquee.plans.signals.interest import AS_OF
from marquee.sources.tables import Tables

# Points per 100 million dollars, points per 50 units of search interest, and the score above which a hit is predicted.
MONEY_POINTS = {"budget": 2.0, "director_prior_gross": 1.5, "writer_prior_gross": 1.0}
INTEREST_POINTS = 0.5
HIT_SCORE_THRESHOLD = 5.0

# Bonus points for a franchise, a summer release, a holiday release and a genre in `BONUS_GENRES`.
BONUS_POINTS = (1.5, 0.8, 0.6, 0.5)
BONUS_GENRES = ["Action", "Adventure"]

# Assumed return on investment, in percent, for a hit and for a flop.
HIT_RETURN, FLOP_RETURN = 150, -30


def expected_roi() -> Column:
    """Compute the expected ROI, in percent, from `hit_probability`."""
    probability = col("hit_probability")
    return (HIT_RETURN * probability + FLOP_RETURN * (1 - probability)).alias(
        "expected_roi"
    )


def rule_score(
    amounts_millions: Sequence[Column], interest: Column, bonus_flags: Sequence[Column]
) -> Column:
    """Sum the points for the `MONEY_POINTS` amounts, search interest and the applicable `BONUS_POINTS`."""
    money_score = sum(
        points * amount / 100
        for points, amount in zip(MONEY_POINTS.values(), amounts_millions, strict=True)
    )
    bonus_scores = (
        points * flag(condition)
        for points, condition in zip(BONUS_POINTS, bonus_flags, strict=True)
    )
    return sum(bonus_scores, money_score + INTEREST_POINTS * interest / 50)


def rule_prediction(score: Column) -> dict[str, Column]:
    """Derive the `predicted_class` and `hit_probability` columns from a rule score."""
    return {
        "predicted_class": flag(F.round(score, 6) > HIT_SCORE_THRESHOLD),
        "hit_probability": least(
            greatest(0.5 + 0.1 * (score - HIT_SCORE_THRESHOLD), lit(0.05)), lit(0.95)
        ),
    }


def rule_bonuses() -> list[Column]:
    """Return the bonus conditions for cleaned movies, in `BONUS_POINTS` order."""
    month = col("release_month")
    has_bonus_genre = arrays_overlap(items("genre"), lit(BONUS_GENRES))
    return [
        isnotnull("franchise"),
        is_summer(month),
        is_holiday(month),
        has_bonus_genre,
    ]


def with_rule_score(movies: DataFrame) -> DataFrame:
    """Add `score`, `predicted_class` and `hit_probability` to cleaned movies with interest and prior grosses."""
    amounts_millions = [zeroifnull(column) / 1e6 for column in MONEY_POINTS]
    score = rule_score(amounts_millions, zeroifnull("interest_average"), rule_bonuses())
    return movies.withColumn("score", score).withColumns(rule_prediction(col("score")))


def rule_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Score each listed movie by summing points for budget, prior grosses, interest, franchise, season and genre."""
    scored = with_rule_score(tracked_figures(Tables(spark, data_dir), as_of))
    return scored.select(
        "row_id", "score", "predicted_class", "hit_probability", expected_roi()
    )


def compute_threshold_metrics(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics at each whole-percent threshold, from a histogram of at most 202 rows."""
    percent = (
        floor(F.round("hit_probability", 6).cast("decimal(7, 6)") * 100)
        .cast("int")
        .alias("percent")
    )
    empty_bin = create_small_df(
        predictions.sparkSession,
        [(0, 0, 0)],
        "percent int, success_class int, count bigint",
    )
    histogram = predictions.groupBy(percent, "success_class").count().union(empty_bin)
    prediction = flag(col("percent") >= col("threshold_pct"))
    counts = [
        F.sum(
            flag((col("success_class") == actual) & (prediction == predicted))
            * col("count")
        ).alias(cell)
        for cell, (actual, predicted, _) in CONFUSION_CELLS.items()
    ]
    thresholds = histogram.withColumn(
        "threshold_pct", explode(sequence(lit(0), lit(100)))
    )
    metrics = metric_columns(
        "true_positive_rate",
        "false_positive_rate",
        "hit_precision",
        "accuracy",
        "weighted_f1",
    )
    return thresholds.groupBy("threshold_pct").agg(*counts).select("*", *metrics)


def rule_threshold_curves(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Evaluate the heuristic rule on labelled movies at every threshold from 0 to 100 percent."""
    return compute_threshold_metrics(
        filter_labelled(
            with_rule_score(tracked_figures(Tables(spark, data_dir), as_of))
        )
    )
