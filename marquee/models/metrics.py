"""Evaluation metrics for predictions with `success_class`, `predicted_class` and `hit_probability` (1 = hit)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from marquee.operators.ordering import with_running_totals
from marquee.operators.small_tables import explode_named_entries

# Maps each confusion matrix cell to (actual class, predicted class, outcome name).
CONFUSION_CELLS = {
    "tp": (1, 1, "true_positive"),
    "fp": (0, 1, "false_positive"),
    "fn": (1, 0, "false_negative"),
    "tn": (0, 0, "true_negative"),
}


def _weighted_average(hit_metric: str, flop_metric: str) -> str:
    """Build SQL for the support-weighted average of a per-class metric, treating nulls as 0."""
    return f"try_divide((tp + fn) * nvl({hit_metric}, 0) + (tn + fp) * nvl({flop_metric}, 0), tp + fp + fn + tn)"


_METRICS = {
    "row_count": "tp + fp + fn + tn",
    "true_positive_rate": "try_divide(tp, tp + fn)",
    "false_positive_rate": "try_divide(fp, fp + tn)",
    "hit_precision": "try_divide(tp, tp + fp)",
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "weighted_precision": _weighted_average(
        "try_divide(tp, tp + fp)", "try_divide(tn, tn + fn)"
    ),
    "weighted_recall": _weighted_average(
        "try_divide(tp, tp + fn)", "try_divide(tn, tn + fp)"
    ),
    "weighted_f1": _weighted_average(
        "try_divide(2 * tp, 2 * tp + fp + fn)", "try_divide(2 * tn, 2 * tn + fp + fn)"
    ),
}


def metric_columns(*names: str) -> list[Column]:
    """Build the named metric columns from `tp`, `fp`, `fn` and `tn`. Division by zero yields null."""
    return [expr(_METRICS[name]).alias(name) for name in names]


def confusion_counts(
    predictions_df: DataFrame, keys: Sequence[str], groups_df: DataFrame | None = None
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per group. Given `groups_df`, return exactly those groups, with 0 if empty."""
    count_exprs = [
        expr(
            f"count_if(success_class = {actual} AND predicted_class = {predicted})"
        ).alias(cell)
        for cell, (actual, predicted, _) in CONFUSION_CELLS.items()
    ]
    agg_df = predictions_df.groupBy(*keys).agg(*count_exprs)
    return (
        agg_df
        if groups_df is None
        else groups_df.join(agg_df, list(keys), "left").fillna(0, list(CONFUSION_CELLS))
    )


def f1_per_variant(
    df: DataFrame, predicted_classes: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and `weighted_f1` for many classifiers in one pass. `variant` indexes `predicted_classes`."""
    exploded_df = df.select(
        *keys,
        "success_class",
        posexplode(predicted_classes).alias("variant", "predicted_class"),
    )
    counts_df = confusion_counts(exploded_df, [*keys, "variant"])
    return counts_df.select(
        *keys, "variant", *metric_columns("row_count", "weighted_f1")
    )


def unpivot_confusion_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to one row per cell, with its class total and, for `fp` and `fn`, its error share."""
    cells = {
        outcome: {
            "actual_class": lit(actual),
            "predicted_class": lit(predicted),
            "movie_count": col(cell),
            "actual_total": expr("tp + fn" if actual else "tn + fp"),
            "error_share": expr(
                "double(null)"
                if actual == predicted
                else f"try_divide({cell}, fp + fn)"
            ),
        }
        for cell, (actual, predicted, outcome) in CONFUSION_CELLS.items()
    }
    unpivoted_df = counts_df.select(*keys, explode_named_entries("outcome", cells))
    columns = [
        "actual_class",
        "predicted_class",
        "outcome",
        "movie_count",
        "actual_total",
        "error_share",
    ]
    return unpivoted_df.select(*keys, *columns)


def threshold_curves(predictions_df: DataFrame, model_col: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves: one point per distinct probability, highest first.

    There can be as many points as rows, so running totals are computed in partitions across all models at once. Each
    model's starting offset is then subtracted.
    """
    counts_df = predictions_df.groupBy(
        model_col, col("hit_probability").alias("threshold")
    ).agg(
        count_if(col("success_class") == 1).alias("hits"),
        count_if(col("success_class") == 0).alias("flops"),
    )
    increments = {"point_no": lit(1), "tp": col("hits"), "fp": col("flops")}
    cumulative_df = with_running_totals(
        counts_df, [model_col, desc("threshold")], increments
    )
    model_stats_df = cumulative_df.groupBy(model_col).agg(
        *(
            F.min(col(name) - increment).alias(f"{name}_before")
            for name, increment in increments.items()
        ),
        F.sum("hits").alias("all_hits"),
        F.sum("flops").alias("all_flops"),
    )
    # `model_stats_df` has one row per model, so it is always small enough to broadcast.
    rate_cols = metric_columns(
        "true_positive_rate", "false_positive_rate", "hit_precision"
    )
    return (
        cumulative_df.join(broadcast(model_stats_df), model_col)
        .withColumns({name: col(name) - col(f"{name}_before") for name in increments})
        .withColumns(
            {"fn": col("all_hits") - col("tp"), "tn": col("all_flops") - col("fp")}
        )
        .select(model_col, "point_no", "threshold", "tp", "fp", *rate_cols)
    )


def regression_errors(
    df: DataFrame, key: str, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute `row_count`, `rmse`, `mae` and `r2` per group, plus `baseline_rmse` for always predicting `baseline`."""
    error = col(label_col) - col(prediction_col)
    mse = avg(error * error)
    return (
        df.withColumn("baseline_error", col(label_col) - baseline)
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            when(
                F.min(label_col) < F.max(label_col),
                1 - try_divide(mse, var_pop(label_col)),
            ).alias("r2"),
            sqrt(avg(col("baseline_error") ** 2)).alias("baseline_rmse"),
        )
    )
