"""Refresh all dashboard tables in a single run."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.small_tables import create_small_df
from marquee.plans.dashboard import insights, quality
from marquee.plans.hits.master import build_master_table, load_matched_metrics
from marquee.plans.people.prior_gross import with_prior_gross
from marquee.plans.signals.interest import AS_OF
from marquee.session import map_concurrently, run_concurrently
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

MASTER_TABLE = "movie_master_table"


def _derived_table_builders(
    row_count: int,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return builders for the tables that depend only on the master table.

    Supplying the master table's `row_count` saves each quantile computation a pass over the data.
    """
    return {
        "budgets_by_year": partial(insights.yearly_budgets, row_count=row_count),
        "completeness_matrix": quality.presence_matrix,
        "missing_by_feature": quality.missing_counts,
        "missing_patterns": quality.pattern_counts,
        "genre_roi_summary": partial(insights.genre_returns, row_count=row_count),
        "numeric_outliers": partial(insights.outlier_counts, row_count=row_count),
        "correlation_matrix": insights.column_correlations,
    }


@releasing_copies()
def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Overwrite the master table and its eight derived tables, and return their row counts.

    The budget list is read, matched and joined once, so all nine tables reflect the same snapshot. Each table is
    replaced atomically.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    matched = materialize(load_matched_metrics(tables, as_of))

    def publish_and_count(name: str, df: DataFrame) -> tuple[str, int]:
        return name, outputs.publish(name, df).count()

    def publish_master_tables() -> list[tuple[str, int]]:
        master = outputs.publish(MASTER_TABLE, build_master_table(matched, tables))
        row_count = master.count()
        builders = _derived_table_builders(row_count)
        return [
            (MASTER_TABLE, row_count),
            *map_concurrently(
                spark,
                lambda name: publish_and_count(name, builders[name](master)),
                builders,
            ),
        ]

    def publish_correlations() -> tuple[str, int]:
        correlations = insights.compute_class_correlations(
            matched, lambda: with_prior_gross(matched, tables)
        )
        return publish_and_count("target_correlations", correlations)

    master_results, correlations_result = run_concurrently(
        spark, publish_master_tables, publish_correlations
    )
    return create_small_df(
        spark,
        [*master_results, correlations_result],
        "table_name string, row_count bigint",
    )
