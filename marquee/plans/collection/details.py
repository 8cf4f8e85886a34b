"""Backfill missing budget list fields from crawled detail pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, struct, when

from marquee.functions.numbers import flag
from marquee.functions.text import trimmed
from marquee.plans.collection.movie_pages import parse_movie_records
from marquee.sources.outputs import Outputs, collect_aggregates
from marquee.sources.scratch import releasing_copies
from marquee.sources.tables import Tables

DETAIL_COLUMNS = (
    "runtime_minutes",
    "genre",
    "creative_type",
    "franchise",
    "production_companies",
    "production_countries",
    "languages",
)


def _is_missing(name: str, value: Column) -> Column:
    return flag(value > 0 if name == "runtime_minutes" else trimmed(value) != "") == 0


def with_page_details(budgets: DataFrame, records: DataFrame) -> DataFrame:
    """Fill missing details from the matching page record, and add `page_key` and `filled_count`.

    Existing values are never overwritten, even if they conflict with the page.
    """
    scraped = col("found")
    should_fill = {
        name: _is_missing(name, col(name)) & ~_is_missing(name, scraped[name])
        for name in DETAIL_COLUMNS
    }
    details = {
        name: when(should_fill[name], scraped[name]).otherwise(col(name))
        for name in DETAIL_COLUMNS
    }
    joined = budgets.join(
        records.select("row_id", "page_key", struct(*DETAIL_COLUMNS).alias("found")),
        "row_id",
        "left",
    )
    return joined.withColumns(
        {**details, "filled_count": sum(map(flag, should_fill.values()))}
    ).drop("found")


@releasing_copies()
def movie_details_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the budget list's missing runtimes, genres and production metadata from movie detail pages.

    The full list is written to `completed_budgets`, provided the row count is unchanged. `movie_master_table`
    and `hit_features` read this table when their `budgets` option is set to it.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    budgets = tables["movie_budgets"]
    published = outputs.publish(
        "completed_budgets",
        with_page_details(budgets, parse_movie_records(tables)),
        budgets.count(),
    )
    missing_rates = {
        f"missing_{name}": avg(flag(_is_missing(name, col(name))))
        for name in DETAIL_COLUMNS
    }
    metrics = collect_aggregates(
        published, with_page=avg(flag(isnotnull("page_key"))), **missing_rates
    )
    outputs.report("movie_details_backfill", **metrics)
    return published.select("row_id", "page_key", *DETAIL_COLUMNS, "filled_count")
