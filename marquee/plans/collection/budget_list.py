"""Budget list jobs: ingestion from crawled pages, upserts, and CSV export and import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    translate,
    when,
)

from marquee.functions.dates import any_date
from marquee.functions.numbers import plain_amount, to_integer
from marquee.functions.pages import extract_tables, get_table_rows
from marquee.functions.text import blank_to_null, trimmed
from marquee.operators.joins import lookup_join
from marquee.sources.delimited import read_csv
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_latest_pages
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables

AMOUNT_COLUMNS = ("budget", "domestic_gross", "worldwide_gross")

# The columns of the listing table, from left to right.
_LISTING_COLUMNS = ("list_rank", "release_date", "title", *AMOUNT_COLUMNS)


def _parse_listing_pages(fetch_log: DataFrame) -> DataFrame:
    """Return the latest pages with `listing`: cell text from the first table's complete rows, or null if no table."""
    pages = get_latest_pages(fetch_log, "budget_list").withColumn(
        "tables", extract_tables("body")
    )
    table_rows = get_table_rows(col("tables"), col("tables.first_table"))
    complete_rows = F.filter(
        table_rows,
        lambda row, i: (i > 0) & (size(row["cells"]) >= len(_LISTING_COLUMNS)),
    )
    listing = transform(complete_rows, lambda row: row["cells"]["text"])
    return pages.select(
        col("request_key").alias("page_key"),
        "fetched_at",
        "fetch_id",
        listing.alias("listing"),
    )


def _parse_listing_rows(pages: DataFrame) -> DataFrame:
    cells = {name: col("cells")[i] for i, name in enumerate(_LISTING_COLUMNS)}
    rows = pages.select("*", posexplode_outer("listing").alias("place", "cells")).where(
        isnotnull("place")
    )
    return rows.select(
        "page_key",
        "fetched_at",
        "fetch_id",
        (col("place") + 1).alias("row_no"),
        to_integer(translate(cells["list_rank"], ",", "")).alias("list_rank"),
        cells["release_date"].alias("release_date"),
        cells["title"].alias("title"),
        *(plain_amount(cells[name]).alias(name) for name in AMOUNT_COLUMNS),
    )


def _find_page_errors(fetch_log: DataFrame, pages: DataFrame) -> DataFrame:
    requested = fetch_log.where(col("kind") == "budget_list").select(
        col("request_key").alias("page_key")
    )
    error = when(isnull("fetch_id"), "failed").when(isnull("listing"), "no_table")
    return (
        requested.distinct()
        .join(pages, "page_key", "left")
        .select("page_key", error.alias("problem"))
        .dropna()
    )


def budget_listing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the crawled budget list pages into a typed table.

    Pages with no successful fetch or no table are recorded in `budget_listing_problems` and do not fail the job.
    """
    fetch_log = Tables(spark, data_dir)["fetch_log"]
    outputs = Outputs(spark, output_dir)
    pages = materialize(_parse_listing_pages(fetch_log))
    errors = outputs.publish(
        "budget_listing_problems", _find_page_errors(fetch_log, pages)
    )
    outputs.report("budget_listing_ingest", problem_pages=errors.count())
    return outputs.publish(
        "budget_listing", _parse_listing_rows(pages).drop("fetched_at", "fetch_id")
    )


def upsert_listing(target: DataFrame, source: DataFrame) -> DataFrame:
    """Update existing movies with the amounts from their latest crawled row, and insert new movies.

    The merge key is the trimmed title and release date string. Nulls never overwrite existing amounts. Unchanged
    rows keep their `change_type`, so the merge is idempotent.
    """
    merge_keys = {
        "listed_title": trimmed("title"),
        "listed_date": trimmed("release_date"),
    }
    latest_amounts = max_by(
        struct(*AMOUNT_COLUMNS), struct("fetched_at", "fetch_id", "row_no")
    )
    deduplicated = materialize(
        source.withColumns(merge_keys)
        .groupBy(*merge_keys)
        .agg(latest_amounts.alias("crawled"))
    )
    existing = target.withColumns(merge_keys)

    merged = [
        coalesce(col("crawled")[name], name).alias(name) for name in AMOUNT_COLUMNS
    ]
    change_type = when(
        struct(*merged) == struct(*AMOUNT_COLUMNS), col("change_type")
    ).otherwise("updated")
    updated = lookup_join(existing, deduplicated, list(merge_keys)).select(
        "row_id", "title", "release_date", *merged, change_type.alias("change_type")
    )
    inserted = deduplicated.join(
        existing.select(*merge_keys).distinct(), list(merge_keys), "left_anti"
    ).select(
        col("listed_title").alias("title"),
        col("listed_date").alias("release_date"),
        "crawled.*",
        lit("inserted").alias("change_type"),
    )
    return updated.unionByName(inserted, allowMissingColumns=True)


def budget_listing_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a newer crawl into the stored budget list to pick up updated grosses and new movies."""
    tables = Tables(spark, data_dir)
    table = Outputs(spark, output_dir).table("merged_budgets")
    initial_budgets = tables["movie_budgets"].select(
        "row_id", "title", "release_date", *AMOUNT_COLUMNS
    )
    target = table.read_or_create(
        initial_budgets.withColumn("change_type", lit("unchanged"))
    )
    return table.replace(
        upsert_listing(
            target, _parse_listing_rows(_parse_listing_pages(tables["fetch_log"]))
        )
    )


def with_validation_errors(budgets: DataFrame) -> DataFrame:
    """Parse the release date and record each row's first validation error in `problem`."""
    error = (
        when(blank_to_null("title").isNull(), "no_title")
        .when(isnull("release_day"), "bad_date")
        .when(coalesce("budget", lit(0)) <= 0, "no_budget")
    )
    parsed = budgets.withColumn("release_day", any_date("release_date"))
    return parsed.select(
        "row_id", "title", "release_day", *AMOUNT_COLUMNS, error.alias("problem")
    )


def budget_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the budget list losslessly through CSV and flag rows that downstream jobs cannot use."""
    budgets = Tables(spark, data_dir)["movie_budgets"].select(
        "row_id", "release_date", "title", *AMOUNT_COLUMNS
    )
    outputs = Outputs(spark, output_dir)
    loaded = read_csv(spark, outputs.export_csv("budgets_csv", budgets), budgets.schema)
    return outputs.publish(
        "checked_budgets", with_validation_errors(loaded), expected_rows=budgets.count()
    )
