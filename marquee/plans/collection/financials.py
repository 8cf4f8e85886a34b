"""Consolidate multiple sources into one budget and one revenue per US movie."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from marquee.operators.resume import (
    BATCH_COLUMN,
    BATCH_SIZE,
    BatchSource,
    append_missing,
)
from marquee.operators.small_tables import explode_named_entries
from marquee.plans.collection.box_office import (
    box_office_financials,
    parse_box_office_financials,
)
from marquee.plans.collection.knowledge_graph import graph_money
from marquee.plans.collection.movie_api import (
    api_financials,
    with_api_financials,
    with_api_match,
)
from marquee.plans.collection.movie_pages import (
    build_page_candidates,
    parse_page_financials,
)
from marquee.plans.titles.catalog import load_us_movies
from marquee.session import map_concurrently
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_latest_fetches
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables

log = logging.getLogger(__name__)

# Financial data sources in priority order, most trusted first.
SOURCES = ("box_office", "api", "graph", "movie_page")
AMOUNT_COLUMNS = ("budget", "revenue")

# Tables compared in the budget coverage report.
COVERED_TABLES = {
    "box_office": "box_office_financials",
    "api": "api_financials",
    "backfill": "financials_backfill",
}


def _with_source_amounts(
    movies: DataFrame, source: str, financials: DataFrame
) -> DataFrame:
    amounts = struct(*(col(name).cast("double").alias(name) for name in AMOUNT_COLUMNS))
    return movies.join(
        financials.select("tconst", amounts.alias(source)), "tconst", "left"
    )


def _coalesce_sources(amount_col: str, sources: Sequence[str]) -> Column:
    """Return a (`value`, `source`) struct for the first source with a non-null, non-zero amount."""

    def build_candidate(source: str) -> Column:
        value = col(source)[amount_col]
        return when(
            value != 0, struct(value.alias("value"), lit(source).alias("source"))
        )

    return coalesce(*map(build_candidate, sources))


def backfill_budget_and_revenue(movies: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add the first available `budget` and `revenue`, with their source names, to US movies. Requires `api_id`."""
    positive_amounts = [
        when(col(name) > 0, col(name).cast("double")).alias(name)
        for name in AMOUNT_COLUMNS
    ]
    joined = (
        with_api_financials(movies, fetch_log)
        .withColumn("api", struct(*positive_amounts))
        .drop(*AMOUNT_COLUMNS)
    )
    joined = _with_source_amounts(
        joined,
        "box_office",
        parse_box_office_financials(fetch_log, movies.select("tconst")),
    )
    joined = materialize(_with_source_amounts(joined, "graph", graph_money(fetch_log)))

    # Detail pages are by far the most expensive source, so parse them only for movies still missing an amount.
    is_incomplete = (
        _coalesce_sources("budget", SOURCES[:-1]).isNull()
        | _coalesce_sources("revenue", SOURCES[:-1]).isNull()
    )
    joined = _with_source_amounts(
        joined,
        "movie_page",
        parse_page_financials(joined.where(is_incomplete), fetch_log),
    )
    resolved = {name: _coalesce_sources(name, SOURCES) for name in AMOUNT_COLUMNS}
    return joined.select(
        *movies.columns,
        *(amount["value"].alias(name) for name, amount in resolved.items()),
        *(
            amount["source"].alias(f"{name}_source")
            for name, amount in resolved.items()
        ),
    )


def financials_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Backfill US movie budgets and revenues from box office pages, the API, the graph or detail pages, in that order.

    Results are appended in batches, and reruns process only movies missing from the output.
    """
    tables = Tables(spark, data_dir)
    fetch_log = tables["fetch_log"]

    def get_fetches(movies: DataFrame) -> DataFrame:
        def select_keys(df: DataFrame, key_col: str) -> DataFrame:
            return df.select(
                col(key_col).cast("string").alias("request_key"), BATCH_COLUMN
            )

        requests = dict.fromkeys(
            ["box_office", "graph_money"], select_keys(movies, "tconst")
        )
        requests |= {
            "movie": select_keys(movies, "api_id"),
            "movie_page": select_keys(build_page_candidates(movies), "page_key"),
        }
        return get_latest_fetches(fetch_log, requests)

    def process_batch(movies: DataFrame, fetches: DataFrame) -> DataFrame:
        return backfill_budget_and_revenue(movies, fetches).drop(
            "primary_title", "start_year", "api_id"
        )

    table = Outputs(spark, output_dir).table("financials_backfill")
    catalog = with_api_match(load_us_movies(tables), fetch_log).select(
        "tconst", "primary_title", "start_year", "api_id"
    )
    return append_missing(
        table,
        catalog,
        "tconst",
        process_batch,
        batch_size,
        [BatchSource(fetch_log, get_fetches)],
    )


def budget_coverage(
    movies: DataFrame, sources: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Count the movies with a budget in each source. A source that is None has zero coverage."""
    budgets = movies.select("tconst")
    for name, source in sources.items():
        if source is None:
            budgets = budgets.withColumn(name, lit(None))
        else:
            budgets = budgets.join(
                source.select("tconst", col("budget").alias(name)), "tconst", "left"
            )
    counts = budgets.agg(
        count("*").alias("total"), *(count(name).alias(name) for name in sources)
    )
    source_metrics = {
        name: {"total_movies": col("total"), "with_budget": col(name)}
        for name in sources
    }
    return (
        counts.select(explode_named_entries("source", source_metrics))
        .withColumn("missing_budget", col("total_movies") - col("with_budget"))
        .withColumn(
            "percent_missing", try_divide(100.0 * col("missing_budget"), "total_movies")
        )
    )


def budget_coverage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    build_missing: bool = True,
) -> DataFrame:
    """Report how many US movies have a budget on box office pages, in the API and after the backfill.

    The three tables are read from `output_dir`. Missing tables are built first unless `build_missing` is False.
    A table that is still missing or has no budget column is flagged in the report and has zero coverage.
    """
    outputs = Outputs(spark, output_dir)
    builders = {
        "box_office": lambda: outputs.publish(
            COVERED_TABLES["box_office"], box_office_financials(spark, data_dir)
        ),
        "api": lambda: api_financials(spark, data_dir, outputs.folder),
        "backfill": lambda: financials_backfill(spark, data_dir, outputs.folder),
    }
    errors = {}

    def load_and_validate(source: str) -> DataFrame | None:
        table = outputs.table(COVERED_TABLES[source])
        if build_missing and not table.exists():
            builders[source]()
        df = table.read() if table.exists() else None
        if df is not None and "budget" in df.columns:
            return df
        errors[source] = "no table" if df is None else "no budget column"
        log.warning("%s: %s", table.path, errors[source])
        return None

    sources = dict(
        zip(
            COVERED_TABLES,
            map_concurrently(spark, load_and_validate, COVERED_TABLES),
            strict=True,
        )
    )
    outputs.report("budget_coverage", problems=errors)
    return outputs.publish(
        "budget_coverage",
        budget_coverage(load_us_movies(Tables(spark, data_dir)), sources),
    )
