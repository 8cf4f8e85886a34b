"""Parse revenues and budgets from box office pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from marquee.functions.numbers import signed_amount
from marquee.functions.pages import extract_money_lines
from marquee.operators.resume import BATCH_SIZE, BatchSource, append_missing
from marquee.plans.titles.catalog import load_us_movies
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_latest_fetches, get_latest_pages
from marquee.sources.tables import Tables

FETCH_KIND = "box_office"

# CSS classes of the elements containing the revenues and the budget, respectively.
PERFORMANCE_BOX = "performance-summary-table"
SUMMARY_BOX = "summary-values"

# Each revenue line maps to the first column whose label it contains.
MARKETS = {
    "domestic_revenue": "Domestic",
    "international_revenue": "International",
    "worldwide_revenue": "Worldwide",
}


def _parse_market_line(line: Column) -> Column:
    market = coalesce(
        *(when(line["text"].contains(label), name) for name, label in MARKETS.items())
    )
    return struct(market.alias("market"), signed_amount(line["money"]).alias("amount"))


def with_revenues(pages: DataFrame) -> DataFrame:
    """Replace `body` with the last parseable revenue for each market. Supports streaming DataFrames."""

    def get_last_amount(market: str) -> Column:
        market_lines = F.filter(
            "lines",
            lambda line: (line["market"] == market) & line["amount"].isNotNull(),
        )
        return try_element_at(market_lines, lit(-1))["amount"]

    lines = transform(
        extract_money_lines("body", [PERFORMANCE_BOX])[PERFORMANCE_BOX],
        _parse_market_line,
    )
    revenues = {name: get_last_amount(name) for name in MARKETS}
    return pages.withColumn("lines", lines).withColumns(revenues).drop("body", "lines")


def _update_revenue(revenue: Column, line: Column) -> Column:
    """Overwrite revenue with a worldwide amount, even a null one; use a domestic amount only if revenue is null or 0."""
    use_domestic = line["text"].contains("Domestic") & (coalesce(revenue, lit(0)) == 0)
    return when(
        line["text"].contains("Worldwide") | use_domestic, signed_amount(line["money"])
    ).otherwise(revenue)


def parse_box_office_financials(
    fetch_log: DataFrame, title_ids: DataFrame | None = None
) -> DataFrame:
    """Return `tconst`, `budget` and `revenue` from each title's latest page, optionally filtered to `title_ids`."""
    boxes = col("boxes")
    budget_lines = F.filter(
        boxes[SUMMARY_BOX], lambda line: line["text"].contains("Budget")
    )
    pages = get_latest_pages(fetch_log, FETCH_KIND, title_ids)
    return pages.withColumn(
        "boxes", extract_money_lines("body", [PERFORMANCE_BOX, SUMMARY_BOX])
    ).select(
        col("request_key").alias("tconst"),
        signed_amount(try_element_at(budget_lines, lit(-1))["money"]).alias("budget"),
        aggregate(
            boxes[PERFORMANCE_BOX], lit(None).cast("bigint"), _update_revenue
        ).alias("revenue"),
    )


def box_office_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the budget and revenue from every box office page, preferring worldwide over domestic revenue."""
    return parse_box_office_financials(Tables(spark, data_dir)["fetch_log"])


def box_office_collect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Collect the domestic, international and worldwide revenue of every US movie.

    Results are appended in batches, and reruns process only movies missing from the output. Movies without a
    usable page are written with null revenues and are not retried.
    """
    tables = Tables(spark, data_dir)
    fetch_log = tables["fetch_log"]

    def get_fetches(movies: DataFrame) -> DataFrame:
        return get_latest_fetches(
            fetch_log, {FETCH_KIND: movies.withColumnRenamed("tconst", "request_key")}
        )

    def process_batch(movies: DataFrame, fetches: DataFrame) -> DataFrame:
        pages = get_latest_pages(fetches, FETCH_KIND, movies).select(
            col("request_key").alias("tconst"), "body"
        )
        return movies.join(with_revenues(pages), "tconst", "left")

    table = Outputs(spark, output_dir).table("box_office_revenues")
    movies = load_us_movies(tables).select("tconst")
    return append_missing(
        table,
        movies,
        "tconst",
        process_batch,
        batch_size,
        [BatchSource(fetch_log, get_fetches)],
    )
