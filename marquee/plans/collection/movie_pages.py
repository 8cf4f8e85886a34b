"""Match movies to detail pages on the budget site and parse their metadata, credits and financials."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_substr,
    reverse,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from marquee.functions.numbers import first_amount, signed_amount, to_integer
from marquee.functions.pages import extract_tables, get_table_rows
from marquee.functions.text import ascii_slug, join_or_null, trimmed, word_slug
from marquee.operators.joins import lookup_join
from marquee.plans.titles.catalog import load_us_movies
from marquee.plans.titles.matching import load_listed_movies
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_latest_pages, get_successful_fetches
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

FETCH_KIND = "movie_page"

# LIKE patterns for lowercased table row labels. Each row maps to the first column with a matching pattern.
FACT_LABELS = {
    "runtime_minutes": ["%running time%"],
    "genre": ["genre"],
    "creative_type": ["%creative type%"],
    "franchise": ["franchise"],
    "production_budget": ["%production budget%"],
    "production_companies": ["%production/financing%", "%production companies%"],
    "production_countries": ["production countries"],
    "languages": ["languages"],
}

# Cast table headings in priority order, and the crew table heading.
CAST_HEADINGS = ("Lead Ensemble Members", "Principal Cast", "Cast")
CREW_HEADING = "Production and Technical Credits"
LEAD_CAST_SIZE = 15

# Labels of the budget and revenue rows.
BUDGET_LABEL = "Production Budget"
REVENUE_LABEL = "Worldwide Box Office"


def _parse_pages(
    fetch_log: DataFrame,
    page_keys: DataFrame | None = None,
    with_sections: bool = False,
) -> DataFrame:
    tables = extract_tables(
        "body", [*CAST_HEADINGS, CREW_HEADING] if with_sections else []
    )
    return get_latest_pages(fetch_log, FETCH_KIND, page_keys).select(
        col("request_key").alias("page_key"),
        (col("body") != "").alias("has_body"),
        tables.alias("tables"),
    )


def _extract_row_label(cells: Column) -> Column:
    return lower(trimmed(translate(cells[0]["text"], "\xa0:", " ")))


def _column_for_label(label: Column) -> Column:
    matches = (
        when(label.like(pattern), name)
        for name, patterns in FACT_LABELS.items()
        for pattern in patterns
    )
    return coalesce(*matches)


def _with_facts(pages: DataFrame) -> DataFrame:
    """Add a column for each FACT_LABELS entry, populated from the last matching table row."""

    def get_last_value(name: str) -> Column:
        cell = get("facts", array_position("feeds", name).cast("int") - 1)[1]
        link_text = array_join(cell["links"], ", ")
        return when(link_text != "", link_text).otherwise(cell["text"])

    reversed_rows = reverse(
        F.filter("tables.rows.cells", lambda cells: size(cells) >= 2)
    )
    first_token = regexp_substr(col("runtime_minutes"), lit(r"\P{IsWhite_Space}+"))
    numeric_cols = {
        "runtime_minutes": to_integer(first_token, "int"),
        "production_budget": first_amount("production_budget"),
    }
    return (
        pages.withColumn("facts", reversed_rows)
        .withColumn(
            "feeds",
            transform(transform("facts", _extract_row_label), _column_for_label),
        )
        .withColumns({name: get_last_value(name) for name in FACT_LABELS})
        .withColumns(numeric_cols)
    )


def _linked_names(rows: Column) -> Column:
    return array_compact(
        transform(rows, lambda row: get(get(row["cells"], 0)["links"], 0))
    )


def _with_credits(pages: DataFrame) -> DataFrame:
    """Add `lead_cast` and `director` from the tables under the cast and crew headings."""
    tables = col("tables")
    sections = col("tables.sections")
    cast_rows = get_table_rows(
        tables, coalesce(*(sections[heading] for heading in CAST_HEADINGS))
    )
    crew_rows = get_table_rows(tables, sections[CREW_HEADING])
    director_rows = F.filter(
        crew_rows, lambda row: lower(get(row["cells"], 2)["text"]) == "director"
    )
    lead_cast = F.slice(_linked_names(cast_rows), 1, LEAD_CAST_SIZE)
    credit_cols = {"lead_cast": lead_cast, "director": _linked_names(director_rows)}
    return pages.withColumns(credit_cols).withColumns(
        {name: join_or_null(name, ", ") for name in credit_cols}
    )


def _candidate_page_keys(slug: Column, year: Column) -> list[Column]:
    """Return a movie's candidate page keys in lookup order."""
    return [slug, concat(slug, lit("-("), year.cast("string"), lit(")"))]


def with_page_key(movies: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add each listed movie's title `slug` and `page_key`, the first candidate key with a successful fetch."""
    fetched = (
        get_successful_fetches(fetch_log, FETCH_KIND).select("request_key").distinct()
    )
    slug_key, slug_year_key = _candidate_page_keys(col("slug"), F.year("release_day"))
    keyed = movies.withColumn("slug", ascii_slug("title")).withColumns(
        {"plain": slug_key, "dated": slug_year_key}
    )
    for name in ("plain", "dated"):
        keyed = lookup_join(
            keyed,
            fetched.select(col("request_key").alias(name), lit(1).alias(f"has_{name}")),
            name,
        )
    page_key = when(isnotnull("has_plain"), col("plain")).when(
        isnotnull("has_dated"), col("dated")
    )
    return keyed.select(*movies.columns, "slug", page_key.alias("page_key"))


def build_page_candidates(movies: DataFrame) -> DataFrame:
    """Return one row per US movie and candidate `page_key`, with the lookup order in `try`."""
    page_keys = array(
        *_candidate_page_keys(word_slug("primary_title"), col("start_year"))
    )
    return movies.where(col("primary_title") != "").select(
        "*", posexplode(page_keys).alias("try", "page_key")
    )


def parse_page_financials(movies: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return `tconst`, `page_key`, `budget` and `revenue` from each US movie's first page that reports financials."""

    def get_last_amount(rows: Column) -> Column:
        last_row = try_element_at(rows, lit(-1))
        return signed_amount(try_element_at(last_row["cells"], lit(-1))["text"])

    def is_budget(row: Column) -> Column:
        return row["text"].contains(BUDGET_LABEL)

    def is_revenue(row: Column) -> Column:
        return row["text"].contains(REVENUE_LABEL) & ~is_budget(row)

    candidates = build_page_candidates(movies).select("tconst", "try", "page_key")
    amounts = _parse_pages(fetch_log, candidates.select("page_key")).select(
        "page_key",
        get_last_amount(F.filter("tables.rows", is_budget)).alias("budget"),
        get_last_amount(F.filter("tables.rows", is_revenue)).alias("revenue"),
    )
    candidate_rank = when((col("budget") != 0) | (col("revenue") != 0), col("try"))
    first_match = min_by(struct("page_key", "budget", "revenue"), candidate_rank).alias(
        "first"
    )
    return (
        lookup_join(candidates, amounts, "page_key", "inner")
        .groupBy("tconst")
        .agg(first_match)
        .select("tconst", "first.*")
    )


def movie_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listed movie's fetched detail page by slug, falling back to the slug with a year suffix."""
    tables = Tables(spark, data_dir)
    return with_page_key(load_listed_movies(tables), tables["fetch_log"]).select(
        "row_id", "slug", "page_key"
    )


def movie_page_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse runtime, genre, franchise, budget and production metadata from every detail page."""
    return _with_facts(_parse_pages(Tables(spark, data_dir)["fetch_log"])).select(
        "page_key", *FACT_LABELS
    )


def movie_page_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first 15 cast members and the directors from every detail page."""
    pages = _parse_pages(Tables(spark, data_dir)["fetch_log"], with_sections=True)
    return _with_credits(pages).select("page_key", "lead_cast", "director")


def movie_page_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US movie's budget and worldwide revenue from its first detail page that reports either."""
    tables = Tables(spark, data_dir)
    movies = load_us_movies(tables)
    return movies.select("tconst").join(
        parse_page_financials(movies, tables["fetch_log"]), "tconst", "left"
    )


def parse_movie_records(tables: Tables) -> DataFrame:
    """Return metadata and credits for each listed movie with a non-empty detail page."""
    fetch_log = tables["fetch_log"]
    keyed = with_page_key(load_listed_movies(tables), fetch_log)
    movies = materialize(
        keyed.select(
            "row_id", "title", F.year("release_day").alias("release_year"), "page_key"
        )
    )
    pages = _parse_pages(
        fetch_log, movies.select("page_key"), with_sections=True
    ).where("has_body")
    records = _with_credits(_with_facts(pages)).select(
        "page_key", *FACT_LABELS, "lead_cast", "director"
    )
    return lookup_join(movies, records, "page_key", "inner")


@releasing_copies()
def movie_details_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metadata and credits for each listed movie with a non-empty detail page."""
    return Outputs(spark, output_dir).publish(
        "movie_details", parse_movie_records(Tables(spark, data_dir))
    )
