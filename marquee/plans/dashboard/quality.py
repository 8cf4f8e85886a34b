"""Data quality reports: master table completeness and the budget list's match rate against each other source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from marquee.operators.joins import lookup_join
from marquee.operators.ordering import with_row_index
from marquee.operators.small_tables import with_rank
from marquee.plans.collection.movie_pages import with_page_key
from marquee.plans.hits.master import DESCRIPTIVE_COLUMNS, load_matched_metrics
from marquee.plans.people.credits import CATALOG_KEY, load_catalog_ids, with_catalog_key
from marquee.plans.signals.interest import AS_OF
from marquee.plans.titles.matching import load_matched_movies
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables

# `release_month` is null exactly when `release_year` is, so the heat map omits it.
MAPPED_COLUMNS = tuple(name for name in DESCRIPTIVE_COLUMNS if name != "release_month")


def missing_counts(master: DataFrame) -> DataFrame:
    """Return the null count and percentage for each descriptive column, ranked by descending null count."""
    totals = master.agg(
        count("*").alias("rows"),
        *(count(name).alias(name) for name in DESCRIPTIVE_COLUMNS)
    )
    missing_count = col("rows") - col("present")
    per_feature = totals.unpivot(
        "rows", list(DESCRIPTIVE_COLUMNS), "feature", "present"
    ).select(
        "feature",
        missing_count.alias("missing_count"),
        try_divide(100.0 * missing_count, "rows").alias("missing_percent"),
    )
    return with_rank(
        per_feature, [-col("missing_count"), col("feature")], "feature_rank"
    )


def presence_matrix(master: DataFrame) -> DataFrame:
    """Return one row per movie and column with a non-null flag; `movie_index` follows `row_id` order."""
    flags = master.select(
        "row_id", *(isnotnull(name).cast("int").alias(name) for name in MAPPED_COLUMNS)
    )
    indexed_flags = with_row_index(flags, ["row_id"], "movie_index")
    cells = indexed_flags.unpivot(
        ["row_id", "movie_index"], list(MAPPED_COLUMNS), "feature", "is_present"
    )
    return cells.select("row_id", "feature", "movie_index", "is_present")


def pattern_counts(master: DataFrame) -> DataFrame:
    """Return the count and proportion of movies for each combination of null columns."""
    missing_columns = array_compact(
        array(*(when(isnull(name), name) for name in sorted(DESCRIPTIVE_COLUMNS)))
    )
    patterns = materialize(
        master.select(missing_columns.alias("missing"))
        .groupBy(
            array_join("missing", ",").alias("missing_columns"),
            size("missing").alias("column_count"),
        )
        .agg(count("*").alias("movie_count"))
    )
    return patterns.withColumn(
        "share", col("movie_count") / patterns.agg(F.sum("movie_count")).scalar()
    )


def _load_master_with_crew_ids(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    """Load the master table without resolving crew ids to names, since the names are null exactly when the ids are."""
    tables = Tables(spark, data_dir)
    crews = tables["title_crew"].withColumnsRenamed(
        {"directors": "director_names", "writers": "writer_names"}
    )
    return lookup_join(load_matched_metrics(tables, as_of), crews, "tconst")


def missing_by_feature(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rank the master table's columns by null rate to help prioritize data collection."""
    return missing_counts(_load_master_with_crew_ids(spark, data_dir, as_of))


def completeness_matrix(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the completeness heat map data: a non-null flag for each movie and master table column."""
    return presence_matrix(_load_master_with_crew_ids(spark, data_dir, as_of))


def missing_patterns(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count movies by missing-value pattern to show which columns tend to be null together."""
    return pattern_counts(_load_master_with_crew_ids(spark, data_dir, as_of))


def match_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the budget list's match rate against title ids, catalog entries, detail pages and search interest."""
    tables = Tables(spark, data_dir)
    catalog_keys = (
        load_catalog_ids(tables)
        .select(*CATALOG_KEY, lit(1).alias("in_catalog"))
        .distinct()
    )
    searched_titles = (
        tables["search_interest"]
        .select(col("keyword").alias("title"), lit(1).alias("searched"))
        .distinct()
    )
    movies = with_catalog_key(
        with_page_key(load_matched_movies(tables), tables["fetch_log"])
    )
    flagged_movies = lookup_join(
        lookup_join(movies, catalog_keys, CATALOG_KEY), searched_titles, "title"
    )

    match_columns = {
        "title_basics": "tconst",
        "catalog_movies": "in_catalog",
        "movie_page": "page_key",
        "search_interest": "searched",
    }
    counts = flagged_movies.agg(
        count("*").alias("total_rows"),
        *(count(match_columns[source]).alias(source) for source in match_columns)
    )
    return counts.unpivot(
        "total_rows", list(match_columns), "source", "matched_rows"
    ).select(
        "source",
        "total_rows",
        "matched_rows",
        (col("total_rows") - col("matched_rows")).alias("unmatched_rows"),
        try_divide("matched_rows", "total_rows").alias("match_rate"),
    )
