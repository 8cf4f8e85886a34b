"""Report and backfill listed movies that have no cast in the public catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from marquee.functions.text import blank_to_null, join_or_null
from marquee.operators.joins import lookup_join
from marquee.plans.collection.knowledge_graph import parse_graph_casts
from marquee.plans.people.credits import (
    ACTOR_ROLE,
    CATALOG_KEY,
    load_catalog_ids,
    load_credits,
    with_catalog_key,
)
from marquee.plans.titles.catalog import load_billed_actors
from marquee.plans.titles.matching import load_listed_movies, with_title_id
from marquee.sources.outputs import Outputs
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables

MAX_EXAMPLES = 20


def with_missing_cast_counts(movies: DataFrame, tables: Tables) -> DataFrame:
    """Add `merged_rows` (a movie's row count in `movie_credibility`) and `without_cast` (how many have no cast).

    Both are counted per title and year, without computing scores or building the cast lists.
    """
    # Two distinct names are concatenated with a separator, so the cast list is non-blank even if both names are blank.
    has_cast = bool_or(blank_to_null("person_name").isNotNull()) | (
        F.min("person_name") < F.max("person_name")
    )
    cast_flags = (
        load_credits(tables, ACTOR_ROLE)
        .groupBy("movie_id")
        .agg(has_cast.alias("has_cast"))
    )
    missing_counts = (
        lookup_join(load_catalog_ids(tables), cast_flags, "movie_id")
        .groupBy(*CATALOG_KEY)
        .agg(
            count("*").alias("merged_rows"),
            (count("*") - count_if("has_cast")).alias("without_cast"),
        )
    )
    return lookup_join(with_catalog_key(movies), missing_counts, CATALOG_KEY).fillna(
        1, ["merged_rows", "without_cast"]
    )


def missing_cast_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Count the `movie_credibility` rows with no actors and write the first `examples` to `missing_cast_examples`."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    example_columns = ["row_id", "list_rank", "title", "release_date"]
    movies = materialize(
        with_missing_cast_counts(load_listed_movies(tables), tables).select(
            *example_columns, "merged_rows", "without_cast"
        )
    )
    example_movies = (
        movies.where(col("without_cast") > 0).orderBy("row_id").limit(examples)
    )
    exploded_examples = example_movies.select(
        *example_columns,
        explode(sequence(lit(1), least("without_cast", lit(examples))))
    )
    outputs.publish(
        "missing_cast_examples",
        exploded_examples.orderBy("row_id").limit(examples).select(*example_columns),
    )

    totals = movies.agg(
        F.sum("merged_rows").alias("total_movies"),
        F.sum("without_cast").alias("missing_count"),
    )
    missing_share = F.round(try_divide("missing_count", "total_movies"), 3)
    return outputs.publish(
        "missing_cast_totals",
        totals.fillna(0).withColumn("missing_share", missing_share),
    )


def missing_cast_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill casts missing from the catalog using billed actors, falling back to the knowledge graph."""
    tables = Tables(spark, data_dir)
    movies_without_cast = with_missing_cast_counts(
        load_listed_movies(tables), tables
    ).where(col("without_cast") == col("merged_rows"))
    movies = materialize(
        with_title_id(movies_without_cast, tables).select("row_id", "tconst")
    )

    billed_actors = lookup_join(
        load_billed_actors(tables),
        movies.select("tconst").distinct(),
        "tconst",
        "left_semi",
    )
    named_actors = lookup_join(billed_actors, tables["name_basics"], "nconst", "inner")
    principal_casts = named_actors.groupBy("tconst").agg(
        collect_set("primary_name").alias("principals")
    )
    graph_casts = parse_graph_casts(tables["fetch_log"]).select(
        "tconst", array_distinct("cast_members").alias("graph")
    )
    actors_by_source = {
        source: join_or_null(sort_array(source), ", ")
        for source in ("principals", "graph")
    }
    casts = principal_casts.join(graph_casts, "tconst", "full").select(
        "tconst",
        coalesce(*actors_by_source.values()).alias("actors"),
        coalesce(
            *(when(size(source) > 0, source) for source in actors_by_source)
        ).alias("cast_source"),
    )
    return lookup_join(movies, casts, "tconst")
