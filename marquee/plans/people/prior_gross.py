"""Mean gross of earlier films by each movie's directors and writers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    isnotnull,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from marquee.operators.joins import lookup_join
from marquee.operators.time_windows import compute_prior_totals
from marquee.plans.titles.catalog import explode_crew_members
from marquee.plans.titles.matching import load_matched_movies
from marquee.sources.scratch import materialize
from marquee.sources.tables import Tables


def _crew_mean(role: str) -> Column:
    # Sum the few values per movie in sorted order, so identical crews get identical floating-point means on every run.
    means = sort_array(collect_list(when(col("role") == role, col("mean_gross"))))
    return try_divide(aggregate(means, lit(0.0), lambda acc, x: acc + x), size(means))


def with_prior_gross(movies: DataFrame, tables: Tables) -> DataFrame:
    """Add `director_prior_gross` and `writer_prior_gross` to the full matched budget list.

    Each person's mean gross over strictly earlier films is averaged across the movie's crew members in that role.
    """
    movies_with_crew = materialize(lookup_join(movies, tables["title_crew"], "tconst"))
    credits = explode_crew_members(
        movies_with_crew.where(isnotnull("release_day")),
        "row_id",
        "release_day",
        "worldwide_gross",
    )
    gross = col("worldwide_gross")
    group_keys = ["role", "nconst"]
    measures = {"gross": gross.cast("double"), "films": gross.isNotNull().cast("int")}
    prior_totals = compute_prior_totals(credits, group_keys, "release_day", measures)
    prior_means = prior_totals.select(
        *group_keys, "release_day", try_divide("gross", "films").alias("mean_gross")
    ).dropna()
    crew_means = (
        lookup_join(credits, prior_means, [*group_keys, "release_day"], "inner")
        .groupBy("row_id")
        .agg(
            *(
                _crew_mean(role).alias(f"{role}_prior_gross")
                for role in ("director", "writer")
            )
        )
    )
    return movies_with_crew.select(*movies.columns).join(crew_means, "row_id", "left")


def crew_prior_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gross of earlier films by each listed movie's directors and writers, without target leakage."""
    tables = Tables(spark, data_dir)
    movies = load_matched_movies(tables).select(
        "row_id", "tconst", "release_day", "worldwide_gross"
    )
    return with_prior_gross(movies, tables).select(
        "row_id", "director_prior_gross", "writer_prior_gross"
    )
