"""Record matching between two sources by name and nearest year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    struct,
    transform,
    when,
)

from marquee.operators.joins import lookup_join


def match_nearest_year(
    df: DataFrame, name: Column, year: Column, candidates_df: DataFrame
) -> DataFrame:
    """Add `match`: the `id` and `year` of the candidate with the same `name` and the nearest year, or null.

    Null distances sort last and ties go to the lowest id. A single candidate always matches; when several share a
    name, a match requires a non-null year distance.

    Only the lowest id for a name and year can match, so candidates are first deduplicated to one per name and year.
    Even if millions of rows on both sides share a name, each row scans a short array, avoiding a many-to-many join.
    """
    per_year_df = candidates_df.groupBy("name", "year").agg(
        F.min("id").alias("id"), count("*").alias("namesakes")
    )
    per_name_df = per_year_df.groupBy(col("name").alias("_name")).agg(
        collect_list(struct("id", "year")).alias("_options"),
        F.sum("namesakes").alias("_namesakes"),
    )

    def build_sort_key(candidate: Column) -> Column:
        distance = F.abs(candidate["year"].cast("bigint") - col("_year"))
        return struct(
            distance.isNull().alias("is_unknown"),
            distance.alias("distance"),
            candidate.alias("option"),
        )

    best_match = col("_best")
    return (
        lookup_join(
            df.withColumns({"_name": name, "_year": year}), per_name_df, "_name"
        )
        .withColumn("_best", array_min(transform("_options", build_sort_key)))
        .withColumn(
            "match",
            when(
                (col("_namesakes") == 1) | ~best_match["is_unknown"],
                best_match["option"],
            ),
        )
        .drop("_name", "_year", "_options", "_namesakes", "_best")
    )
