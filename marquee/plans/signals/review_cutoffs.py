"""Cutoffs for selecting a movie's pre-release user reviews.

A title's reviews are included in submission order, stopping at the first one dated after the release. The cutoff
is represented by a single id, `stop_id`, which avoids sorting all of a title's reviews in one partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    element_at,
    get,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    when,
)

from marquee.functions.dates import parse_month_name_date
from marquee.operators.joins import lookup_join

# Sentinel `stop_id` for a movie with no post-release reviews.
NO_STOP = 2**63 - 1

CUTOFF = ("tconst", "stop_id")

_REVIEWS_PER_PART = 10_000


def with_stop_id(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `stop_id`, the lowest review id for `tconst` dated after `release_day`; null if either column is null.

    Reviews are pre-aggregated to one id per title and day, so each window partition has at most one row per date.
    """
    dated_reviews = reviews.select(
        "tconst", parse_month_name_date("review_date").alias("release_day"), "review_id"
    ).dropna()
    releases = movies.select(
        "tconst", "release_day", lit(NO_STOP).alias("review_id")
    ).dropna()
    daily_min_ids = (
        dated_reviews.union(releases)
        .groupBy("tconst", "release_day")
        .agg(F.min("review_id").alias("first_id"))
    )
    later_days_window = (
        Window.partitionBy("tconst")
        .orderBy(desc("release_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stop_id = coalesce(F.min("first_id").over(later_days_window), lit(NO_STOP))
    return lookup_join(
        movies,
        daily_min_ids.select("tconst", "release_day", stop_id.alias("stop_id")),
        ["tconst", "release_day"],
    )


def _next_stop_id(stop_ids: Column, review_id: Column) -> Column:
    """Binary search the sorted `stop_ids` for the first one greater than `review_id`."""

    def advance_offset(offset: Column, exponent: Column) -> Column:
        next_offset = offset + F.pow(2, exponent).cast("int")
        stop_id = get(stop_ids, next_offset - 1)
        return when(
            (stop_id <= review_id) & (stop_id != NO_STOP), next_offset
        ).otherwise(offset)

    exponents = sequence(ceil(log2(size(stop_ids))), lit(0))
    return get(stop_ids, aggregate(exponents, lit(0), advance_offset))


def get_reviews_before_cutoff(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct reviews that precede a cutoff for their title, each tagged with the nearest such `stop_id`.

    A title may have many release dates, with at most one cutoff each. A movie's reviews are those whose `stop_id`
    is at most its own, so each review is returned once even if it applies to several movies.

    Deduplication repartitions by title, salting titles with very many reviews to limit skew. Downstream per-title
    aggregations can then do most of their work map-side, before the next shuffle.
    """
    cutoffs = (
        movies.select(*CUTOFF)
        .dropna()
        .groupBy("tconst")
        .agg(sort_array(collect_set("stop_id")).alias("stops"))
    )
    salt_counts = reviews.groupBy("tconst").agg(
        ceil(count("*") / _REVIEWS_PER_PART).alias("parts")
    )
    cutoffs = cutoffs.join(salt_counts, "tconst")
    stop_id = _next_stop_id(col("stops"), col("review_id"))
    max_stop_id = element_at("stops", -1)
    # A left outer join never broadcasts the reviews, whose vectors are far larger than their compressed files suggest.
    prerelease_reviews = lookup_join(reviews, cutoffs, "tconst").where(
        (col("review_id") < max_stop_id) | (max_stop_id == NO_STOP)
    )
    salted = prerelease_reviews.withColumns(
        {"stop_id": stop_id, "part": pmod(F.hash("review_id"), "parts")}
    )
    repartitioned = salted.drop("stops", "parts").repartition("tconst", "part")
    return repartitioned.dropDuplicates(["tconst", "part", "review_id"]).drop("part")
