"""Credibility scores for actors' and directors' track records, and their aggregation to the movie level.

A credit counts once for every catalog row of its movie. To avoid a many-to-many join, the catalog is pre-aggregated
per movie and the totals are joined to each credit.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    log1p,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from marquee.functions.text import join_or_null
from marquee.operators.joins import lookup_join
from marquee.operators.pooled_median import pooled_median
from marquee.operators.time_windows import compute_prior_totals
from marquee.plans.people.credits import (
    ACTOR_ROLE,
    CATALOG_KEY,
    CUTOFF_YEAR,
    DIRECTOR,
    HIT_RATING,
    load_catalog_ids,
    load_catalog_results,
    load_credits,
    load_historical_results,
    with_catalog_key,
)
from marquee.plans.titles.matching import load_listed_movies
from marquee.session import map_concurrently, run_concurrently
from marquee.sources.outputs import Outputs, collect_aggregates
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

MIN_MOVIES = 3

# Score weights for mean revenue, hit rate (scaled to 0-10) and experience.
REVENUE_WEIGHT = 0.5
HIT_WEIGHT = 0.3
EXPERIENCE_WEIGHT = 0.2

_PERSON_KEY = ["person_id", "person_name"]


def credibility_score(
    mean_revenue: Column, hit_rate: Column, movie_count: Column
) -> Column:
    """Return the weighted credibility score, or null where the logarithm is undefined."""
    revenue_score = log1p(mean_revenue)
    hit_score = 10 * hit_rate
    experience_score = log1p(movie_count)
    return (
        REVENUE_WEIGHT * revenue_score
        + HIT_WEIGHT * hit_score
        + EXPERIENCE_WEIGHT * experience_score
    )


def _result_aggregates() -> list[Column]:
    return [
        count("*").alias("rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("is_hit").alias("hits"),
    ]


def compute_track_records(credits: DataFrame, results: DataFrame) -> DataFrame:
    """Compute mean and max revenue, movie count, hit rate and score for each person with a non-null name.

    Different name spellings for the same ID are grouped separately.
    """
    movie_totals = results.groupBy("movie_id").agg(
        F.max("revenue").alias("top"), *_result_aggregates()
    )
    track_records = (
        lookup_join(
            credits.where(isnotnull("person_name")), movie_totals, "movie_id", "inner"
        )
        .groupBy(*_PERSON_KEY)
        .agg(
            (F.sum("revenue") / F.sum("rows")).alias("avg_box_office"),
            F.max("top").alias("max_box_office"),
            F.sum("rows").alias("movie_count"),
            (F.sum("hits") / F.sum("rows")).alias("hit_rate"),
        )
    )
    score = credibility_score(
        col("avg_box_office"), col("hit_rate"), col("movie_count")
    )
    return track_records.withColumn("credibility_score", score)


def compute_median_revenues(credits: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the exact `median_box_office` for each person with a non-null name."""
    named_credits = credits.where(isnotnull("person_name"))
    credit_counts = named_credits.groupBy("movie_id", *_PERSON_KEY).agg(
        count("*").alias("times")
    )
    revenue_counts = results.groupBy("movie_id", col("revenue").alias("value")).agg(
        count("*").alias("copies")
    )
    return pooled_median(
        credit_counts, _PERSON_KEY, revenue_counts, "movie_id"
    ).withColumnRenamed("median", "median_box_office")


@dataclass(frozen=True)
class _ScoringContext:
    """Parsed credits and historical results shared by the credibility tables in a run."""

    credits: DataFrame
    results: DataFrame
    min_movies: int

    @classmethod
    def prepare(
        cls,
        tables: Tables,
        roles: list[str],
        cutoff_year: int,
        hit_rating: float,
        min_movies: int,
    ) -> Self:
        """Materialize the credits for the given roles and the historical results, so each is computed once."""
        inputs = [
            load_credits(tables, *roles),
            load_historical_results(tables, cutoff_year, hit_rating),
        ]
        return cls(*map_concurrently(tables.spark, materialize, inputs), min_movies)

    def publish(self, outputs: Outputs, role: str) -> DataFrame:
        """Write the `<role>_credibility` table and its report. Median revenue is computed for actors only."""
        credits = self.credits.where(col("credit_role") == role)
        track_records = materialize(compute_track_records(credits, self.results))
        scores = track_records.where(col("movie_count") >= self.min_movies)

        def write_report() -> None:
            metrics = collect_aggregates(
                track_records, pairs=zeroifnull(F.sum("movie_count"))
            )
            outputs.report(
                f"{role}_credibility", history_rows=self.results.count(), **metrics
            )

        def write_table() -> DataFrame:
            df = self._with_medians(scores, credits) if role == ACTOR_ROLE else scores
            return outputs.publish(f"{role}_credibility", df)

        return run_concurrently(outputs.spark, write_table, write_report)[0]

    def _with_medians(self, scores: DataFrame, credits: DataFrame) -> DataFrame:
        medians = compute_median_revenues(
            lookup_join(credits, scores.select(*_PERSON_KEY), _PERSON_KEY, "left_semi"),
            self.results,
        )
        columns = dict.fromkeys(
            [*_PERSON_KEY, "avg_box_office", "median_box_office", *scores.columns]
        )
        return scores.join(medians, _PERSON_KEY).select(*columns)


@releasing_copies()
def actor_credibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    hit_rating: float = HIT_RATING,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Score each actor with at least `min_movies` movies before the cutoff year by their revenues and ratings."""
    context = _ScoringContext.prepare(
        Tables(spark, data_dir), [ACTOR_ROLE], cutoff_year, hit_rating, min_movies
    )
    return context.publish(Outputs(spark, output_dir), ACTOR_ROLE)


@releasing_copies()
def director_credibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    hit_rating: float = HIT_RATING,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Score each director with at least `min_movies` movies before the cutoff year by their revenues and ratings."""
    context = _ScoringContext.prepare(
        Tables(spark, data_dir), [DIRECTOR], cutoff_year, hit_rating, min_movies
    )
    return context.publish(Outputs(spark, output_dir), DIRECTOR)


def compute_team_credibility(
    credits: DataFrame, actor_scores: DataFrame, director_scores: DataFrame
) -> DataFrame:
    """Aggregate the mean, max and count of cast scores and of director scores, plus actor names, per `movie_id`."""

    def select_scores(role: str, df: DataFrame) -> DataFrame:
        return df.select(
            lit(role).alias("credit_role"), *_PERSON_KEY, "credibility_score"
        )

    def build_role_aggregates(role: str, prefix: str, count_name: str) -> list[Column]:
        has_role = col("credit_role") == role
        score = when(has_role, col("credibility_score"))
        return [
            avg(score).alias(f"{prefix}_mean_credibility"),
            F.max(score).alias(f"{prefix}_max_credibility"),
            when(bool_or(has_role), count(score)).alias(count_name),
        ]

    scored_credits = lookup_join(
        credits,
        select_scores(ACTOR_ROLE, actor_scores).union(
            select_scores(DIRECTOR, director_scores)
        ),
        ["credit_role", *_PERSON_KEY],
    )
    actor_names = sort_array(
        collect_set(when(col("credit_role") == ACTOR_ROLE, col("person_name")))
    )
    return scored_credits.groupBy("movie_id").agg(
        *build_role_aggregates(ACTOR_ROLE, "cast", "cast_actors_with_score"),
        *build_role_aggregates(DIRECTOR, "director", "directors_with_score"),
        join_or_null(actor_names, ", ").alias("actors"),
    )


@releasing_copies()
def movie_credibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_year: int = CUTOFF_YEAR,
    hit_rating: float = HIT_RATING,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Compute cast and director credibility for each listed movie.

    The budget list is joined to the public catalog on title and year; a row matching several catalog IDs appears once
    per ID. Also writes the actor and director credibility tables and reports the match rate.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    listed_movies = lookup_join(
        with_catalog_key(load_listed_movies(tables)),
        load_catalog_ids(tables),
        CATALOG_KEY,
    ).drop(*CATALOG_KEY)
    movies, context = run_concurrently(
        spark,
        lambda: materialize(listed_movies),
        lambda: _ScoringContext.prepare(
            tables, [ACTOR_ROLE, DIRECTOR], cutoff_year, hit_rating, min_movies
        ),
    )
    actor_scores, director_scores = map_concurrently(
        spark, lambda role: context.publish(outputs, role), [ACTOR_ROLE, DIRECTOR]
    )
    matched_credits = lookup_join(
        context.credits, movies.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    team_scores = compute_team_credibility(
        matched_credits, actor_scores, director_scores
    )
    published = outputs.publish(
        "movie_credibility", lookup_join(movies, team_scores, "movie_id")
    )
    total_count = count("*")
    matched_count = count("movie_id")
    metrics = collect_aggregates(
        published,
        total_rows=total_count,
        matched_rows=matched_count,
        match_rate=try_divide(matched_count, total_count),
    )
    outputs.report("movie_credibility", **metrics)
    return published.select("row_id", *team_scores.columns)


def vote_weighted_ratings(
    spark: SparkSession, data_dir: str, *, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Compute each actor's and director's mean movie rating, weighted by vote count."""
    tables = Tables(spark, data_dir)
    movie_totals = (
        load_historical_results(tables, cutoff_year)
        .groupBy("movie_id")
        .agg(
            count("*").alias("rows"),
            F.sum("vote_count").alias("votes"),
            F.sum(col("vote_average") * col("vote_count")).alias("points"),
        )
    )
    return (
        lookup_join(load_credits(tables), movie_totals, "movie_id", "inner")
        .groupBy("credit_role", "person_id")
        .agg(
            F.sum("rows").alias("movie_count"),
            F.sum("votes").alias("total_votes"),
            when(F.sum("votes") > 0, F.sum("points") / F.sum("votes")).alias(
                "weighted_rating"
            ),
        )
    )


def point_in_time_credibility(
    spark: SparkSession,
    data_dir: str,
    *,
    hit_rating: float = HIT_RATING,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Score each actor and director as of each of their releases, using strictly earlier movies only.

    Unlike a score with a fixed cutoff year, this can be used as a model feature for a movie from any year without
    target leakage.
    """
    tables = Tables(spark, data_dir)
    group_keys = ["credit_role", "person_id"]
    release_totals = (
        load_catalog_results(tables, hit_rating)
        .groupBy("movie_id", "release_day")
        .agg(*_result_aggregates())
    )
    credit_counts = (
        load_credits(tables)
        .groupBy(*group_keys, "movie_id")
        .agg(count("*").alias("times"))
    )
    person_releases = materialize(
        lookup_join(credit_counts, release_totals, "movie_id", "inner")
    )
    measures = {name: col("times") * col(name) for name in ("rows", "revenue", "hits")}
    prior_totals = compute_prior_totals(
        person_releases, group_keys, "release_day", measures
    )
    prior_count = col("rows")
    score = credibility_score(
        col("revenue") / prior_count, col("hits") / prior_count, prior_count
    )
    scores = prior_totals.select(
        *group_keys,
        "release_day",
        coalesce(prior_count, lit(0)).alias("prior_count"),
        when(prior_count >= min_movies, score).alias("credibility_score"),
    )
    return lookup_join(
        person_releases.select(*group_keys, "movie_id", "release_day"),
        scores,
        [*group_keys, "release_day"],
    )
