"""Feature engineering for the hit classifiers. All model inputs are known before a movie's release."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    size,
    transform,
)

from marquee.functions.dates import is_holiday, is_summer
from marquee.functions.numbers import flag, outlier_fences
from marquee.functions.text import items, or_unknown
from marquee.models.classifiers import LabeledDataset
from marquee.operators.encoding import CategoryIndexer, one_hot
from marquee.operators.joins import lookup_join
from marquee.operators.quantiles import exact_quantiles, overall_quantiles
from marquee.operators.small_tables import create_small_df
from marquee.plans.hits.master import (
    load_cleaned_movies,
    genres,
    hit_split,
    primary_genre,
    tracked_figures,
    load_tables_with_budgets,
)
from marquee.plans.signals.interest import AS_OF
from marquee.session import run_concurrently
from marquee.sources.files import Location
from marquee.sources.outputs import Output, Outputs
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import Tables

# Features that count the items of a list column.
COUNT_FEATURES = {
    "genre_count": "genre",
    "country_count": "production_countries",
    "language_count": "languages",
    "num_production_companies": "production_companies",
}
ENCODED_FEATURES = ("creative_type_encoded", "primary_genre_encoded")
GENRE_PREFIX = "genre_"

# Kept in the feature table for exploration. Never a model input: it is known only after release (target leakage).
OUTCOME_FEATURE = "log_worldwide_gross"


@dataclass(frozen=True)
class RuntimeImputer:
    """Imputes missing runtimes with the genre median (else the global median) and caps outliers at the IQR fences."""

    medians: DataFrame
    overall: float | None
    quartiles: Sequence[float | None] = ()

    @classmethod
    def learn(cls, movies: DataFrame) -> Self:
        """Fit the runtime medians and quartiles on cleaned movies."""
        runtime = col("runtime_minutes")
        weight = col("count")
        histogram = materialize(
            movies.groupBy(primary_genre().alias("_genre"), runtime).count()
        )
        medians, [global_median] = run_concurrently(
            movies.sparkSession,
            lambda: materialize(
                exact_quantiles(
                    histogram, ["_genre"], runtime, {"_median": 0.5}, weight=weight
                )
            ),
            lambda: overall_quantiles(histogram, runtime, [0.5], weight),
        )
        imputed = cls(medians, global_median)._filled(histogram)
        return cls(
            medians,
            global_median,
            overall_quantiles(imputed, col("runtime_filled"), [0.25, 0.75], weight),
        )

    def _filled(self, df: DataFrame) -> DataFrame:
        imputed = coalesce("runtime_minutes", "_median", lit(self.overall)).cast(
            "double"
        )
        return (
            lookup_join(df, self.medians, "_genre")
            .withColumn("runtime_filled", imputed)
            .drop("_genre", "_median")
        )

    def apply(self, movies: DataFrame) -> DataFrame:
        """Add `runtime_filled` and `runtime_capped` to cleaned movies."""
        lower, upper = outlier_fences(
            *(lit(quartile).cast("double") for quartile in self.quartiles)
        )
        imputed = self._filled(movies.withColumn("_genre", primary_genre()))
        return imputed.withColumn(
            "runtime_capped", least(greatest("runtime_filled", lower), upper)
        )


def _category_lists() -> dict[str, Column]:
    return {
        "primary_genres": array(primary_genre()),
        "creative_types": array(or_unknown("creative_type")),
        "genres": genres(),
    }


@dataclass(frozen=True)
class CategoryEncoder:
    """Gives primary genre and creative type an ordinal code each, -1 if unseen, and every known genre a flag."""

    codes: CategoryIndexer

    @classmethod
    def learn(cls, movies: DataFrame) -> Self:
        """Fit the category indexer on cleaned movies."""
        array_cols = _category_lists()
        return cls(CategoryIndexer(movies.withColumns(array_cols), list(array_cols)))

    def apply(self, movies: DataFrame) -> DataFrame:
        """Add `primary_genre_encoded`, `creative_type_encoded` and `genre_flags` to cleaned movies."""
        array_cols = _category_lists()
        encodings = {
            "primary_genre_encoded": col("primary_genres")[0],
            "creative_type_encoded": col("creative_types")[0],
            "genre_flags": one_hot("genres", self.codes.count("genres")),
        }
        return (
            self.codes.encode(movies.withColumns(array_cols), "row_id")
            .withColumns(encodings)
            .drop(*array_cols)
        )


@dataclass(frozen=True)
class FeaturePreprocessor:
    """All fitted preprocessing state. It is saved with a model so that new data does not change existing scores."""

    runtimes: RuntimeImputer
    categories: CategoryEncoder

    @classmethod
    def learn(cls, movies: DataFrame) -> Self:
        """Fit the runtime imputer and the category encoder on cleaned movies."""
        tasks = partial(RuntimeImputer.learn, movies), partial(
            CategoryEncoder.learn, movies
        )
        return cls(*run_concurrently(movies.sparkSession, *tasks))

    def apply(self, movies: DataFrame) -> DataFrame:
        """Add the capped runtime and the category codes to cleaned movies."""
        return self.categories.apply(self.runtimes.apply(movies))

    def save(self, path: str) -> None:
        """Write the fitted state to the directory at `path`."""
        self.runtimes.medians.write.parquet(f"{path}/runtime_medians")
        self.categories.codes.table().write.parquet(f"{path}/category_codes")
        stats = {
            "overall": self.runtimes.overall,
            "quartiles": list(self.runtimes.quartiles),
        }
        Location(self.runtimes.medians.sparkSession, f"{path}/runtimes.json").create(
            json.dumps(stats)
        )

    @classmethod
    def load(cls, output: Output) -> Self:
        """Load a fitted preprocessor from an output's directory."""
        spark, path = output.spark, output.require()[-1]
        stats = json.loads(Location(spark, f"{path}/runtimes.json").read_text())
        indexer = CategoryIndexer.from_table(
            spark.read.parquet(f"{path}/category_codes"), list(_category_lists())
        )
        return cls(
            RuntimeImputer(spark.read.parquet(f"{path}/runtime_medians"), **stats),
            CategoryEncoder(indexer),
        )


def numeric_features() -> dict[str, Column]:
    """Return the numeric and binary feature expressions, which require prior grosses and a capped runtime."""
    return {
        "release_year": col("release_year"),
        "release_month": col("release_month"),
        "log_budget": log("budget"),
        OUTCOME_FEATURE: log1p("worldwide_gross"),
        "log_interest": log1p("interest_average"),
        "director_avg_gross": log1p("director_prior_gross"),
        "writer_avg_gross": log1p("writer_prior_gross"),
        "runtime_minutes": col("runtime_capped"),
        "is_summer_release": flag(is_summer(col("release_month"))),
        "is_holiday_release": flag(is_holiday(col("release_month"))),
        "is_franchise": flag(isnotnull("franchise")),
        "is_english": flag(array_contains(items("languages"), "English")),
        **{name: size(items(column)) for name, column in COUNT_FEATURES.items()},
    }


def prepare_movies(
    tables: Tables, as_of: date = AS_OF
) -> tuple[DataFrame, FeaturePreprocessor]:
    """Return the preprocessed movies with all feature source columns, along with the fitted preprocessor."""
    tasks = partial(tracked_figures, tables, as_of), partial(
        FeaturePreprocessor.learn, load_cleaned_movies(tables)
    )
    movies, preprocessor = run_concurrently(tables.spark, *tasks)
    return preprocessor.apply(movies), preprocessor


def build_feature_table(movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ID, split, label, features, `genres` array and any `extra_cols` from preprocessed movies."""
    numeric_cols = [expr.alias(name) for name, expr in numeric_features().items()]
    feature_cols = [
        *numeric_cols,
        *ENCODED_FEATURES,
        "genre_flags",
        genres().alias("genres"),
    ]
    return movies.select(
        "row_id", hit_split(), "success_class", *feature_cols, *extra_cols
    )


def to_examples(df: DataFrame, *extra_cols: str) -> LabeledDataset:
    """Convert `build_feature_table` output to a classifier dataset, with a `genre_<name>` flag per genre."""
    input_names = [
        name
        for name in (*numeric_features(), *ENCODED_FEATURES)
        if name != OUTCOME_FEATURE
    ]
    inputs = array(*input_names).cast("array<double>").alias("inputs")
    flags = transform("genres", lambda genre: concat(lit(GENRE_PREFIX), genre)).alias(
        "flags"
    )
    return LabeledDataset(
        df.select("row_id", "split", "success_class", *extra_cols, inputs, flags),
        input_names,
    )


def runtime_impute_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing runtimes with the genre median and cap outliers at the IQR fences."""
    movies = load_cleaned_movies(Tables(spark, data_dir))
    original = col("runtime_minutes").alias("runtime_original")
    return (
        RuntimeImputer.learn(movies)
        .apply(movies)
        .select("row_id", original, "runtime_filled", "runtime_capped")
    )


@releasing_copies()
def category_encodings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode genres and creative type as numbers. The table `category_codes` tells what each code and flag means."""
    movies = load_cleaned_movies(Tables(spark, data_dir))
    outputs = Outputs(spark, output_dir)
    encoder = CategoryEncoder.learn(movies)
    outputs.publish("category_codes", encoder.codes.table())
    encoded = encoder.apply(movies.select("row_id", "genre", "creative_type"))
    columns = [
        "row_id",
        primary_genre(),
        "primary_genre_encoded",
        "creative_type_encoded",
        "genre_flags",
    ]
    return outputs.publish("category_encodings", encoded.select(*columns))


@releasing_copies()
def hit_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    budgets: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each listed movie's features, label and split, plus the `model_inputs` table of feature names.

    The classifier and tuning jobs can use this job's output directory as their input to avoid recomputing features.
    `budgets` names a table in `output_dir` to use in place of the raw budget table, such as `completed_budgets`.
    """
    outputs = Outputs(spark, output_dir)
    movies, preprocessor = prepare_movies(
        load_tables_with_budgets(data_dir, outputs, budgets), as_of
    )

    def save_preprocessor() -> None:
        with outputs.output("feature_preparation").new_folder() as path:
            preprocessor.save(path)

    def publish_input_names() -> None:
        names = to_examples(build_feature_table(movies)).names
        genre_codes = preprocessor.categories.codes.table().where(
            col("category") == "genres"
        )
        flags = genre_codes.select(
            col("code") + len(names), concat(lit(GENRE_PREFIX), "value")
        )
        outputs.publish(
            "model_inputs",
            create_small_df(spark, enumerate(names), "place int, name string").union(
                flags
            ),
        )

    publish_features = partial(
        outputs.publish, "hit_features", build_feature_table(movies)
    )
    return run_concurrently(
        spark, publish_features, save_preprocessor, publish_input_names
    )[0].drop("genres")
