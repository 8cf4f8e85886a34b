"""Parse knowledge graph responses: lists of bindings that map query variables to string values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    get,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    posexplode,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from marquee.functions.numbers import to_number
from marquee.plans.titles.catalog import get_catalog_table, load_us_movies
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_latest_payloads
from marquee.sources.tables import Tables

# Maps each array column of a movie record to the query variable that populates it.
LIST_VARIABLES = {
    "actors": "actorLabel",
    "directors": "directorLabel",
    "companies": "companyLabel",
    "genres": "genreLabel",
    "age_ratings": "ratingLabel",
}
PREFERRED_PLACE = "united states"


def _parse_graph_responses(
    fetch_log: DataFrame, kind: str, variables: Iterable[str]
) -> DataFrame:
    binding_fields = ", ".join(
        f"`{variable}`: struct<value: string>" for variable in variables
    )
    payloads = get_latest_payloads(
        fetch_log, kind, f"results struct<bindings: array<struct<{binding_fields}>>>"
    )
    payload_cols = "payload.results.bindings", isnull("payload").alias("is_unreadable")
    return payloads.select(
        col("request_key").alias("tconst"), "fetched_at", "fetch_id", *payload_cols
    )


def _binding_values(variable: str) -> Column:
    """Return a variable's non-null values in binding order, or an empty array if there are none."""
    return coalesce(array_compact(col("bindings")[variable]["value"]), array())


def parse_graph_casts(fetch_log: DataFrame) -> DataFrame:
    """Return `tconst` and `cast_members` for each title queried in the knowledge graph."""
    responses = _parse_graph_responses(
        fetch_log, "graph_facts", [LIST_VARIABLES["actors"]]
    )
    return responses.select(
        "tconst", _binding_values(LIST_VARIABLES["actors"]).alias("cast_members")
    )


def with_cast_members(movies: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add or replace `cast_members` in a DataFrame with one row per `tconst`."""
    joined = movies.drop("cast_members").join(
        parse_graph_casts(fetch_log), "tconst", "left"
    )
    return joined.withColumn("cast_members", coalesce("cast_members", array()))


def graph_money(fetch_log: DataFrame) -> DataFrame:
    """Return the maximum `budget` and maximum `revenue` across the bindings of each `tconst`."""
    amount_cols = ("budget", "revenue")
    max_amounts = [
        array_max(transform(_binding_values(name), to_number)).alias(name)
        for name in amount_cols
    ]
    return _parse_graph_responses(fetch_log, "graph_money", amount_cols).select(
        "tconst", *max_amounts
    )


def graph_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's budget and revenue from the knowledge graph, resolving conflicts by taking the maximum."""
    return graph_money(Tables(spark, data_dir)["fetch_log"])


def graph_facts_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per US movie from the knowledge graph: people, companies, genres, ratings and key figures.

    Array columns keep all values; scalar columns take the first. Movies with an unparseable response get an empty
    record and are listed in `graph_facts_problems`.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    responses = _parse_graph_responses(
        tables["fetch_log"],
        "graph_facts",
        [*LIST_VARIABLES.values(), "budget", "date", "runtime"],
    )
    records = (
        load_us_movies(tables)
        .join(responses, "tconst", "left")
        .select(
            "tconst",
            *(
                _binding_values(variable).alias(name)
                for name, variable in LIST_VARIABLES.items()
            ),
            to_number(get(_binding_values("budget"), 0)).alias("budget"),
            nullif(substring(get(_binding_values("date"), 0), 1, 10), lit("")).alias(
                "release_date"
            ),
            to_number(get(_binding_values("runtime"), 0))
            .try_cast("int")
            .alias("runtime_minutes"),
            coalesce("is_unreadable", lit(False)).alias("is_unreadable"),
        )
    )
    published = outputs.publish("graph_facts", records)
    errors = outputs.publish(
        "graph_facts_problems", published.where("is_unreadable").select("tconst")
    )
    outputs.report("graph_facts_collect", unreadable_payloads=errors.count())
    return published.drop("is_unreadable")


def cast_members_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the knowledge graph's cast list to the stored table of US movies, keeping its other columns."""
    tables = Tables(spark, data_dir)
    catalog = get_catalog_table(Outputs(spark, output_dir))
    updated = catalog.replace(
        with_cast_members(
            catalog.read_or_create(load_us_movies(tables)), tables["fetch_log"]
        )
    )
    return updated.select("tconst", "primary_title", "start_year", "cast_members")


def preferred_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate release dates across batches, keeping each title's last received US date, else its first received."""
    batches = _parse_graph_responses(
        Tables(spark, data_dir)["fetch_log"],
        "graph_dates",
        ["tconst", "releaseDate", "placeLabel"],
    )
    dates = batches.select(
        "fetched_at", "fetch_id", posexplode("bindings").alias("place", "binding")
    ).select(
        col("binding.tconst.value").alias("tconst"),
        substring_index("binding.releaseDate.value", "T", 1).alias("date"),
        (lower("binding.placeLabel.value") == PREFERRED_PLACE).alias("is_us"),
        struct("fetched_at", "fetch_id", "place").alias("received"),
    )
    last_us_date = max_by("date", when(col("is_us"), col("received")))
    return (
        dates.dropna(subset=["tconst", "date"])
        .groupBy("tconst")
        .agg(
            coalesce(last_us_date, min_by("date", "received")).alias("release_date"),
            last_us_date.isNotNull().alias("is_us_date"),
        )
    )
