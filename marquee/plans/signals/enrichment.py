"""Four-stage enrichment of the budget list. Each stage is checkpointed and can be disabled or resumed."""

import hashlib
import logging
from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marquee.operators.joins import lookup_join
from marquee.plans.signals.interest import AS_OF, with_interest
from marquee.plans.signals.review_cutoffs import (
    CUTOFF,
    get_reviews_before_cutoff,
    with_stop_id,
)
from marquee.plans.signals.review_vectors import with_review_components
from marquee.plans.titles.matching import (
    load_listed_movies,
    with_crew_names,
    with_title_id,
)
from marquee.sources.outputs import Outputs, RowCountError
from marquee.sources.scratch import materialize, releasing_copies
from marquee.sources.tables import MissingInputError, Tables

log = logging.getLogger(__name__)

# Stages in execution order, mapped to their raw input tables.
STAGE_INPUTS = {
    "titles": ("title_basics", "title_crew", "name_basics"),
    "interest": ("search_interest",),
    "reviews": ("user_reviews",),
    "components": ("user_reviews",),
}
STAGES = tuple(STAGE_INPUTS)

# The only stage that can fail without failing the job.
OPTIONAL_STAGE = "components"

_RESULT_COLUMNS = {
    "row_id": "bigint",
    "tconst": "string",
    "director_names": "string",
    "writer_names": "string",
    "interest_average": "double",
    "review_count": "bigint",
    "review_pca": "array<double>",
}


def _with_review_count(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    movies = materialize(with_stop_id(movies, reviews))
    cutoff_counts = (
        get_reviews_before_cutoff(movies, reviews.select("review_id", "tconst"))
        .groupBy(*CUTOFF)
        .count()
    )
    running_total = F.sum("count").over(Window.partitionBy("tconst").orderBy("stop_id"))
    return lookup_join(
        movies,
        cutoff_counts.select(*CUTOFF, running_total.alias("review_count")),
        CUTOFF,
    ).fillna(0, "review_count")


def _run_stage(stage: str, movies: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    def require_column(column: str, upstream_stage: str) -> None:
        if column not in movies.columns:
            raise MissingInputError(
                f"Stage '{stage}' needs stage '{upstream_stage}', which is neither on nor saved"
            )

    if stage == "titles":
        return with_crew_names(with_title_id(movies, tables), "row_id", tables)
    if stage == "interest":
        return with_interest(movies, col("title"), tables["search_interest"], as_of)
    if stage == "reviews":
        require_column("tconst", "titles")
        return _with_review_count(movies, tables["user_reviews"])
    require_column("stop_id", "reviews")
    return with_review_components(movies, tables["user_reviews"])


def _read_lineage(checkpoint: DataFrame) -> dict[str, str]:
    """Return a checkpoint's lineage metadata: its own `version` and the `upstream` version it was built from."""
    return checkpoint.schema["row_id"].metadata


def _compute_version_hash(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


@releasing_copies()
def staged_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stages: Sequence[str] = STAGES,
    row_limit: int | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Add title ids, crew names, search interest, review counts and review PCA features to the budget list.

    Only the listed `stages` run, and each checkpoints to the table `enrichment_<stage>`. A stage is skipped if its
    input files, settings and upstream table are unchanged, so an interrupted run resumes where it left off. A disabled
    stage falls back to its checkpoint, unless an earlier stage is enabled or has made that checkpoint stale; missing
    rows raise `RowCountError`. If the last stage fails, the failure is reported and `review_pca` is null.

    `row_limit` restricts a trial run to the lowest row ids. Trial runs write to `enrichment_<stage>_first_<limit>`, so
    a full run never reads their checkpoints.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    tables.require(
        "movie_budgets",
        *sorted({name for stage in stages for name in STAGE_INPUTS[stage]}),
    )

    def apply_row_limit(df: DataFrame) -> DataFrame:
        return df if row_limit is None else df.orderBy("row_id").limit(row_limit)

    suffix = "" if row_limit is None else f"_first_{row_limit}"
    get_input_version = cache(tables.version)
    movies, version = apply_row_limit(load_listed_movies(tables)), None
    upstream_enabled, completed_stages, failures = False, [], {}
    for stage in STAGES:
        stage_table, full_table = outputs.table(
            f"enrichment_{stage}{suffix}"
        ), outputs.table(f"enrichment_{stage}")
        if stage not in stages:
            checkpoints = (
                table.read()
                for table in (stage_table, full_table)
                if not upstream_enabled and table.exists()
            )
            checkpoint = next(
                (df for df in checkpoints if _read_lineage(df)["upstream"] == version),
                None,
            )
            if checkpoint is not None:
                if missing_count := movies.join(
                    checkpoint, "row_id", "left_anti"
                ).count():
                    raise RowCountError(
                        f"The saved table of stage '{stage}' lacks {missing_count} rows; run that stage"
                    )
                movies, version = (
                    apply_row_limit(checkpoint),
                    _read_lineage(checkpoint)["version"],
                )
            continue

        input_versions = [get_input_version(name) for name in STAGE_INPUTS[stage]]
        expected_version, upstream_enabled = (
            _compute_version_hash(
                stage,
                version or get_input_version("movie_budgets"),
                input_versions,
                row_limit,
                as_of,
            ),
            True,
        )
        try:
            if (
                not stage_table.exists()
                or _read_lineage(stage_table.read())["version"] != expected_version
            ):
                lineage = {"version": expected_version, "upstream": version}
                stage_table.replace(
                    _run_stage(stage, movies, tables, as_of).withMetadata(
                        "row_id", lineage
                    )
                )
        except Exception as error:
            if stage != OPTIONAL_STAGE:
                raise
            log.exception(
                "Stage '%s' failed; the earlier stages' tables are intact", stage
            )
            failures[stage] = repr(error)
        else:
            movies, version = stage_table.read(), expected_version
            completed_stages.append(stage)

    outputs.report("staged_enrichment", finished=completed_stages, failures=failures)
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in _RESULT_COLUMNS.items()
        if name not in movies.columns
    }
    return movies.withColumns(missing_columns).select(*_RESULT_COLUMNS)
