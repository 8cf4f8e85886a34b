"""Daily edit activity per article, from a stream with duplicate and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, max_by, struct, zeroifnull

from marquee.operators.small_tables import explode_named_entries
from marquee.plans.signals.encyclopedia import normalize_edits
from marquee.sources.outputs import Outputs
from marquee.sources.tables import Tables
from marquee.streaming.repeats import deduplicate
from marquee.streaming.running import run_updates

TABLE = "live_edit_activity"

_ARTICLE_DAY_KEY = ("article", "edit_date")


def aggregate_edit_activity(edits: DataFrame) -> DataFrame:
    """Compute `edit_count`, exact `unique_editors` and `last_size` per article and day.

    Each edit is exploded into a revision row and an editor row. Deduplicating these turns both distinct counts into
    plain counts, so a busy day's editors are distributed across the state store instead of held in a single set.
    """
    entries = {
        "revision": {"name": col("rev_id").cast("string")},
        "editor": {"name": col("editor")},
    }
    exploded = normalize_edits(edits).select(
        *_ARTICLE_DAY_KEY,
        "edited_at",
        "rev_id",
        "size_bytes",
        explode_named_entries("seen", entries),
    )
    return (
        deduplicate(exploded, [*_ARTICLE_DAY_KEY, "seen", "name"])
        .groupBy(*_ARTICLE_DAY_KEY)
        .agg(
            count_if(col("seen") == "revision").alias("edit_count"),
            count_if(col("seen") == "editor").alias("unique_editors"),
            zeroifnull(max_by("size_bytes", struct("edited_at", "rev_id"))).alias(
                "last_size"
            ),
        )
    )


def stream_edit_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream page edits and upsert each article's daily edit count, unique editor count and end-of-day size."""
    outputs = Outputs(spark, output_dir)
    table = outputs.table(TABLE)
    activity = aggregate_edit_activity(
        Tables(spark, data_dir).stream("page_edits", files_per_batch)
    )
    run_updates(
        activity,
        lambda batch_df: table.upsert(batch_df, _ARTICLE_DAY_KEY),
        outputs,
        TABLE,
        every,
    )
    return table.read()
