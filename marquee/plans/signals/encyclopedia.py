"""Encyclopedia engagement signals: page views and edits of each movie's article."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_values,
    max_by,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from marquee.functions.dates import date_literal, hour_stamp_date, utc_timestamp
from marquee.functions.text import UNKNOWN, or_unknown
from marquee.operators.joins import lookup_join
from marquee.plans.signals.interest import AS_OF, WINDOW_DAYS
from marquee.plans.titles.catalog import get_catalog_table, load_us_movies
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_latest_payloads
from marquee.sources.tables import Tables

WINDOW_END = AS_OF - timedelta(days=1)

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KB per article.
SKETCH_BITS = 14

_VIEWS_SCHEMA = "items array<struct<timestamp: string, views: bigint>>"
_REVISIONS_SCHEMA = """query struct<pages: map<string, struct<
    revisions: array<struct<revid: bigint, timestamp: string, user: string, size: bigint>>>>>"""


def parse_daily_views(fetch_log: DataFrame) -> DataFrame:
    """Return `article`, `item_no`, `view_date` and `views` for each valid item in the latest page view payloads."""
    payloads = get_latest_payloads(fetch_log, "page_views", _VIEWS_SCHEMA)
    items = payloads.select(
        "request_key", posexplode("payload.items").alias("place", "item")
    )
    return items.select(
        col("request_key").alias("article"),
        (col("place") + 1).alias("item_no"),
        hour_stamp_date("item.timestamp").alias("view_date"),
        "item.views",
    ).dropna()


def page_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the page view payloads into a daily time series per article."""
    return parse_daily_views(Tables(spark, data_dir)["fetch_log"])


def page_view_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_end: date = WINDOW_END
) -> DataFrame:
    """Update the US movie catalog with total, mean and peak daily page views for the month ending on `window_end`."""
    tables = Tables(spark, data_dir)
    catalog = get_catalog_table(Outputs(spark, output_dir))
    metrics = {
        "total_views": F.sum("views"),
        "avg_daily_views": avg("views"),
        "peak_views": F.max("views"),
    }
    in_window = datediff(date_literal(window_end), "view_date").between(0, WINDOW_DAYS)
    views_per_title = (
        parse_daily_views(tables["fetch_log"])
        .where(in_window)
        .groupBy(col("article").alias("primary_title"))
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    movies = catalog.read_or_create(load_us_movies(tables)).drop(*metrics)
    updated = catalog.replace(
        lookup_join(movies, views_per_title, "primary_title").fillna(0, list(metrics))
    )
    return updated.select("tconst", *metrics)


def normalize_edits(edits: DataFrame) -> DataFrame:
    """Add the UTC `edit_date` and set hidden editors to 'Unknown'. Supports streaming DataFrames."""
    return edits.withColumns(
        {"edit_date": col("edited_at").cast("date"), "editor": or_unknown("editor")}
    )


def _count_recent_edits_per_editor(edits: DataFrame, window_end: date) -> DataFrame:
    start, end = (
        date_literal(window_end + timedelta(days)).cast("timestamp_ntz")
        for days in (-WINDOW_DAYS, 1)
    )
    recent_edits = normalize_edits(
        edits.where((col("edited_at") >= start) & (col("edited_at") < end))
    )
    return recent_edits.groupBy("article", "editor").agg(
        count_distinct("rev_id").alias("edit_count")
    )


def page_edit_summary(
    spark: SparkSession, data_dir: str, *, window_end: date = WINDOW_END
) -> DataFrame:
    """Count edits and distinct editors per article for the month ending on `window_end`."""
    edits_per_editor = _count_recent_edits_per_editor(
        Tables(spark, data_dir)["page_edits"], window_end
    )
    return edits_per_editor.groupBy("article").agg(
        F.sum("edit_count").alias("edit_count"),
        count("*").alias("unique_editors"),
        (F.sum("edit_count") / WINDOW_DAYS).alias("edits_per_day"),
    )


def top_editors(
    spark: SparkSession, data_dir: str, *, window_end: date = WINDOW_END, top: int = 10
) -> DataFrame:
    """Rank the most active editors of each article for the month ending on `window_end`."""
    edits_per_editor = _count_recent_edits_per_editor(
        Tables(spark, data_dir)["page_edits"], window_end
    )
    rank = row_number().over(
        Window.partitionBy("article").orderBy(desc("edit_count"), "editor")
    )
    ranked = edits_per_editor.select(
        "article", rank.alias("editor_rank"), "editor", "edit_count"
    )
    return ranked.where(col("editor_rank") <= top)


def daily_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the revisions of each article per UTC day."""
    edits = normalize_edits(Tables(spark, data_dir)["page_edits"])
    return edits.groupBy("article", "edit_date").agg(
        count_distinct("rev_id").alias("edit_count")
    )


def approx_editor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct editors per article in a single shuffle, using mergeable HyperLogLog sketches."""
    # Hash the editor names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("editor"), SKETCH_BITS)
    return (
        normalize_edits(Tables(spark, data_dir)["page_edits"])
        .groupBy("article")
        .agg(
            hll_sketch_estimate(sketch).alias("approx_editors"),
            F.min("edit_date").alias("first_edit_date"),
            F.max("edit_date").alias("last_edit_date"),
        )
    )


def parse_revisions(fetch_log: DataFrame) -> DataFrame:
    """Parse the latest revision payloads, keeping each revision's first occurrence in its highest `fetch_id`."""
    pages = map_values("payload.query.pages")
    entries = get_latest_payloads(fetch_log, "revisions", _REVISIONS_SCHEMA).select(
        "request_key",
        "fetch_id",
        posexplode(flatten(array_compact(pages["revisions"]))).alias("place", "entry"),
    )
    revisions = entries.select(
        col("entry.revid").alias("rev_id"),
        col("request_key").alias("article"),
        utc_timestamp("entry.timestamp").alias("edited_at"),
        col("entry.user").alias("editor"),
        col("entry.size").alias("size_bytes"),
        struct("fetch_id", -col("place")).alias("precedence"),
    ).dropna(subset=["rev_id", "edited_at"])
    preferred_record = max_by(
        struct("article", "edited_at", "editor", "size_bytes"), "precedence"
    )
    return (
        revisions.groupBy("rev_id")
        .agg(preferred_record.alias("winner"))
        .select("rev_id", "winner.*")
    )


def revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new crawled revisions to the merged edits table. Existing revisions are never updated or duplicated."""

    def prepare_for_write(edits: DataFrame, is_new: bool) -> DataFrame:
        return edits.fillna({"editor": UNKNOWN, "size_bytes": 0}).withColumn(
            "is_new", lit(is_new)
        )

    tables = Tables(spark, data_dir)
    target_table = Outputs(spark, output_dir).table("merged_edits")
    existing_revisions = target_table.read_or_create(
        prepare_for_write(tables["page_edits"].distinct(), is_new=False)
    )
    new_revisions = parse_revisions(tables["fetch_log"]).join(
        existing_revisions, "rev_id", "left_anti"
    )
    target_table.append(prepare_for_write(new_revisions, is_new=True))
    return target_table.read()
