"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from marquee.jobs import JOBS
from marquee.plans.hits.master import load_movie_metrics
from marquee.plans.titles.catalog import load_us_movies
from marquee.sources.tables import Tables
from marquee.streaming.interest import recompute_changed_windows
from tests.support import brute_force
from tests.support.compare import assert_same_rows


@pytest.fixture
def explain(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name, parser",
    [
        ("box_office_financials", "ArrowEvalPython"),
        ("movie_page_facts", "ArrowEvalPython"),
        ("movie_page_credits", "ArrowEvalPython"),
        ("movie_page_financials", "ArrowEvalPython"),
        ("complete_page_reviews", "ArrowEvalPython"),
        ("page_view_series", "from_json"),
        ("preferred_release_dates", "from_json"),
    ],
)
def test_filters_are_pushed_down_and_bodies_are_parsed_once(
    spark, datasets, explain, name, parser
):
    plan = explain(JOBS[name](spark, datasets["sample"]))
    assert "EqualTo(kind," in plan and "EqualTo(http_status,200)" in plan
    assert plan.count(parser) == 1


def test_regular_credit_lists_bypass_python_udf(spark, datasets, explain):
    regular_plan, irregular_plan = explain(
        JOBS["credit_rows"](spark, datasets["sample"])
    ).split("FileScan")[:2]
    assert (
        "from_json" in regular_plan
        and "Python" not in regular_plan
        and "ArrowEvalPython" in irregular_plan
    )


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_regression_dataset_parses_find_responses_once_and_is_reusable(
    spark, datasets, outputs, written_plans
):
    JOBS["regression_dataset"](spark, datasets["odd"], outputs.folder)
    assert "".join(written_plans).count("EqualTo(kind,find)") == 1
    assert_same_rows(
        JOBS["name_tfidf"](spark, outputs.folder),
        brute_force.name_tfidf(datasets["odd"]),
    )


@pytest.mark.parametrize(
    "name, scans", [("box_office_collect", 2), ("financials_backfill", 3)]
)
def test_batches_respect_batch_size_without_rescanning_input(
    spark, datasets, outputs, written_plans, name, scans
):
    expected = getattr(brute_force, name)(datasets["odd"])
    batch_size = (len(expected) - 1) // 8
    assert_same_rows(
        JOBS[name](spark, datasets["odd"], outputs.folder, batch_size=batch_size),
        expected,
    )
    assert "".join(written_plans).count("fetch_log.parquet") == scans
    row_counts = [
        pq.read_table(folder).num_rows for folder in Path(outputs.folder).glob("*/0*")
    ]
    assert len(row_counts) > 8 and max(row_counts) == batch_size


def test_catalog_scans_use_predicate_pushdown_and_column_pruning(
    spark, datasets, explain
):
    plan = explain(load_us_movies(Tables(spark, datasets["sample"])).select("tconst"))
    assert "EqualTo(title_type,movie)" in plan and "EqualTo(region_code,US)" in plan
    assert "ReadSchema: struct<title_id:string,region_code:string>" in plan


def test_top_editors_applies_window_group_limit_before_shuffle(
    spark, datasets, explain
):
    plan = explain(JOBS["top_editors"](spark, datasets["sample"]))
    assert "GreaterThanOrEqual(edited_at" in plan
    assert "row_number(), 10, Partial" in plan


def test_single_keyword_batch_reads_only_its_bucket(spark, outputs, explain):
    period_df = spark.sql(
        "SELECT 7 AS bucket, 'One' AS keyword, 1L AS period, array(1L) AS slots"
    )
    movie_df = spark.sql(
        "SELECT 7 AS bucket, 1L AS row_id, 'One' AS title, DATE '1970-02-05' AS release_day"
    )
    periods_table = outputs.table("periods")
    for _ in range(2):
        periods_table.upsert(period_df, ["bucket", "keyword", "period"])
    scans = explain(
        recompute_changed_windows(
            period_df, outputs.publish("movies", movie_df), periods_table
        )
    ).split("FileScan")[1:]
    assert len(scans) == 3
    for scan in scans:
        assert (
            "EqualTo(bucket,7)"
            in scan.partition("PushedFilters")[2].partition("ReadSchema")[0]
        )


def test_interest_windows_avoid_range_join(spark, datasets, explain, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain(load_movie_metrics(Tables(spark, datasets["sample"])))
    assert not any(
        operator in plan
        for operator in ("NestedLoop", "Cartesian", "Broadcast", "SinglePartition")
    )
