"""Tests for stage selection, saved stage outputs and restarts in the staged enrichment job."""

from datetime import date

import pytest

from marquee.plans.signals import enrichment
from marquee.plans.signals.enrichment import staged_enrichment
from marquee.plans.signals.sql import PRERELEASE_REVIEW_TEXTS_SQL, RELEASE_INTEREST_SQL
from marquee.plans.titles.sql import BUDGET_TITLE_MATCH_SQL
from marquee.sources.outputs import RowCountError
from marquee.sources.tables import MissingInputError
from tests.support.compare import assert_same_rows, index_by_key, run_sql
from tests.support.laws import assert_principal_components
from tests.support.tables import CRAWL_START, append_table_file, make_us_title_tables


def fail(*_):
    raise RuntimeError("stopped")


@pytest.fixture
def data_dir(tables) -> str:
    return tables(
        movie_budgets=[
            {"row_id": row_id, "title": "One", "release_date": "1980-01-02"}
            for row_id in (3, 1, 2)
        ],
        search_interest=[
            {
                "keyword": "One",
                "interest_date": date(1980, 1, 1),
                "interest": 8,
                "fetched_at": CRAWL_START,
            }
        ],
        **make_us_title_tables(t1="One"),
    )


def test_full_run_and_rerun_from_saved_tables_match_reference_sql(
    spark, datasets, outputs
):
    expected = run_sql(
        f"""SELECT row_id, tconst, director_names, writer_names, interest_average, review_count
        FROM ({BUDGET_TITLE_MATCH_SQL}) JOIN ({RELEASE_INTEREST_SQL}) USING (row_id)
        JOIN (SELECT row_id, review_count FROM ({PRERELEASE_REVIEW_TEXTS_SQL})) USING (row_id)""",
        datasets["odd"],
    )
    for stages in (enrichment.STAGES, ["components"]):
        result = staged_enrichment(
            spark, datasets["odd"], outputs.folder, stages=stages
        )
        assert_same_rows(result.drop("review_pca"), expected)
        assert_principal_components(result, datasets["odd"])


def test_rerunning_upstream_stage_invalidates_downstream_tables(
    spark, data_dir, outputs
):
    first_run_df = staged_enrichment(
        spark, data_dir, outputs.folder, stages=["titles", "interest"]
    )
    assert index_by_key(first_run_df, "row_id", "interest_average") == {
        1: 8,
        2: 8,
        3: 8,
    }
    rerun_df = staged_enrichment(
        spark, data_dir, outputs.folder, stages=["titles"], row_limit=2
    )
    assert index_by_key(rerun_df, "row_id", "interest_average") == {1: None, 2: None}


def test_interrupted_run_resumes_and_last_stage_failure_is_non_fatal(
    spark, data_dir, outputs, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(enrichment, "with_interest", fail)
        staged_enrichment(spark, data_dir, outputs.folder)

    monkeypatch.setattr(enrichment, "with_title_id", fail)
    monkeypatch.setattr(enrichment, "with_review_components", fail)
    result = staged_enrichment(spark, data_dir, outputs.folder)
    assert sorted(result.collect()) == [
        (row_id, "t1", None, None, 8, 0, None) for row_id in (1, 2, 3)
    ]
    assert (
        "stopped"
        in outputs.document("staged_enrichment_report").read()["failures"]["components"]
    )
    assert outputs.table("enrichment_reviews").read().count() == 3


def test_row_limited_run_does_not_truncate_later_full_runs(spark, data_dir, outputs):
    def run(**options) -> list[int]:
        return sorted(
            index_by_key(
                staged_enrichment(spark, data_dir, outputs.folder, **options), "row_id"
            )
        )

    assert run(stages=["titles"]) == [1, 2, 3]
    assert run(stages=["titles"], row_limit=1) == [1]
    assert run(stages=["interest", "reviews"]) == [1, 2, 3]
    assert run(stages=["reviews"], row_limit=2) == [1, 2]
    append_table_file(data_dir, "movie_budgets", [{"row_id": 4}])
    with pytest.raises(RowCountError, match="'titles' lacks 1 rows"):
        run(stages=["interest"])


def test_rerun_after_last_stage_failure_picks_up_changed_inputs(
    spark, data_dir, outputs, monkeypatch
):
    monkeypatch.setattr(enrichment, "with_review_components", fail)
    staged_enrichment(spark, data_dir, outputs.folder)
    interest_row = {
        "keyword": "One",
        "interest_date": date(1980, 1, 2),
        "interest": 2,
        "fetched_at": CRAWL_START,
    }
    append_table_file(data_dir, "search_interest", [interest_row])
    monkeypatch.setattr(enrichment, "with_title_id", fail)
    assert (
        index_by_key(
            staged_enrichment(spark, data_dir, outputs.folder),
            "row_id",
            "interest_average",
        )[1]
        == 5
    )


def test_inputs_are_validated_before_any_stage_runs(spark, data_dir, tmp_path):
    with pytest.raises(MissingInputError, match="movie_budgets, search_interest"):
        staged_enrichment(spark, str(tmp_path), stages=["interest"])
    with pytest.raises(MissingInputError, match="needs stage 'titles'"):
        staged_enrichment(spark, data_dir, stages=["reviews"])
    with pytest.raises(ValueError, match="Unknown stages"):
        staged_enrichment(spark, data_dir, stages=["posters"])
