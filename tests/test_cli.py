"""Tests for the command-line interface."""

import csv
from datetime import date
from pathlib import Path

import pytest

from marquee import cli
from marquee.jobs import JOBS
from marquee.models.classifiers import (
    BoostingParams,
    DecisionTreeParams,
    RandomForestParams,
)
from marquee.plans.hits.classifiers import ModelSettings
from tests.support.tables import CRAWL_START


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_and_describe_print_jobs_and_options(capsys):
    assert cli.main(["list"]) == cli.main(["describe", "top_editors"]) == 0
    stdout = capsys.readouterr().out
    assert (
        all(name in stdout for name in JOBS) and "--set window_end=2025-12-31" in stdout
    )


def test_parse_options_casts_values_to_type_of_default():
    overrides = [
        "tree_counts=[1, 2]",
        "as_of=2020-01-02",
        'settings={"n_trees": 1, "max_depth": 9}',
    ]
    expected = {
        "tree_counts": [1, 2],
        "as_of": date(2020, 1, 2),
        "settings": BoostingParams(n_trees=1, max_depth=9),
    }
    assert cli.parse_options(JOBS["validation_curve"], overrides) == expected
    for invalid_override in ("colour=red", "tree_counts=many", "settings=deep"):
        with pytest.raises(ValueError):
            cli.parse_options(JOBS["validation_curve"], [invalid_override])


def test_parse_options_overrides_only_specified_nested_field():
    options = cli.parse_options(
        JOBS["hit_model_training"], ['models={"boosted_trees": {"n_trees": 200}}']
    )
    assert options == {
        "models": ModelSettings(
            DecisionTreeParams(), RandomForestParams(), BoostingParams(n_trees=200)
        )
    }


def test_run_saves_result_under_job_name_when_job_writes_no_output(
    shared_session, tables, outputs
):
    data_dir = tables(
        page_edits=[{"rev_id": 1, "article": "One", "edited_at": CRAWL_START}]
    )
    arguments = [
        "--data",
        data_dir,
        "--output",
        outputs.folder,
        "--set",
        "window_end=2025-10-31",
    ]
    assert cli.main(["run", "top_editors", *arguments]) == 0
    assert outputs.table("top_editors").read().collect() == [("One", 1, "Unknown", 1)]


def test_export_serializes_array_columns_as_json(
    spark, shared_session, outputs, capsys
):
    outputs.publish(
        "casts", spark.sql("SELECT 't1' AS tconst, array('Ann', 'Bo') AS actors")
    )
    assert cli.main(["export", "casts", "--output", outputs.folder]) == 0
    [csv_path] = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["tconst", "actors"],
        ["t1", '["Ann","Bo"]'],
    ]


def test_import_loads_file_as_raw_table(shared_session, tmp_path, capsys):
    (tmp_path / "people.tsv").write_text("nconst\tprimaryName\nn1\tAnn\n")
    assert (
        cli.main(
            [
                "import",
                "name_basics",
                str(tmp_path / "people.tsv"),
                "--data",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "name_basics: 1 rows\n"


def test_run_exits_with_error_when_input_tables_are_missing(
    shared_session, tmp_path, outputs, capsys
):
    assert (
        cli.main(
            [
                "run",
                "staged_enrichment",
                "--data",
                str(tmp_path),
                "--output",
                outputs.folder,
            ]
        )
        == 1
    )
    assert "lacks these input tables" in capsys.readouterr().err
