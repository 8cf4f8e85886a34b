"""Tests that table writes are atomic and scratch data is written to the shared checkpoint directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from marquee.operators.small_tables import create_small_df
from marquee.session import run_concurrently
from marquee.sources.files import Location
from marquee.sources.outputs import RowCountError
from marquee.sources.scratch import (
    materialize,
    materialized,
    releasing_copies,
    create_scratch_folder,
)
from marquee.sources.tables import MissingInputError
from tests.support.compare import index_by_key


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_replaced_by_rows_read_from_it(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert ids(outputs.table("numbers").read()) == [10, 11, 12]


def test_failed_writes_leave_table_unchanged(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(KeyboardInterrupt), table.new_folder() as folder:
        spark.range(5, 9).write.parquet(folder)
        raise KeyboardInterrupt
    with pytest.raises(RowCountError, match="4 rows instead of 2"):
        table.replace(spark.range(4), expected_rows=2)
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(1))) == ids(table.read()) == [0]


def test_publish_does_not_delete_existing_files(spark, outputs):
    outputs.publish("numbers", spark.range(1))
    Path(outputs.folder, "numbers", "notes.txt").write_text("mine")
    paths_before = set(Path(outputs.folder).rglob("*"))
    outputs.publish("numbers", spark.range(2))
    assert paths_before < set(Path(outputs.folder).rglob("*"))


def test_reading_missing_table_raises(outputs):
    with pytest.raises(MissingInputError, match="absent"):
        outputs.table("absent").read()


def test_compaction_preserves_upserts(spark, outputs):
    table = outputs.table("keyed")
    for changes in ([(1, "a"), (2, "a")], [(2, None)], [(3, "c")], [(1, "d")]):
        table.upsert(
            create_small_df(spark, changes, "id int, v string"), ["id"], max_folders=2
        )
    assert index_by_key(table.read(), "id", "v") == {1: "d", 2: None, 3: "c"}
    assert index_by_key(
        table.read(create_small_df(spark, [(1,)], "id int")), "id", "v"
    ) == {1: "d"}
    assert len(table.folders()) == 2


def test_latest_version_lookup_avoids_linear_scan(outputs, monkeypatch):
    document = outputs.document("counter")
    exists_calls = []
    original_exists = Location.exists
    for i in range(200):
        document.write(i)
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    assert outputs.document("counter").read() == 199
    assert len(exists_calls) < 20


def test_reading_table_with_missing_live_folder_raises(spark, outputs):
    table = outputs.table("numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    shutil.rmtree(table.folders()[0])
    with pytest.raises(MissingInputError, match="live rows"):
        table.read()


def test_upsert_only_cleans_up_folders_written_by_same_instance(spark, outputs):
    outputs.table("keyed").upsert(spark.range(1), ["id"])
    [existing_folder], table = outputs.table("keyed").folders(), outputs.table("keyed")
    for i in range(1, 7):
        table.upsert(spark.range(i, i + 1), ["id"], max_folders=1)
    assert ids(table.read()) == list(range(7))
    assert (
        Path(existing_folder).exists() and len(list(Path(table.path).glob("0*"))) == 4
    )


def test_materialized_data_is_deleted_on_scope_exit(spark):
    def exists(df) -> bool:
        return Location(spark, df.inputFiles()[0]).exists()

    @materialized
    def run_step():
        intermediate_dfs.extend(
            run_concurrently(spark, lambda: materialize(spark.range(2)))
        )
        return intermediate_dfs[0]

    intermediate_dfs = []
    with releasing_copies():
        result = run_step()
        assert ids(result) == [0, 1] and not exists(intermediate_dfs[0])
    assert not exists(result)


def test_reports_are_stored_as_documents(outputs):
    outputs.report("job", rows=1)
    outputs.report("job", rows=2, name="é")
    assert outputs.document("job_report").read() == {"rows": 2, "name": "é"}


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
