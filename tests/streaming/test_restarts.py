"""Tests that streaming jobs produce the same table regardless of row order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from marquee.sources.outputs import Table
from marquee.streaming import sql
from marquee.streaming.box_office import stream_box_office_append
from marquee.streaming.edits import stream_edit_activity
from marquee.streaming.interest import stream_prerelease_interest
from marquee.streaming.reviews import stream_review_vectors
from tests.support import brute_force
from tests.support.compare import assert_same_rows, index_by_key, run_sql
from tests.support.tables import CRAWL_START, append_table_file, read_table

UPSERT_JOBS = {
    "search_interest": (stream_prerelease_interest, sql.STREAM_PRERELEASE_INTEREST_SQL),
    "page_edits": (stream_edit_activity, sql.STREAM_EDIT_ACTIVITY_SQL),
    "user_reviews": (stream_review_vectors, sql.STREAM_REVIEW_VECTORS_SQL),
}


def split_into_shuffled_batches(data_dir: str, table: str) -> list[list[dict]]:
    rows = read_table(data_dir, table)
    random.Random(0).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("table", UPSERT_JOBS)
def test_batch_replay_after_crash_is_idempotent(
    spark, datasets, tables, outputs, monkeypatch, table
):
    job, statement = UPSERT_JOBS[table]
    input_dir = tables(movie_budgets=read_table(datasets["odd"], "movie_budgets"))
    first_batch, *remaining_batches = split_into_shuffled_batches(
        datasets["odd"], table
    )
    append_table_file(input_dir, table, first_batch)
    job(spark, input_dir, outputs.folder)
    for rows in remaining_batches:
        append_table_file(input_dir, table, rows)

    def write_then_crash(self, changes, keys, original_upsert=Table.upsert):
        original_upsert(self, changes, keys)
        raise RuntimeError("crashed")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="crashed"):
        patch.setattr(Table, "upsert", write_then_crash)
        job(spark, input_dir, outputs.folder, files_per_batch=1)
    assert_same_rows(
        job(spark, input_dir, outputs.folder, files_per_batch=1),
        run_sql(statement, datasets["odd"]),
    )


def test_pages_are_appended_exactly_once_across_restarts(
    spark, datasets, tables, outputs
):
    input_dir = tables()
    for rows in split_into_shuffled_batches(datasets["odd"], "fetch_log"):
        append_table_file(input_dir, "fetch_log", rows)
        stream_box_office_append(spark, input_dir, outputs.folder)
    # Delete the last batch's commit file to simulate a crash between the write and the checkpoint commit.
    for commit_file in Path(
        outputs.folder, "box_office_history_checkpoint", "commits"
    ).glob("*2*"):
        commit_file.unlink()
    result = stream_box_office_append(spark, input_dir, outputs.folder)
    assert_same_rows(result, brute_force.stream_box_office_append(datasets["odd"]))


def test_running_stream_picks_up_new_files(spark, tables, outputs):
    def make_edit_rows(rev_id: int) -> list[dict]:
        return [{"rev_id": rev_id, "article": "One", "edited_at": CRAWL_START}]

    input_dir = tables(page_edits=make_edit_rows(1))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_edit_activity, spark, input_dir, outputs.folder, every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_table_file(input_dir, "page_edits", make_edit_rows(2))
            # Wait twice: the first call may return after a directory listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert index_by_key(future.result(), "article", "edit_count") == {"One": 2}
