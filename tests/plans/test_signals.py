"""Tests for pre-release signals: the release date cutoff, resumed runs and jobs with approximate results."""

from datetime import date, datetime

import numpy as np
import pytest

from marquee.plans.signals import sql
from marquee.plans.signals.encyclopedia import approx_editor_counts, revision_merge
from marquee.plans.signals.interest import prerelease_interest
from marquee.plans.signals.page_reviews import prerelease_reviews_collect
from marquee.plans.signals.review_texts import (
    crawled_review_texts,
    prerelease_review_texts,
    review_text_encoding,
    review_word_hashes,
)
from marquee.plans.signals.review_vectors import review_pca_features
from marquee.sources.tables import MissingInputError
from tests.support.compare import index_by_key, run_sql
from tests.support.laws import assert_principal_components
from tests.support.tables import (
    CRAWL_START,
    make_fetch_log_rows,
    review_page,
    make_us_title_tables,
)


def make_release_rows(*release_dates: str) -> list[dict]:
    return [
        {"row_id": row_id, "title": "One", "release_date": release_date}
        for row_id, release_date in enumerate(release_dates)
    ]


def test_interest_rerun_keeps_completed_rows_and_backfills_the_rest(
    spark, tables, outputs
):
    def write_inputs(interest: int) -> str:
        days = [date(2020, 1, 1), date(2020, 6, 1)]
        rows = [
            {
                "keyword": "One",
                "interest_date": day,
                "interest": interest,
                "fetched_at": CRAWL_START,
            }
            for day in days
        ]
        return tables(
            movie_budgets=make_release_rows("2020-01-31", "2020-06-01"),
            search_interest=rows,
        )

    first_run_df = prerelease_interest(
        spark, write_inputs(10), outputs.folder, as_of=date(2020, 3, 1)
    )
    assert index_by_key(first_run_df, "row_id", "interest_average") == {0: 10, 1: None}
    rerun_df = prerelease_interest(spark, write_inputs(20), outputs.folder)
    assert index_by_key(rerun_df, "row_id", "interest_average") == {0: 10, 1: 20}


def test_empty_review_list_is_not_reprocessed(spark, tables, outputs):
    initial_dir = tables(
        movie_budgets=make_release_rows("2020-05-05"), **make_us_title_tables(t1="One")
    )
    prerelease_reviews_collect(spark, initial_dir, outputs.folder)
    # These reviews are synthetic test data.
    prerelease_reviews = [(None, "Undated", "a<br>b"), ("May 5, 2020", None, None)]
    page = review_page(
        *prerelease_reviews,
        ("May 6, 2020", "Late", ""),
        (None, "After the late one", ""),
    )
    log = make_fetch_log_rows(("review_page", "t1", page))
    rerun_dir = tables(
        movie_budgets=make_release_rows("2020-05-05", "2020-05-05"),
        **make_us_title_tables(t1="One"),
        fetch_log=log,
    )
    assert index_by_key(
        prerelease_reviews_collect(spark, rerun_dir, outputs.folder),
        "row_id",
        "reviews",
    ) == {
        0: [],
        1: [{"title": "Undated", "body": "a\nb"}, {"title": "", "body": ""}],
    }


@pytest.fixture
def reviewed(tables) -> str:
    # These reviews are synthetic test data.
    texts = [
        ("Jan 2, 2020", None, " "),
        ("Feb 1, 2020", "Fine", "calm " * 3000),
        ("Mar 1, 2020", "Fine", "calm " * 3000 + "storm " * 6000),
        ("Jan 1, 2019", "Backdated", None),
    ]
    reviews = [
        {
            "review_id": review_id,
            "tconst": "t1",
            "review_date": review_date,
            "title": title,
            "body": body,
        }
        for review_id, (review_date, title, body) in enumerate(texts)
    ]
    budget_rows = make_release_rows(
        "2020-01-01", "2020-01-02", "2020-02-01", "2020-02-29", "2020-03-01", "Unknown"
    )
    return tables(
        movie_budgets=budget_rows,
        **make_us_title_tables(t1="One"),
        user_reviews=reviews * 2,
    )


def test_reviews_are_cut_off_at_first_post_release_review_per_release(spark, reviewed):
    counts = index_by_key(
        prerelease_review_texts(spark, reviewed), "row_id", "review_count"
    )
    assert counts == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 0}


def test_text_encoding_raises_without_model(spark, reviewed, tmp_path):
    with pytest.raises(MissingInputError, match="model_dir"):
        review_text_encoding(spark, reviewed)
    with pytest.raises(MissingInputError, match="model.onnx"):
        review_text_encoding(spark, reviewed, model_dir=str(tmp_path))


def test_crawled_texts_can_be_rebuilt_from_saved_lists_and_encoded(
    spark, tables, outputs, tmp_path
):
    # These reviews are synthetic test data.
    log = make_fetch_log_rows(
        (
            "review_page",
            "t1",
            review_page((None, "Calm", "Very calm"), (None, None, None)),
        )
    )
    data_dir = tables(
        movie_budgets=make_release_rows("2020-05-05", "Unknown"),
        **make_us_title_tables(t1="One"),
        fetch_log=log,
    )
    expected = [
        (0, "t1", 2, ["Calm. Very calm", ". "], "Calm Very calm\n", True),
        (1, "t1", 0, [], "", False),
    ]
    assert (
        sorted(crawled_review_texts(spark, data_dir, outputs.folder).collect())
        == expected
    )
    rebuilt_df = crawled_review_texts(
        spark, str(tmp_path), outputs.folder, from_saved_lists=True
    )
    assert sorted(rebuilt_df.collect()) == expected
    vectors = index_by_key(
        review_word_hashes(spark, outputs.folder), "row_id", "review_vector"
    )
    assert (np.abs(vectors[0]).max(), np.abs(vectors[1]).max()) == pytest.approx(
        (2 / 5**0.5, 0)
    )


def test_word_hashes_use_full_text_and_encode_blanks_as_zero_vectors(spark, reviewed):
    vectors_by_id = index_by_key(
        review_word_hashes(spark, reviewed), "row_id", "review_vector"
    )
    vectors = np.array([vectors_by_id[row_id] for row_id in range(6)])
    assert vectors.shape == (6, 384)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx([0, 0, 1, 1, 1, 0])
    assert vectors_by_id[2] == vectors_by_id[3]
    assert vectors[2] @ vectors[4] == pytest.approx(0.5**0.5, abs=0.01)


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_review_components_are_principal_components(spark, datasets, dataset):
    assert_principal_components(
        review_pca_features(spark, datasets[dataset]), datasets[dataset]
    )


def test_revision_merge_is_idempotent(spark, tables, outputs):
    revisions = [
        {"revid": rev_id, "timestamp": "2025-03-09T02:30:00Z", "size": 9}
        for rev_id in (1, 2)
    ]
    log = make_fetch_log_rows(
        ("revisions", "One", {"query": {"pages": {"5": {"revisions": revisions}}}})
    )
    data_dir = tables(
        page_edits=[{"rev_id": 1, "article": "One", "edited_at": CRAWL_START}] * 2,
        fetch_log=log,
    )
    for _ in range(2):
        assert sorted(revision_merge(spark, data_dir, outputs.folder).collect()) == [
            (1, "One", CRAWL_START, "Unknown", 0, False),
            (2, "One", datetime(2025, 3, 9, 2, 30), "Unknown", 9, True),
        ]


def test_approx_editor_counts_are_accurate_at_low_and_high_cardinality(spark, tables):
    editors = {
        "blank": [""],
        "few": ["a", "A", None, "Unknown"],
        "busy": [f"e{i}" for i in range(60_000)],
    }
    edits = [
        {
            "rev_id": rev_id,
            "article": article,
            "edited_at": CRAWL_START,
            "editor": editor,
        }
        for rev_id, (article, editor) in enumerate(
            (name, editor) for name in editors for editor in editors[name] * 2
        )
    ]
    actual = index_by_key(
        approx_editor_counts(spark, tables(page_edits=edits)),
        "article",
        "approx_editors",
    )
    assert actual == {"blank": 1, "few": 3, "busy": pytest.approx(60_000, rel=0.03)}


def test_approx_editor_counts_include_exact_dates(spark, datasets):
    exact = index_by_key(
        run_sql(sql.EXACT_EDITOR_COUNTS_SQL, datasets["sample"]), "article"
    )
    assert index_by_key(approx_editor_counts(spark, datasets["sample"]), "article") == {
        article: {"approx_editors": pytest.approx(row.pop("editors"), rel=0.05), **row}
        for article, row in exact.items()
    }
