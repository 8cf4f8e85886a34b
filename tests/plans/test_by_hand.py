"""Small test cases with hand-computed expected results, for jobs that are otherwise only checked against SQL."""

import math
from datetime import date, datetime

import pytest

from marquee.jobs import JOBS
from marquee.plans.signals import review_cutoffs
from tests.support.compare import index_by_key
from tests.support.tables import (
    CRAWL_START,
    bindings,
    make_fetch_log_rows,
    make_us_title_tables,
)

MILLION = 10**6


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def three_movies(tables) -> str:
    """Create tables with a hit, its director's high-budget summer sequel that flops, and a low-budget undated hit."""
    return tables(
        movie_budgets=rows(
            "row_id title release_date budget worldwide_gross franchise genre",
            (1, "One", "Dec 1, 2018", 50 * MILLION, 200 * MILLION, " ", "action"),
            (
                2,
                "Two",
                "2020-07-01",
                150 * MILLION,
                150 * MILLION,
                "Ones",
                "Drama, Adventure",
            ),
            (3, "Three", "Unknown", 10 * MILLION, 20 * MILLION, None, None),
        ),
        title_crew=rows("tconst directors", ("t1", "n1"), ("t2", "n1")),
        search_interest=rows(
            "keyword interest_date interest fetched_at",
            ("Two", date(2020, 6, 30), 40, CRAWL_START),
        ),
        **make_us_title_tables(t1="One", t2="Two"),
    )


def test_rule_scores(spark, three_movies):
    assert sorted(JOBS["rule_scores"](spark, three_movies).collect()) == [
        pytest.approx((1, 1 + 0.6, 0, 0.16, -1.2)),
        pytest.approx((2, 3 + 3 + 0.4 + 1.5 + 0.8 + 0.5, 1, 0.92, 135.6)),
        pytest.approx((3, 0.2, 0, 0.05, -21)),
    ]


def test_rule_threshold_curves(spark, three_movies):
    curve = {
        row[0]: row[1:]
        for row in JOBS["rule_threshold_curves"](spark, three_movies).collect()
    }
    assert curve[5] == pytest.approx((2, 1, 0, 0, 1, 1, 2 / 3, 2 / 3, 2 / 3 * 0.8))
    assert (
        curve[6]
        == curve[16]
        == pytest.approx((1, 1, 1, 0, 0.5, 1, 0.5, 1 / 3, 2 / 3 * 0.5))
    )
    assert curve[17] == curve[92] == (0, 1, 2, 0, 0, 1, 0, 0, 0)
    assert curve[93] == pytest.approx((0, 0, 2, 1, 0, 0, None, 1 / 3, 1 / 3 * 0.5))


def test_hit_rate_by_factor(spark, three_movies):
    assert {
        row[:2]: row[2:]
        for row in JOBS["hit_rate_by_factor"](spark, three_movies).collect()
    } == {
        ("franchise", "yes"): (1, 0, 0),
        ("franchise", "no"): (2, 1, 2),
        ("season", "holiday"): (1, 1, 3),
        ("season", "summer"): (1, 0, 0),
        ("season", "unknown"): (1, 1, 1),
        ("budget", "high"): (1, 0, 0),
        ("budget", "low"): (2, 1, 2),
        ("interest", "high"): (1, 0, 0),
        ("interest", "low"): (1, 1, 3),
        ("interest", "unknown"): (1, 1, 1),
        ("director", "low"): (1, 0, 0),
        ("director", "unknown"): (2, 1, 2),
        ("writer", "unknown"): (3, 2 / 3, 1),
    }


def test_runtime_impute_cap(spark, tables):
    """After imputation the runtimes are 90, 95, 100, 105, 110 and 900, so the quartiles are 96.25 and 108.75."""
    movies = [
        (0, "A", 90),
        (1, " A, B", 100),
        (2, "A", 0),
        (3, "B", 110),
        (4, "B", 900),
        (5, None, None),
    ]
    result_df = JOBS["runtime_impute_cap"](
        spark, tables(movie_budgets=rows("row_id genre runtime_minutes", *movies))
    )
    expected = [
        (90, 90, 90),
        (100, 100, 100),
        (None, 95, 95),
        (110, 110, 110),
        (900, 900, 127.5),
        (None, 105, 105),
    ]
    assert [row[1:] for row in sorted(result_df.collect())] == expected


def test_point_in_time_credibility(spark, tables):
    release_dates = ["2001-01-01", "2002-01-01", "2002-01-01", "2003-01-01"]
    catalog = zip(
        range(4),
        release_dates,
        ["10", "20", "60", "999"],
        ["7.0", "6.9", "8", "1"],
        "1111",
        strict=True,
    )
    data_dir = tables(
        catalog_movies=rows(
            "movie_id release_date revenue vote_average vote_count", *catalog
        ),
        catalog_credits=rows(
            "movie_id cast_list", *((movie_id, "[{'id': 5}]") for movie_id in range(4))
        ),
    )
    result_df = JOBS["point_in_time_credibility"](spark, data_dir).select(
        "movie_id", "prior_count", "credibility_score"
    )
    expected_score = pytest.approx(0.5 * math.log(31) + 2 + 0.2 * math.log(4))
    assert sorted(result_df.collect()) == [
        (0, 0, None),
        (1, 1, None),
        (2, 1, None),
        (3, 3, expected_score),
    ]


def test_missing_cast_backfill(spark, tables):
    titles = {"t1": "Billed", "t2": "Graphed", "t3": "Empty", "t4": "Known"}
    cast_response = bindings(
        {"actorLabel": "Zoe"}, {"actorLabel": "Max"}, {"actorLabel": "Zoe"}
    )
    movies = [
        (row_id, title, "2020-01-01") for row_id, title in enumerate(titles.values())
    ]
    principals = [
        ("t1", 1, "n2", "actor"),
        ("t1", 2, "n1", "actress"),
        ("t2", 1, "n1", "self"),
    ]
    data_dir = tables(
        movie_budgets=rows("row_id title release_date", *movies),
        catalog_movies=rows("movie_id title release_date", (9, "Known", "2020-02-02")),
        catalog_credits=rows("movie_id cast_list", (9, "[{'id': 1, 'name': 'Cy'}]")),
        title_principals=rows("tconst seq_no nconst category", *principals),
        name_basics=rows("nconst primary_name", ("n1", "Ann"), ("n2", "Bo")),
        fetch_log=make_fetch_log_rows(
            ("graph_facts", "t1", cast_response), ("graph_facts", "t2", cast_response)
        ),
        **make_us_title_tables(**titles),
    )
    result_df = JOBS["missing_cast_backfill"](spark, data_dir).select(
        "row_id", "actors", "cast_source"
    )
    assert sorted(result_df.collect()) == [
        (0, "Ann, Bo", "principals"),
        (1, "Max, Zoe", "graph"),
        (2, None, None),
    ]


def test_prerelease_buzz(spark, tables):
    edits = [
        (1, datetime(2019, 12, 31, 23, 59), "a"),
        *[(2, datetime(2020, 1, 1), None)] * 2,
    ]
    edits += [
        (3, datetime(2020, 1, 31, 23, 59), "Unknown"),
        (4, datetime(2020, 2, 1), "b"),
    ]
    readings = [
        (1, 99, datetime(2025, 1, 1)),
        (1, 10, CRAWL_START),
        (2, None, CRAWL_START),
        (31, 30, CRAWL_START),
    ]
    interest_rows = [("One", date(2020, 1, day), *rest) for day, *rest in readings]
    review_dates = ["Dec 31, 2019", "Jan 31, 2020", "soon"]
    data_dir = tables(
        fetch_log=make_fetch_log_rows(
            ("find", "t1", {"movie_results": [{"id": 1, "release_date": "2020-01-31"}]})
        ),
        page_edits=rows(
            "article rev_id edited_at editor", *(("One", *edit) for edit in edits)
        ),
        user_reviews=rows(
            "tconst review_id review_date",
            *(("t1", *review) for review in enumerate(review_dates)),
        )
        * 2,
        search_interest=rows(
            "keyword interest_date interest fetched_at", *interest_rows
        ),
        **make_us_title_tables(t1="One", t2="Undated"),
    )
    assert JOBS["prerelease_buzz"](spark, data_dir).collect() == [
        ("t1", date(2020, 1, 31), 2, 1, 1, 20)
    ]


def test_fetch_worklist(spark, tables):
    statuses = [
        ("find", 200),
        ("find", 500),
        ("box_office", 404),
        ("graph_facts", 500),
        ("graph_facts", 429),
    ]
    log = make_fetch_log_rows(
        *((kind, "t1", None, status) for kind, status in statuses),
        ("graph_money", "T1", None),
    )
    result_df = JOBS["fetch_worklist"](
        spark, tables(fetch_log=log, **make_us_title_tables(t1="One"))
    )
    expected = [("t1", "graph_facts", 2, 429), ("t1", "graph_money", 0, None)]
    assert (
        sorted(result_df.select("tconst", "kind", "attempts", "last_status").collect())
        == expected
    )


def test_only_malformed_graph_responses_are_reported(spark, tables, outputs):
    # The truncated response is synthetic test data.
    log = make_fetch_log_rows(
        ("graph_facts", "t1", {"results": {}}),
        ("graph_facts", "t2", '{"results": {"bind'),
    )
    JOBS["graph_facts_collect"](
        spark,
        tables(fetch_log=log, **make_us_title_tables(t1="A", t2="B", t3="C")),
        outputs.folder,
    )
    assert outputs.table("graph_facts_problems").read().collect() == [("t2",)]


def test_prerelease_review_rows_with_skewed_title_split_across_tasks(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(review_cutoffs, "_REVIEWS_PER_PART", 100)
    # These reviews are synthetic test data.
    reviews = [
        (i, "t1", "Feb 2, 2020" if i == 2500 else None, None, str(i))
        for i in range(3000)
    ]
    data_dir = tables(
        movie_budgets=rows(
            "row_id title release_date",
            (1, "Hot", "2020-02-01"),
            (2, "Cold", "2020-02-01"),
        ),
        user_reviews=rows(
            "review_id tconst review_date title body",
            *reviews * 2,
            (5000, "t2", None, "Calm", None),
        ),
        **make_us_title_tables(t1="Hot", t2="Cold"),
    )
    actual = index_by_key(
        JOBS["prerelease_review_rows"](spark, data_dir), "review_id", "review_text"
    )
    assert actual == {i: f". {i}" for i in range(2500)} | {5000: "Calm. "}
