"""Tests for cast and crew history metrics and job outputs, using hand-written filmographies."""

import math

import pytest

from marquee.plans.people.credibility import movie_credibility
from marquee.plans.people.missing_cast import missing_cast_report
from marquee.plans.people.prior_gross import crew_prior_gross
from marquee.plans.titles.matching import budget_title_match
from tests.support.compare import index_by_key


def test_credibility_with_custom_parameters(spark, tables, outputs):
    movie_stats = [
        (1, 2018, "100", "6.0"),
        (1, 2018, "0", "5.0"),
        (2, 2021, "800", "9.0"),
        (3, 2022, "9999", "9.0"),
    ]
    catalog = [
        {"movie_id": movie_id, "title": f"M{movie_id}", "release_date": f"{year}-01-01"}
        | {"revenue": revenue, "vote_average": rating, "vote_count": "1"}
        for movie_id, year, revenue, rating in movie_stats
    ]
    credits = [
        {"movie_id": movie_id, "cast_list": "[{'id': 7, 'name': 'Ann'}]"}
        for movie_id in (1, 2, 3)
    ]
    budget_rows = [
        {"row_id": 1, "title": " m3 ", "release_date": "Jun 1, 2022", "budget": 5},
        {"row_id": 2, "title": "M3"},
    ]
    data_dir = tables(
        catalog_movies=catalog, catalog_credits=credits, movie_budgets=budget_rows
    )

    result = movie_credibility(
        spark, data_dir, outputs.folder, cutoff_year=2022, hit_rating=6.0, min_movies=2
    )
    score = pytest.approx(0.5 * math.log(301) + 0.3 * 10 * 2 / 3 + 0.2 * math.log(4))
    assert sorted(result.collect()) == [
        (1, 3, score, score, 1, None, None, None, "Ann"),
        (2, *[None] * 8),
    ]
    assert outputs.table("actor_credibility").read().collect() == [
        (7, "Ann", 300, 100, 800, 3, 2 / 3, score)
    ]
    assert index_by_key(
        outputs.table("movie_credibility").read(), "row_id", "budget"
    ) == {1: 5, 2: None}
    assert outputs.document("actor_credibility_report").read() == {
        "history_rows": 3,
        "pairs": 3,
    }
    report = outputs.document("movie_credibility_report").read()
    assert report == {"total_rows": 2, "matched_rows": 1, "match_rate": 0.5}


def test_missing_cast_examples_are_first_movies_by_row_id(spark, tables, outputs):
    budget_rows = [
        {"row_id": row_id, "list_rank": 100 - row_id, "title": f"M{row_id}"}
        for row_id in range(30, 0, -1)
    ]
    assert missing_cast_report(
        spark, tables(movie_budgets=budget_rows), outputs.folder
    ).collect() == [(30, 30, 1.0)]
    examples = index_by_key(
        outputs.table("missing_cast_examples").read(), "row_id", "list_rank"
    )
    assert examples == {row_id: 100 - row_id for row_id in range(1, 21)}


@pytest.fixture
def careers(tables) -> str:
    films = [
        ("2001-01-01", 10, "a"),
        ("2002-01-01", 30, "a,b"),
        ("2002-01-01", 50, "a"),
        ("2003-01-01", 7, "a,a,b,c"),
    ]
    return tables(
        movie_budgets=[
            {
                "row_id": i,
                "title": f"M{i}",
                "release_date": release_date,
                "worldwide_gross": gross,
            }
            for i, (release_date, gross, _) in enumerate(
                [*films, ("2004-01-01", 1, None)]
            )
        ],
        title_basics=[
            {"tconst": f"t{i}", "title_type": "movie", "primary_title": f"M{i}"}
            for i in range(4)
        ],
        title_crew=[
            {"tconst": f"t{i}", "directors": film[2], "writers": "\\N"}
            for i, film in enumerate(films)
        ],
        name_basics=[
            {"nconst": "a", "primary_name": "Ann"},
            {"nconst": "b", "primary_name": "\\N"},
        ],
    )


def test_prior_gross_uses_strictly_earlier_films_of_people_with_a_history(
    spark, careers
):
    actual = index_by_key(
        crew_prior_gross(spark, careers), "row_id", "director_prior_gross"
    )
    assert actual == {0: None, 1: 10, 2: 10, 3: 30, 4: None}


def test_title_match_preserves_budget_columns_and_reports_row_counts(
    spark, careers, outputs
):
    assert (
        index_by_key(
            budget_title_match(spark, careers, outputs.folder),
            "row_id",
            "director_names",
        )[3]
        == "Ann,Ann,b,c"
    )
    assert (
        index_by_key(
            outputs.table("budget_title_match").read(), "row_id", "worldwide_gross"
        )[3]
        == 7
    )
    report = outputs.document("budget_title_match_report").read()
    assert report == {"input_rows": 5, "unmatched_rows": 1, "output_rows": 5}
