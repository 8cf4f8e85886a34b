"""Tests for the parsing rules and outputs of the collection jobs, using hand-written pages.

All pages and payloads, including the corrupted ones, are synthetic.
"""

from marquee.plans.collection.box_office import (
    box_office_collect,
    box_office_financials,
)
from marquee.plans.collection.budget_list import (
    budget_listing_ingest,
    budget_listing_upsert,
)
from marquee.plans.collection.financials import (
    budget_coverage_report,
    financials_backfill,
)
from marquee.plans.collection.knowledge_graph import (
    cast_members_collect,
    graph_facts_collect,
    preferred_release_dates,
)
from marquee.plans.collection.movie_api import api_reviews_export
from marquee.plans.collection.movie_pages import movie_details_collect
from marquee.plans.signals.encyclopedia import page_view_summary
from marquee.plans.titles.catalog import get_catalog_table
from tests.support.compare import index_by_key, collect_rows
from tests.support.tables import (
    bindings,
    render_box_office_page,
    make_fetch_log_rows,
    render_html_table,
    make_us_title_tables,
)

HEADER = ["", "Released", "Movie", "Budget", "Domestic", "Worldwide"]


def test_listing_pages_without_a_table_are_reported(spark, tables, outputs):
    movie = ["1,001", "Unknown", "<b>A &amp; B</b>", "&nbsp;$1,000", "$0", "-$5"]
    listing = render_html_table(HEADER, ["too", "short"], movie)
    log = make_fetch_log_rows(
        ("budget_list", "1", listing),
        ("budget_list", "2", "<p>Closed</p>"),
        ("budget_list", "3", "", 503),
    )
    result = budget_listing_ingest(spark, tables(fetch_log=log), outputs.folder)
    assert result.collect() == [("1", 1, 1001, "Unknown", "A & B", 1000, 0, None)]
    problems_df = outputs.table("budget_listing_problems").read()
    assert index_by_key(problems_df, "page_key", "problem") == {
        "2": "no_table",
        "3": "failed",
    }


def test_budget_listing_upsert_is_idempotent(spark, tables, outputs):
    existing_rows = [
        {
            "row_id": 1,
            "title": " Tide ",
            "release_date": "2020",
            "budget": 5,
            "worldwide_gross": 10,
        },
        {"row_id": 2, "title": "tide", "release_date": "2020", "budget": 5},
    ]
    crawled_rows = [
        ["1", "2020", "Tide", "$1", "$1", "$1"],
        ["2", "2020", "Tide", "-", "-", "$30"],
    ]
    listing = render_html_table(
        HEADER, *crawled_rows, ["3", "2021", "New", "$7", "", ""]
    )
    data_dir = tables(
        movie_budgets=existing_rows,
        fetch_log=make_fetch_log_rows(("budget_list", "1", listing)),
    )
    for _ in range(2):
        assert sorted(
            budget_listing_upsert(spark, data_dir, outputs.folder).collect(),
            key=lambda row: row.title,
        ) == [
            (1, " Tide ", "2020", 5, None, 30, "updated"),
            (None, "New", "2021", 7, None, None, "inserted"),
            (2, "tide", "2020", 5, None, None, "unchanged"),
        ]


def test_detail_page_parsing_rules(spark, tables):
    facts = render_html_table(
        ["Running&nbsp;Time:", "98 minutes"],
        ["Genre:", "Drama"],
        [" GENRE ", "<a>Action</a> / <a>Comedy</a>"],
        ["Production Budget:", "$1,500 (prints $9)"],
    )
    sections = {
        "Cast": [["<a>Outranked</a>"]],
        "principal cast": [["No link"], *([f"<a>P{i}</a>"] for i in range(17))],
        "Production and Technical Credits": [
            ["<a>Ann</a>", "", " DIRECTOR "],
            ["<a>Bo</a>", "", "Assistant Director"],
        ],
    }
    page = facts + "".join(
        f"<h3>{heading}</h3>{render_html_table(*rows)}"
        for heading, rows in sections.items()
    )
    movies = [
        {"row_id": 1, "title": "Élan: Two", "release_date": "May 5, 2011"},
        {"row_id": 2, "title": "No Page"},
    ]
    data_dir = tables(
        movie_budgets=movies,
        fetch_log=make_fetch_log_rows(("movie_page", "Elan-Two-(2011)", page)),
    )
    [record] = movie_details_collect(spark, data_dir).collect()
    assert (record.runtime_minutes, record.genre, record.production_budget) == (
        98,
        "Action, Comedy",
        1500,
    )
    assert (record.lead_cast, record.director) == (
        ", ".join(f"P{i}" for i in range(15)),
        "Ann",
    )


def test_worldwide_revenue_overwrites_and_domestic_only_fills_missing_values(
    spark, tables
):
    pages = {
        "usual": [("Worldwide", "$9"), ("Domestic", "$4")],
        "erased": [("Domestic", "$4"), ("Worldwide", None)],
        "refilled": [("Worldwide", "$0"), ("Domestic", "$4"), ("Domestic", "$5")],
    }
    log = make_fetch_log_rows(
        *(
            ("box_office", key, render_box_office_page(lines))
            for key, lines in pages.items()
        )
    )
    revenues = index_by_key(
        box_office_financials(spark, tables(fetch_log=log)), "tconst", "revenue"
    )
    assert revenues == {"usual": 9, "erased": None, "refilled": 4}


def test_rerun_skips_collected_movies_even_if_page_was_missing(spark, tables, outputs):
    box_office_collect(spark, tables(**make_us_title_tables(t1="One")), outputs.folder)
    page = render_box_office_page([("Domestic", "$4")])
    log = make_fetch_log_rows(("box_office", "t1", page), ("box_office", "t2", page))
    rerun_df = box_office_collect(
        spark,
        tables(**make_us_title_tables(t1="One", t2="Two"), fetch_log=log),
        outputs.folder,
    )
    assert index_by_key(rerun_df, "tconst", "domestic_revenue") == {"t1": None, "t2": 4}


def test_backfill_coalesces_amounts_by_source_priority(spark, tables, outputs):
    log = make_fetch_log_rows(
        (
            "box_office",
            "t1",
            render_box_office_page([("Worldwide", "$9")], [("Budget", "$0")]),
        ),
        ("find", "t1", {"movie_results": [{"id": 7}]}),
        ("movie", "7", {"budget": -3, "revenue": 100}),
        ("graph_money", "t1", '{"results": {"bind'),
        (
            "movie_page",
            "One-(2020)",
            render_html_table(
                ["Production Budget", "$2"], ["Worldwide Box Office", "$1"]
            ),
        ),
        ("graph_money", "t2", bindings({"budget": "9"}, {"budget": "10"})),
    )
    data_dir = tables(
        **make_us_title_tables(t1="One", t2="Two", t3=None), fetch_log=log
    )
    for batch_size in (2, 100):
        assert sorted(
            financials_backfill(
                spark, data_dir, outputs.folder, batch_size=batch_size
            ).collect()
        ) == [
            ("t1", 2.0, 9.0, "movie_page", "box_office"),
            ("t2", 10.0, None, "graph", None),
            ("t3", None, None, None, None),
        ]


def test_coverage_reports_sources_with_missing_table_or_budget_column(
    spark, tables, outputs
):
    outputs.publish("api_financials", spark.sql("SELECT 't1' AS tconst, 0 AS budget"))
    outputs.publish("financials_backfill", spark.sql("SELECT 't1' AS tconst"))
    report_df = budget_coverage_report(
        spark,
        tables(**make_us_title_tables(t1="One", t2="Two")),
        outputs.folder,
        build_missing=False,
    )
    assert index_by_key(report_df, "source", "percent_missing") == {
        "box_office": 100.0,
        "api": 50.0,
        "backfill": 100.0,
    }
    problems = outputs.document("budget_coverage_report").read()["problems"]
    assert problems == {"box_office": "no table", "backfill": "no budget column"}


def test_malformed_graph_responses_are_reported(spark, tables, outputs):
    response = bindings(
        {"runtime": "91.9", "budget": "lots"}, {"budget": "5", "actorLabel": "Ann"}
    )
    log = make_fetch_log_rows(
        ("graph_facts", "t1", response), ("graph_facts", "t2", "<html>")
    )
    data_dir = tables(
        **make_us_title_tables(t1="One", t2="Two", t3="Three"), fetch_log=log
    )
    records = index_by_key(
        graph_facts_collect(spark, data_dir, outputs.folder), "tconst"
    )
    assert [
        records["t1"][name] for name in ("actors", "budget", "runtime_minutes")
    ] == [["Ann"], None, 91]
    assert records["t2"]["actors"] == []
    assert outputs.table("graph_facts_problems").read().collect() == [("t2",)]


def test_prefers_last_us_release_date_and_falls_back_to_first_listed(spark, tables):
    def make_release_binding(tconst: str, release_date: str, place: str) -> dict:
        return {
            "tconst": tconst,
            "releaseDate": f"{release_date}T00:00:00Z",
            "placeLabel": place,
        }

    log = make_fetch_log_rows(
        (
            "graph_dates",
            "b",
            bindings(
                make_release_binding("t1", "2020-03-03", "United States"),
                make_release_binding("t2", "2020-09-09", "Peru"),
            ),
        ),
        (
            "graph_dates",
            "a",
            bindings(
                make_release_binding("t1", "2020-01-01", "UNITED STATES"),
                make_release_binding("t2", "2020-01-01", "Mali"),
            ),
        ),
    )
    dates_df = preferred_release_dates(spark, tables(fetch_log=log))
    assert sorted(dates_df.collect()) == [
        ("t1", "2020-01-01", True),
        ("t2", "2020-09-09", False),
    ]


def test_review_pagination_stops_at_first_gap_or_last_page(spark, tables):
    total_pages = {"1/1": 9, "1/2": 9, "1/4": 9, "2/1": 2, "2/2": 2, "2/3": 9, "3/2": 9}
    log = make_fetch_log_rows(
        *(
            ("find", f"t{api_id}", {"tv_results": [{"id": api_id}]})
            for api_id in (1, 2, 3)
        ),
        *(
            ("movie_reviews", key, {"total_pages": total, "results": [{}]})
            for key, total in total_pages.items()
        ),
    )
    assert sorted(api_reviews_export(spark, tables(fetch_log=log)).collect()) == [
        (tconst, page, 1, "Anonymous", None, "", "")
        for tconst in ("t1", "t2")
        for page in (1, 2)
    ]


def test_jobs_add_their_columns_to_the_stored_catalog_in_place(spark, tables, outputs):
    def write_inputs(actor: str) -> str:
        views = {
            "items": [
                {"timestamp": "2025120100", "views": 4},
                {"timestamp": "2025113000", "views": 9},
            ]
        }
        log = make_fetch_log_rows(
            ("graph_facts", "t1", bindings({"actorLabel": actor})),
            ("page_views", "One", views),
        )
        return tables(**make_us_title_tables(t1="One"), fetch_log=log)

    cast_members_collect(spark, write_inputs("Ann"), outputs.folder)
    for job in (page_view_summary, cast_members_collect, page_view_summary):
        job(spark, write_inputs("Bo"), outputs.folder)
    [movie] = collect_rows(get_catalog_table(outputs).read())
    assert len(movie) == 9
    assert (movie["primary_title"], movie["cast_members"], movie["total_views"]) == (
        "One",
        ["Bo"],
        4,
    )
