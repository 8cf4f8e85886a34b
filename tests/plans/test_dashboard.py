"""Tests for dashboard publishing and the approximate quartiles table."""

from bisect import bisect_left, bisect_right

from marquee.plans.dashboard import sql
from marquee.plans.dashboard.insights import approx_budget_quartiles
from marquee.plans.dashboard.publish import dashboard_publish
from tests.support.compare import assert_same_rows, index_by_key, run_sql


def test_publish_overwrites_every_table_with_its_job_result(spark, datasets, outputs):
    outputs.publish("budgets_by_year", spark.range(3))
    row_counts = index_by_key(
        dashboard_publish(spark, datasets["odd"], outputs.folder),
        "table_name",
        "row_count",
    )
    assert row_counts.keys() == sql.PUBLISHED_TABLES.keys()
    for name, statement in sql.PUBLISHED_TABLES.items():
        assert_same_rows(
            outputs.table(name).read(), run_sql(statement, datasets["odd"])
        )


def test_approximate_quartiles_are_within_rank_tolerance(spark, tables):
    amounts = {
        2000: [7],
        2001: [5, 9],
        2002: sorted(1 + i**3 % 99_991 for i in range(40_000)),
    }
    pairs = [
        (year, amount) for year in amounts for amount in [*amounts[year], 0, -1, None]
    ]
    rows = [
        {"row_id": row_id, "release_date": f"{year}-01-01", "budget": amount}
        for row_id, (year, amount) in enumerate(pairs)
    ]
    actual = index_by_key(
        approx_budget_quartiles(spark, tables(movie_budgets=rows)), "release_year"
    )
    for year, values in amounts.items():
        assert (actual[year]["measure_name"], actual[year]["value_count"]) == (
            "budget",
            len(values),
        )
        for column, quantile in {
            "approx_q1": 0.25,
            "approx_median": 0.5,
            "approx_q3": 0.75,
        }.items():
            ranks = range(
                bisect_left(values, actual[year][column]) + 1,
                bisect_right(values, actual[year][column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )
