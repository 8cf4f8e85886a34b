"""Tests for reading raw tables, the fetch log and delimited files."""

import random

import pytest

from marquee.operators.small_tables import create_small_df
from marquee.plans.collection.box_office import box_office_financials
from marquee.plans.titles.catalog import rating_label_dataset
from marquee.plans.titles.dump import DUMP_COLUMNS, load_title_dump
from marquee.sources.delimited import read_csv
from marquee.sources.imports import import_table
from marquee.sources.responses import get_latest_pages
from marquee.sources.tables import MissingInputError, Tables
from marquee.streaming.box_office import stream_box_office_append
from tests.support import brute_force
from tests.support.compare import assert_same_rows, index_by_key, collect_rows
from tests.support.tables import make_fetch_log_rows


def test_latest_successful_response_is_selected_regardless_of_body(spark, tables):
    log = make_fetch_log_rows(
        ("page", "emptied", "old"),
        ("page", "emptied", None),
        ("page", "failed later", "good"),
        ("page", "failed later", "error", 503),
        ("page", "never", "error", 404),
        ("other", "never", "good"),
        ("page", "tied", "lower id"),
        ("page", "tied", "higher id"),
    )
    log[-1]["fetched_at"] = log[-2]["fetched_at"]
    pages_df = get_latest_pages(
        Tables(spark, tables(fetch_log=log[::-1]))["fetch_log"], "page"
    )
    assert index_by_key(pages_df, "request_key", "body") == {
        "emptied": None,
        "failed later": "good",
        "tied": "higher id",
    }


def test_fetch_log_can_be_partitioned_by_kind(spark, datasets, tmp_path):
    tables = Tables(spark, tmp_path)
    Tables(spark, datasets["odd"])["fetch_log"].write.parquet(
        tables.path("fetch_log"), partitionBy="kind"
    )
    for job in (box_office_financials, stream_box_office_append):
        assert_same_rows(
            job(spark, tables.data_dir),
            getattr(brute_force, job.__name__)(datasets["odd"]),
        )


def test_csv_round_trip_preserves_arbitrary_text(spark, outputs):
    rng = random.Random(0)
    tokens = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "\xa0",
        "🍿",
        "\x00",
        "\\N",
        "\N{BYTE ORDER MARK}",
    ]
    texts = {
        i: "".join(rng.choices(tokens, k=rng.randint(1, 6))) for i in range(5000)
    } | {-1: "x" * 2**21}
    df = create_small_df(
        spark, [*texts.items(), (-2, None), (-3, "")], "id int, text string"
    )
    loaded_df = read_csv(spark, outputs.export_csv("texts", df), df.schema)
    assert index_by_key(loaded_df, "id", "text") == texts | {-2: None, -3: None}


def test_title_dump_treats_quotes_as_literal_characters(spark, tmp_path):
    lines = [
        DUMP_COLUMNS,
        ("t1", "movie", '"Lone', "0", "1999", "\\N", "Drama, Action"),
        ("t2", "short", ' "Both" ends\\ ', "yes", "19??", " 7 ", ""),
    ]
    (tmp_path / "titles.tsv").write_text(
        "".join("\t".join(line) + "\n" for line in lines)
    )
    assert sorted(load_title_dump(spark, str(tmp_path)).collect()) == [
        ("t1", "movie", '"Lone', False, 1999, None, ["Drama", " Action"], 0),
        ("t2", "short", ' "Both" ends\\ ', None, None, 7, None, 2),
    ]


def test_title_dump_import_joins_ratings_file(spark, tmp_path):
    header = "tconst\ttitleType\tprimaryTitle\tendYear\n"
    (tmp_path / "titles.tsv").write_text(
        header + 't1\tmovie\t"A\t1\nt2\tshort\t\\N\t2\n'
    )
    (tmp_path / "ratings.tsv").write_text(
        "tconst\taverageRating\tnumVotes\nt1\t7.5\t12\nt9\t1\t1\n"
    )
    files = [str(tmp_path / name) for name in ("titles.tsv", "ratings.tsv")]
    assert sorted(
        import_table(Tables(spark, tmp_path), "title_basics", files).collect()
    ) == [
        ("t1", "movie", '"A', None, None, None, None, 7.5, 12),
        ("t2", "short", *[None] * 7),
    ]


def test_budget_list_import_assigns_row_ids_and_never_overwrites(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(
        b'rank,title,budget\r\n10,"B, ""b""",5.0\r\n9,A,lots\r\n9,A,lots\r\n'
    )
    args = Tables(spark, tmp_path), "movie_budgets", [str(tmp_path / "list.csv")]
    df = import_table(*args).select("row_id", "list_rank", "title", "budget")
    assert sorted(df.collect()) == [
        (0, 9, "A", None),
        (1, 9, "A", None),
        (2, 10, 'B, "b"', 5),
    ]
    with pytest.raises(Exception, match="already exists"):
        import_table(*args)


@pytest.mark.parametrize("name", ["fetch_log", "user_reviews", "search_interest"])
def test_csv_round_trip_preserves_timestamps_dates_and_vectors(
    spark, datasets, outputs, tmp_path, name
):
    source_df = Tables(spark, datasets["sample"])[name]
    imported_df = import_table(
        Tables(spark, tmp_path), name, [outputs.export_csv(name, source_df)]
    )
    assert_same_rows(imported_df, collect_rows(source_df.replace("", None)))


def test_missing_titles_or_ratings_raise_descriptive_error(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match="lacks these input tables: title_basics"
    ):
        rating_label_dataset(spark, str(tmp_path))
    create_small_df(spark, [("t1",)], "tconst string").write.parquet(
        str(tmp_path / "title_basics.parquet")
    )
    with pytest.raises(
        MissingInputError, match="lacks these columns: average_rating, num_votes"
    ):
        rating_label_dataset(spark, str(tmp_path))
