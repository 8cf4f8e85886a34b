"""Tests for parsing review lists from CSV cells. All cells, including malformed and malicious ones, are synthetic."""

import csv

import pytest

from marquee.plans.signals.review_lists import import_review_lists
from tests.support.compare import index_by_key


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_cells_are_classified_as_list_text_or_blank(
    spark, tmp_path, outputs, line_end, quoting
):
    body = 'it\'s "fine"\\\r\né🍿'
    serialized = repr([{"title": None, "body": body}, {}, {"title": " A "}])
    malicious_cell = f"[open('{tmp_path}/ran', 'w')]"
    cells = [
        f" {serialized}\xa0",
        "[]",
        serialized[:-1],
        " two\nlines ",
        "",
        " \t",
        malicious_cell,
        "['no dict']",
    ]
    with open(tmp_path / "reviews.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            [("id", "reviews"), *enumerate(cells)]
        )

    rows = index_by_key(
        import_review_lists(spark, str(tmp_path / "reviews.csv"), outputs.folder), "id"
    )
    assert [
        (rows[key]["cell_kind"], rows[key]["review_blob"]) for key in sorted(rows)
    ] == [
        ("list", f"{body}\n\n A "),
        ("list", ""),
        ("text", serialized[:-1]),
        ("text", "two\nlines"),
        ("blank", ""),
        ("blank", ""),
        ("text", malicious_cell),
        ("text", "['no dict']"),
    ]
    assert [tuple(review.values()) for review in rows["0"]["reviews"]] == [
        ("", body),
        ("", ""),
        (" A ", ""),
    ]
    assert outputs.document("import_review_lists_report").read() == {
        "records": 8,
        "unreadable_lists": 3,
    }
    assert not (tmp_path / "ran").exists()
