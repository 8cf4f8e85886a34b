"""Tests for column expressions on hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, unhex

from marquee.functions import dates, numbers, text, vectors
from marquee.functions.pages import extract_tables
from marquee.functions.payloads import parse_payload
from marquee.functions.sampling import in_sample, assign_split
from marquee.operators.small_tables import create_small_df
from tests.support.compare import index_by_key, collect_rows

CASES = {
    text.trimmed: {
        "\t a b\xa0\n": "a b",
        "\N{EM SPACE}x\N{IDEOGRAPHIC SPACE}": "x",
        "": "",
    },
    text.blank_to_null: {" \xa0": None, " a": "a"},
    text.title_key: {" ÉLAN\xa0": "élan"},
    text.items: {" a ,,b c,\xa0,a": ["a", "b c", "a"], "": [], None: []},
    text.distinct_ids: {"a,,a, a": ["a", " a"], None: []},
    text.name_tokens: {
        "Ann Lee, Ed Gray, Jr.": "Ann_Lee Ed_Gray Jr.",
        "a,,b\xa0c": "a  b\xa0c",
        None: "",
    },
    text.ascii_slug: {
        " Élan:  the ﬁn_al - ½! ": "Elan-the-fin_al---12",
        "日本": "",
        "a\xa0b": "a-b",
    },
    text.word_slug: {"O'Hara: Élan_2!": "OHara-Élan-2", "?!": "", "日本 語": "日本-語"},
    numbers.to_integer: {
        " +7\xa0": 7,
        "-0": 0,
        "7.0": None,
        "1 2": None,
        "٣": None,
        str(2**63): None,
    },
    numbers.to_number: {
        " 1e3 ": 1000.0,
        "-.5": -0.5,
        "NaN": None,
        "1,200": None,
        "1e999": None,
        "1d": None,
    },
    numbers.plain_amount: {
        "$1,200": 1200,
        "$0": 0,
        "-$5": None,
        "-": None,
        "": None,
        "$1.5 million": None,
    },
    numbers.signed_amount: {" -$1,200 ": -1200, "$ 7": 7, "$1.5": None},
    numbers.first_amount: {"about $1,700 (or $5)": 1700, "1700": None, "$, $5": None},
    dates.any_date: {
        "May 6, 2011": date(2011, 5, 6),
        "May 06, 2011": date(2011, 5, 6),
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            [
                "2021-02-29",
                "may 6, 2011",
                "May 6, 2011\n",
                "2011",
                "2011-5-6",
                "0000-01-01",
            ]
        ),
    },
    dates.hour_stamp_date: {
        "2025123123": date(2025, 12, 31),
        "2025123124": None,
        "2025113100": None,
    },
    dates.utc_timestamp: {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00": None,
    },
}


def apply(spark, function, values) -> dict:
    df = create_small_df(spark, [(value,) for value in values], "given string")
    return index_by_key(
        df.withColumn("found", function(col("given"))), "given", "found"
    )


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_handles_typical_and_edge_case_values(spark, function):
    expected = {None: None} | CASES[function]
    assert apply(spark, function, expected) == expected


def test_parse_payload_accepts_only_well_formed_json(spark):
    # These payloads are synthetic and intentionally malformed.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}}',
        '{"n": 1}]',
        '{"n": 1,}',
        '{"n": 1}, {"n": 2}',
        "<html>",
        "",
        None,
    ]
    expected = {
        ' {"n": 1, "other": [{}]}\n': {"n": 1},
        '{"n": null}': {"n": None},
    } | dict.fromkeys(malformed)
    assert apply(spark, lambda body: parse_payload(body, "n int"), expected) == expected


def test_invalid_utf8_and_deeply_nested_json_do_not_raise(spark):
    # These inputs are synthetic and intentionally corrupted.
    invalid_utf8 = concat(
        lit("<tr><td>a"), unhex(lit("FF")).cast("string"), col("id").cast("string")
    )
    nested_json = concat(
        lit('{"n": '), repeat(lit("["), 100_000), repeat(lit("]"), 100_000), lit("}")
    )
    columns = [
        extract_tables(invalid_utf8)["rows"][0]["text"],
        text.ascii_slug(invalid_utf8),
        parse_payload(nested_json, "n int")["n"],
    ]
    assert tuple(spark.range(1).select(*columns).first()) == (
        "a\N{REPLACEMENT CHARACTER}0",
        "trtda0",
        None,
    )


def test_split_and_sample_are_independent_and_match_fractions(spark):
    ids = col("id")
    flags = spark.range(20_000).select(
        (assign_split(ids, 0.3) == "test").alias("a"), in_sample(ids, 0.1).alias("b")
    )
    fractions = flags.selectExpr(
        "avg(int(a))", "avg(int(b))", "avg(int(a AND b))"
    ).first()
    assert tuple(fractions) == pytest.approx((0.3, 0.1, 0.03), abs=0.01)


def test_invalid_vectors_become_null(spark):
    invalid_vectors = [
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        None,
    ]
    df = create_small_df(
        spark,
        [(vector,) for vector in [[3.0, -4.0], *invalid_vectors]],
        "v array<float>",
    )
    actual = collect_rows(
        df.select(vectors.l2_normalize(vectors.finite_or_null("v", 2)).alias("v"))
    )
    assert [row["v"] for row in actual] == [[0.6, -0.8], *[None] * len(invalid_vectors)]
