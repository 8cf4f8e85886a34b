"""Tests that list literals parse identically on the Spark and Python code paths."""

import random

from marquee.functions.literals import explode_entries, read_entries
from marquee.operators.small_tables import create_small_df
from tests.support.compare import assert_same_rows


def assert_parsed_entries(spark, expected: dict[str, list[tuple] | None]) -> None:
    df = create_small_df(spark, enumerate(expected), "number int, literal string")
    entries = [
        (index, *entry)
        for index, parsed in enumerate(expected.values())
        for entry in parsed or []
    ]
    columns = ("number", "id", "name", "job")
    assert_same_rows(
        explode_entries(df, "literal"),
        [dict(zip(columns, entry, strict=True)) for entry in entries],
    )


def test_hand_written_literals(spark, tmp_path):
    # The malformed and malicious inputs are synthetic test data.
    assert_parsed_entries(
        spark,
        {
            """[{'id': 1, 'name': "O'Ek None", 'ok': True}, {'id': None}]""": [
                (1, "O'Ek None", None),
                (None,) * 3,
            ],
            r"[{'id': 2, 'name': 'a\xa0\'b\\x41', 'job': 'x: None'}]": [
                (2, "a\xa0'b\\x41", "x: None")
            ],
            r"""[ {"id":0x10 ,"name":'\101' "b", 'more': [1, (2,)]}, ]""": [
                (16, "Ab", None)
            ],
            "[{'id': True}, {'id': '3'}, {'id': 3.0}, {'id': 1, 'id': 4}]": [
                (None,) * 3
            ]
            * 3
            + [(4, None, None)],
            "[{'id': 5}, {'id': 6": None,
            "[{'id': 5}] x": None,
            "[{'id': 5, 'name': null}]": None,
            "{'id': 5}": None,
            f"[{{'id': open('{tmp_path}/ran', 'w')}}]": None,
        },
    )
    assert not (tmp_path / "ran").exists()


def test_fuzzed_literals_match_python_parser(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        " ",
        "'",
        '"',
        "\\",
        "x",
        "41",
        ": ",
        "None",
        "True",
        "null",
        ", ",
        "}",
        "]",
        "\n",
        "\xa0",
        "é",
        "🍿",
    ]

    def generate_value() -> object:
        return rng.choice(
            [
                None,
                True,
                -7,
                0,
                2**63,
                1.5,
                *["".join(rng.choices(fragments, k=rng.randrange(4)))] * 8,
            ]
        )

    def generate_literal() -> str:
        keys = rng.choices(["name", "job", "other"], k=2)
        entries = [
            {"id": rng.choice([1, 2, generate_value()]), key: generate_value()}
            for key in keys
        ]
        serialized = repr(entries)
        position = rng.randrange(len(serialized))
        return rng.choice(
            [
                serialized,
                serialized[:position]
                + rng.choice(["", *fragments])
                + serialized[position + 1 :],
            ]
        )

    assert_parsed_entries(
        spark,
        {
            literal: read_entries(literal)
            for literal in (generate_literal() for _ in range(6000))
        },
    )


def test_parses_long_list_without_truncation(spark):
    entries = [
        (entry_id, "it's \xa0" * (20_000 if entry_id == 0 else 1), None)
        for entry_id in range(30_000)
    ]
    assert_parsed_entries(
        spark,
        {
            repr(
                [{"id": entry_id, "name": name} for entry_id, name, _ in entries]
            ): entries
        },
    )
