"""Small corpora for the tests. All texts here are synthetic."""

import os
import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marquee.operators.small_tables import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CLASHING_NAMES = """
    key row size weight count node root group block blob label token start Score findings place document
    _key _fields _result_key _row _rare _starts _document _places _slice
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sa ve or ni pa"
) -> str:
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from rows of (doc_id, text), optionally followed by lang and source."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return create_small_df(spark, padded_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, a very long word, and duplicate IDs and rows."""
    duplicate_row = (7, generate_text(1, 80), "aa", "web")
    return [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, " \t\r\n\x0b\x0c", "aa", None),
        (4, generate_text(2, 60_000), "aa", "books"),
        (5, "x" * 100_000, None, "books"),
        (6, "Ünï çödé 😀 ΣΑΣ\x00 \x1c end ", "bb", "web"),
        duplicate_row,
        duplicate_row,
        (7, generate_text(3, 70), "aa", "web"),
        (None, generate_text(1, 80), "aa", "web"),
        (None, None, None, None),
        (-8, "one", "bb", "news"),
    ]


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{os.path.join(data_dir, table)}.parquet'"
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
