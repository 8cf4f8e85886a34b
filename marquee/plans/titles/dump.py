"""Ingestion of the title database's TSV dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, nullif, split, when

from marquee.functions.numbers import flag, to_integer
from marquee.sources.delimited import read_dump
from marquee.sources.outputs import Outputs

DUMP_COLUMNS = (
    "tconst",
    "title_type",
    "primary_title",
    "is_adult",
    "start_year",
    "runtime_minutes",
    "genres",
)


def cast_title_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the dump's string columns. `bad_fields` counts the non-empty values in each row that fail to parse."""
    normalized = raw_df.select(
        *(nullif(name, lit("")).alias(name) for name in DUMP_COLUMNS)
    )
    typed_cols = {
        "is_adult": when(col("is_adult").isin("0", "1"), col("is_adult") == "1"),
        "start_year": to_integer("start_year", "int"),
        "runtime_minutes": to_integer("runtime_minutes", "int"),
    }
    bad_fields = sum(
        flag(isnotnull(name) & value.isNull()) for name, value in typed_cols.items()
    )
    return normalized.withColumns(
        {**typed_cols, "genres": split("genres", ","), "bad_fields": bad_fields}
    )


def load_title_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of dump files into a typed title table. Rows with malformed fields are kept and flagged."""
    raw_df = read_dump(
        spark, str(data_dir), ", ".join(f"{name} string" for name in DUMP_COLUMNS)
    )
    return Outputs(spark, output_dir).publish("titles", cast_title_columns(raw_df))
