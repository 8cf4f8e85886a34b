"""Corpus table readers, plus column expressions and join helpers shared by all document operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, xxhash64

from marquee.sources.tables import Tables

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    tables.require(name)
    return spark.read.parquet(tables.path(name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table `documents.parquet` of a folder."""
    return _read_table(spark, data_dir, "documents")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `embeddings.parquet`, with columns `vec_id` and `embedding`, from `data_dir`."""
    return _read_table(spark, data_dir, "embeddings")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Build a non-null key that identifies documents even with null or duplicate ids. Duplicate rows share a key.

    The key is cast to the exact type it is read back with. Otherwise a join would add a cast and reshuffle the text.
    """
    return F.struct("doc_id", xxhash64(sanitized_text())).cast(DOCUMENT_KEY_TYPE)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_temp_columns(
    df: DataFrame, names: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform and drop the named temporary columns it adds, preserving input columns with the same names."""
    backup_names = {
        name: unused_column_name(df, f"_own_{name.lower()}")
        for name in df.columns
        if name.lower() in names
    }
    original_names = {backup: name for name, backup in backup_names.items()}
    return (
        transform(df.withColumnsRenamed(backup_names))
        .drop(*names)
        .withColumnsRenamed(original_names)
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = unused_column_name(df, "_fields")
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of `results`, which must have at most one row per `key`. Unmatched rows get nulls.

    The null-safe join introduces its own shuffle on both sides, which lets adaptive query execution split skewed keys.
    """
    left_key = unused_column_name(df, "_key")
    struct_col = unused_column_name(df, "_fields")
    values = F.struct(*(name for name in results.columns if name != "key"))
    right_key = unused_column_name(df, "_result_key")
    packed = results.select(col("key").alias(right_key), values.alias(struct_col))
    joined = df.withColumn(left_key, join_key).join(
        packed, col(left_key).eqNullSafe(col(right_key)), "left"
    )
    return _flatten_struct(joined.drop(left_key, right_key), struct_col)
