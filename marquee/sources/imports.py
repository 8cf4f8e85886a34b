"""Ingestion of source CSV and TSV files into raw tables."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, regexp_replace
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from marquee.operators.ordering import with_row_index
from marquee.sources.delimited import read_dump, read_external_csv
from marquee.sources.tables import SCHEMAS, Tables

# Source headers that still differ from the raw column names after conversion from camelCase to snake_case.
_COLUMN_RENAMES = {
    "rank": "list_rank",
    "ordering": "seq_no",
    "region": "region_code",
    "id": "movie_id",
    "cast": "cast_list",
    "crew": "crew_list",
}

# Each job reads only a few request kinds from the log, so partition pruning skips all other response bodies.
_PARTITION_COLUMNS = {"fetch_log": "kind"}


def _read_source_file(spark: SparkSession, path: str) -> DataFrame:
    df = (
        read_dump(spark, path)
        if re.search(r"\.tsv(\.\w+)?/?$", path)
        else read_external_csv(spark, path)
    )
    snake_case_names = (
        re.sub("(?<=[a-z])(?=[A-Z])", "_", header).lower() for header in df.columns
    )
    return df.toDF(*(_COLUMN_RENAMES.get(name, name) for name in snake_case_names))


def _cast_to_field_type(column: Column, field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        return from_json(column, field.dataType)
    if isinstance(field.dataType, IntegralType):
        # DataFrame libraries write integers as '5.0' in columns that contain nulls.
        column = regexp_replace(column, r"\.0+$", "")
    return column.try_cast(field.dataType)


def import_table(tables: Tables, name: str, paths: Sequence[str]) -> DataFrame:
    """Create and return a raw table from files with a header. The table must not already exist.

    Files ending in `.tsv` are read as unquoted dumps, others as CSV. Additional files are left-joined to the first
    on the table's first column, e.g. to add ratings to titles. Missing columns and unparseable values become null.
    If the budget data has no row IDs, they are assigned in rank order.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    source_dfs = [_read_source_file(tables.spark, path) for path in paths]
    raw_df = reduce(
        lambda left, right: left.join(right, schema.names[0], "left"), source_dfs
    )
    missing_cols = {
        column: lit(None).cast("string")
        for column in schema.names
        if column not in raw_df.columns
    }
    df = raw_df.withColumns(missing_cols).select(
        *(
            _cast_to_field_type(col(field.name), field).alias(field.name)
            for field in schema
        )
    )
    if "row_id" in missing_cols:
        df = with_row_index(df.drop("row_id"), schema.names[1:], "row_id").select(
            *schema.names
        )
    df.write.parquet(tables.path(name), partitionBy=_PARTITION_COLUMNS.get(name))
    return tables[name]
