"""Helpers for tables whose size is set by the code, not by the data: one row per feature, model or setting."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so it has a known size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_named_entries(
    name_col: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode each row into one row per entry, with the entry's name in `name_col` followed by its columns."""
    return inline(
        array(
            *(
                struct(
                    lit(name).alias(name_col),
                    *(value.alias(column) for column, value in values.items())
                )
                for name, values in entries.items()
            )
        )
    )


def with_rank(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Add a one-based row number to a small table, in ascending order of the `order_by` expressions."""
    entry = struct(struct(*order_by).alias("order"), struct("*").alias("row"))
    sorted_df = df.agg(sort_array(collect_list(entry))["row"].alias("rows"))
    return sorted_df.select(posexplode("rows")).select(
        "col.*", (col("pos") + 1).alias(output_col)
    )
