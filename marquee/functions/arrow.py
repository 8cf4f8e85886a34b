"""Helpers for limiting Arrow batch size and applying Python functions to string columns as Arrow UDFs."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Convert results to Arrow in chunks of this size to limit the number of Python objects in memory.
_TEXTS_PER_CHUNK = 64


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it. Spark's default is sized for small rows."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def map_texts(
    texts: Column | str, func: Callable[[str], Any], result_type: pa.DataType
) -> Column:
    """Apply `func` to each value of a string column, preserving nulls. `func` should return structs as tuples."""

    def map_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else func(text) for text in chunk.to_pylist()],
            result_type,
        )

    def map_batch(batch: pa.Array) -> pa.Array:
        starts = range(0, len(batch) or 1, _TEXTS_PER_CHUNK)
        return pa.concat_arrays(
            [map_chunk(batch.slice(start, _TEXTS_PER_CHUNK)) for start in starts]
        )

    return arrow_udf(map_batch, from_arrow_type(result_type))(make_valid_utf8(texts))
