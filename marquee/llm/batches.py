"""Utilities for passing size-bounded text batches and models to Python tasks."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.functions.arrow import BATCH_BYTES, limit_arrow_batch_size
from marquee.llm.corpus import sanitized_text, with_struct_fields

ColumnBatch = Mapping[str, Any]


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a batch into contiguous row slices of about `max_bytes`. A single text is never split, however long."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def struct_udf(
    spark: SparkSession, kernel: Callable[..., Iterator[ColumnBatch]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that yields result columns for consecutive chunks of its input."""
    limit_arrow_batch_size(spark)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_record_batch(chunk, arrow_schema).to_struct_array()
                for chunk in kernel(*columns)
            ]
        )

    return arrow_udf(apply, result_type)


def apply_text_kernel(
    docs: DataFrame,
    kernel: Callable[[pa.Array], ColumnBatch],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a kernel to batches of texts and add its output columns, which must have one value per text."""

    def apply_to_slices(texts: pa.Array) -> Iterator[ColumnBatch]:
        return (
            kernel(texts[row_slice]) for row_slice in slice_by_bytes(texts, max_bytes)
        )

    return with_struct_fields(
        docs, struct_udf(docs.sparkSession, apply_to_slices, schema)(sanitized_text())
    )


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each partition's record batches. It may yield any number of rows, as column batches."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(chunk, arrow_schema) for chunk in kernel(batches)
        ),
        schema,
    )


class _PickleByValue:
    """Wrapper that serializes this package's classes by value and unpickles as the wrapped object."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters rather than by the data volume."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class MemoCache(dict):
    """Dict that memoizes a function and is cleared when its entries reach about `max_bytes`."""

    ENTRY_BYTES = 48

    def __init__(self, function: Callable[[Any], Any], max_bytes: int) -> None:
        super().__init__()
        self._function = function
        self._max_bytes = self._room = max_bytes

    def __missing__(self, key: Hashable) -> Any:
        if self._room < 0:
            self.clear()
            self._room = self._max_bytes
        value = self[key] = self._function(key)
        self._room -= key.__sizeof__() + value.__sizeof__() + self.ENTRY_BYTES
        return value
