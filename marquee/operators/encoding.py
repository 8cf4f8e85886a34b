"""Ordinal encoding of categorical values."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    transform,
    when,
)

from marquee.operators.lists import map_array_elements
from marquee.operators.ordering import with_row_index
from marquee.operators.small_tables import explode_named_entries, create_small_df
from marquee.sources.scratch import materialize

MAX_INLINE_VALUES = 500

# Code for values that were not seen when the indexer was fitted.
UNSEEN_CODE = -1


class CategoryIndexer:
    """Assigns zero-based codes to the distinct elements of each array column independently, in code-point order.

    Up to `max_inline` values are inlined in the query plan as literals, so encoding needs no shuffle. Above that
    limit, they are indexed and joined as a distributed lookup table.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        max_inline: int = MAX_INLINE_VALUES,
    ) -> None:
        self._spark = rows.sparkSession
        self._columns = list(columns)
        arrays_df = rows.select(
            explode_named_entries(
                "category", {name: {"elements": col(name)} for name in columns}
            )
        )
        values_df = arrays_df.select(
            "category", explode("elements").alias("value")
        ).distinct()
        head_rows = values_df.take(max_inline + 1)
        self._inline = self._joined = None
        if len(head_rows) <= max_inline:
            self._inline = {
                name: sorted(row.value for row in head_rows if row.category == name)
                for name in columns
            }
        else:
            indexed_df = with_row_index(values_df, ["category", "value"], "position")
            offsets_df = indexed_df.groupBy("category").agg(
                F.min("position").alias("start")
            )
            code = (col("position") - col("start")).cast("int").alias("code")
            # `offsets_df` has one row per column, so it is always small enough to broadcast.
            self._joined = materialize(
                indexed_df.join(broadcast(offsets_df), "category").select(
                    "category", code, "value"
                )
            )

    @classmethod
    def from_table(
        cls,
        codes_df: DataFrame,
        columns: Sequence[str],
        max_inline: int = MAX_INLINE_VALUES,
    ) -> Self:
        """Rebuild an indexer with the same codes from the output of `table()`."""
        arrays = [
            when(col("category") == name, array("value")).alias(name)
            for name in columns
        ]
        return cls(codes_df.select(*arrays), columns, max_inline)

    def table(self) -> DataFrame:
        """Return the lookup table of `category` (the column name), `code` and `value`."""
        if self._inline is None:
            return self._joined
        codes = [
            (name, code, value)
            for name, values in self._inline.items()
            for code, value in enumerate(values)
        ]
        return create_small_df(
            self._spark, codes, "category string, code int, value string"
        )

    def count(self, column: str) -> int:
        """Return the number of codes for a column."""
        if self._inline is None:
            return self._joined.where(col("category") == column).count()
        return len(self._inline[column])

    def encode(self, rows: DataFrame, key: str) -> DataFrame:
        """Replace each array element with its code, or `UNSEEN_CODE`. `key` must uniquely identify a row."""
        if self._inline is not None:
            return rows.withColumns(
                {name: self._inline_codes(name) for name in self._columns}
            )
        for name in self._columns:
            codes_df = self._joined.where(col("category") == name).select(
                col("value").alias("element"), "code"
            )
            rows = map_array_elements(
                rows, key, [name], codes_df, coalesce("code", lit(UNSEEN_CODE))
            )
        return rows

    def _inline_codes(self, column: str) -> Column:
        values = lit(self._inline[column]).cast("array<string>")
        return transform(
            column, lambda element: (array_position(values, element) - 1).cast("int")
        )


def one_hot(codes: Column | str, size: int) -> Column:
    """Return a binary array of length `size`, with 1 at each index in `codes`."""
    return transform(
        array_repeat(lit(0), size),
        lambda _, code: array_contains(codes, code).cast("int"),
    )
