"""Import reviews that other tools exported to CSV cells as Python list literals or plain text."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_if, when

from marquee.functions.arrow import map_texts
from marquee.functions.literals import parse_dict_list
from marquee.functions.text import or_empty, trimmed
from marquee.plans.signals.review_texts import review_blob
from marquee.sources.delimited import read_csv_preserving_cr
from marquee.sources.outputs import Outputs, collect_aggregates
from marquee.sources.tables import MissingInputError

_REVIEW_FIELDS = ("title", "body")
_REVIEWS_ARROW_TYPE = pa.list_(
    pa.struct([(field, pa.string()) for field in _REVIEW_FIELDS])
)


def _parse_review_cell(cell: str) -> list[tuple[str, ...]] | None:
    def sanitize_text(value: object) -> str:
        return "" if value is None else str(value).encode(errors="replace").decode()

    entries = parse_dict_list(cell)
    return entries and [
        tuple(sanitize_text(entry.get(field)) for field in _REVIEW_FIELDS)
        for entry in entries
    ]


def parse_review_column(records: DataFrame, column: str) -> DataFrame:
    """Replace the raw `column` with `cell_kind`, `reviews`, `review_blob` and `is_unreadable`.

    `cell_kind` is 'blank', 'list' if the entire cell is a literal list of dicts, or otherwise 'text'. `is_unreadable`
    flags cells that start with '[' but fail to parse. Cell contents are never executed.
    """
    cell, entries = col("_cell"), col("_entries")
    cleaned = records.withColumn("_cell", trimmed(or_empty(column))).drop(column)
    parsed = cleaned.withColumn(
        "_entries",
        map_texts(
            when(cell.contains("["), cell), _parse_review_cell, _REVIEWS_ARROW_TYPE
        ),
    )
    output_columns = {
        "cell_kind": when(cell == "", "blank")
        .when(entries.isNotNull(), "list")
        .otherwise("text"),
        "reviews": coalesce(entries, array()),
        "review_blob": coalesce(review_blob(entries), cell),
        "is_unreadable": cell.startswith("[") & entries.isNull(),
    }
    return parsed.withColumns(output_columns).drop("_cell", "_entries")


def import_review_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column: str = "reviews",
) -> DataFrame:
    """Load CSV files and parse `column` (list literals or plain text) into typed reviews and one text per record.

    `data_dir` is a UTF-8 file with a header, or a directory of such files. Other columns are kept as strings.
    Malformed lists are treated as plain text, and their records are also written to `review_list_problems`.
    """
    records = read_csv_preserving_cr(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    if column not in records.columns:
        raise MissingInputError(f"{data_dir} lacks the column {column}")
    published = outputs.publish("review_lists", parse_review_column(records, column))
    outputs.publish(
        "review_list_problems",
        published.where("is_unreadable").drop("cell_kind", "reviews", "is_unreadable"),
    )
    counts = collect_aggregates(
        published, records=count("*"), unreadable_lists=count_if("is_unreadable")
    )
    outputs.report("import_review_lists", **counts)
    return published.drop("is_unreadable")
