"""CSV I/O that preserves text exactly, and a reader for the title database's TSV dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType, StructType

from marquee.sources.tables import DUMP_NULL

# Quotes are escaped by doubling, there is no other escape character, and whitespace is preserved. An explicit line
# separator stops the reader from normalizing carriage returns inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV to a new folder, with a header and all values quoted. Nested columns are serialized as JSON."""
    json_cols = {
        field.name: to_json(field.name)
        for field in df.schema
        if not isinstance(field.dataType, AtomicType)
    }
    df.withColumns(json_cols).write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`. Empty values become null, and the header must match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .csv(path)
    )


def read_external_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files with LF or CRLF line endings as string columns named by the header."""
    options = {name: value for name, value in _CSV_OPTIONS.items() if name != "lineSep"}
    return spark.read.options(**options, multiLine=True).csv(path)


def read_csv_preserving_cr(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV like `read_external_csv`, but preserve carriage returns in files with LF line endings."""
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    return read_external_csv(spark, path) if "\r" in "".join(df.columns) else df


def read_dump(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read TSV files with a header, treating quote characters as literal data.

    Without a schema, column names come from the header and all columns are strings.
    """
    return spark.read.csv(
        path, schema, header=True, sep="\t", quote="", nullValue=DUMP_NULL
    )
