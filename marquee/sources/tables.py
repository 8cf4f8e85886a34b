"""Raw input tables, each stored as a Parquet file or folder `<name>.parquet` and read with an explicit schema."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, nullif, xxhash64

from marquee.sources.files import Location

SCHEMAS = {
    "movie_budgets": """
        row_id bigint, list_rank bigint, release_date string, title string,
        budget bigint, domestic_gross bigint, worldwide_gross bigint,
        runtime_minutes int, genre string, creative_type string, franchise string,
        production_companies string, production_countries string, languages string""",
    "title_basics": """
        tconst string, title_type string, primary_title string, is_adult string, start_year string,
        runtime_minutes string, genres string, average_rating double, num_votes bigint""",
    "title_crew": "tconst string, directors string, writers string",
    "title_akas": "title_id string, seq_no int, title string, region_code string, is_original_title string",
    "title_principals": "tconst string, seq_no int, nconst string, category string",
    "name_basics": "nconst string, primary_name string",
    "catalog_movies": """
        movie_id bigint, title string, release_date string, revenue string, vote_average string, vote_count string""",
    "catalog_credits": "movie_id bigint, cast_list string, crew_list string",
    "fetch_log": """
        fetch_id bigint, kind string, request_key string, fetched_at timestamp_ntz, http_status int, body string""",
    "user_reviews": """
        review_id bigint, tconst string, review_date string, title string, body string, embedding array<float>""",
    "search_interest": "keyword string, interest_date date, interest int, fetched_at timestamp_ntz",
    "page_edits": "rev_id bigint, article string, edited_at timestamp_ntz, editor string, size_bytes bigint",
}

# Null marker used in the title database's dumps.
DUMP_NULL = r"\N"

# Columns where the marker is converted to null. Columns that are only compared with literals are excluded to
# preserve Parquet predicate pushdown.
_NULL_MARKER_COLUMNS = {
    "title_basics": (
        "primary_title",
        "is_adult",
        "start_year",
        "runtime_minutes",
        "genres",
    ),
    "title_crew": ("directors", "writers"),
    "title_akas": ("title", "is_original_title"),
    "name_basics": ("primary_name",),
}


class MissingInputError(RuntimeError):
    """Raised when a required table or column is missing."""


class Tables:
    """Reader for the raw tables in a folder, e.g. `tables["movie_budgets"]`, with optional per-table `overrides`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._replaced = overrides or {}

    def path(self, name: str) -> str:
        """Return the path of a table's file or folder."""
        return f"{self.data_dir}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        self.require(name)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        cleaned_cols = {
            column: nullif(column, lit(DUMP_NULL))
            for column in _NULL_MARKER_COLUMNS.get(name, ())
        }
        return df.withColumns(cleaned_cols) if cleaned_cols else df

    def version(self, name: str) -> int | None:
        """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only metadata."""
        files = self.spark.read.format("binaryFile").load(self.path(name))
        return files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        self.require(name)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Location(self.spark, self.path(name)).file_size() == 0:
            return reader.parquet(self.path(name))
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.data_dir)
        return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")

    def require(self, *names: str) -> None:
        """Raise `MissingInputError` if any of the named tables are missing."""
        missing = [name for name in names if name not in self]
        if missing:
            raise MissingInputError(
                f"{self.data_dir} lacks these input tables: {', '.join(missing)}"
            )

    def require_columns(self, name: str, columns: Iterable[str]) -> None:
        """Raise if a table's files lack any of `columns`, which the explicit schema would otherwise fill with nulls."""
        self.require(name)
        actual_cols = self.spark.read.parquet(self.path(name)).columns
        missing = [column for column in columns if column not in actual_cols]
        if missing:
            raise MissingInputError(
                f"{self.path(name)} lacks these columns: {', '.join(missing)}"
            )
