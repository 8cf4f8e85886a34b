"""Atomic output writes, so that an interrupted job never leaves a partial table.

Each write goes to a new folder and becomes visible only once a numbered commit file references it::

    <output_dir>/<name>/000001-5f3a9c1e/     a previous version
    <output_dir>/<name>/000002-b07d44a2/     the current base data
    <output_dir>/<name>/000003-91c6e0d8/     rows appended since
    <output_dir>/<name>/_commits/3.json      the latest commit, which lists the last two folders

A job can therefore read a table while writing its next version. No data is renamed, so this also works on object
stores. Folders not listed in the latest commit can be deleted, but the small commit files must be retained.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from marquee.sources.delimited import write_csv
from marquee.sources.files import Location
from marquee.sources.scratch import dropping_shuffle_files, create_scratch_folder
from marquee.sources.tables import MissingInputError

log = logging.getLogger(__name__)

MAX_FOLDERS = 32

_UPSERT_NO_COLUMN = "_upsert_no"
_SCHEMA_FILE = "_schema.json"


class RowCountError(RuntimeError):
    """Raised when a step that must preserve the row count drops or duplicates rows."""


class Output:
    """A named output stored in versioned folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._known_commits = 0
        self._own_folders: set[str] = set()

    def _commit(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version}.json")

    def _last_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
        low, step = self._known_commits, 1
        while self._commit(low + step).exists():
            low, step = low + step, 2 * step
        versions = range(low + 1, low + step)
        self._known_commits = low + bisect_left(
            versions, True, key=lambda version: not self._commit(version).exists()
        )
        return self._known_commits

    def _live_names(self) -> list[str]:
        version = self._last_number()
        return json.loads(self._commit(version).read_text()) if version else []

    def folders(self) -> list[str]:
        """Return the current version's folders, oldest first. Raises `MissingInputError` if any are missing."""
        folders = [f"{self.path}/{name}" for name in self._live_names()]
        if missing := [
            folder for folder in folders if not Location(self.spark, folder).exists()
        ]:
            raise MissingInputError(
                f"These folders hold live rows but have been removed: {', '.join(missing)}"
            )
        return folders

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._last_number() > 0

    def require(self) -> list[str]:
        """Return `folders()`, raising `MissingInputError` if nothing has been committed yet."""
        if folders := self.folders():
            return folders
        raise MissingInputError(f"Nothing has been written to {self.path} yet")

    @contextmanager
    def new_folder(self, adds: bool = False) -> Iterator[str]:
        """Yield a new folder path and commit it on success. Appends if `adds` is true, otherwise overwrites."""
        retained_names = self._live_names() if adds else []
        version = self._last_number() + 1
        name = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        self._own_folders.add(f"{self.path}/{name}")
        yield f"{self.path}/{name}"
        self._commit(version).create(json.dumps([*retained_names, name]))

    def retire(self) -> None:
        """Delete folders written by this instance that the current version no longer references."""
        for folder in self._own_folders - set(self.folders()):
            Location(self.spark, folder).remove()
            self._own_folders.remove(folder)


class JsonDocument(Output):
    """A small JSON value, such as a report or a list of names."""

    def write(self, value: Any) -> None:
        """Overwrite the document with `value`."""
        with self.new_folder() as folder:
            Location(self.spark, f"{folder}/document.json").create(
                json.dumps(value, indent=1, default=str)
            )

    def read(self) -> Any:
        """Read the latest committed value."""
        return json.loads(
            Location(self.spark, f"{self.require()[-1]}/document.json").read_text()
        )


class Table(Output):
    """A Parquet table with atomic overwrite, append and upsert."""

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join on the columns of `keys_df`."""
        return self._present_rows(keys_df).drop(_UPSERT_NO_COLUMN)

    def _present_rows(self, keys_df: DataFrame | None = None) -> DataFrame:
        folders = self.require()
        schema = StructType.fromJson(
            json.loads(
                Location(self.spark, f"{folders[-1]}/{_SCHEMA_FILE}").read_text()
            )
        )
        rows = self.spark.read.schema(schema).parquet(*folders)
        if keys_df is not None:
            rows = rows.join(keys_df, keys_df.columns, "left_semi")
        if _UPSERT_NO_COLUMN not in schema.names or len(folders) == 1:
            return rows
        key_cols = schema[_UPSERT_NO_COLUMN].metadata["keys"]
        latest = max_by(struct(*rows.drop(*key_cols).columns), _UPSERT_NO_COLUMN).alias(
            "latest"
        )
        return (
            rows.groupBy(*key_cols)
            .agg(latest)
            .select(*key_cols, "latest.*")
            .select(*schema.names)
        )

    def _write(self, rows: DataFrame, folder: str) -> DataFrame:
        with dropping_shuffle_files(rows.sparkSession):
            rows.write.parquet(folder)
        Location(self.spark, f"{folder}/{_SCHEMA_FILE}").create(rows.schema.json())
        return self.spark.read.schema(rows.schema).parquet(folder)

    def replace(self, rows: DataFrame, expected_rows: int | None = None) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from it, and return them read back from storage.

        Raises `RowCountError` and leaves the table unchanged if `expected_rows` is set and the row count differs.
        """
        with self.new_folder() as folder:
            written = self._write(rows, folder)
            if (
                expected_rows is not None
                and (actual_rows := written.count()) != expected_rows
            ):
                raise RowCountError(
                    f"{self.path} would have {actual_rows} rows instead of {expected_rows}"
                )
        return written

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return them read back from storage."""
        with self.new_folder(adds=True) as folder:
            return self._write(rows, folder)

    def read_or_create(self, initial_df: DataFrame) -> DataFrame:
        """Read the table, first creating it from `initial_df` if it does not exist."""
        return self.read() if self.exists() else self.replace(initial_df)

    def upsert(
        self,
        changes: DataFrame,
        key_cols: Sequence[str],
        max_folders: int = MAX_FOLDERS,
    ) -> DataFrame:
        """Idempotently upsert `changes` (at most one row per key) and return them read back from storage.

        Uses merge-on-read: only changed rows are written, and readers keep the latest row per key. Beyond
        `max_folders` folders, the table is compacted into one. Superseded folders are not deleted until the next
        compaction, giving readers time to finish. Files are sorted by key to enable data skipping on the first key.
        """
        metadata = {"keys": list(key_cols)}
        versioned = changes.select(
            "*",
            lit(self._last_number() + 1).alias(_UPSERT_NO_COLUMN, metadata=metadata),
        )
        written = self.append(versioned.sortWithinPartitions(*key_cols))
        if len(self._live_names()) > max_folders:
            self.retire()
            self.replace(
                self._present_rows()
                .orderBy(*key_cols)
                .withMetadata(_UPSERT_NO_COLUMN, metadata)
            )
        return written.drop(_UPSERT_NO_COLUMN)


class Outputs:
    """A job's output folder. Defaults to a scratch folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else create_scratch_folder(spark)
        )

    def output(self, name: str) -> Output:
        """Return a handle to an output of any format, such as a saved model."""
        return Output(self.spark, f"{self.folder}/{name}")

    def document(self, name: str) -> JsonDocument:
        """Return a handle to a JSON document."""
        return JsonDocument(self.spark, f"{self.folder}/{name}")

    def table(self, name: str) -> Table:
        """Return a handle to a Parquet table."""
        return Table(self.spark, f"{self.folder}/{name}")

    def publish(
        self, name: str, rows: DataFrame, expected_rows: int | None = None
    ) -> DataFrame:
        """Overwrite a table with `rows` and return them read back from storage."""
        return self.table(name).replace(rows, expected_rows)

    def export_csv(self, name: str, rows: DataFrame) -> str:
        """Overwrite a CSV export with `rows` and return its folder path."""
        with self.output(name).new_folder() as folder:
            write_csv(rows, folder)
        return folder

    def report(self, job: str, **metrics: Any) -> None:
        """Log a job's metrics and save them as the document `<job>_report`."""
        log.info(
            "%s: %s",
            job,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        self.document(f"{job}_report").write(metrics)


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute global aggregates in a single pass and return their values by name."""
    return (
        rows.agg(*(value.alias(name) for name, value in aggregates.items()))
        .first()
        .asDict()
    )
