"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.sources.files import Location

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_copies: ContextVar[list[Location] | None] = ContextVar("copies", default=None)
_lock = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()


def _create_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/marquee-{uuid.uuid4().hex}"
    Location(spark, folder).create_temporary_folder()
    return folder


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    with _lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(_create_folder(spark, Path(tempfile.gettempdir()).as_uri()))
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return _create_folder(spark, _checkpoint_root(spark))


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup for writes in this block, instead of waiting for garbage collection.

    If the session already sets this option, its value is left unchanged.
    """
    with _lock:
        is_managed = (
            _running_writes[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if is_managed:
            _running_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            _running_writes[spark] -= is_managed
            if not _running_writes[spark]:
                del _running_writes[spark]
                if is_managed:
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def materialize(
    rows: DataFrame,
    schema: StructType | None = None,
    *,
    partition_by: str | None = None,
    repetitive: bool = True,
) -> DataFrame:
    """Write `rows` to a scratch Parquet copy and read it back, using `schema` if given.

    Unlike a cache, the copy survives executor loss, lets each reader prune columns, and gives the optimizer accurate
    size statistics. It is deleted when the enclosing `releasing_copies` block exits, or otherwise at application
    exit. Set `repetitive=False` to disable dictionary encoding.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    if (copies := _scratch_copies.get()) is not None:
        copies.append(Location(spark, folder))
    writer = (
        rows.write
        if repetitive
        else rows.write.option("parquet.enable.dictionary", "false")
    )
    with dropping_shuffle_files(spark):
        writer.parquet(f"{folder}/rows", partitionBy=partition_by)
    return spark.read.schema(schema or rows.schema).parquet(f"{folder}/rows")


@contextmanager
def releasing_copies() -> Iterator[list[Location]]:
    """On exit, delete the scratch copies that `materialize` created in this block. Also works as a decorator."""
    copies: list[Location] = []
    token = _scratch_copies.set(copies)
    try:
        yield copies
    finally:
        _scratch_copies.reset(token)
        for copy in copies:
            copy.remove()


def materialized[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate scratch copies."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with releasing_copies() as copies:
            result = materialize(step(*args, **kwargs))
            result_copy = copies.pop()
        if (outer_copies := _scratch_copies.get()) is not None:
            outer_copies.append(result_copy)
        return result

    return wrapper


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitions and their order for seeded model fits."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()
