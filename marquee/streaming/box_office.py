"""Streaming job that parses box office pages as they are fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marquee.plans.collection.box_office import FETCH_KIND, with_revenues
from marquee.sources.outputs import Outputs
from marquee.sources.responses import get_successful_fetches
from marquee.sources.tables import Tables
from marquee.streaming.running import run_stream

TABLE = "box_office_history"


def stream_box_office_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the revenues from each successful box office fetch to the history table exactly once."""
    outputs = Outputs(spark, output_dir)
    fetches = get_successful_fetches(
        Tables(spark, data_dir).stream("fetch_log", files_per_batch), FETCH_KIND
    )
    revenues = with_revenues(
        fetches.select(
            "fetch_id", col("request_key").alias("tconst"), "fetched_at", "body"
        )
    )
    output_path = f"{outputs.folder}/{TABLE}"
    run_stream(
        revenues.writeStream.format("parquet").option("path", output_path),
        outputs,
        TABLE,
        every,
    )
    return spark.read.schema(revenues.schema).parquet(output_path)
