"""Pending requests for resuming a crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, explode, lit, max_by

from marquee.plans.titles.catalog import load_us_movies
from marquee.sources.outputs import Outputs
from marquee.sources.responses import HTTP_NOT_FOUND, HTTP_OK, fetch_order
from marquee.sources.tables import Tables

# Request kinds issued for each title id.
TITLE_REQUEST_KINDS = ("box_office", "find", "graph_facts", "graph_money")


def fetch_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the requests for US movies that have never received an HTTP 200 or 404 response.

    Each row includes the attempt count and last status so that the crawler can back off.
    """
    tables = Tables(spark, data_dir)
    required_requests = load_us_movies(tables).select(
        "tconst", explode(lit(list(TITLE_REQUEST_KINDS))).alias("kind")
    )
    attempt_stats = (
        tables["fetch_log"]
        .where(col("kind").isin(*TITLE_REQUEST_KINDS))
        .groupBy(col("request_key").alias("tconst"), "kind")
        .agg(
            count("*").alias("attempts"),
            max_by("http_status", fetch_order()).alias("last_status"),
            bool_or(col("http_status").isin(HTTP_OK, HTTP_NOT_FOUND)).alias(
                "is_settled"
            ),
        )
    )
    requests = required_requests.join(attempt_stats, ["tconst", "kind"], "left").fillna(
        {"attempts": 0, "is_settled": False}
    )
    return Outputs(spark, output_dir).publish(
        "fetch_worklist", requests.where(~col("is_settled")).drop("is_settled")
    )
