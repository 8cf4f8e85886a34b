"""Extract the latest response per request from the crawlers' fetch log.

The latest successful fetch is used regardless of its body: a malformed page never falls back to an older one.
Deduplication uses an aggregate, so frequently polled requests are partially aggregated before the shuffle.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from marquee.functions.payloads import parse_payload
from marquee.sources.scratch import materialize

HTTP_OK = 200
HTTP_NOT_FOUND = 404


def get_successful_fetches(fetch_log: DataFrame, kind: str) -> DataFrame:
    """Return all fetches of the given kind with HTTP status 200."""
    return fetch_log.where((col("kind") == kind) & (col("http_status") == HTTP_OK))


def fetch_order() -> Column:
    """Return a sort key that orders fetches from oldest to latest."""
    return struct("fetched_at", "fetch_id")


def _get_latest_responses(
    fetch_log: DataFrame, kind: str, content: Column
) -> DataFrame:
    fetches = get_successful_fetches(fetch_log, kind).withColumn(
        "response", struct("fetched_at", "fetch_id", content)
    )
    latest = fetches.groupBy("request_key").agg(
        max_by("response", fetch_order()).alias("response")
    )
    return latest.select("request_key", "response.*")


def get_latest_fetches(
    fetch_log: DataFrame, requests: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the latest successful fetch for each of the given requests.

    `requests` maps each kind to a DataFrame of `request_key` and any extra columns. The latest fetch IDs are found
    without reading bodies, then materialized to give Spark accurate size statistics. If there are few enough to
    broadcast, Spark filters the log during the scan and shuffles no other bodies.
    """
    requested = reduce(
        DataFrame.unionByName,
        (keys.withColumn("kind", lit(kind)) for kind, keys in requests.items()),
    )
    fetches = fetch_log.where(
        col("kind").isin(*requests) & (col("http_status") == HTTP_OK)
    )
    latest = fetches.groupBy("kind", "request_key").agg(
        F.max(fetch_order())["fetch_id"].alias("fetch_id")
    )
    matched = (
        requested.distinct()
        .join(latest, ["kind", "request_key"])
        .drop("kind", "request_key")
    )
    return fetches.join(
        materialize(matched),
        "fetch_id",
        "left_semi" if matched.columns == ["fetch_id"] else "inner",
    )


def get_latest_pages(
    fetch_log: DataFrame, kind: str, request_keys: DataFrame | None = None
) -> DataFrame:
    """Return `request_key`, `fetched_at`, `fetch_id` and the raw `body` of each request's latest response.

    Parsing HTML costs far more than shuffling it, so pages are deduplicated before parsing and, if `request_keys`
    is given, filtered to the keys in its single column.
    """
    if request_keys is None:
        return _get_latest_responses(fetch_log, kind, col("body"))
    pages = get_latest_fetches(fetch_log, {kind: request_keys.toDF("request_key")})
    return pages.select("request_key", "fetched_at", "fetch_id", "body").repartition(
        "request_key"
    )


def get_latest_payloads(fetch_log: DataFrame, kind: str, schema: str) -> DataFrame:
    """Return `request_key`, `fetched_at`, `fetch_id` and the JSON `payload` of each request's latest response.

    Malformed payloads are null. JSON is parsed on read, so only the fields in `schema` are shuffled.
    """
    return _get_latest_responses(
        fetch_log, kind, parse_payload("body", schema).alias("payload")
    )
