"""Mean review embedding per title, updated incrementally as reviews arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, flatten, posexplode

from marquee.operators.lists import collect_in_order
from marquee.plans.signals.review_vectors import VECTOR_LENGTH, valid_embedding
from marquee.sources.outputs import Outputs
from marquee.sources.tables import Tables
from marquee.streaming.repeats import deduplicate
from marquee.streaming.running import run_updates

TABLE = "live_review_vectors"

# Vectors are summed in chunks of this length to keep the aggregate narrow enough for Spark's code generation.
_CHUNK_LENGTH = 32


def compute_running_means(reviews: DataFrame) -> DataFrame:
    """Compute counts and the mean vector chunk per title and `part_no`. State holds these aggregates and seen IDs."""
    deduplicated = deduplicate(
        reviews.select("review_id", "tconst", valid_embedding().alias("vector")),
        ["review_id"],
    )
    chunks = array(
        *(
            F.slice("vector", start + 1, _CHUNK_LENGTH)
            for start in range(0, VECTOR_LENGTH, _CHUNK_LENGTH)
        )
    )
    means_sql = ", ".join(
        f"nvl(sum(part[{index}]), 0) / greatest(count(part), 1)"
        for index in range(_CHUNK_LENGTH)
    )
    return (
        deduplicated.select("tconst", posexplode(chunks).alias("part_no", "part"))
        .groupBy("tconst", "part_no")
        .agg(
            count("*").alias("reviews"),
            count("part").alias("vectors"),
            expr(f"array({means_sql})").alias("mean"),
        )
    )


def reassemble_vectors(chunks: DataFrame) -> DataFrame:
    """Concatenate each title's vector chunks. A review updates every chunk, so a micro-batch always has all of them."""
    return chunks.groupBy("tconst").agg(
        F.max("reviews").alias("review_count"),
        F.max("vectors").alias("vector_count"),
        flatten(collect_in_order(col("mean"), "part_no")).alias("review_mean"),
    )


def stream_review_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream reviews and upsert each title's review count and mean sentence embedding."""
    outputs = Outputs(spark, output_dir)
    table = outputs.table(TABLE)
    means = compute_running_means(
        Tables(spark, data_dir).stream("user_reviews", files_per_batch)
    )
    run_updates(
        means,
        lambda batch_df: table.upsert(reassemble_vectors(batch_df), ["tconst"]),
        outputs,
        TABLE,
        every,
    )
    return table.read()
