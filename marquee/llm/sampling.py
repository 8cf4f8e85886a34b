"""Deterministic, bounded-size text sampling for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    greatest,
    lit,
    pmod,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from marquee.llm.corpus import WORD_PATTERN, sanitized_text

MAX_LABELS = 1000

_RANDOM_RANGE = 1 << 53
_OVERSAMPLING_FACTOR = 3


def sample_excerpts(
    docs: DataFrame, max_documents: int, max_chars: int
) -> list[tuple[str, str]]:
    """Sample up to `max_documents` distinct texts, stratified equally by `label`, and take a random excerpt of each.

    Returns (label, excerpt) pairs in pseudorandom order, with at most `max_chars` characters per excerpt. Sampling is
    based on text hashes, so it is independent of ids, row order and partitioning. Rows with a null label are excluded.
    """
    labelled = (
        docs.where(col("label").isNotNull())
        .select("label", sanitized_text().alias("text"))
        .withColumn("draw", pmod(xxhash64("text"), lit(_RANDOM_RANGE)))
    )
    # Duplicate texts share a hash, so each label's sampling rate must use its distinct count, not its row count.
    label_counts = (
        labelled.groupBy("label")
        .agg(count_distinct("draw"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > min(MAX_LABELS, max_documents):
        raise ValueError(
            f"There are more than {min(MAX_LABELS, max_documents)} different labels"
        )
    if not label_counts:
        return []
    quota = max_documents // len(label_counts)
    distinct_count = create_map(*(lit(value) for row in label_counts for value in row))[
        col("label")
    ]
    candidates = labelled.where(
        col("draw") / _RANDOM_RANGE < _OVERSAMPLING_FACTOR * quota / distinct_count
    )
    length = max_chars - pmod(F.hash("draw"), lit(max_chars * 3 // 4 + 1))
    start = pmod("draw", greatest(F.length("text") - length, lit(0)) + 1).cast("int")
    raw_excerpt = col("text").substr(start + 1, length)
    aligned_excerpt = when(
        start > 0, regexp_replace(raw_excerpt, rf"^{WORD_PATTERN}\s", "")
    ).otherwise(raw_excerpt)
    excerpts = candidates.select(
        "label", "draw", aligned_excerpt.alias("excerpt")
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "excerpt"))
    sampled = excerpts.withColumn("place", rank).where(col("place") <= quota)
    return [
        row[1:]
        for row in sorted(
            sampled.select(xxhash64("draw"), "label", "excerpt").collect()
        )
    ]
