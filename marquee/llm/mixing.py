"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The mix is a sequence
of slots, one per block. Slot i maps to the point (i * golden ratio) mod 1 and is assigned to the source whose
cumulative weight interval contains that point. A source's n-th slot holds its n-th block. Because the points are
evenly distributed, the target proportions hold in every part of the mix as well as overall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from marquee.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    WORD_PATTERN,
    document_key,
    unused_column_name,
    sanitized_text,
    join_results,
)
from marquee.operators.ordering import with_row_index, with_running_totals
from marquee.sources.outputs import collect_aggregates
from marquee.sources.scratch import materialize, materialized

BLOCK_WORDS = 2048

_STRIDE_CANDIDATES = 32


@dataclass(frozen=True)
class MixPlan:
    """The plan for a source mix. Neither DataFrame contains document text.

    `documents` has one row per input row: `row`, `key`, `doc_id`, `source`, `size`, `source_size` and `target`.
    `pieces` maps document segments to slots: each places `words` words of document `row`, starting at `first_word`,
    at `offset` within `slot`, for the given `epoch` of its `source`.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return every document with its word count in the mix, including repeats, and its first slot."""
        usage = self.pieces.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            self.documents.join(usage, "row", "left")
            .fillna({"taken": 0})
            .drop("row", "key")
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` in schedule order, once per occurrence in the mix.

        Texts are never truncated: the copy that crosses a source's target is kept if at least half of it is sampled.
        """
        position = F.min(struct("slot", "offset")).alias("place")
        copies = self.pieces.groupBy("row", "epoch").agg(
            F.sum("words").alias("words"), position
        )
        selected = copies.join(self.documents, "row").where(
            2 * col("words") >= col("size")
        )
        key_col = unused_column_name(docs, "_document")
        position_col = unused_column_name(docs, "_places")
        positions = selected.select(
            col("key").alias(key_col), col("place").alias(position_col)
        )
        distinct_docs = docs.withColumn(key_col, _mixing_key()).dropDuplicates(
            [key_col]
        )
        return (
            distinct_docs.join(positions, key_col)
            .orderBy(col(position_col)["slot"], col(position_col)["offset"])
            .drop(key_col, position_col)
        )


def _mixing_key() -> Column:
    return struct(document_key(), "source").cast(
        f"struct<document: {DOCUMENT_KEY_TYPE}, source: string>"
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` to sources round-robin, in code point order with nulls last."""
    ranked = with_row_index(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "place"
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap (water-filling)."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        totals = collect_aggregates(
            sources,
            size=F.sum("source_size"),
            capped=F.sum(when(is_capped, cap)),
            open=F.sum(when(~is_capped, weight)),
        )
        next_scale = (
            (share * totals["size"] - (totals["capped"] or 0)) / totals["open"]
            if totals["open"]
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


@materialized
def _plan_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's target and its word and block offsets in the concatenation of all sources."""
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(col("source").alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_results(source_sizes, col("source"), source_weights).fillna(
            {"weight": 0.0}
        )
    )
    plans = (
        _allocate_targets(sources, share, max_epochs)
        .withColumn(
            "quota",
            least(
                F.round("target").cast("bigint"), floor(col("source_size") * max_epochs)
            ),
        )
        .withColumn("epochs", ceil(col("quota") / greatest("source_size", lit(1))))
    )
    num_words = col("epochs") * col("source_size")
    num_blocks = expr(f"(quota + {block_words - 1}) div {block_words}")
    cumulative = with_running_totals(
        plans, ["source"], {"words_end": num_words, "blocks_end": num_blocks}
    )
    return cumulative.withColumns(
        {
            "words_before": col("words_end") - num_words,
            "first_block": col("blocks_end") - num_blocks,
        }
    )


@materialized
def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source for every epoch and split its words, up to its quota, into numbered blocks."""
    copies = (
        documents.where((col("size") > 0) & (col("quota") > 0))
        .withColumn("epoch", explode(sequence(lit(0), col("epochs").cast("int") - 1)))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
        .select(
            "row",
            "source",
            "size",
            "quota",
            "words_before",
            "first_block",
            "epoch",
            "draw",
        )
    )
    cumulative = with_running_totals(
        copies, ["first_block", "epoch", "draw", "row"], {"reach": col("size")}
    )
    pieces = (
        cumulative.withColumn("start", col("reach") - col("size") - col("words_before"))
        .withColumn("end", least(col("start") + col("size"), "quota"))
        .where(col("start") < col("end"))
        .withColumn(
            "nth",
            explode(
                expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
            ),
        )
    )
    block_start = col("nth") * block_words
    start = greatest("start", block_start)
    end = least("end", block_start + block_words)
    return pieces.select(
        "row",
        "source",
        "epoch",
        "first_block",
        (col("first_block") + col("nth")).alias("block"),
        (start - block_start).alias("offset"),
        (start - col("start")).alias("first_word"),
        (end - start).alias("words"),
    )


def golden_stride(num_slots: int) -> int:
    """Return an integer stride such that stride / `num_slots` approximates the golden ratio's fractional part.

    The stride is coprime with `num_slots`, so its multiples cover each grid point once and every source gets
    exactly its allocated number of slots. Among nearby candidates, the one with the smallest sum of continued
    fraction terms distributes the points most evenly.
    """

    def sum_quotients(numerator: int, denominator: int) -> int:
        return numerator and denominator // numerator + sum_quotients(
            denominator % numerator, numerator
        )

    ideal = (math.isqrt(5 * num_slots * num_slots) - num_slots) // 2
    candidates = range(
        max(1, ideal - _STRIDE_CANDIDATES), ideal + _STRIDE_CANDIDATES + 1
    )
    coprime = (stride for stride in candidates if math.gcd(stride, num_slots) == 1)
    return min(
        coprime,
        key=lambda stride: (sum_quotients(stride, num_slots), abs(stride - ideal)),
    )


def _schedule_blocks(pieces: DataFrame, num_slots: int) -> DataFrame:
    """Assign each block to a slot.

    Blocks are numbered consecutively by source, so block ids represent the cumulative weights on a grid with one
    point per slot. Ranking slots by source, then by position, therefore gives each slot its block id.
    """
    point = (
        col("id").cast("decimal(19,0)")
        * lit(golden_stride(num_slots)).cast("decimal(18,0)")
        % max(num_slots, 1)
    )
    points = pieces.sparkSession.range(num_slots).select(
        col("id").alias("slot"), point.cast("bigint").alias("point")
    )
    point_sources = pieces.where(col("offset") == 0).select(
        col("block").alias("point"), "first_block"
    )
    return with_row_index(
        points.join(point_sources, "point"), ["first_block", "slot"], "block"
    ).select("block", "slot")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, using the (`source`, `weight`) rows in `weights`.

    Each source is capped at `max_epochs` times its word count, and the excess is redistributed to the others by weight.
    Each source's target is met to the word, so only its last block may be partial. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight and documents without words contribute
    nothing. Every row counts as a separate document, even if its id is null or the entire row is a duplicate.
    """
    if share < 0 or max_epochs < 0 or block_words < 1:
        raise ValueError(
            "share and max_epochs must not be negative, and a block needs at least one word"
        )
    word_count = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    row_id = monotonically_increasing_id().alias("row")
    sizes = materialize(
        docs.select(row_id, _mixing_key().alias("key"), "doc_id", "source", word_count)
    )
    plans = _plan_sources(sizes, weights, share, max_epochs, block_words)
    documents = join_results(
        sizes, col("source"), plans.withColumnRenamed("source", "key")
    )
    pieces = _split_into_blocks(documents, block_words, seed)
    schedule = _schedule_blocks(
        pieces, collect_aggregates(plans, slots=F.max("blocks_end"))["slots"] or 0
    )
    return MixPlan(
        documents.select(*sizes.columns, "source_size", "target"),
        pieces.join(schedule, "block").select(
            "slot", "offset", "row", "source", "epoch", "first_word", "words"
        ),
    )
