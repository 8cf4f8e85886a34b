"""A baseline unigram language model with add-one (Laplace) smoothing.

Tokens are the ASCII-lowercased words of a text, followed by one end token. The vocabulary is exact and remains a
distributed table. A fixed number of the most frequent tokens are broadcast; the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from marquee.llm.arrays import (
    Words,
    byte_windows,
    hash_pairs,
    to_list_array,
    lengths_to_segment_ids,
    to_byte_buffer,
)
from marquee.llm.batches import ColumnBatch, map_partitions, share, apply_text_kernel
from marquee.llm.corpus import unused_column_name, sanitized_text, join_results
from marquee.operators.joins import lookup_join
from marquee.sources.outputs import collect_aggregates
from marquee.sources.scratch import materialize

# Words are never empty, so the empty string is a safe sentinel for the end token.
END = ""

_LONGEST_COMMON_TOKEN = 64
_PENDING_BYTES = 8 << 20
_FIRST_BYTES = np.array([256**size - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class UnigramModel:
    """The `count` of each `token`, plus the total token count, vocabulary size and end token count."""

    counts: DataFrame
    tokens: int
    types: int
    ends: int


def _quick_hashes(tokens: pa.Array) -> np.ndarray:
    """Hash each token by its length and its first and last eight bytes."""
    data, offsets = to_byte_buffer(tokens)
    windows = byte_windows(np.append(data, np.uint8(0)))
    lengths = np.diff(offsets)
    positions = np.stack([offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - 8)])
    prefixes, suffixes = windows.take(positions) & _FIRST_BYTES.take(
        lengths, mode="clip"
    )
    return hash_pairs(prefixes, suffixes) + lengths.view(np.uint64)


@dataclass(frozen=True)
class _CommonTokens:
    """A lookup table of distinct tokens and their counts, indexed once per worker."""

    tokens: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_CommonTokens":
        """Build the lookup table, keeping only the first token on a hash collision."""
        tokens = rows["token"].combine_chunks()
        unique_idx = np.sort(np.unique(_quick_hashes(tokens), return_index=True)[1])
        return cls(tokens.take(unique_idx), rows["count"].to_numpy().take(unique_idx))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(_quick_hashes(self.tokens))

    def counts_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or 0 if it is not in the lookup table."""
        positions = self._index.get_indexer(_quick_hashes(tokens))
        counts = np.zeros(len(tokens), np.int64)
        hits = np.flatnonzero(positions >= 0)
        hits = hits[
            pc.equal(tokens.take(hits), self.tokens.take(positions[hits])).to_numpy(
                zero_copy_only=False
            )
        ]
        counts[hits] = self.counts.take(positions[hits])
        return counts


def _merge_token_counts(
    partial_counts: list[tuple[pa.Array, np.ndarray]],
) -> ColumnBatch:
    tokens, counts = zip(*partial_counts, strict=True)
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
    return {"token": encoded.dictionary, "count": sums.astype(np.int64)}


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Pre-aggregate token counts across batches in a bounded buffer to reduce shuffle volume."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        words = Words.of(pc.ascii_lower(batch["text"]))
        buffer.append((words.vocabulary, np.bincount(words.numbers)))
        buffered_bytes += words.vocabulary.nbytes
        if buffered_bytes >= _PENDING_BYTES:
            yield _merge_token_counts(buffer)
            buffer, buffered_bytes = [], 0
        yield {"token": [END], "count": [len(batch)]}
    if buffer:
        yield _merge_token_counts(buffer)


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Train a model by counting tokens in all rows, including duplicates. Null or blank text has only an end token."""
    partial_counts = map_partitions(
        docs.select(sanitized_text().alias("text")),
        _count_tokens,
        "token string, count bigint",
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    end_count = F.sum(when(col("token") == END, col("count")))
    totals = collect_aggregates(
        counts,
        tokens=zeroifnull(F.sum("count")),
        types=count("*"),
        ends=zeroifnull(end_count),
    )
    return UnigramModel(counts, **totals)


def score_with_unigram_model(
    docs: DataFrame, model: UnigramModel, *, common_tokens: int = 250_000
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (tokens seen in training) and `base_score` (its log10 probability).

    Rows are scored independently, so null or duplicate ids have no effect. Null or blank text has only an end token.
    `common_tokens` sets how many tokens are broadcast rather than joined; it does not affect the result.
    """
    short_tokens = model.counts.where(octet_length("token") <= _LONGEST_COMMON_TOKEN)
    lookup = share(
        docs.sparkSession,
        _CommonTokens.of(
            short_tokens.orderBy(desc("count")).limit(common_tokens).toArrow()
        ),
    )
    row_id_col = unused_column_name(docs, "_row")
    rare_col = unused_column_name(docs, "_rare")
    end_known = int(model.ends > 0)
    end_log_count = math.log10(model.ends + 1)

    def score_common_tokens(texts: pa.Array) -> ColumnBatch:
        words = Words.of(pc.ascii_lower(texts))
        counts = lookup.value.counts_of(words.vocabulary)
        log_counts = np.bincount(
            lengths_to_segment_ids(words.counts),
            np.log10(counts + 1)[words.numbers],
            len(texts),
        )
        rare_positions = np.flatnonzero((counts == 0).take(words.numbers))
        rare_offsets = rare_positions.searchsorted(words.offsets)
        return {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - np.diff(rare_offsets) + end_known,
            "base_score": log_counts + end_log_count,
            rare_col: to_list_array(
                words.vocabulary.take(words.numbers[rare_positions]), rare_offsets
            ),
        }

    schema = (
        f"n_tokens bigint, n_known bigint, base_score double, {rare_col} array<string>"
    )
    partial_scores = apply_text_kernel(docs, score_common_tokens, schema).drop("text")
    partial_scores = materialize(
        partial_scores.withColumn(row_id_col, monotonically_increasing_id())
    )
    rare_tokens = partial_scores.select(
        col(row_id_col).alias("key"), explode(rare_col).alias("token")
    )
    sums = struct(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("log_counts")
    ).alias(rare_col)
    rare_scores = (
        lookup_join(rare_tokens, model.counts, "token", "inner")
        .groupBy("key")
        .agg(sums)
    )
    log_total = math.log10(model.tokens + model.types + 1)
    final_columns = {
        "n_known": col("n_known") + zeroifnull(col(rare_col)["known"]),
        "base_score": col("base_score")
        + zeroifnull(col(rare_col)["log_counts"])
        - col("n_tokens") * log_total,
    }
    return (
        join_results(partial_scores.drop(rare_col), col(row_id_col), rare_scores)
        .withColumns(final_columns)
        .drop(row_id_col, rare_col)
    )
