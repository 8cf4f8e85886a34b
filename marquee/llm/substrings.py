"""Substring deduplication: remove passages that occur in an earlier document, using a count-min sketch prefilter.

The first pass counts every sliding window of words in the sketch, keyed by its minimizer: the smallest hash among its
n-grams of half the window length. Equal windows have equal keys, so the sketch never underestimates a window's document
frequency. Adjacent windows usually share a key, so each *run* of them is counted and looked up once. The second pass
takes only the candidate duplicates and groups them by a 128-bit fingerprint of the full window. False positives from
the sketch therefore affect performance, never correctness.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct

from marquee.llm.arrays import (
    Words,
    changes,
    rolling_reduce,
    hash_pairs,
    hash_texts,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from marquee.llm.batches import ColumnBatch, map_partitions, struct_udf
from marquee.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    unused_column_name,
    sanitized_text,
    with_struct_fields,
    join_results,
)
from marquee.llm.count_min import CountMin
from marquee.sources.scratch import materialize, materialized

_RUN_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start int, windows int, key bigint, count int, repeats boolean"
_WINDOW_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start int, high bigint, low bigint"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, kept_text string, removed array<struct<start: bigint, end: bigint>>"


def _extract_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield runs of consecutive windows that share a key.

    Each key is counted once per document. `repeats` flags keys that occur in multiple documents within the batch.
    """
    ngram_size = (window + 1) // 2
    for batch in batches:
        words = Words.of(batch["text"])
        ngram_hashes = rolling_reduce(
            hash_texts(words.vocabulary)[:, 0][words.numbers], ngram_size, hash_pairs
        )
        counts = np.maximum(words.counts - window + 1, 0)
        positions = concat_ranges(words.offsets[:-1], counts)
        doc_idx = lengths_to_segment_ids(counts)
        keys = rolling_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
            positions
        ].view(np.int64)
        starts = np.flatnonzero(changes(doc_idx, keys))
        order = np.argsort(keys[starts], kind="stable")
        starts, lengths = starts[order], np.diff(starts, append=len(keys))[order]
        keys, doc_idx = keys[starts], doc_idx[starts]
        is_first_in_doc = changes(keys, doc_idx)
        key_ids = np.cumsum(changes(keys)) - 1
        yield {
            "document": batch["document"].take(doc_idx),
            "start": positions[starts] - words.offsets[doc_idx],
            "windows": lengths,
            "key": keys,
            "count": is_first_in_doc.astype(np.int32),
            "repeats": np.bincount(key_ids, is_first_in_doc)[key_ids] > 1,
        }


@materialized
def _find_candidate_runs(
    texts: DataFrame, window: int, layout: CountMin | None
) -> DataFrame:
    """Return the runs estimated to occur in more than one document, grouped by document."""
    runs = materialize(
        map_partitions(texts, partial(_extract_runs, window), _RUN_SCHEMA)
    )
    layout = layout or CountMin.sized_for(runs.count())
    # Hot keys repeat within every batch and skip the lookup, so they never skew a sketch shard.
    estimated_duplicates = layout.at_least(
        runs.where(~col("repeats")), layout.sketch(runs), 2
    )
    candidates = runs.where("repeats").union(estimated_duplicates)
    return candidates.groupBy("document").agg(
        collect_list(struct("start", "windows")).alias("runs")
    )


def _extract_candidate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Expand candidate runs into windows, omitting the fingerprint if a smaller `doc_id` in the batch shares it."""
    for batch in batches:
        words, runs = Words.of(batch["text"]), batch["runs"].flatten()
        lengths = runs.field("windows").to_numpy()
        doc_idx = np.repeat(pc.list_parent_indices(batch["runs"]).to_numpy(), lengths)
        starts = concat_ranges(runs.field("start").to_numpy(), lengths)
        positions, doc_ids = (
            words.offsets[doc_idx] + starts,
            batch["document"].field("doc_id").to_numpy()[doc_idx],
        )
        hash_halves = hash_texts(words.vocabulary).T
        high, low = (
            rolling_reduce(h[words.numbers], window, hash_pairs)[positions].view(
                np.int64
            )
            for h in hash_halves
        )
        order = np.lexsort((doc_ids, low, high))
        high = high[order]
        low = low[order]
        doc_ids = doc_ids[order]
        is_group_start = changes(high, low)
        is_duplicate = doc_ids > doc_ids[is_group_start][np.cumsum(is_group_start) - 1]
        inverse_order = np.argsort(order)
        yield {
            "document": batch["document"].take(doc_idx),
            "start": starts,
            "high": pa.array(high[inverse_order], mask=is_duplicate[inverse_order]),
            "low": np.where(is_duplicate, doc_ids, low)[inverse_order],
        }


@materialized
def _find_duplicate_windows(
    docs: DataFrame, window: int, layout: CountMin | None
) -> DataFrame:
    """Return the `starts` of windows that also occur in a document with a smaller id, grouped by document `key`."""
    texts = docs.where(col("doc_id").isNotNull()).select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    candidates = materialize(
        texts.join(_find_candidate_runs(texts, window, layout), "document")
    )
    windows = map_partitions(
        candidates, partial(_extract_candidate_windows, window), _WINDOW_SCHEMA
    )
    # Each batch emits one document per fingerprint. Duplicates resolved in the batch are partitioned by doc_id instead.
    min_doc_id = F.min("document.doc_id").over(Window.partitionBy("high", "low"))
    duplicates = windows.withColumn("earliest", min_doc_id).where(
        "high IS NULL OR earliest < document.doc_id"
    )
    return duplicates.groupBy(col("document").alias("key")).agg(
        collect_set("start").alias("starts")
    )


def _remove_windows(
    window: int, texts: pa.Array, starts: pa.Array
) -> Iterator[ColumnBatch]:
    words = Words.of(texts)
    doc_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(starts).fill_null(0).to_numpy()
    )
    positions = words.offsets[doc_idx] + starts.flatten().to_numpy()
    size = len(words.numbers)
    coverage = np.cumsum(
        np.bincount(positions, minlength=size + 1)
        - np.bincount(positions + window, minlength=size + 1)
    )
    is_removed = coverage[:size] > 0
    kept_offsets = lengths_to_offsets(~is_removed)[words.offsets]
    kept_words = to_list_array(
        words.vocabulary.cast(pa.string()).take(words.numbers[~is_removed]),
        kept_offsets,
    )

    doc_idx = lengths_to_segment_ids(words.counts)
    boundaries = np.flatnonzero(changes(doc_idx, is_removed))
    span_starts = boundaries[is_removed[boundaries]]
    span_ends = np.append(boundaries, size)[1:][is_removed[boundaries]]
    doc_offsets = words.offsets[doc_idx[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
    )
    yield {
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "kept_text": pc.binary_join(kept_words, " "),
        "removed": to_list_array(spans, np.searchsorted(span_starts, words.offsets)),
    }


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, sketch: CountMin | None = None
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Adds `n_words`, `n_removed`, `kept_text` (the remaining words, joined by spaces) and `removed` (zero-based,
    end-exclusive word spans). Words are compared verbatim, against the original input rather than the deduplicated
    text. The sketch is sized to the corpus unless a layout is passed as `sketch`.

    Null text has no words. Duplicates within a document, or across rows with the same id, are kept. Rows with a null
    id keep all their words and never cause removals from other rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    starts_col = unused_column_name(docs, "_starts")
    duplicates = _find_duplicate_windows(docs, window, sketch).withColumnRenamed(
        "starts", starts_col
    )
    joined = join_results(docs, document_key(), duplicates)
    remove_udf = struct_udf(
        docs.sparkSession, partial(_remove_windows, window), _RESULT_SCHEMA
    )
    return with_struct_fields(joined, remove_udf(sanitized_text(), starts_col)).drop(
        starts_col
    )
