"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is indexed under every (coordinate, value) pair of its signature. Two sets collide in a coordinate with
   probability equal to their Jaccard similarity, so similar sets share at least `match_threshold` posting lists.
3. Prefix filter: with posting lists sorted by length, a similar pair must share one of the few shortest lists of both
   nodes. Long lists, caused by common phrases, are skipped and never merged.
4. Collisions are counted only for nodes that share a short list, using their signatures to cover the skipped lists.
   Pairs at or above the threshold are grouped into candidate clusters.
5. Within each cluster, those pairs are verified on their full shingle sets. Verified links form the duplicate groups.

Both joins skip already connected pairs and split large groups; see `marquee.llm.linking`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
)

from marquee.llm.arrays import hash_pairs, to_list_array, mix64, to_byte_buffer
from marquee.llm.batches import ColumnBatch, apply_text_kernel
from marquee.llm.corpus import document_key, unused_column_name, sanitized_text
from marquee.llm.linking import connect_within_groups
from marquee.llm.shingles import ShingleSets, compute_minhash_signatures
from marquee.operators.joins import lookup_join
from marquee.sources.scratch import materialize, materialized

_SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, postings array<bigint>, signature binary"
)

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _rows_to_bytes(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in matrix]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    The false negative rate is at most `miss_rate` at the threshold, and much lower above it. There are no false
    positives. `block_postings` and `block_bytes` limit how much of a group one task handles and do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 96
    miss_rate: float = 1e-6
    block_postings: int = 1024
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.match_threshold < 1
        ):
            raise ValueError(
                "A shingle needs a word, and the threshold must be at most 1 and suit the coordinates"
            )

    @cached_property
    def match_threshold(self) -> int:
        """The highest collision count that can be required of a pair without exceeding `miss_rate`."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def sketch(self, texts: pa.Array) -> ColumnBatch:
        """Compute each text's shingle count, 128-bit fingerprint, posting keys and signature (one byte per key)."""
        sets = ShingleSets.of(texts, self.shingle_words)
        hashes = sets.hashes()
        sums = [
            np.diff(np.append(np.uint64(0), np.cumsum(half))[sets.offsets])
            for half in (hashes, mix64(hashes))
        ]
        minhashes = compute_minhash_signatures(hashes, sets.offsets, self.coordinates)
        postings = hash_pairs(minhashes, np.arange(self.coordinates, dtype=np.uint64))
        return {
            "n_shingles": np.diff(sets.offsets),
            "fingerprint": _rows_to_bytes(np.stack(sums, axis=1)),
            "postings": to_list_array(
                postings.view(np.int64).ravel(),
                np.arange(len(texts) + 1) * self.coordinates,
            ),
            "signature": _rows_to_bytes(postings.astype(np.uint8)),
        }

    def _is_similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    def collide(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that filters pairs by set size and collision count. One-byte hashes can only overcount."""
        sizes = batch["n_shingles"].to_numpy()
        signatures = to_byte_buffer(batch["signature"])[0].reshape(-1, self.coordinates)

        def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = self._is_similar(
                np.minimum(sizes[left], sizes[right]),
                np.maximum(sizes[left], sizes[right]),
            )
            collisions = signatures.take(left[mask], axis=0) == signatures.take(
                right[mask], axis=0
            )
            mask[mask] = collisions.sum(axis=1, dtype=np.int32) >= self.match_threshold
            return mask

        return is_candidate_pair

    def confirm(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that checks the exact Jaccard similarity of pairs that pass `collide`."""
        is_candidate_pair = self.collide(batch)
        sets = ShingleSets.of(batch["text"], self.shingle_words)
        sizes = np.diff(sets.offsets)
        in_left_set = np.zeros(sets.numbers.max() + 1, bool)

        def count_shared_shingles(left_row: int, right_row: int) -> int:
            in_left_set[sets[left_row]] = True
            count = np.count_nonzero(in_left_set[sets[right_row]])
            in_left_set[sets[left_row]] = False
            return count

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_candidate_pair(left, right)
            left, right = left[mask], right[mask]
            intersection_sizes = np.fromiter(
                map(count_shared_shingles, left, right), np.int64
            )
            mask[mask] = self._is_similar(
                intersection_sizes, sizes[left] + sizes[right] - intersection_sizes
            )
            return mask

        return is_near_duplicate


def _select_prefix_postings(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the prefix filter, returning the shortest shared posting lists of each node that could have a match."""
    postings = nodes.select("node", explode("postings").alias("list"))
    list_lengths = (
        postings.groupBy("list")
        .agg(F.count("*").alias("length"))
        .where(col("length") > 1)
    )
    shared_lists = (
        lookup_join(postings, list_lengths, "list", "inner")
        .repartition("node")
        .groupBy("node")
    )
    shared_lists = shared_lists.agg(
        collect_list(struct("length", "list")).alias("lists")
    )
    # Singleton lists were filtered out above, but as the shortest lists they still count towards a node's prefix.
    prefix_length = size("lists") - similarity.match_threshold + 1
    prefix = F.slice(sort_array("lists"), 1, prefix_length)
    # A node with longer lists in its prefix is more representative of its group, so it makes a better pivot.
    priority = aggregate(
        "prefix.length", lit(0.0), lambda acc, length: acc + log(length)
    )
    prefixes = shared_lists.where(prefix_length > 0).select(
        "node", prefix.alias("prefix")
    )
    return prefixes.select("node", "prefix.list", priority.alias("priority"))


def _find_candidate_clusters(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that belong to a candidate pair, with their connected component as `cluster`."""
    sketch_cols = ("node", "n_shingles", "signature")
    prefixes = materialize(
        _select_prefix_postings(nodes, similarity).join(
            nodes.select(*sketch_cols), "node"
        )
    )
    postings = prefixes.select(
        explode("list").alias("list"), lit(1).alias("weight"), "priority", *sketch_cols
    )
    roots = connect_within_groups(
        postings, "list", similarity.collide, similarity.block_postings
    )
    members = roots.select(
        explode(array("node", "root")).alias("node"), col("root").alias("cluster")
    )
    return members.dropDuplicates(["node"]).join(
        prefixes.select("node", "priority", "signature"), "node"
    )


@materialized
def _screen_candidates(keyed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `key`, `n_shingles`, `node` and cluster of each input `row`. Postings are dropped after this step."""
    sketches = apply_text_kernel(keyed, similarity.sketch, _SKETCH_SCHEMA).drop("text")
    sketches = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    node_ids = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("row").alias("node"))
    )
    nodes = sketches.select(
        col("row").alias("node"), "n_shingles", "postings", "signature"
    )
    clusters = _find_candidate_clusters(
        materialize(nodes.join(node_ids, "node", "left_semi")), similarity
    )
    rows = sketches.select("row", "key", "n_shingles", "fingerprint")
    return lookup_join(
        rows, node_ids.join(clusters, "node", "left"), "fingerprint"
    ).drop("fingerprint")


@materialized
def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each input row's `key` and `n_shingles`, with the key of its group's canonical document as `first`."""
    keyed = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    screened = _screen_candidates(keyed, similarity)
    candidate_nodes = screened.where((col("row") == col("node")) & isnotnull("cluster"))
    candidates = (
        keyed.dropDuplicates(["key"]).join(candidate_nodes, "key").drop("key", "row")
    )
    candidates = materialize(
        candidates.withColumn("weight", octet_length("text") + similarity.coordinates)
    )
    roots = connect_within_groups(
        candidates, "cluster", similarity.confirm, similarity.block_bytes
    )

    nodes = screened.groupBy("node").agg(
        F.min(struct(isnull("key.doc_id"), "key")).alias("least")
    )
    nodes = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    canonical_keys = lookup_join(
        nodes, nodes.groupBy("root").agg(F.min("least")["key"].alias("first")), "root"
    )
    assignments = lookup_join(screened, canonical_keys.select("node", "first"), "node")
    return assignments.select(
        "key", "n_shingles", coalesce("first", "key").alias("first")
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each input row.

    Other columns are ignored. A text that is null or has no words is never linked. Rows are keyed by id and text, so
    duplicate rows get the same result. Null ids sort last: a row with a null id is `kept` only if every id in its
    group is null.
    """
    components = _assign_duplicate_groups(docs, similarity).select(
        "key.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, choosing the smallest id and preserving all columns."""
    key_col = unused_column_name(docs, "_document")
    canonical_keys = (
        _assign_duplicate_groups(docs, similarity)
        .where(col("key") == col("first"))
        .select(col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )
