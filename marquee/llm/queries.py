"""Queries that run each operator on a full table in a data directory, with production settings.

Large values, such as token ids and cleaned texts, are reported as SHA-256 digests, so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
)

from marquee.llm.bpe import Vocabulary, round_trip
from marquee.llm.context_mixing import score_with_mixing_model, train_mixing_model
from marquee.llm.corpus import in_fold, read_documents, read_embeddings
from marquee.llm.forest import nearest_neighbours
from marquee.llm.language import identify_languages, train_language_model
from marquee.llm.minhash import SimilarityConfig, find_near_duplicates
from marquee.llm.mixing import MixPlan, cyclic_weights, mix_sources
from marquee.llm.secrets import BASE_RULES, scan_secrets
from marquee.llm.substrings import remove_repeated_passages
from marquee.llm.top_k import exact_top_k
from marquee.llm.unigram import train_unigram_model, score_with_unigram_model
from marquee.llm.wordpiece import COUNT_COLUMNS, WordPieces, count_tokens

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_50k.json"

NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
QUANTIZATION_STEPS = 64


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the local directory in $TOKENIZER_DIR."""
    if tokenizer_dir:
        return f"{tokenizer_dir.rstrip('/')}/{name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name the folder of the tokenizer files, as tokenizer_dir or in TOKENIZER_DIR"
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 5, 2, 1 and at most two epochs."""
    return mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    usage = build_training_mix(read_documents(spark, data_dir)).taken()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    predictions = identify_languages(
        docs, train_language_model(docs.where(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of the token ids and decoded text."""
    vocabulary = Vocabulary.read(spark, tokenizer_file(WORD_BPE_FILE, tokenizer_dir))
    return round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and subword tokens, using greedy longest match on a byte-level vocabulary."""
    vocabulary = WordPieces.read(spark, tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", *COUNT_COLUMNS
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(col("vec_id") % QUERY_ID_STRIDE == 0)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top-k inner products for every twentieth vector, using embeddings quantized to integers."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * QUANTIZATION_STEPS
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return exact_top_k(_select_query_vectors(vectors), vectors, NUM_NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest neighbours of every twentieth vector by inner product, using an LSH forest."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(_select_query_vectors(vectors), vectors, NUM_NEIGHBOURS)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models, holding out one seventh from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold(7, 2).alias("held_out")
    )
    train_docs = docs.where(~col("held_out"))
    unigram_model = train_unigram_model(train_docs)
    scored = score_with_unigram_model(
        score_with_mixing_model(docs, train_mixing_model(train_docs)), unigram_model
    )
    train_tokens = lit(unigram_model.tokens).cast("bigint").alias("train_tokens")
    count_cols = ("n_tokens", "n_known", train_tokens)
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document. Report counts and a cleaned-text digest."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window=50)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's secrets as kind:start:end, with counts and a digest of the base-rule findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )
