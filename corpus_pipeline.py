"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the SparkSession, the previous stage's output, and the raw table directory. Every stage except the
last preserves its input columns, including any extra ones. Stages accept nulls in any column and duplicate rows, and
return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from marquee.llm.bpe import Vocabulary, encode_texts
from marquee.llm.cli import main
from marquee.llm.corpus import read_documents, with_temp_columns
from marquee.llm.language import (
    LETTER_PATTERN,
    identify_languages,
    train_language_model,
)
from marquee.llm.minhash import drop_near_duplicates
from marquee.llm.queries import WORD_BPE_FILE, tokenizer_file, build_training_mix
from marquee.llm.secrets import redact_text, scan_secrets
from marquee.sources.scratch import materialized

MIN_LANGUAGE_SHARE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or in which no language reaches `MIN_LANGUAGE_SHARE` of the words.

    The model is trained on the labelled documents. If there are none, only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(LETTER_PATTERN))

    def filter_by_language_score(df: DataFrame) -> DataFrame:
        return identify_languages(df, model).where(col("score") >= MIN_LANGUAGE_SHARE)

    return with_temp_columns(
        docs, ["lang_pred", "score", "lang_spans"], filter_by_language_score
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster.

    Documents are linked when they share 80 percent of their five-word shingles. Duplicate rows are kept once.
    Documents without words are never linked and are retained.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. All rows are kept; those without secrets are unchanged."""

    def redact(df: DataFrame) -> DataFrame:
        redacted_df = scan_secrets(df).withColumn("text", redact_text(col("findings")))
        n_chars = when(size("findings") > 0, length("text")).otherwise(col("n_chars"))
        return redacted_df.withColumn("n_chars", n_chars)

    return with_temp_columns(docs, ["findings"], redact)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and order documents into the training mix. Each appears zero to two times, with its original id.

    Documents without words are dropped. A null source is treated as its own source.
    """
    return build_training_mix(docs).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its `token_ids` and token count. Null text yields no tokens."""
    encoded_df = encode_texts(
        docs, Vocabulary.read(spark, tokenizer_file(WORD_BPE_FILE))
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialized(stage)(spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    main({"training_tokens": run})
