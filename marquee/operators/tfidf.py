"""TF-IDF weights for several text columns at once, each with its own vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sqrt,
)

from marquee.operators.small_tables import explode_named_entries

_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
_HEATS = 256


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF vectorizer whose terms are lowercased runs of two or more letters, numbers or underscores.

    `stop_words` are excluded, as is Spark's full list of English stop words if `english` is set.
    """

    fields: Sequence[str]
    stop_words: Sequence[str]
    max_terms: int
    english: bool = False

    def _texts(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        texts_df = df.select(
            *passthrough_cols,
            explode_named_entries(
                "field_name", {name: {"text": col(name)} for name in self.fields}
            )
        )
        return texts_df.select(
            *passthrough_cols,
            "field_name",
            regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0).alias("terms")
        )

    def vocabulary(self, train_df: DataFrame) -> DataFrame:
        """Return `field_name`, `term`, zero-based `term_no` and smoothed `idf` for each field's most frequent terms."""
        # Prepend each document's distinct terms to its tokens, so one aggregation gives document and term frequencies.
        tokenized_df = self._texts(train_df).withColumn("once", array_distinct("terms"))
        terms_df = tokenized_df.select(
            "field_name",
            size("once").alias("distinct"),
            posexplode(concat("once", "terms")).alias("at", "term"),
        )
        english_stop_words = (
            StopWordsRemover.loadDefaultStopWords("english") if self.english else []
        )
        counts_df = (
            terms_df.where(~col("term").isin([*self.stop_words, *english_stop_words]))
            .groupBy("field_name", "term")
            .agg(
                count_if(col("at") < col("distinct")).alias("texts"),
                count_if(col("at") >= col("distinct")).alias("occurrences"),
            )
        )
        # Take the top terms per hash bucket, then per field, so that no single task ranks all of a field's terms.
        bucketed_df = counts_df.withColumn("heat", pmod(F.hash("term"), lit(_HEATS)))
        top_terms_df = self._most_frequent(
            self._most_frequent(bucketed_df, "field_name", "heat"), "field_name"
        )
        idf = log((1 + train_df.count()) / (1 + col("texts"))) + 1
        return top_terms_df.select("field_name", "term", "term_no", idf.alias("idf"))

    def _most_frequent(self, counts_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols).orderBy(desc("occurrences"), "term")
        )
        return counts_df.withColumn("term_no", rank - 1).where(
            col("term_no") < self.max_terms
        )

    def weights(self, df: DataFrame, key: str, vocabulary_df: DataFrame) -> DataFrame:
        """Return a TF-IDF `weight` for each vocabulary term in a row's field, L2-normalized per row and field."""
        terms_df = self._texts(df, key).select(
            key, "field_name", explode_outer("terms").alias("term")
        )
        # Safe to broadcast: the vocabulary has at most `max_terms` rows per field, regardless of data size.
        matched_df = terms_df.join(
            broadcast(vocabulary_df), ["field_name", "term"]
        ).repartition(key)
        raw_weights_df = matched_df.groupBy(key, "field_name", "term", "term_no").agg(
            (count("*") * F.max("idf")).alias("raw")
        )
        l2_norm = sqrt(
            F.sum(col("raw") ** 2).over(Window.partitionBy(key, "field_name"))
        )
        return raw_weights_df.select(
            key, "field_name", "term", "term_no", (col("raw") / l2_norm).alias("weight")
        )
