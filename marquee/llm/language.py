"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from each word's affixes, byte n-grams and lexicon class. Learned transitions encourage adjacent
words to share a label, so a code-switched text gets one span per language segment. Labels are only available per
document, so the CRF is trained on synthetic code-switched sequences built from excerpts of different documents.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marquee.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    byte_windows,
    changes,
    to_list_array,
    lengths_to_segment_ids,
    to_byte_buffer,
)
from marquee.llm.batches import ColumnBatch, share, apply_text_kernel
from marquee.llm.crf import LinearChain
from marquee.llm.sampling import sample_excerpts

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

NGRAM_LENGTHS = (1, 2, 3, 4)
AFFIX_LENGTHS = (2, 4, 6)
FEATURE_BITS = 17

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
_LEXICON_WORDS = 5000
_LEXICON_MIN_COUNT = 3
_EXCERPTS_PER_SEQUENCE = 4
_EXCERPTS_PER_STEP = 96
_LEARNING_RATE = 0.05
_TRANSITION_LEARNING_RATE = 0.5
_BYTES_TIMES_LANGUAGES = 4 << 20


def _normalize_vocabulary(words: Words) -> pa.Array:
    return pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, string.punctuation + string.digits)
    )


def _hash_features(values: np.ndarray, family: int) -> np.ndarray:
    """Hash integer features of at most seven bytes to row indices in the weight matrix."""
    return (
        (values | np.uint64(family << 56)) * GOLDEN_GAMMA * GOLDEN_GAMMA
        >> (64 - FEATURE_BITS)
    ).view(np.int64)


def _prefix_bytes(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return windows & ((1 << 8 * lengths) - 1).view(np.uint64)


def _first_word_mask(offsets: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[offsets[offsets < size]] = True
    return mask


@dataclass(frozen=True)
class Lexicon:
    """The frequent words of each language. Words that are frequent in the same set of languages share a class."""

    words: pa.Array
    classes: np.ndarray

    @classmethod
    def of(cls, words: Words, labels: np.ndarray) -> "Lexicon":
        """Build the lexicon from words and their language indices."""
        encoded = _normalize_vocabulary(words).dictionary_encode()
        word_ids = encoded.indices.to_numpy()[words.numbers]
        classes = np.zeros(len(encoded.dictionary), np.int64)
        for label in np.unique(labels):
            counts = np.bincount(word_ids[labels == label], minlength=len(classes))
            top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
            top_ids = top_ids[counts[top_ids] >= _LEXICON_MIN_COUNT]
            classes[top_ids] = (
                classes.max() + 1 + np.unique(classes[top_ids], return_inverse=True)[1]
            )
        return cls(
            encoded.dictionary.filter(classes > 0), np.append(classes[classes > 0], 0)
        )

    def classify(self, normalized: pa.Array) -> np.ndarray:
        """Return the class of each normalized word, or 0 if it is not in the lexicon."""
        return self.classes[
            pc.index_in(normalized, self.words).fill_null(-1).to_numpy()
        ]


@dataclass(frozen=True)
class Features:
    """Hashed feature indices for distinct words: `grams` has one column per byte, `wholes` one per word."""

    grams: np.ndarray
    wholes: np.ndarray
    offsets: np.ndarray
    lettered: np.ndarray

    @classmethod
    def of(cls, words: Words, lexicon: Lexicon) -> "Features":
        """Extract features for each vocabulary word after lowercasing and trimming punctuation and digits."""
        normalized = _normalize_vocabulary(words)
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(" ", normalized.cast(pa.string()), " ", "")
        )
        windows = byte_windows(data)
        sizes = np.diff(offsets)
        truncated = _prefix_bytes(
            windows, np.minimum(np.repeat(offsets[1:], sizes) - np.arange(len(data)), 7)
        )
        ngram_features = [
            _hash_features(truncated & np.uint64(256**length - 1), length)
            for length in NGRAM_LENGTHS
        ]
        word_features = [lexicon.classify(normalized).view(np.uint64)]
        for length in AFFIX_LENGTHS:
            affix_sizes = np.minimum(sizes - 2, length)
            word_features += [
                _prefix_bytes(windows[start], affix_sizes)
                for start in (offsets[:-1] + 1, offsets[1:] - 1 - affix_sizes)
            ]
        word_features = [
            _hash_features(values, family)
            for family, values in enumerate(word_features, max(NGRAM_LENGTHS) + 1)
        ]
        has_letter = pc.match_substring_regex(normalized, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return cls(
            np.stack(ngram_features), np.stack(word_features), offsets, has_letter
        )

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and language. Words without letters score zero for every language."""
        byte_scores = sum(weights.take(rows, axis=0) for rows in self.grams)
        word_scores = np.add.reduceat(byte_scores, self.offsets[:-1]) + sum(
            weights.take(rows, axis=0) for rows in self.wholes
        )
        return word_scores * self.lettered[:, None]

    def gradient(self, emission_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the emission gradient, returning the active weight rows and their gradient."""
        word_ids = np.arange(len(emission_grad))
        feature_word_ids = np.append(
            np.tile(lengths_to_segment_ids(np.diff(self.offsets)), len(self.grams)),
            np.tile(word_ids, len(self.wholes)),
        )
        rows = np.concatenate([self.grams.ravel(), self.wholes.ravel()])
        active_rows = np.flatnonzero(np.bincount(rows))
        language_grads = (emission_grad * self.lettered[:, None]).T
        return active_rows, np.stack(
            [
                np.bincount(rows, grad[feature_word_ids])[active_rows]
                for grad in language_grads
            ],
            axis=1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends only on the number of languages."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> ColumnBatch:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        words = Words.of(texts)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        if not self.languages or not len(words.numbers):
            count = len(texts)
            return {
                "lang_pred": [UNDETERMINED] * count,
                "score": np.zeros(count),
                "lang_spans": [[]] * count,
            }
        features = Features.of(words, self.lexicon)
        text_ids = lengths_to_segment_ids(words.counts)
        emissions = features.emissions(self.weights).take(words.numbers, axis=0)
        marginals = LinearChain(
            emissions, self.transitions, changes(text_ids)
        ).marginals()

        has_letter = features.lettered[words.numbers]
        expected_counts = np.stack(
            [
                np.bincount(text_ids, column * has_letter, len(texts))
                for column in marginals.T
            ],
            axis=1,
        )
        totals = expected_counts.sum(axis=1)
        has_prediction = totals > 0

        word_labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(changes(text_ids, word_labels))
        ends = np.append(starts[1:], len(word_labels))[has_prediction[text_ids[starts]]]
        starts = starts[has_prediction[text_ids[starts]]]
        text_offsets = words.offsets[text_ids[starts]]
        fields = [
            starts - text_offsets,
            ends - text_offsets,
            lang_codes.take(word_labels[starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return {
            "lang_pred": lang_codes.take(
                np.where(
                    has_prediction, expected_counts.argmax(axis=1), len(self.languages)
                )
            ),
            "score": (
                expected_counts.max(axis=1) / np.where(has_prediction, totals, 1)
            ).round(4),
            "lang_spans": to_list_array(spans, np.searchsorted(starts, words.offsets)),
        }


@dataclass(frozen=True)
class _Lesson:
    """A training batch of excerpts concatenated into code-switched sequences, with a language label per word."""

    words: Words
    labels: np.ndarray

    @classmethod
    def of(
        cls, excerpts: Sequence[tuple[str, str]], languages: Sequence[str]
    ) -> "_Lesson":
        words = Words.of(pa.array([text for _, text in excerpts], pa.string()))
        return cls(
            words,
            np.repeat(
                np.array([languages.index(lang) for lang, _ in excerpts], int),
                words.counts,
            ),
        )

    def gradients(
        self, model: LanguageModel
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active weight rows and the log-likelihood gradients for those rows and for the transitions."""
        features = Features.of(self.words, model.lexicon)
        word_ids = self.words.numbers
        is_sequence_start = _first_word_mask(
            self.words.offsets[::_EXCERPTS_PER_SEQUENCE], len(word_ids)
        )
        chain = LinearChain(
            features.emissions(model.weights)[word_ids],
            model.transitions,
            is_sequence_start,
        )
        one_hot = np.eye(len(model.languages))[self.labels]
        emission_grad = np.zeros((len(self.words.vocabulary), len(model.languages)))
        np.add.at(emission_grad, word_ids, one_hot - chain.marginals())
        non_starts = np.flatnonzero(~is_sequence_start)
        return (
            *features.gradient(emission_grad),
            one_hot[non_starts - 1].T @ one_hot[non_starts]
            - chain.expected_transitions(),
        )


def train_language_model(
    docs: DataFrame,
    *,
    sample_documents: int = 12_000,
    excerpt_chars: int = 200,
    steps: int = 150,
) -> LanguageModel:
    """Train the CRF on the `text` and `lang` columns, maximizing the conditional likelihood with AdaGrad.

    Samples at most `sample_documents` distinct texts, with an equal quota per language, and takes a random excerpt of
    at most `excerpt_chars` characters from each. Rows with a null `lang` or no letters are ignored.
    """
    labelled = docs.select(col("lang").cast("string").alias("label"), "text")
    excerpts = sample_excerpts(labelled, sample_documents, excerpt_chars)
    excerpts = [(lang, text) for lang, text in excerpts if any(map(str.isalpha, text))]
    languages = tuple(sorted({lang for lang, _ in excerpts}))
    full_batch = _Lesson.of(excerpts, languages)
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    model = LanguageModel(
        languages, Lexicon.of(full_batch.words, full_batch.labels), weights, transitions
    )

    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(transitions)
    batches = (
        _Lesson.of(chunk, languages) for chunk in batched(excerpts, _EXCERPTS_PER_STEP)
    )
    for batch in islice(cycle(batches), steps):
        rows, weight_grad, transition_grad = batch.gradients(model)
        weight_grad_sq_sum[rows] += weight_grad**2
        weights[rows] += (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sum[rows])
        )
        transition_grad_sq_sum += transition_grad**2
        transitions += (
            _TRANSITION_LEARNING_RATE
            * transition_grad
            / np.sqrt(transition_grad_sq_sum)
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word using only the `text` column, and add:

    - `lang_pred`: the language with the highest expected fraction of the words that contain a letter, with ties
      broken by code point order;
    - `score`: that fraction, from 0 to 1;
    - `lang_spans`: runs of words with the same most likely language, as zero-based, end-exclusive word offsets.

    A text that is null or has no letters gets 'und', 0 and no spans, as does every text if the model has no
    languages. Rows are scored independently, so null or duplicate ids have no effect. No shuffle is required.
    """
    shared_model = share(docs.sparkSession, model)
    max_bytes = _BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    return apply_text_kernel(
        docs, lambda texts: shared_model.value.label(texts), _RESULT_SCHEMA, max_bytes
    )
