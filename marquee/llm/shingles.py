"""Word shingle sets and MinHash signatures for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrays import (
    Words,
    changes,
    rolling_reduce,
    hash_pairs,
    hash_texts,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)

_SHINGLES_PER_CHUNK = 1 << 15


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pd.factorize(mix64((left << 32 | right).view(np.uint64)))[0]


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles, as sorted ids in `numbers`. Ids are equal if and only if the words are.

    ASCII letters are lowercased. A text shorter than the shingle size has one shingle; a text with no words has none.
    """

    numbers: np.ndarray
    offsets: np.ndarray
    _vocabulary: pa.Array
    _padded_words: np.ndarray
    _numbers_by_place: np.ndarray
    _size: int

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build the set of `size`-word shingles for each text."""
        words = Words.of(pc.ascii_lower(texts))
        starts = words.offsets[:-1] + np.arange(len(texts)) * (size - 1)
        padded = np.full(
            len(words.numbers) + len(texts) * (size - 1), len(words.vocabulary)
        )
        padded[concat_ranges(starts, words.counts)] = words.numbers
        counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
        shingle_ids = rolling_reduce(padded, size, _factorize_pairs)
        packed_keys = np.sort(
            lengths_to_segment_ids(counts) << 32
            | shingle_ids[concat_ranges(starts, counts)]
        )
        packed_keys = packed_keys[changes(packed_keys)]
        offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        return cls(
            packed_keys.astype(np.int32),
            offsets,
            words.vocabulary,
            padded,
            shingle_ids,
            size,
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.numbers[self.offsets[text] : self.offsets[text + 1]]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle in `numbers`, stable across batches."""
        word_hashes = np.append(hash_texts(self._vocabulary)[:, 0], np.uint64(0))
        hashes_by_id = np.empty(len(self._padded_words), np.uint64)
        hashes_by_id[self._numbers_by_place] = rolling_reduce(
            word_hashes[self._padded_words], self._size, hash_pairs
        )
        return hashes_by_id[self.numbers]


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return the minimum hash of each set (row) under each permutation (column). Empty sets get the maximum uint64."""
    multipliers = mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)) | 1
    signatures = np.full(
        (len(offsets) - 1, num_permutations), np.iinfo(np.uint64).max, np.uint64
    )
    set_ids = lengths_to_segment_ids(np.diff(offsets))
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        chunk = slice(start, start + _SHINGLES_PER_CHUNK)
        set_starts = np.flatnonzero(changes(set_ids[chunk]))
        min_hashes = np.stack(
            [np.minimum.reduceat(hashes[chunk] * m, set_starts) for m in multipliers],
            axis=1,
        )
        chunk_set_ids = set_ids[chunk][set_starts]
        signatures[chunk_set_ids] = np.minimum(signatures[chunk_set_ids], min_hashes)
    return signatures
