"""Executor-side NumPy and Arrow helpers for tokenizing, hashing and indexing batches of text."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd 64-bit multipliers: the fractional part of the golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of hashes into one order-dependent hash."""
    return mix64(left * GOLDEN_GAMMA + right)


def rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `length` values by combining subwindows that double in size and may overlap."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(
    starts: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat((starts - offsets[:-1]).astype(dtype, copy=False), lengths)
    indices += np.arange(offsets[-1], dtype=dtype)
    return indices


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_strings(texts: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of UTF-8 `bytes` objects."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte buffer of all strings, along with their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: `numbers` indexes into `vocabulary`, and `offsets` delimits each text."""

    numbers: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split strings on ASCII whitespace and dictionary-encode the words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
        return cls(
            encoded.indices.to_numpy().astype(np.int64), offsets, encoded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the 128-bit XXH3 hash of each string as a row of two uint64 values."""
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, to_byte_strings(texts))), "<u8"
    ).reshape(-1, 2)
