"""Encode text as binary decisions and derive the context keys of the counters that predict them.

A text's *symbols* are the bytes of its words with A-Z lowercased, a space after each word, and a terminating line
feed. An *event* packs a symbol and all context available to the predictors into 64 bits: the previous four symbols,
the symbol itself, and a hash of the current word prefix. A prefix code maps each symbol to a few binary decisions.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrays import lengths_to_offsets, concat_ranges, mix64, to_byte_buffer
from marquee.llm.batches import slice_by_bytes

HISTORY_LENGTH = 4

_SYMBOL_SHIFT = 8 * HISTORY_LENGTH
_WORD_SHIFT = _SYMBOL_SHIFT + 8
_SPACE, _END = b" \n"

# Each predictor conditions on either the last one to four symbols or the current word prefix.
NUM_PREDICTORS = HISTORY_LENGTH + 1

# Sized so that the arrays for one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 1 << 16

_BYTE_TO_SYMBOL = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_WORD_POSITIONS = 32
_LETTER_HASHES = (
    mix64(np.arange(1, _WORD_POSITIONS * 256 + 1, dtype=np.uint64)).astype(np.uint32)
    << 8
)


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all symbols, left-padded with `HISTORY_LENGTH` terminators, and text offsets excluding the padding."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b" \n", b"")
    )
    symbols = np.frombuffer(
        (bytearray(HISTORY_LENGTH) + data.data).translate(_BYTE_TO_SYMBOL), np.uint8
    )
    symbols[:HISTORY_LENGTH] = symbols[offsets[1:] + HISTORY_LENGTH - 1] = _END
    space_mask = symbols == _SPACE
    space_mask[1:] &= space_mask[:-1] | (symbols[:-1] == _END)
    return symbols[~space_mask], offsets - np.flatnonzero(space_mask).searchsorted(
        offsets + HISTORY_LENGTH
    )


def _hash_word_prefixes(symbols: np.ndarray) -> np.ndarray:
    """Hash the word prefix preceding each symbol into the upper 24 bits of a uint32."""
    starts = np.append(0, np.flatnonzero((symbols == _SPACE) | (symbols == _END)) + 1)
    starts, lengths = starts[:-1], np.diff(starts)
    positions = np.arange(len(symbols), dtype=np.uint32).astype(
        np.uint16
    ) - starts.astype(np.uint16).repeat(lengths)
    symbol_hashes = _LETTER_HASHES.take(
        (positions & (_WORD_POSITIONS - 1)) << 8 | symbols
    )
    prefix_hashes = np.cumsum(symbol_hashes, dtype=np.uint32)
    prefix_hashes -= symbol_hashes
    prefix_hashes -= prefix_hashes.take(starts).repeat(lengths)
    return prefix_hashes


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts and each text's offset into them."""
    symbols, offsets = _encode_symbols(texts)
    events = np.empty(offsets[-1], "<u8")
    histories, high_bits = events.view("<u4").reshape(-1, 2).T
    for row_slice in slice_by_bytes(texts, _CHUNK_BYTES):
        start = offsets[row_slice.start]
        end = offsets[row_slice.stop]
        chunk_symbols = symbols[start + HISTORY_LENGTH : end + HISTORY_LENGTH]
        histories[start:end] = np.ndarray(
            end - start, "<u4", symbols, start, strides=(1,)
        )
        high_bits[start:end] = _hash_word_prefixes(chunk_symbols) | chunk_symbols
    for pos in range(HISTORY_LENGTH):
        events[offsets[:-1][np.diff(offsets) > pos] + pos] &= ~np.uint64(
            256 ** (HISTORY_LENGTH - pos) - 1
        )
    return events, offsets


def extract_symbols(events: np.ndarray) -> np.ndarray:
    """Return the target symbol of each event."""
    return (events >> _SYMBOL_SHIFT & 255).view(np.int64)


def extract_contexts(events: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the events' 56-bit context keys for each predictor. Keys never collide across predictors.

    History keys store the previous symbols verbatim. Word keys combine the prefix's last four symbols with its hash.
    """
    word_suffix = np.zeros_like(events)
    in_word = np.ones(len(events), bool)
    for lag in range(HISTORY_LENGTH):
        shift = 8 * (HISTORY_LENGTH - 1 - lag)
        yield events & np.uint64(2**_SYMBOL_SHIFT - 2**shift) | np.uint64(
            lag << _SYMBOL_SHIFT
        )
        symbol = events & np.uint64(255 << shift)
        in_word &= symbol != _SPACE << shift
        word_suffix |= symbol * in_word
    yield np.maximum(
        events >> _WORD_SHIFT, HISTORY_LENGTH
    ) << _SYMBOL_SHIFT | word_suffix


@dataclass(frozen=True)
class BinaryDecisions:
    """Flattened decisions for a symbol sequence: each symbol's code length, and each decision's tree node and bit."""

    lengths: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


@dataclass(frozen=True)
class PrefixCode:
    """A Huffman code over all 256 symbols, needing about half as many decisions as a fixed 8-bit code.

    A symbol's *rank* is its index in leaf order. `shared` holds the length of the common codeword prefix for any two
    ranks.
    """

    offsets: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    depths: np.ndarray
    shared: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray) -> "PrefixCode":
        """Build the code from all 256 symbol counts. Nodes are numbered by descending frequency from the root, 0."""
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        trees = [(int(count) + 1, [symbol]) for symbol, count in enumerate(counts)]
        heapq.heapify(trees)
        prefix_lengths = np.zeros((256, 256), np.uint8)
        for node in reversed(range(255)):
            (left_weight, left_symbols), (right_weight, right_symbols) = heapq.heappop(
                trees
            ), heapq.heappop(trees)
            for bit, subtree_symbols in enumerate((left_symbols, right_symbols)):
                for symbol in subtree_symbols:
                    paths[symbol].insert(0, (node, bit))
                prefix_lengths[np.ix_(subtree_symbols, subtree_symbols)] += 1
            heapq.heappush(
                trees, (left_weight + right_weight, left_symbols + right_symbols)
            )
        nodes, bits = np.array([step for path in paths for step in path]).T.copy()
        lengths = np.array([len(path) for path in paths])
        leaves = trees[0][1]
        ranks = np.argsort(leaves).astype(np.uint64)
        prefix_lengths = prefix_lengths[np.ix_(leaves, leaves)]
        return cls(
            lengths_to_offsets(lengths),
            nodes,
            bits.astype(np.int8),
            ranks,
            lengths[leaves],
            prefix_lengths,
        )

    def pairs(self, events: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each predictor's (context, symbol) pairs, packed as `context * 256 + rank`."""
        ranks = self.ranks.take(extract_symbols(events))
        return (contexts << 8 | ranks for contexts in extract_contexts(events))

    def lengths_of(self, events: np.ndarray) -> np.ndarray:
        """Return the code length of each event's symbol."""
        symbols = np.ascontiguousarray(events, "<u8").view(np.uint8)[HISTORY_LENGTH::8]
        return np.frombuffer(
            symbols.copy().tobytes().translate(np.diff(self.offsets).astype(np.uint8)),
            np.uint8,
        )

    def depths_of(self, pairs: np.ndarray) -> np.ndarray:
        """Return the code length of each pair's symbol."""
        return self.depths.take((pairs & 255).view(np.int64))

    def spell(self, symbols: np.ndarray) -> BinaryDecisions:
        """Encode each symbol as the binary decisions on its root-to-leaf path."""
        lengths = np.diff(self.offsets).take(symbols)
        indices = concat_ranges(self.offsets.take(symbols), lengths)
        return BinaryDecisions(
            lengths, self.nodes.take(indices), self.bits.take(indices)
        )
