"""Linear-time token counting for greedy WordPiece tokenization, without materializing the tokens.

The vocabulary is stored as a byte trie. On a mismatch, naive greedy matching would emit the longest tokens matched so
far and rescan the remainder. Instead, each node stores the number of tokens to emit (its failure pops) and the node to
resume from (its failure link), so every byte is read once (Song et al., "Fast WordPiece Tokenization", 2021).
"""

import json
from collections import deque
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from marquee.llm.arrays import Words, to_byte_strings, lengths_to_offsets
from marquee.llm.batches import ColumnBatch, MemoCache, share, apply_text_kernel
from marquee.llm.bpe import token_to_bytes
from marquee.sources.files import Location

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START, _WORD_REST, _NO_LINK = 0, 1, -1
_UNKNOWN = 0
_CACHE_BYTES = 96 << 20


class LongestMatchAutomaton:
    """A trie with failure links and two roots: one for word-initial pieces and one for continuation pieces."""

    def __init__(self, starting: Iterable[bytes], continuing: Iterable[bytes]) -> None:
        self._children: list[dict[int, int]] = [{}, {}]
        terminals = {self._insert(_WORD_START, piece) for piece in starting}
        terminals |= {self._insert(_WORD_REST, piece) for piece in continuing}
        self._links = [_NO_LINK] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                self._links[node], self._pops[node] = (
                    (_WORD_REST, 1) if node in terminals else self._fail(parent, byte)
                )

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fail(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` has a transition. Return the next node and the number of tokens popped."""
        num_popped = 0
        while self._links[node] != _NO_LINK:
            num_popped += self._pops[node]
            node = self._links[node]
            if byte in self._children[node]:
                return self._children[node][byte], num_popped
        return _NO_LINK, 0

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        children = self._children
        links = self._links
        pops = self._pops
        node, num_tokens = _WORD_START, 0
        for byte in word:
            while byte not in children[node]:
                num_tokens += pops[node]
                if (node := links[node]) == _NO_LINK:
                    return _UNKNOWN
            node = children[node][byte]
        while node != _WORD_REST:
            num_tokens += pops[node]
            if (node := links[node]) == _NO_LINK:
                return _UNKNOWN
        return num_tokens


class WordPieces:
    """A vocabulary of UTF-8 encoded word-initial and continuation pieces."""

    def __init__(self, starting: Iterable[bytes], continuing: Iterable[bytes]) -> None:
        self.starting = sorted(set(starting) - {b""})
        self.continuing = sorted(set(continuing) - {b""})

    @classmethod
    def of(cls, tokens: Iterable[str], prefix: str = "##") -> "WordPieces":
        """Build from a WordPiece vocabulary whose continuation pieces start with `prefix`."""
        vocab = list(tokens)
        continuing = (
            token.removeprefix(prefix).encode()
            for token in vocab
            if token.startswith(prefix)
        )
        return cls((token.encode() for token in vocab), continuing)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "WordPieces":
        """Load a vocabulary file (one token per line) or a JSON tokenizer with a WordPiece or byte-level BPE model.

        In a byte-level vocabulary, space-prefixed tokens are word-initial, and any single byte may also start a word.
        """
        content = Location(spark, path).read_text()
        if not path.endswith(".json"):
            return cls.of(line.rstrip("\r") for line in content.split("\n"))
        spec = json.loads(content)
        model = spec["model"]
        if model["type"] == "WordPiece":
            return cls.of(model["vocab"], model["continuing_subword_prefix"])
        if model["type"] != "BPE" or (spec["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} does not tell which tokens start a word")
        special_tokens = {token["content"] for token in spec["added_tokens"]}
        pieces = [
            token_to_bytes(token)
            for token in model["vocab"]
            if token not in special_tokens
        ]
        starting = (
            piece.removeprefix(b" ")
            for piece in pieces
            if piece.startswith(b" ") or len(piece) == 1
        )
        return cls(starting, (piece for piece in pieces if not piece.startswith(b" ")))

    @cached_property
    def _count_word(self) -> Callable[[bytes], int]:
        return MemoCache(
            LongestMatchAutomaton(self.starting, self.continuing).count, _CACHE_BYTES
        ).__getitem__

    def count(self, texts: pa.Array) -> ColumnBatch:
        """Compute the `count_tokens` output columns for a batch of texts."""
        words = Words.of(texts)
        counts = np.fromiter(
            map(self._count_word, to_byte_strings(words.vocabulary)), np.int64
        )[words.numbers]
        known, unknown = (
            np.diff(lengths_to_offsets(values)[words.offsets])
            for values in (counts, counts == _UNKNOWN)
        )
        return {
            "n_words": words.counts,
            "n_tokens": known + unknown,
            "n_unknown": unknown,
        }


def count_tokens(docs: DataFrame, vocab: WordPieces) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown`. Words are tokenized without normalization or a length limit.

    A word that cannot be tokenized counts as one unknown token. Null or blank text gets zero counts. Rows are processed
    independently, so null or duplicate ids have no effect. No shuffle is required.
    """
    broadcast_vocab = share(docs.sparkSession, vocab)
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return apply_text_kernel(
        docs, lambda texts: broadcast_vocab.value.count(texts), schema
    )


def aggregate_token_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum `count_tokens` output by `group_cols` and add `tokens_per_word`, which is null for groups with no words."""
    totals = counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), *(F.sum(c).alias(c) for c in COUNT_COLUMNS)
    )
    return totals.withColumn("tokens_per_word", try_divide("n_tokens", "n_words"))
