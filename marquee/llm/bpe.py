"""Encode texts to token ids and decode them using a pretrained BPE vocabulary.

The vocabulary is a `tokenizers` JSON file with a byte-level BPE model and an optional end-of-word suffix. Ids and
decoded texts match that library's output. The library is used only for its Unicode tables, to normalize and
pre-tokenize text; `BacktrackingEncoder` produces the tokens, and decoding looks up their bytes in an offset table.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from marquee.llm.arrays import to_list_array, lengths_to_offsets, to_byte_buffer
from marquee.llm.backtracking import BacktrackingEncoder
from marquee.llm.batches import (
    ColumnBatch,
    MemoCache,
    share,
    struct_udf,
    apply_text_kernel,
)
from marquee.llm.corpus import with_struct_fields
from marquee.sources.files import Location

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Code point offset that turns the last character of a word into a distinct symbol.
_WORD_END_SHIFT = 0x200
# These characters have the same letter and case properties in every Unicode version, and none is a combining mark.
_LATIN_CHARS = "".join(map(chr, range(0x130)))
# Per-worker cache limits for encoded Latin pre-tokens, and for other pre-tokens and words.
_LATIN_CACHE_BYTES = 96 << 20
_NON_LATIN_CACHE_BYTES = 24 << 20
_SLICE_BYTES = 1 << 20


def token_to_bytes(token: str) -> bytes:
    """Convert a token from a byte-level vocabulary to its raw bytes."""
    return bytes(map(BYTE_ALPHABET.index, token))


def _to_byte_alphabet(text: str) -> str:
    return text.encode().decode("latin-1").translate(BYTE_ALPHABET)


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _expand_latin_class(named_class: re.Match) -> str:
    return re.escape("".join(regex.findall(named_class[0], _LATIN_CHARS)))


class Vocabulary:
    """A BPE vocabulary loaded from a tokenizer file. The automaton and encoding caches are built once per worker."""

    def __init__(self, description: str) -> None:
        self._description = description
        spec = json.loads(description)
        model = spec["model"]
        pre_tokenizers = _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model.get("type") != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or "ByteLevel" not in [step["type"] for step in pre_tokenizers]
            or (spec["decoder"] or {}).get("type") not in (None, "ByteLevel")
            or any(
                token[flag]
                for token in spec["added_tokens"]
                for flag in unsupported_flags
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        self._suffix = model.get("end_of_word_suffix") or ""
        self._restores_bytes = spec["decoder"] is not None
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._rules = json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
        self._latin_pattern = self._pattern_for_latin_text(spec)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a tokenizer file from any file system that Spark can access."""
        return cls(Location(spark, path).read_text())

    def _pattern_for_latin_text(self, spec: dict) -> str | None:
        """Return a Latin-only regex if `spec` just lowercases and extracts whitespace-free pre-tokens, else None."""
        ignored = [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        ]
        normalizers = [
            step
            for step in _get_component_steps(spec["normalizer"], "normalizers")
            if step not in ignored
        ]
        if (
            not self._suffix
            or normalizers != [{"type": "Lowercase"}]
            or regex.search(r"\s", "".join(self._specials))
        ):
            return None
        match _get_component_steps(spec["pre_tokenizer"], "pretokenizers"):
            case [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": {"Regex": pattern},
                },
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]:
                latin_pattern = re.sub(r"\\p\{\w+\}|\\s", _expand_latin_class, pattern)
                pieces = regex.findall(pattern, _LATIN_CHARS)
                if re.findall(
                    latin_pattern, _LATIN_CHARS
                ) == pieces and " " not in "".join(pieces):
                    return latin_pattern
        return None

    def _piece_encoder(self) -> Callable[[str], bytes]:
        """Build a function that encodes a pre-token in the byte alphabet to packed ids."""
        model = json.loads(self._description)["model"]
        tokens, alphabet = list(BYTE_ALPHABET), list(BYTE_ALPHABET)
        if self._suffix:
            tokens += [char + self._suffix for char in BYTE_ALPHABET]
            alphabet += [chr(ord(char) + _WORD_END_SHIFT) for char in BYTE_ALPHABET]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens += [left + right for left, right in pairs]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = [(ranks[left], ranks[right]) for left, right in pairs]
        if len(ranks) < len(tokens) or any(
            max(pair) >= rank for rank, pair in enumerate(merges, len(alphabet))
        ):
            raise ValueError("Each token must come from one merge of two older tokens")
        encode = BacktrackingEncoder(alphabet, merges).encode
        vocab_ids = [model["vocab"][token] for token in tokens]
        shift = _WORD_END_SHIFT if self._suffix else 0

        def encode_piece(piece: str) -> bytes:
            return array(
                "I",
                [
                    vocab_ids[rank]
                    for rank in encode(piece[:-1] + chr(ord(piece[-1]) + shift))
                ],
            ).tobytes()

        return encode_piece

    @cached_property
    def _text_encoder(self) -> Callable[[str], bytes]:
        """Function that encodes a text to packed ids. Latin text is pre-tokenized with a much faster plain regex."""
        encode_piece = self._piece_encoder()
        tokenizer = Tokenizer.from_str(self._rules)
        specials = self._specials
        special_pattern = regex.compile(
            r"(\L<names>)" if specials else r"(?!)", names=specials, ignore_unused=True
        )
        piece_cache = MemoCache(encode_piece, _NON_LATIN_CACHE_BYTES)

        def encode_ordinary(text: str) -> bytes:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return b"".join(
                [
                    piece_cache[piece]
                    for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                ]
            )

        def encode_slow(text: str) -> bytes:
            parts = enumerate(special_pattern.split(text))
            return b"".join(
                array("I", [specials[part]]) if i % 2 else encode_ordinary(part)
                for i, part in parts
            )

        if self._latin_pattern is None:
            return encode_slow
        fast_path_chars = "".join(set(_LATIN_CHARS) - {token[0] for token in specials})
        needs_slow_path = re.compile(f"[^{re.escape(fast_path_chars)}]").search
        pre_tokenize_latin = re.compile(self._latin_pattern).findall
        encode_latin = MemoCache(
            lambda piece: encode_piece(_to_byte_alphabet(piece)), _LATIN_CACHE_BYTES
        ).__getitem__
        word_cache = MemoCache(encode_slow, _NON_LATIN_CACHE_BYTES)

        def encode_fast(text: str) -> bytes:
            if needs_slow_path(text):
                return b"".join(
                    word_cache[word] if needs_slow_path(word) else encode_fast(word)
                    for word in text.split(" ")
                )
            return b"".join(map(encode_latin, pre_tokenize_latin(text.lower())))

        return encode_fast

    @cached_property
    def _offset_table(self) -> pa.Array:
        """The bytes of all tokens in a single buffer, indexed by token id. Unused ids are null."""
        vocab = json.loads(self._description)["model"]["vocab"] | self._specials
        token_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            needs_byte_decoding = self._restores_bytes and token not in self._specials
            token_bytes[token_id] = (
                token_to_bytes(token) if needs_byte_decoding else token.encode()
            )
        return pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> ColumnBatch:
        """Return each text's token ids, both as a list and packed as little-endian uint32 values."""
        packed = pa.array(list(map(self._text_encoder, texts.to_pylist())), pa.binary())
        data, offsets = to_byte_buffer(packed)
        return {
            "token_ids": to_list_array(data.view(np.int32), offsets // 4),
            "packed_ids": packed,
        }

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to the bytes of its text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._offset_table.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._offset_table)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(
            to_list_array(token_bytes.drop_null(), offsets),
            b"" if self._restores_bytes else b" ",
        )


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column encoding the full text, without padding or added special tokens.

    Special tokens that appear literally in a text are mapped to their ids. Null or empty texts produce no ids. Rows
    are encoded independently, so null or duplicate document ids have no effect. No shuffle is required.
    """
    broadcast = share(docs.sparkSession, vocabulary)
    return apply_text_kernel(
        docs,
        lambda texts: broadcast.value.encode(texts),
        "token_ids array<int>",
        _SLICE_BYTES,
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the text decoded from `token_ids`, including special tokens.

    If the tokenizer file defines no decoder, the token strings are joined with spaces. Null and unknown ids are
    skipped, and a null list decodes to an empty string.
    """
    broadcast = share(df.sparkSession, vocabulary)

    def decode(id_lists: pa.Array) -> Iterator[ColumnBatch]:
        yield {"decoded": broadcast.value.decode(id_lists)}

    ids = col("token_ids").cast("array<bigint>")
    return _with_decoded_text(
        with_struct_fields(
            df, struct_udf(df.sparkSession, decode, "decoded binary")(ids)
        )
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, with the same semantics as `encode_texts` and `decode_tokens`.

    Adds `packed_ids` (little-endian uint32 token ids, as in a training shard) and `decoded`.
    """
    broadcast = share(docs.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> ColumnBatch:
        encoded = broadcast.value.encode(texts)
        return {**encoded, "decoded": broadcast.value.decode(encoded["token_ids"])}

    schema = "packed_ids binary, decoded binary"
    return _with_decoded_text(
        apply_text_kernel(docs, encode_and_decode, schema, _SLICE_BYTES)
    )
