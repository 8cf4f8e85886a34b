import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.backtracking import BacktrackingEncoder
from marquee.llm.bpe import Vocabulary, decode_tokens, encode_texts
from marquee.llm.queries import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    bpe_round_trip,
    tokenizer_file,
)
from marquee.operators.small_tables import create_small_df
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, index_by_key, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"aAbé́İıßΣσς中文😀1²½٣'\"<>|/w_-.!\x00\x1c\x7f\x85\xa0\xad 　​﻿\U0001e4d0 \t\n\r",
    *[
        "'s",
        "'LL",
        "n't",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        "ing",
        "  ",
        "aaaa",
    ],
]


def tokenizer_file_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def replay_merges(text: str, alphabet: str, merges: list[tuple[int, int]]) -> list[int]:
    tokens = [alphabet.index(letter) for letter in text]
    while candidates := [
        (merges.index(pair), n)
        for n, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        rank, position = min(candidates)
        tokens[position : position + 2] = [len(alphabet) + rank]
    return tokens


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.text("ab", max_size=30),
)
def test_backtracking_matches_reference_bpe(raw_pairs, text):
    merges = []
    for left, right in raw_pairs:
        if (
            pair := (left % (2 + len(merges)), right % (2 + len(merges)))
        ) not in merges:
            merges.append(pair)
    assert BacktrackingEncoder("ab", merges).encode(text) == replay_merges(
        text, "ab", merges
    )


def test_sample_matches_tokenizers_library(spark, sample):
    reference = Tokenizer.from_file(tokenizer_file_path(WORD_BPE_FILE))
    expected = []
    for row in read_sample_rows(sample):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        digests = {
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids), **digests})
    assert_same_rows(bpe_round_trip(spark, sample), expected)


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE_FILE])
def test_edge_cases_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 40)))
        for n in range(2000)
    ]
    rows += [
        (
            9,
            " ".join(
                f"{chr(code)} A{chr(code)}b 1{chr(code)}!" for code in range(0x400)
            ),
        )
    ]
    vocabulary = Vocabulary.read(spark, tokenizer_file(name))
    reference = Tokenizer.from_file(tokenizer_file_path(name))
    actual = collect_rows(
        decode_tokens(
            encode_texts(with_clashing_columns(make_corpus(spark, rows)), vocabulary),
            vocabulary,
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids, row["text"]
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)
        assert name == WORD_BPE_FILE or row["decoded"] == (row["text"] or "")


def test_decoding_skips_invalid_token_ids(spark):
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65]), (4, [127])]
    df = create_small_df(spark, rows, "id int, token_ids array<int>")
    decoded = decode_tokens(df, Vocabulary.read(spark, tokenizer_file(BYTE_BPE_FILE)))
    assert index_by_key(decoded, "id", "decoded") == {1: "", 2: "", 3: "ab", 4: "�"}


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        collect_rows(
            encode_texts(no_docs, Vocabulary.read(spark, tokenizer_file(WORD_BPE_FILE)))
        )
        == []
    )


def test_rejects_unsupported_tokenizers():
    spec = json.loads(Path(tokenizer_file_path(BYTE_BPE_FILE)).read_text())
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}))
