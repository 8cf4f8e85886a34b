from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from marquee.llm.queries import BYTE_BPE_FILE, token_counts, tokenizer_file
from marquee.llm.wordpiece import (
    LongestMatchAutomaton,
    WordPieces,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.support import make_corpus, edge_case_rows, read_sample_rows, split_words
from tests.support.compare import assert_same_rows, index_by_key, collect_rows


def count_greedy_pieces(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    count = 0
    while word:
        vocab = continuation_pieces if count else initial_pieces
        length = next(
            (length for length in range(len(word), 0, -1) if word[:length] in vocab), 0
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


def short_words(max_length: int):
    return st.text("abc", min_size=1, max_size=max_length).map(str.encode)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.sets(short_words(4), max_size=12),
    st.sets(short_words(4), max_size=20),
    short_words(16),
)
def test_automaton_count_matches_greedy_reference(
    initial_pieces, continuation_pieces, word
):
    assert LongestMatchAutomaton(initial_pieces, continuation_pieces).count(
        word
    ) == count_greedy_pieces(word, initial_pieces, continuation_pieces)


def test_sample_token_counts_match_greedy_reference(spark, sample):
    vocab = WordPieces.read(spark, tokenizer_file(BYTE_BPE_FILE))
    initial_pieces = set(vocab.starting)
    continuation_pieces = set(vocab.continuing)
    expected = []
    for row in read_sample_rows(sample):
        counts = [
            count_greedy_pieces(word.encode(), initial_pieces, continuation_pieces)
            for word in split_words(row["text"])
        ]
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(counts),
                "n_tokens": sum(counts),
                "n_unknown": 0,
            }
        )
    assert_same_rows(token_counts(spark, sample), expected)


def test_edge_case_token_counts_match_tokenizers_library(spark, odd_docs, tmp_path):
    tokens = [
        "[UNK]",
        "x",
        "##x",
        "##xxx",
        "ka",
        "kalo",
        "lo",
        "mi",
        "##lo",
        "##lomi",
        "##mi",
        "##ka",
        "😀",
        "one",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(tokens))
    reference_tokenizer = WordPiece(
        {token: n for n, token in enumerate(tokens)}, unk_token="[UNK]"
    )
    rows = collect_rows(
        count_tokens(odd_docs, WordPieces.read(spark, str(tmp_path / "vocab.txt")))
    )
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        if row["doc_id"] == 5:
            assert (row["n_tokens"], row["n_unknown"]) == (1 + 33_333, 0)
        else:
            token_ids = [
                token.id
                for word in split_words(row["text"])
                for token in reference_tokenizer.tokenize(word)
            ]
            assert (row["n_tokens"], row["n_unknown"]) == (
                len(token_ids),
                token_ids.count(0),
            )


def test_aggregates_token_counts_by_source(spark, no_docs):
    vocab = WordPieces.of(["a", "##a"])
    docs_df = make_corpus(
        spark, [(1, "aaa a", None, "web"), (2, "b aaa", None, "web"), (3, None)]
    )
    totals_df = aggregate_token_counts(count_tokens(docs_df, vocab), "source")
    assert index_by_key(totals_df, "source", "tokens_per_word") == {
        "web": 2.0,
        None: None,
    }
    assert collect_rows(count_tokens(no_docs, vocab)) == []
