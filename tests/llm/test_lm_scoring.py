import math
import pickle
import random
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import context_counts, context_mixing, unigram
from marquee.llm.bit_contexts import (
    HISTORY_LENGTH,
    PrefixCode,
    extract_contexts,
    extract_events,
    extract_symbols,
)
from marquee.llm.context_counts import Counters, FrequentEvents, answer_counts
from marquee.llm.context_mixing import (
    ONLINE_INPUTS,
    Mixer,
    Scorer,
    score_with_mixing_model,
    train_mixing_model,
)
from marquee.llm.queries import lm_scores
from marquee.llm.unigram import train_unigram_model, score_with_unigram_model
from marquee.sources.scratch import releasing_copies
from tests.llm.support import (
    make_corpus,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, collect_rows

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def expected_unigram_rows(documents: list[tuple], training: list[str]) -> list[dict]:
    counts = Counter(
        token for text in training for token in [*split_lowercase_words(text), None]
    )
    total, rows = counts.total() + len(counts) + 1, []
    for doc_id, text in documents:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(math.log10((count + 1) / total) for count in token_counts)
        rows.append(
            dict(
                zip(
                    BASE_COLUMNS,
                    (doc_id, len(token_counts), sum(map(bool, token_counts)), score),
                    strict=True,
                )
            )
        )
    return rows


def build_scorer(model) -> Scorer:
    return Scorer(model.code, [Counters.of(model.counts.table.toArrow())], model.mixer)


def counts_of(model, text: str) -> np.ndarray:
    all_pairs = model.code.pairs(extract_events(pa.array([text]))[0])
    return np.stack(
        [answer_counts(model.code, model.counters, pairs) for pairs in all_pairs],
        axis=1,
    )


def reference_decisions(code, text: str):
    symbols = (
        "".join(f"{word} " for word in split_lowercase_words(text)).encode() + b"\n"
    )
    for position, symbol in enumerate(symbols):
        history, path = symbols[:position], slice(*code.offsets[symbol : symbol + 2])
        contexts = [
            *(history[-order:] for order in range(1, 5)),
            history.rpartition(b" ")[2],
        ]
        for node, bit in zip(
            code.nodes[path].tolist(), code.bits[path].tolist(), strict=True
        ):
            yield list(enumerate(contexts)), node, bit


def reference_score(model, text: str) -> float:
    decisions = model.code.spell(extract_symbols(extract_events(pa.array([text]))[0]))
    all_counts = counts_of(model, text)
    gains = np.ones(len(ONLINE_INPUTS))
    gradient = 0
    log_prob = 0.0
    for step, (counts, node, bit) in enumerate(
        zip(all_counts, decisions.nodes, decisions.bits, strict=True), 1
    ):
        gate = Mixer.gates(context_mixing._confidence_level(counts))
        inputs = model.mixer.weights[:, gate] * context_mixing._log_odds(counts)
        inputs = np.append(
            inputs, model.mixer.corrections[Mixer.cells(sum(inputs), node)]
        )
        inputs = np.array([inputs[indices].sum() for indices in ONLINE_INPUTS])
        prob_one = 1 / (1 + math.exp(-gains @ inputs))
        log_prob += math.log10(prob_one if bit else 1 - prob_one)
        gradient += (bit - prob_one) * inputs
        if step % context_mixing._DECISIONS_PER_UPDATE == 0:
            gains = (gains + context_mixing._ONLINE_RATE * gradient).clip(0, 3)
            gradient = 0
    return log_prob


@pytest.fixture(scope="module")
def training(spark):
    return make_corpus(spark, [(n, generate_text(n, 100)) for n in range(200)])


@pytest.fixture(scope="module")
def model(training):
    return build_scorer(train_mixing_model(training))


def test_sample_base_scores_match_reference_and_bits_per_byte_is_in_range(
    spark, sample
):
    documents = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample)]
    held_out_ids = {
        doc_id for doc_id, _ in documents if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    expected = expected_unigram_rows(
        documents, [text for doc_id, text in documents if doc_id not in held_out_ids]
    )
    actual = collect_rows(lm_scores(spark, sample))
    assert_same_rows(
        [{name: row[name] for name in BASE_COLUMNS} for row in actual], expected
    )
    assert {row["doc_id"] for row in actual if row["held_out"]} == held_out_ids
    assert {row["train_tokens"] for row in actual} == {
        sum(row["n_tokens"] for row in actual if not row["held_out"])
    }
    assert (
        1.5
        < np.median([row["bits_per_byte"] for row in actual if row["held_out"]])
        < 2.4
    )


def test_unigram_scores_match_reference_when_rare_tokens_are_joined(spark, odd_docs):
    train_texts = [text for _, text, *_ in edge_case_rows()[::2]]
    scored_df = score_with_unigram_model(
        odd_docs,
        train_unigram_model(make_corpus(spark, enumerate(train_texts))),
        common_tokens=3,
    )
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS),
        expected_unigram_rows([row[:2] for row in edge_case_rows()], train_texts),
    )
    assert {row["_rare"] for row in collect_rows(scored_df)} == {"_rare"}


def test_symbols_are_lowercase_words_followed_by_end_marker():
    events, offsets = extract_events(pa.array(["\tAb  É\r\nc ", "", " ", "d"]))
    assert bytes(extract_symbols(events).tolist()).decode() == "ab É c \n\n\nd \n"
    assert offsets.tolist() == [0, 9, 10, 11, 14]
    assert events[11:].tolist() == extract_events(pa.array(["d"]))[0].tolist()


def test_scores_match_sequential_reference(model, monkeypatch):
    texts = [generate_text(500, 300), "", "Zq 9 ü", generate_text(501, 40, "xy zz ka")]
    expected = [reference_score(model, text) for text in texts]
    assert model.score(pa.array(texts))["score"] == pytest.approx(expected, rel=1e-4)
    monkeypatch.setattr(context_mixing, "_SLICE_BYTES", 2000)
    assert model.score(pa.array(texts))["score"] == pytest.approx(expected, rel=1e-2)


def test_next_symbol_probabilities_sum_to_one(model):
    event = extract_events(pa.array(["kalomi"]))[0][4]
    candidates = event & ~np.uint64(255 << 32) | np.arange(256, dtype=np.uint64) << 32
    terms, offsets = model._terms(candidates)
    probabilities = np.multiply.reduceat(
        1 / (1 + np.exp(-terms.sum(axis=1))), offsets[:-1]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_model_compresses_in_domain_text_better_and_adapts_to_noise(model):
    # Synthetic noise drawn from the alphabet of the training text.
    noise = "".join(random.Random(0).choices("kalomirentusvp ", k=20_000))
    in_domain_bpb, prefix_bpb, noise_bpb = model.score(
        pa.array([generate_text(999, 500), noise[:100], noise])
    )["bits_per_byte"]
    assert in_domain_bpb < 2 < 3.5 < noise_bpb < 0.8 * prefix_bpb


def test_model_is_independent_of_partitioning(training, model):
    retrained = build_scorer(train_mixing_model(training.repartition(3)))
    assert np.array_equal(retrained.counters[0].pairs, model.counters[0].pairs)
    assert np.array_equal(retrained.counters[0].sums, model.counters[0].sums)
    assert np.array_equal(retrained.mixer.weights, model.mixer.weights)


def test_context_counts_are_exact_and_zero_for_unseen_contexts(spark):
    # Synthetic noise produces many distinct contexts.
    *texts, unseen_text = (
        "".join(random.Random(n).choices("abcdefghijklmnopéд  ", k=500))
        for n in range(41)
    )
    model = build_scorer(train_mixing_model(make_corpus(spark, enumerate(texts))))
    decisions = (
        decision for text in texts for decision in reference_decisions(model.code, text)
    )
    expected_counts = Counter(
        (context, node, bit)
        for contexts, node, bit in decisions
        for context in contexts
    )
    for text in (texts[0], unseen_text, "zzzzz 語"):
        assert counts_of(model, text).tolist() == [
            [
                [expected_counts[context, node, 0], expected_counts[context, node, 1]]
                for context in contexts
            ]
            for contexts, node, _ in reference_decisions(model.code, text)
        ]


def test_word_hash_collisions_are_resolved_by_trailing_symbols():
    events = extract_events(pa.array(["kalomi kaloni"]))[0][[6, 13]] & np.uint64(
        2**40 - 1
    )
    *_, (first_context, second_context) = extract_contexts(events)
    assert first_context != second_context


@pytest.mark.parametrize("common_counts", [0, 300])
def test_scores_are_unchanged_when_rare_contexts_are_joined(
    training, model, odd_docs, common_counts
):
    split_model = train_mixing_model(training, common_counts=common_counts)
    assert (
        len(split_model.counts.common.value.pairs)
        <= common_counts
        < len(model.counters[0].pairs)
    )
    rows = collect_rows(score_with_mixing_model(odd_docs, split_model))
    assert len(rows) == len(edge_case_rows()) and {row["_rare"] for row in rows} == {
        "_rare"
    }
    for row in rows:
        assert row["score"] == model.score(pa.array([row["text"] or ""]))["score"][0]


def test_caching_frequent_events_reduces_lookups_and_preserves_scores(
    spark, monkeypatch
):
    train_text = generate_text(1, 300)
    lookup_sizes = []
    trained_model = train_mixing_model(
        make_corpus(spark, [(n, train_text) for n in range(20)])
    )
    uncached_scorer = build_scorer(trained_model)
    monkeypatch.setattr(context_mixing, "_SPARE_TERMS", 2000)
    cached_scorer = uncached_scorer.prepared_for(trained_model.counts.frequent.value)
    # Synthetic noise with more terms than the spare rows can hold.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopéд  ", k=2000))
    for texts in (
        [train_text, "", "Zq 9 ü"],
        [noise, train_text],
        [generate_text(n, n % 7) for n in range(100)],
    ):
        expected = [
            uncached_scorer.score(pa.array([text]))["score"][0] for text in texts
        ]
        assert cached_scorer.score(pa.array(texts))["score"].tolist() == expected

    def record_lookup(code, parts, pairs, own):
        lookup_sizes.append(len(pairs))
        return answer_counts(code, parts, pairs, own)

    monkeypatch.setattr(context_mixing, "answer_counts", record_lookup)
    cached_scorer.score(pa.array([train_text]))
    lookups_with_cache = sum(lookup_sizes)
    uncached_scorer.score(pa.array([train_text]))
    assert 4 * lookups_with_cache < sum(lookup_sizes) - lookups_with_cache


def test_frequent_event_lookup_handles_hash_collisions():
    events = np.random.default_rng(0).integers(2**64, size=6000, dtype=np.uint64)
    assert FrequentEvents(events[:5000]).places(events).tolist() == [
        *range(5000),
        *[-1] * 1000,
    ]
    assert FrequentEvents(events[:1]).places(events[:2]).tolist() == [0, -1]


def test_new_word_with_cached_ngrams_skips_short_context_lookups(model, monkeypatch):
    texts = pa.array(["kalomirentu"])
    expected = model.score(texts)["score"].tolist()
    cached_scorer = model.prepared_for(
        FrequentEvents(
            np.unique(extract_events(pa.array(["kalomiren", "lomirentu"]))[0])
        )
    )
    monkeypatch.setattr(
        context_mixing, "answer_counts", lookup_spy := Mock(wraps=answer_counts)
    )
    assert cached_scorer.score(texts)["score"].tolist() == expected
    word_pairs = list(model.code.pairs(extract_events(texts)[0]))[HISTORY_LENGTH]
    assert (
        lookup_spy.call_count == 1
        and np.isin(lookup_spy.call_args.args[2], word_pairs).all()
    )


def test_broadcast_counts_are_summed_with_native_dtype(model, monkeypatch):
    pairs = next(model.code.pairs(extract_events(pa.array([generate_text(1, 20)]))[0]))
    expected = answer_counts(model.code, model.counters, pairs)
    unpickled = pickle.loads(pickle.dumps(model.counters))
    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    assert np.array_equal(answer_counts(model.code, unpickled, pairs), expected)
    totals, _, increments = add_spy.at.call_args.args
    assert increments.dtype is totals.dtype


def test_common_tokens_are_indexed_once(monkeypatch):
    common = unigram._CommonTokens.of(
        pa.table({"token": ["", "a", "é", "abcdefghi"], "count": [9, 7, 5, 3]})
    )
    monkeypatch.setattr(
        unigram, "_quick_hashes", hash_spy := Mock(wraps=unigram._quick_hashes)
    )
    for _ in range(3):
        assert common.counts_of(
            pa.array(["abcdefghi", "a\0", "é", "abcdefgh", "a"])
        ).tolist() == [3, 0, 5, 0, 7]
    assert sum(call.args[0] is common.tokens for call in hash_spy.call_args_list) == 1


@pytest.mark.parametrize("common_tokens", [0, 100])
def test_tokens_with_same_prefix_and_suffix_are_counted_separately(
    spark, common_tokens
):
    frequent, rare, unseen = (f"abcdefgh{middle}ijklmnop" for middle in "xyz")
    train_texts = [frequent, frequent, rare]
    documents = list(enumerate([frequent, rare, unseen, ""]))
    model = train_unigram_model(make_corpus(spark, enumerate(train_texts)))
    scored_df = score_with_unigram_model(
        make_corpus(spark, documents), model, common_tokens=common_tokens
    )
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS), expected_unigram_rows(documents, train_texts)
    )


def test_counts_are_packed_in_blocks_and_sharding_preserves_scores(
    training, model, monkeypatch
):
    monkeypatch.setattr(context_counts, "_TEXT_BYTES_PER_SHARD", 10_000)
    monkeypatch.setattr(context_counts, "_EVENTS_PER_SHARD", 1000)
    sharded_model = train_mixing_model(training, common_counts=300)
    assert sharded_model.counts.shards > 1
    assert 10 * sharded_model.counts.table.count() < len(model.counters[0].pairs)
    rows = collect_rows(
        score_with_mixing_model(training.union(training), sharded_model)
    )
    assert len(rows) == 400
    assert [row["score"] for row in rows] == model.score(
        pa.array([row["text"] for row in rows])
    )["score"].tolist()


def test_training_retains_only_counts_and_lookup_is_materialized_before_scoring(
    training,
):
    with releasing_copies() as scratch_copies:
        split_model = train_mixing_model(training, common_counts=300)
        assert len(scratch_copies) == 1
        scored_df = score_with_mixing_model(training, split_model)
        assert set(scored_df.inputFiles()).isdisjoint(
            split_model.counts.table.inputFiles()
        )
        assert len(collect_rows(scored_df)) == 200


def test_prefix_code_mixer_and_correction_map_train_on_full_corpus(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "_SHARD_EVENTS", 5000)
    texts = [
        *(generate_text(n, 5) for n in range(2000)),
        generate_text(0, 500) + " жжж",
    ]
    model = train_mixing_model(make_corpus(spark, enumerate(texts)))
    symbols = extract_symbols(extract_events(pa.array(texts))[0])
    assert np.array_equal(
        model.code.nodes, PrefixCode.fit(np.bincount(symbols, minlength=256)).nodes
    )
    nodes = model.code.spell(symbols).nodes
    weight_uses, map_uses = np.split(model.mixer.uses, [model.mixer.weights.size])
    assert weight_uses.reshape(model.mixer.weights.shape).sum(axis=1) == pytest.approx(
        len(nodes), abs=0.5
    )
    assert map_uses.reshape(256, -1).sum(axis=1) == pytest.approx(
        np.bincount(nodes, minlength=256), abs=0.5
    )
    last_node = model.code.spell(np.array(["ж".encode()[0]])).nodes[-1]
    assert model.mixer.corrections.reshape(256, -1)[last_node].any()


def test_handles_edge_case_rows(odd_docs):
    trained_model = train_mixing_model(odd_docs)
    scorer = build_scorer(trained_model)
    rows = collect_rows(score_with_mixing_model(odd_docs, trained_model))
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert (
            row["n_bytes"]
            == sum(
                len(word.encode()) + 1 for word in split_lowercase_words(row["text"])
            )
            + 1
        )
        assert (
            -math.inf
            < row["score"]
            == scorer.score(pa.array([row["text"] or ""]))["score"][0]
            < 0
        )


def test_empty_training_set_gives_uniform_byte_distribution(spark, no_docs):
    mixing_model = train_mixing_model(no_docs)
    unigram_model = train_unigram_model(no_docs)
    (row,) = collect_rows(
        score_with_unigram_model(
            score_with_mixing_model(make_corpus(spark, [(1, "ab")]), mixing_model),
            unigram_model,
        )
    )
    assert (row["bits_per_byte"], row["n_known"], row["base_score"]) == (
        pytest.approx(8),
        0,
        0,
    )
    assert (
        collect_rows(
            score_with_unigram_model(
                score_with_mixing_model(no_docs, mixing_model), unigram_model
            )
        )
        == []
    )
