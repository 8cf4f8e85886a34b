"""Text scoring with online logistic context mixing, as used in compression (Mahoney, "Data Compression Explained").

Text is encoded as binary decisions, and five predictors count their outcomes per context over the training corpus.
A mixer combines the predictors' log-odds using a weight set selected by the confidence of the longest contexts, and an
adaptive probability map (APM) corrects the result. Both are trained by online gradient descent on shards of the full
corpus, then averaged. During scoring, a final online mixer adapts to the text read so far and resets for each
document. No prediction depends on the current decision or on later text, so the model yields a true probability,
whose negative base-2 logarithm is the compressed size of the text.
"""

import math
from collections.abc import Iterator, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice, pairwise, zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from marquee.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from marquee.llm.batches import (
    ColumnBatch,
    map_partitions,
    share,
    struct_udf,
    slice_by_bytes,
)
from marquee.llm.bit_contexts import (
    HISTORY_LENGTH,
    NUM_PREDICTORS,
    PrefixCode,
    extract_events,
    extract_symbols,
)
from marquee.llm.blocks import (
    BLOCK_SCHEMA,
    pack_blocks,
    repartition_by_shard,
    coalesce_chunks,
    pack,
    read_groups,
    columns_to_records,
    shard_count,
    shards_of,
    unpack,
)
from marquee.llm.context_counts import (
    ContextCounts,
    Counters,
    FrequentEvents,
    answer_counts,
    count_events,
    count_symbols,
    find_uncommon_contexts,
    estimate_text_shards,
)
from marquee.llm.corpus import (
    unused_column_name,
    sanitized_text,
    with_struct_fields,
    join_results,
)
from marquee.sources.scratch import materialize, releasing_copies

# The online mixer has four summed inputs: the two shortest contexts, the two longer ones, the word, and the APM.
ONLINE_INPUTS = (slice(0, 2), slice(2, 4), slice(4, 5), slice(5, 6))

_RESULT = "score double, n_bytes bigint, bits_per_byte double"
_BY_TEXT = "key bigint, block binary"
_LEARNED = "place int, value double, uses double"

_PRIOR = 0.4
_EVIDENCE_LEVELS = 16
_GATES = _EVIDENCE_LEVELS**2
_MAP_BUCKETS = 32
_SLICE_BYTES = 1 << 20
_EVENTS_PER_STEP = 8192
_EVENTS_PER_LOOKUP = 1 << 17
_PAIRS_PER_STEP = 4096
_TEXTS_PER_STEP = 48
_SPARE_TERMS = 1 << 19

_SHARD_EVENTS = 1 << 19
_TRAINING_DECISIONS_PER_STEP = 2048
_MIXER_RATE = 0.05
_MAP_RATE = 0.05
_DECISIONS_PER_UPDATE = 512
_ONLINE_RATE = 0.004
_LARGEST_GAIN = 3.0
_LARGEST_LOG_ODDS = 80.0


def _chunk_slices(size: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))


def _log_odds(counts: np.ndarray) -> np.ndarray:
    return np.log((counts[..., 1] + _PRIOR) / (counts[..., 0] + _PRIOR))


def _confidence_level(counts: np.ndarray) -> np.ndarray:
    """Bucket each counter's total on a log scale: 0 if unseen, plus one level per fourfold increase."""
    levels = np.ceil(np.log2(counts[..., 0] + counts[..., 1] + 1) / 2)
    return np.minimum(levels, _EVIDENCE_LEVELS - 1).astype(np.uint8)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class _Opinions:
    """One predictor's log-odds and confidence level per decision, with the start offset of each event."""

    starts: np.ndarray
    log_odds: np.ndarray
    evidence: np.ndarray

    @classmethod
    def of(
        cls,
        code: PrefixCode,
        counters: Sequence[Counters],
        pairs: np.ndarray,
        own: int = 0,
    ) -> "_Opinions":
        """Compute predictions once per distinct pair, subtracting `own` from the count of each observed bit."""
        unique_pairs, inverse = np.unique(pairs, return_inverse=True)
        offsets = lengths_to_offsets(code.depths_of(unique_pairs))
        log_odds = np.empty(offsets[-1], np.float32)
        confidence = np.empty(offsets[-1], np.uint8)
        for chunk in _chunk_slices(len(unique_pairs), _PAIRS_PER_STEP):
            counts = answer_counts(code, counters, unique_pairs[chunk], own)
            rows = slice(offsets[chunk.start], offsets[chunk.start] + len(counts))
            log_odds[rows], confidence[rows] = _log_odds(counts), _confidence_level(
                counts
            )
        return cls(offsets.take(inverse), log_odds, confidence)


@dataclass(frozen=True)
class _ReadyOpinions:
    """A cache of one predictor's predictions for a set of distinct pairs."""

    pairs: pd.Index
    opinions: _Opinions

    @classmethod
    def of(
        cls, code: PrefixCode, counters: Sequence[Counters], pairs: np.ndarray
    ) -> "_ReadyOpinions":
        """Deduplicate the pairs and precompute their predictions."""
        unique_pairs = pd.unique(pairs)
        return cls(pd.Index(unique_pairs), _Opinions.of(code, counters, unique_pairs))

    def on(
        self, code: PrefixCode, counters: Sequence[Counters], pairs: np.ndarray
    ) -> _Opinions:
        """Return predictions for the given pairs, computing only the cache misses."""
        cached = self.opinions
        indices = self.pairs.get_indexer(pairs)
        misses = np.flatnonzero(indices < 0)
        computed = _Opinions.of(code, counters, pairs.take(misses))
        if len(misses) == len(pairs):
            return computed
        starts = cached.starts.take(indices)
        starts[misses] = computed.starts + len(cached.log_odds)
        return _Opinions(
            starts,
            np.append(cached.log_odds, computed.log_odds),
            np.append(cached.evidence, computed.evidence),
        )


def _build_mixer_inputs(
    predictions: Sequence[_Opinions], selection: slice | np.ndarray, lengths: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each predictor's log-odds and the weight set index for every decision of the selected events."""
    event_ids = lengths_to_segment_ids(lengths)
    bit_positions = np.arange(len(event_ids)) - lengths_to_offsets(lengths).take(
        event_ids
    )
    rows = [
        (pred, pred.starts[selection].take(event_ids) + bit_positions)
        for pred in predictions
    ]
    gates = Mixer.gates([pred.evidence.take(indices) for pred, indices in rows[-2:]])
    return [pred.log_odds.take(indices) for pred, indices in rows], gates


def _iter_minibatches(
    code: PrefixCode,
    predictions: Sequence[_Opinions],
    events: np.ndarray,
    event_weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Shuffle the events and yield minibatches of (inputs, gates, nodes, bits, sample weights).

    An event with a weight above 1 is split into equal samples before shuffling, so that it cannot dominate a minibatch.
    """
    splits = np.ceil(event_weights).astype(np.int64)
    order = np.random.default_rng(0).permutation(lengths_to_segment_ids(splits))
    weights = (event_weights / splits).astype(np.float32)
    for chunk in _chunk_slices(len(order), _EVENTS_PER_STEP):
        decisions = code.spell(extract_symbols(events[order[chunk]]))
        inputs, gates = _build_mixer_inputs(
            predictions, order[chunk], decisions.lengths
        )
        columns = (
            np.stack(inputs),
            gates,
            decisions.nodes,
            decisions.bits,
            weights[order[chunk]].repeat(decisions.lengths),
        )
        for minibatch in _chunk_slices(len(gates), _TRAINING_DECISIONS_PER_STEP):
            yield tuple(column[..., minibatch] for column in columns)


@dataclass(frozen=True)
class Mixer:
    """Gated weight sets, plus an APM that corrects their output by prefix code node and log-odds bucket.

    `values` concatenates the weights and APM entries. `uses` holds the number of decisions each was trained on.
    """

    values: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer with uniform weights and zero corrections."""
        values = np.append(
            np.full(NUM_PREDICTORS * _GATES, 1 / NUM_PREDICTORS),
            np.zeros(256 * _MAP_BUCKETS),
        )
        return cls(values.astype(np.float32), np.zeros(len(values)))

    @property
    def weights(self) -> np.ndarray:
        """The weight matrix, with one row per predictor and one column per weight set."""
        return self.values[: NUM_PREDICTORS * _GATES].reshape(NUM_PREDICTORS, _GATES)

    @property
    def corrections(self) -> np.ndarray:
        """The log-odds corrections stored in the APM."""
        return self.values[NUM_PREDICTORS * _GATES :]

    @staticmethod
    def gates(confidence: np.ndarray) -> np.ndarray:
        """Select each decision's weight set from the confidence levels of the last two predictors."""
        return (confidence[-2] * _EVIDENCE_LEVELS + confidence[-1]).astype(np.intp)

    @staticmethod
    def cells(log_odds: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the APM index of each decision."""
        return nodes * _MAP_BUCKETS + (2 * log_odds + _MAP_BUCKETS / 2).clip(
            0, _MAP_BUCKETS - 1
        ).astype(np.intp)

    @classmethod
    def fit(
        cls,
        code: PrefixCode,
        counters: Sequence[Counters],
        events: np.ndarray,
        event_weights: np.ndarray,
    ) -> "Mixer":
        """Train on the weighted events with one epoch of minibatch AdaGrad.

        Uses leave-one-out counts to avoid target leakage. Otherwise the mixer would overfit to rare contexts,
        which always predict their own training text correctly.
        """
        mixer = cls.untrained()
        gate_counts = np.zeros(_GATES)
        weights, corrections, cell_counts = (
            mixer.weights,
            mixer.corrections,
            np.zeros(len(mixer.corrections)),
        )
        weight_grad_sq = np.ones_like(weights)
        correction_grad_sq = np.ones_like(corrections)
        predictions = [
            _Opinions.of(code, counters, pairs, own=1) for pairs in code.pairs(events)
        ]
        for inputs, gates, nodes, bits, sample_weights in _iter_minibatches(
            code, predictions, events, event_weights
        ):
            log_odds = (weights.take(gates, axis=1) * inputs).sum(axis=0)
            cells = cls.cells(log_odds, nodes)
            gate_counts += np.bincount(gates, sample_weights, _GATES)
            cell_counts += np.bincount(cells, sample_weights, len(corrections))

            sample_grads = sample_weights * (bits - _sigmoid(log_odds)) * inputs
            gradient = np.stack(
                [np.bincount(gates, grads, weights.shape[1]) for grads in sample_grads]
            )
            weight_grad_sq += gradient**2
            weights += _MIXER_RATE * gradient / np.sqrt(weight_grad_sq)

            gradient = np.bincount(
                cells,
                sample_weights * (bits - _sigmoid(log_odds + corrections[cells])),
                len(corrections),
            )
            nonzero = np.flatnonzero(gradient != 0)
            correction_grad_sq[nonzero] += gradient[nonzero] ** 2
            corrections[nonzero] += (
                _MAP_RATE * gradient[nonzero] / np.sqrt(correction_grad_sq[nonzero])
            )
        return cls(
            mixer.values, np.append(np.tile(gate_counts, NUM_PREDICTORS), cell_counts)
        )


@dataclass(frozen=True)
class _PrecomputedTerms:
    """Cached log-odds terms and offsets for the frequent events. The `terms` buffer has spare capacity at the end."""

    frequent: FrequentEvents
    terms: np.ndarray
    offsets: np.ndarray

    def followed_by(self, extra_terms: np.ndarray) -> np.ndarray:
        """Return the cached terms with `extra_terms` appended. The result is only valid until the next call."""
        start = self.offsets[-1]
        if start + len(extra_terms) > len(self.terms):
            return np.concatenate([self.terms[:start], extra_terms])
        self.terms[start : start + len(extra_terms)] = extra_terms
        return self.terms


def _decision_rows(
    starts: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return term indices, padded by one block, and event offsets. Like `concat_ranges`, but faster on short ranges."""
    offsets = lengths_to_offsets(depths)
    rows = np.ones(offsets[-1] + _DECISIONS_PER_UPDATE, np.int32)
    deltas = np.append(starts, np.int32(0))
    deltas[1:] -= starts + depths - 1
    rows[offsets[-1] :] = 0
    rows[offsets] = deltas
    return np.cumsum(rows, dtype=np.int32, out=rows), offsets


def _score_online(
    terms: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    gains: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log loss in nats and its `gains`, which are updated in place after every block of decisions.

    `rows` maps each decision to its row in `terms`. Texts must be sorted by ascending length and run in lockstep.
    """
    block_size = _DECISIONS_PER_UPDATE
    positions = np.arange(_DECISIONS_PER_UPDATE)
    windows = np.lib.stride_tricks.sliding_window_view(rows, block_size)
    losses = np.zeros(len(gains))
    num_finished = lengths.searchsorted(
        np.arange(0, lengths[-1] + block_size, block_size), side="right"
    ).tolist()
    for block, (first, next_first) in enumerate(pairwise(num_finished)):
        offset = block * block_size
        active_gains = gains[first:]
        inputs = terms.take(windows[starts[first:] + offset], axis=0)
        # Matrix multiplication is much faster on a few long rows than on many short ones.
        odds_against = (-active_gains[:, None, :] @ inputs.transpose(0, 2, 1).copy())[
            :, 0
        ]
        np.exp(
            np.minimum(odds_against, _LARGEST_LOG_ODDS, out=odds_against),
            out=odds_against,
        )
        if next_first > first:
            odds_against[: next_first - first][
                positions >= (lengths[first:next_first] - offset)[:, None]
            ] = 0
        losses[first:] += np.log1p(odds_against).sum(axis=1)
        gradient = ((odds_against / (1 + odds_against))[:, None, :] @ inputs)[:, 0]
        np.minimum(
            np.maximum(active_gains + _ONLINE_RATE * gradient, 0),
            _LARGEST_GAIN,
            out=active_gains,
        )
    return losses, gains


@dataclass(frozen=True)
class Scorer:
    """A task-local view of the model. Together, the `counters` must cover all known contexts of the scored texts.

    `ready` caches the terms of frequent events. `short` caches predictions for their low-order contexts, which most
    rare events share. Neither cache affects the scores.
    """

    code: PrefixCode
    counters: Sequence[Counters]
    mixer: Mixer
    ready: _PrecomputedTerms | None = None
    short: Sequence[_ReadyOpinions] = ()

    def prepared_for(self, frequent: FrequentEvents) -> "Scorer":
        """Return a copy of this scorer with its caches populated for the given events."""
        low_order_pairs = islice(self.code.pairs(frequent.events), HISTORY_LENGTH)
        scorer = replace(
            self,
            short=[
                _ReadyOpinions.of(self.code, self.counters, pairs)
                for pairs in low_order_pairs
            ],
        )
        terms, offsets = scorer._terms(frequent.events, _SPARE_TERMS)
        return replace(
            scorer, ready=_PrecomputedTerms(frequent, terms, offsets.astype(np.int32))
        )

    def _terms(
        self, events: np.ndarray, extra_rows: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds terms for each decision's observed bit, and the start offset of each event."""
        offsets = lengths_to_offsets(self.code.lengths_of(events))
        terms = np.empty((offsets[-1] + extra_rows, len(ONLINE_INPUTS)), np.float32)
        for chunk in _chunk_slices(len(events), _EVENTS_PER_LOOKUP):
            self._fill(terms, offsets[chunk], events[chunk])
        return terms, offsets

    def _fill(self, terms: np.ndarray, offsets: np.ndarray, events: np.ndarray) -> None:
        predictions = [
            (cache.on if cache else _Opinions.of)(self.code, self.counters, pairs)
            for pairs, cache in zip_longest(self.code.pairs(events), self.short)
        ]
        for chunk in _chunk_slices(len(events), _EVENTS_PER_STEP):
            decisions = self.code.spell(extract_symbols(events[chunk]))
            inputs, gates = _build_mixer_inputs(predictions, chunk, decisions.lengths)
            parts = [
                weights.take(gates) * x
                for weights, x in zip(self.mixer.weights, inputs, strict=True)
            ]
            parts.append(
                self.mixer.corrections.take(Mixer.cells(sum(parts), decisions.nodes))
            )
            signs = (2 * decisions.bits - 1).astype(np.float32)
            start = offsets[chunk.start]
            for column, group in enumerate(ONLINE_INPUTS):
                np.multiply(
                    reduce(np.add, parts[group]),
                    signs,
                    out=terms[start : start + len(signs), column],
                )

    def _look_up(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the events' terms and start offsets, computing each distinct uncached event only once."""
        cache = self.ready or self.prepared_for(FrequentEvents(events[:0])).ready
        indices = cache.frequent.places(events)
        starts = cache.offsets.take(indices)
        misses = np.flatnonzero(indices < 0)
        unique_events, inverse = np.unique(events.take(misses), return_inverse=True)
        terms, offsets = self._terms(unique_events)
        starts[misses] = offsets.take(inverse) + cache.offsets[-1]
        return cache.followed_by(terms), starts

    def score(self, texts: pa.Array) -> ColumnBatch:
        """Compute the output columns of `score_with_mixing_model`. Fastest when adjacent texts have similar lengths."""
        events, offsets = extract_events(texts)
        sizes = np.diff(offsets)
        nats = np.zeros(len(texts))
        gains = np.ones((len(texts), len(ONLINE_INPUTS)), np.float32)
        for slice_start in range(0, sizes.max(initial=0), _SLICE_BYTES // 4):
            lengths = (sizes - slice_start).clip(0, _SLICE_BYTES // 4)
            slice_offsets = lengths_to_offsets(lengths)
            slice_events = (
                events
                if slice_offsets[-1] == len(events)
                else events.take(concat_ranges(offsets[:-1] + slice_start, lengths))
            )
            (terms, starts), depths = self._look_up(slice_events), self.code.lengths_of(
                slice_events
            )
            for chunk in _chunk_slices(len(texts), _TEXTS_PER_STEP):
                bounds = slice_offsets[chunk.start : chunk.stop + 1]
                rows, row_offsets = _decision_rows(
                    starts[bounds[0] : bounds[-1]], depths[bounds[0] : bounds[-1]]
                )
                text_offsets = row_offsets[bounds - bounds[0]]
                num_decisions = np.diff(text_offsets)
                order = num_decisions.argsort()
                text_ids = chunk.start + order
                losses, gains[text_ids] = _score_online(
                    terms,
                    rows,
                    text_offsets[order],
                    num_decisions[order],
                    gains[text_ids],
                )
                nats[text_ids] += losses
        return {
            "score": -nats / math.log(10),
            "n_bytes": sizes,
            "bits_per_byte": nats / math.log(2) / sizes,
        }


@dataclass(frozen=True)
class MixingModel:
    """A trained context mixing model. Its counts grow with the corpus and remain distributed."""

    code: PrefixCode
    counts: ContextCounts
    mixer: Mixer


def _pack_shard_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    chunks = (
        columns_to_records(
            *(batch[name].to_numpy() for name in ("shard", "event", "count"))
        )
        for batch in batches
    )
    return (
        pack_blocks(records[:, 0], records[:, 1:])
        for records in coalesce_chunks(chunks)
    )


def _request_contexts_by_shard(
    common: Counters, frequent: FrequentEvents, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        records, (key_indices, keys) = unpack(batch["block"], 2), pd.factorize(
            batch["shard"].to_numpy()
        )
        key_indices = key_indices.repeat(
            pc.binary_length(batch["block"]).to_numpy() // records[0].nbytes
        )
        events = records[:, 0].astype(np.uint64)
        misses = np.flatnonzero(frequent.places(events) < 0)
        yield from find_uncommon_contexts(
            common, events.take(misses), key_indices.take(misses), keys
        )


def _train_mixer(
    events: DataFrame, num_symbols: int, code: PrefixCode, counts: ContextCounts
) -> Mixer:
    """Fit one mixer per shard of the event counts, then average the parameters weighted by `uses`.

    Each occurrence is assigned to exactly one shard, with frequent events salted across many. Every `sample_unit`
    identical occurrences count as one sample, so the cost scales with the number of distinct events.
    """
    sample_unit = max(1, num_symbols // max(events.count(), _SHARD_EVENTS))
    common = counts.common
    num_samples = ceil(col("count") / sample_unit)
    num_shards = shard_count(
        events.agg(zeroifnull(F.sum(num_samples))).first()[0], _SHARD_EVENTS
    )
    with_parts = events.withColumn("parts", least(num_samples, lit(num_shards)))
    salted = with_parts.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    ).select(
        pmod(F.hash("event") + col("part"), lit(num_shards)).alias("shard"),
        "event",
        expr("(count + part) div parts").alias("count"),
    )
    blocks = materialize(
        map_partitions(salted, _pack_shard_blocks, BLOCK_SCHEMA), repetitive=False
    )
    fetched_counts = counts.fetch(blocks, _request_contexts_by_shard, lambda keys: keys)

    def fit_shard(event_blocks: pa.Table, count_blocks: pa.Table) -> pa.Table:
        records = unpack(event_blocks["block"], 2)
        shard_events, occurrences = records.take(records[:, 0].argsort(), axis=0).T
        counters = [
            common.value,
            Counters.of_records(unpack(count_blocks["block"], 3)[:, 1:]),
        ]
        fitted = Mixer.fit(
            code, counters, shard_events.astype(np.uint64), occurrences / sample_unit
        )
        used = np.flatnonzero(fitted.uses).astype(np.int32)
        return pa.table(
            {
                "place": used,
                "value": fitted.values[used].astype(float),
                "uses": fitted.uses[used] * sample_unit,
            }
        )

    rare_counts = fetched_counts.limit(0) if counts.all_common else fetched_counts
    shard_params = materialize(
        blocks.groupBy("shard")
        .cogroup(rare_counts.groupBy("shard"))
        .applyInArrow(fit_shard, _LEARNED)
    )
    mixer = Mixer.untrained()
    weighted_mean = F.sum(col("value") * col("uses")) / F.sum("uses")
    for index, value, uses in (
        shard_params.groupBy("place").agg(weighted_mean, F.sum("uses")).collect()
    ):
        mixer.values[index], mixer.uses[index] = value, uses
    return mixer


def train_mixing_model(docs: DataFrame, *, common_counts: int = 1 << 22) -> MixingModel:
    """Fit the prefix code, context counts and mixer on all texts, including duplicate rows.

    On empty input, all bytes are equally likely. `common_counts` only controls how many counts are broadcast rather
    than joined; it does not affect the scores.
    """
    # Build the counts in the caller's context so that they outlive the materialized events.
    caller_context = copy_context()
    with releasing_copies():
        events = count_events(docs)
        symbol_counts = count_symbols(events)
        code = PrefixCode.fit(symbol_counts)
        counts = caller_context.run(ContextCounts.of, events, code, common_counts)
        return MixingModel(
            code, counts, _train_mixer(events, int(symbol_counts.sum()), code, counts)
        )


def _request_contexts_by_text(
    common: Counters, frequent: FrequentEvents, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        (key_indices, keys), chunks = pd.factorize(batch["key"].to_numpy()), []
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES // 4):
            events, offsets = extract_events(batch["text"][rows])
            misses = np.flatnonzero(frequent.places(events) < 0)
            chunks.append(
                columns_to_records(
                    events.take(misses),
                    key_indices[rows].repeat(np.diff(misses.searchsorted(offsets))),
                )
            )
        for records in coalesce_chunks(chunks):
            yield from find_uncommon_contexts(
                common, records[:, 0].astype(np.uint64), records[:, 1], keys
            )


def _group_counts_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for _, chunks in read_groups(batches, 3, "shard"):
        records = np.concatenate(list(chunks))
        records = records.take(records[:, 0].argsort(), axis=0)
        starts = np.flatnonzero(changes(records[:, 0]))
        yield {"key": records[starts, 0], "block": pack(records[:, 1:], starts)}


def score_with_mixing_model(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add `score` (log10 probability of the whole text), `n_bytes` (symbol count) and `bits_per_byte` columns.

    Scoring ignores ASCII case and the type and amount of whitespace. Null or blank text is scored as a single
    end-of-text symbol. Rows are scored independently, so null or duplicate ids have no effect. Unless all contexts
    are common, the texts are shuffled once to join them with the counts of their rare contexts.
    """
    spark = docs.sparkSession
    code = model.code
    mixer = model.mixer
    # Broadcast values persist across tasks, so each worker initializes its scorer only once.
    common = model.counts.common
    frequent = model.counts.frequent
    scorer_cache = share(spark, [])

    def score_slice(texts: pa.Array, *rare_counts: pa.Array) -> ColumnBatch:
        if not scorer_cache.value:
            scorer_cache.value.append(
                Scorer(code, [common.value], mixer).prepared_for(frequent.value)
            )
        counters = [
            common.value,
            *(Counters.of_records(unpack(blocks, 2)) for blocks in rare_counts),
        ]
        return replace(scorer_cache.value[0], counters=counters).score(texts)

    def score_batch(*columns: pa.Array) -> Iterator[ColumnBatch]:
        order = pc.binary_length(columns[0]).to_numpy().argsort()
        columns, inverse_order = [
            column.take(order) for column in columns
        ], order.argsort()
        chunks = [
            score_slice(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], _SLICE_BYTES)
        ]
        yield {
            name: np.concatenate([chunk[name] for chunk in chunks]).take(inverse_order)
            for name in chunks[0]
        }

    score_udf = struct_udf(spark, score_batch, _RESULT)
    if model.counts.all_common:
        return with_struct_fields(docs, score_udf(sanitized_text()))
    # Hash collisions are harmless: the colliding texts just receive extra counts that they do not use.
    key = xxhash64(sanitized_text())
    rare_col = unused_column_name(docs, "_rare")
    texts = docs.select(key.alias("key"), sanitized_text().alias("text"))
    fetched_counts = model.counts.fetch(
        texts,
        _request_contexts_by_text,
        partial(shards_of, shards=estimate_text_shards(docs)),
    )
    # Materialize to release the lookup's shuffle data before the texts are shuffled.
    counts_by_text = materialize(
        map_partitions(
            repartition_by_shard(fetched_counts), _group_counts_by_text, _BY_TEXT
        ),
        repetitive=False,
    )
    joined = join_results(
        docs, key, counts_by_text.withColumnRenamed("block", rare_col)
    )
    return with_struct_fields(joined, score_udf(sanitized_text(), col(rare_col))).drop(
        rare_col
    )
