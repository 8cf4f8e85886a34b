"""Greedy forward feature selection.

Feature subsets are evaluated with naive Bayes on decile bins, with a separate bin for missing values. Like a tree, it
captures non-monotonic effects, but its prediction for a subset is just a sum of per-feature log odds. A single
aggregation therefore fits the models for all subsets, and each step scores all candidates together.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from marquee.functions.numbers import flag
from marquee.models.metrics import metric_columns
from marquee.models.validation import Folds
from marquee.operators.joins import lookup_join
from marquee.operators.ordering import with_running_totals
from marquee.operators.quantiles import exact_quantiles
from marquee.operators.small_tables import create_small_df
from marquee.sources.scratch import materialize, releasing_copies

_DECILES = {f"decile_{decile}": decile / 10 for decile in range(1, 10)}
_NUMBER_BINS = len(_DECILES) + 2
_FLAG_BIN = -1


class CandidateScore(NamedTuple):
    """The F1 score from adding one candidate feature to those selected in earlier steps."""

    step_no: int
    feature: str
    f1: float
    is_chosen: bool


def _array_literal(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{value}d' for value in values)})"


def _with_bins(df: DataFrame, num_features: int) -> DataFrame:
    """Add `bins`, holding each feature's bin index: 0 if missing, otherwise 1 plus the distinct deciles exceeded."""
    quantiles_df = exact_quantiles(
        df.select(posexplode("inputs")), ["pos"], col("col"), _DECILES
    )
    deciles = {index: edges for index, *edges in quantiles_df.dropna().collect()}

    def build_bin_expr(index: int) -> str:
        comparisons = (
            f"int(inputs[{index}] > {edge}d)"
            for edge in sorted(set(deciles.get(index) or [0.0]))
        )
        return f"nvl(1 + {' + '.join(comparisons)}, 0)"

    return df.withColumn(
        "bins", expr(f"array({', '.join(map(build_bin_expr, range(num_features)))})")
    )


def _class_counts() -> list[Column]:
    return [
        F.sum("success_class").alias("hits"),
        F.sum(1 - col("success_class")).alias("flops"),
    ]


def _build_log_odds_table(
    feature_bins_df: DataFrame, fold_stats_df: DataFrame, folds: int
) -> DataFrame:
    """Compute the contribution of each `feature` and `bin` to the log odds of a hit, holding out each `fold` in turn.

    `evidence` applies to rows in the bin and `otherwise` to rows without the flag. Numeric features always have a bin.
    """
    counts_df = feature_bins_df.groupBy(
        "feature", "bin", col("fold").alias("own_fold")
    ).agg(*_class_counts())
    is_train_fold = (col("own_fold") != col("fold")).cast("int")
    train_counts_df = (
        counts_df.withColumn("fold", explode(sequence(lit(0), lit(folds - 1))))
        .groupBy("feature", "bin", "fold")
        .agg(
            *(
                F.sum(col(name) * is_train_fold).alias(name)
                for name in ("hits", "flops")
            )
        )
        .join(fold_stats_df, "fold")
    )

    def compute_log_odds(hits: Column, flops: Column) -> Column:
        # Two pseudo-counts per bin, split by the prior, keep the odds finite and shrink sparse bins towards the prior.
        return log(
            (hits + 2 * col("hit_share")) / (flops + 2 * (1 - col("hit_share")))
        ) - col("prior")

    absent_log_odds = compute_log_odds(
        col("other_hits") - col("hits"), col("other_flops") - col("flops")
    )
    absent_col = (
        when(col("bin") == _FLAG_BIN, absent_log_odds).otherwise(0.0).alias("otherwise")
    )
    present_col = compute_log_odds(col("hits"), col("flops")).alias("evidence")
    return train_counts_df.select("feature", "bin", "fold", present_col, absent_col)


def _lookup_numeric_log_odds(
    log_odds_df: DataFrame, feature_names: Sequence[str], folds: int
) -> list[Column]:
    """Look up each numeric feature's log odds by fold and bin. There are few enough bins to inline, avoiding a join."""
    lookup = {name: [0.0] * (folds * _NUMBER_BINS) for name in feature_names}
    for row in log_odds_df.where(col("bin") != _FLAG_BIN).collect():
        lookup[row.feature][row.fold * _NUMBER_BINS + row.bin] = row.evidence
    return [
        expr(
            f"{_array_literal(lookup[name])}[fold * {_NUMBER_BINS} + bins[{index}]] AS evidence_{index}"
        )
        for index, name in enumerate(feature_names)
    ]


class _NaiveBayes:
    """Naive Bayes models for all feature subsets, evaluated on out-of-fold predictions.

    Each row has one log-odds column per numeric feature, plus a sparse `cells` array for its active flags.
    """

    def __init__(self, folds: Folds) -> None:
        dataset = folds.examples
        spark = folds.examples.rows.sparkSession
        fold_counts = dataset.rows.groupBy("fold").agg(*_class_counts()).collect()
        self._hits = sum(row.hits for row in fold_counts)
        self._flops = sum(row.flops for row in fold_counts)
        train_counts = [
            (row.fold, self._hits - row.hits, self._flops - row.flops)
            for row in fold_counts
        ]
        hit_rate = (col("other_hits") + 1) / (
            col("other_hits") + col("other_flops") + 2
        )
        priors = {"hit_share": hit_rate, "prior": log(hit_rate / (1 - hit_rate))}
        self._folds = create_small_df(
            spark, train_counts, "fold int, other_hits bigint, other_flops bigint"
        ).withColumns(priors)
        self._earlier = {
            name: lit(
                [
                    sum(row[name] for row in fold_counts if row.fold < fold)
                    for fold in range(folds.count)
                ]
            )
            for name in ("hits", "flops")
        }

        def build_bin_struct(feature: Column, bin_index: Column) -> Column:
            return struct(feature.alias("feature"), bin_index.alias("bin"))

        numeric_names = lit(list(dataset.names))
        flag_names = array_except(dataset.flags, numeric_names)
        flag_bins = transform(
            "flags", lambda name: build_bin_struct(name, lit(_FLAG_BIN))
        )
        exploded_bins = inline(
            concat(zip_with(numeric_names, "bins", build_bin_struct), flag_bins)
        )
        binned_df = _with_bins(dataset.rows, len(dataset.names))
        binned_df = materialize(
            binned_df.select(
                "position", "fold", "success_class", "bins", flag_names.alias("flags")
            )
        )
        feature_bins_df = binned_df.select("fold", "success_class", exploded_bins)
        log_odds_df = materialize(
            _build_log_odds_table(feature_bins_df, self._folds, folds.count)
        )
        self._otherwise = log_odds_df.select("feature", "fold", "otherwise").distinct()
        flags_df = binned_df.select(
            "position", "fold", explode("flags").alias("feature")
        )
        by_row = lookup_join(
            flags_df, log_odds_df.where(col("bin") == _FLAG_BIN), ["feature", "fold"]
        ).groupBy("position")
        flag_log_odds = sort_array(
            collect_list(struct("feature", "evidence", "otherwise"))
        )
        joined_df = binned_df.join(
            by_row.agg(flag_log_odds.alias("cells")), "position", "left"
        )
        numeric_log_odds = _lookup_numeric_log_odds(
            log_odds_df, dataset.names, folds.count
        )
        self._rows = materialize(
            joined_df.select("fold", "success_class", "cells", *numeric_log_odds)
        )
        self._numbers = {
            name: col(f"evidence_{index}") for index, name in enumerate(dataset.names)
        }

    def _with_odds(self, selected: list[str]) -> DataFrame:
        """Add `odds`, each row's log odds of a hit given the selected features."""
        absent_df = self._otherwise.where(col("feature").isin(selected)).select(
            "fold", "otherwise"
        )
        by_fold = absent_df.union(self._folds.select("fold", "prior")).groupBy("fold")
        baseline = aggregate(
            sort_array(collect_list("otherwise")), lit(0.0), lambda acc, x: acc + x
        )

        def add_flag_terms(initial: Column, names: list[str]) -> Column:
            active_flags = F.filter(
                coalesce("cells", array()), lambda x: x["feature"].isin(names)
            )
            return aggregate(
                active_flags,
                initial,
                lambda acc, x: acc + x["evidence"] - x["otherwise"],
            )

        logit = col("base")
        for is_numeric, names in groupby(sorted(selected), self._numbers.__contains__):
            logit = (
                sum(map(self._numbers.get, names), logit)
                if is_numeric
                else add_flag_terms(logit, list(names))
            )
        # There is only one baseline row per fold, so it is safe to broadcast.
        return self._rows.join(
            broadcast(by_fold.agg(baseline.alias("base"))), "fold"
        ).withColumn("odds", logit)

    @releasing_copies()
    def f1_with_each(self, selected: list[str]) -> dict[str, float]:
        """Return the F1 score from adding each candidate feature to the selected features.

        First assume the candidate is absent from every row. The predicted hits are then the rows above a threshold,
        which one running total counts for all candidates. Then correct the counts for rows that have the feature.
        """
        scored_df = self._with_odds(selected)
        is_hit = col("success_class")
        cutoffs_df = self._otherwise.select(
            "fold", (-col("otherwise")).alias("odds"), "feature"
        )
        union_df = (
            scored_df.groupBy("fold", "odds")
            .agg(*_class_counts())
            .unionByName(cutoffs_df, allowMissingColumns=True)
        )
        sort_cols = ["fold", desc("odds"), col("feature").asc_nulls_last()]
        cumulative_df = with_running_totals(
            union_df, sort_cols, {name: zeroifnull(name) for name in self._earlier}
        )
        fold_totals = [
            (col(name) - offsets[col("fold")]).alias(name)
            for name, offsets in self._earlier.items()
        ]
        base_counts_df = cumulative_df.where(isnotnull("feature")).select(
            "feature", *fold_totals
        )

        def sum_deltas(
            present_log_odds: Column, absent_log_odds: Column | float = 0.0
        ) -> Column:
            return F.sum(
                flag(col("odds") > -present_log_odds)
                - flag(col("odds") > -absent_log_odds)
            )

        exploded_df = scored_df.select("odds", is_hit, inline("cells"))
        flags_df = exploded_df.groupBy(is_hit, "feature").agg(
            sum_deltas(col("evidence"), col("otherwise")).alias("change")
        )
        by_class_df = scored_df.groupBy(is_hit).agg(
            array(*map(sum_deltas, self._numbers.values())).alias("changes")
        )
        numeric_df = by_class_df.select(
            is_hit, inline(arrays_zip(lit(list(self._numbers)), "changes"))
        )
        deltas_df = flags_df.union(numeric_df).select(
            "feature", col("change") * is_hit, col("change") * (1 - is_hit)
        )
        by_feature = base_counts_df.union(deltas_df).groupBy("feature")
        tp, fp = F.sum("hits"), F.sum("flops")
        counts = {"tp": tp, "fp": fp, "fn": self._hits - tp, "tn": self._flops - fp}
        confusion_df = by_feature.agg(
            *(count.alias(name) for name, count in counts.items())
        )
        return dict(
            confusion_df.select("feature", *metric_columns("weighted_f1")).collect()
        )


@releasing_copies()
def select_inputs(folds: Folds) -> list[CandidateScore]:
    """Greedily add the best feature until F1 stops improving, and return the candidate scores from every step.

    F1 is computed over the out-of-fold predictions for all training rows. Ties are broken by feature name.
    """
    feature_names = {*folds.examples.names, *folds.examples.flag_names}
    models = _NaiveBayes(folds)
    history, selected, best_f1 = [], [], -1.0
    while candidates := sorted(feature_names - set(selected)):
        f1_by_feature = models.f1_with_each(selected)
        # A flag that never occurs in the training data leaves the score unchanged.
        scores = {
            name: f1_by_feature.get(name, max(best_f1, 0.0)) for name in candidates
        }
        best = max(scores, key=scores.get)
        improves = scores[best] > best_f1
        history += [
            CandidateScore(len(selected) + 1, name, f1, improves and name == best)
            for name, f1 in scores.items()
        ]
        if not improves:
            break
        selected.append(best)
        best_f1 = scores[best]
    return history
