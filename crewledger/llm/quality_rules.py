"""Interpretable quality rules, learned from labelled documents as an ordered decision list.

Uses sequential covering, following Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction of
thresholds on two thirds of the examples, prune it on the rest, remove the covered examples, and repeat.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, when

from crewledger.functions.columns import all_of
from crewledger.llm.corpus import bounded_sample
from crewledger.llm.text_statistics import quality_signals, text_statistics
from crewledger.storage.scratch import batch_scratch, materialize

# Baseline checks: texts with fewer words or a higher percentage of repeat words are rejected regardless of labels.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    signal: str
    above: bool
    value: float

    def holds(self, signals: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        return (
            signals[self.signal] > self.value
            if self.above
            else signals[self.signal] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.signal} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all of its thresholds."""

    thresholds: tuple[Threshold, ...]

    def covers(self, signals: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        return all_of(threshold.holds(signals) for threshold in self.thresholds)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def learn_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that predict label 0 from at most ``max_examples`` of the documents in ``known_labels``.

    Returns no rules unless both classes are present.
    """
    labelled = documents.select("doc_id", "text").join(
        broadcast(bounded_sample(labels, max_examples)), "doc_id"
    )
    signals = quality_signals(col("statistics"))
    training_data = labelled.withColumn("statistics", text_statistics("text")).select(
        "label", *[signal.alias(name) for name, signal in signals.items()]
    )
    with batch_scratch(documents.sparkSession):
        # Duplicate document ids can fan out the join, so limiting the labels is not enough.
        sample = bounded_sample(materialize(training_data), max_examples).toArrow()
    return sequential_covering(
        {name: sample[name].to_numpy() for name in signals},
        sample["label"].to_numpy() == 0,
    )


def apply_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the columns ``statistics``, ``base_failed``, ``rejected_by`` (the first matching rule) and ``kept``.

    Existing columns with those names are replaced. Rows are evaluated independently, so duplicates and null ids are
    preserved. Null or empty text is rejected for having too few words.
    """
    statistics = col("statistics")
    too_short = statistics["n_words"] < MIN_WORDS
    repetitive = (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * statistics["n_words"]
    )
    signals = quality_signals(statistics)
    reason = when(too_short, "too few words").when(repetitive, "too many repeat words")
    for rule in rules:
        reason = reason.when(rule.covers(signals), str(rule))
    return documents.withColumn("statistics", text_statistics("text")).withColumns(
        {
            "base_failed": too_short | repetitive,
            "rejected_by": reason,
            "kept": reason.isNull(),
        }
    )


def sequential_covering(
    examples: Examples, is_bad: np.ndarray, min_precision: float = 0.7
) -> list[Rule]:
    """Return rules covering the bad examples, in evaluation order. The examples must be in random order.

    Stops when the next rule covers fewer than two bad examples, or its precision is below ``min_precision``
    on either the growing set or the pruning set.
    """
    rules = []
    while is_bad.any():
        rank_in_class = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad))
        is_holdout = rank_in_class % 3 == 0
        thresholds = _grow_rule(_subset(examples, ~is_holdout), is_bad[~is_holdout])
        if not thresholds:
            break
        rule = _prune_rule(
            thresholds, _subset(examples, is_holdout), is_bad[is_holdout]
        )
        covered = rule.covers(examples)
        hits_by_split = (is_bad[covered & split] for split in (is_holdout, ~is_holdout))
        if is_bad[covered].sum() < 2 or any(
            hits.sum() < min_precision * len(hits) for hits in hits_by_split
        ):
            break
        rules.append(rule)
        examples, is_bad = _subset(examples, ~covered), is_bad[~covered]
    return rules


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _grow_rule(examples: Examples, is_bad: np.ndarray) -> tuple[Threshold, ...]:
    """Greedily add thresholds by information gain until no good example is covered or no gain is positive."""
    thresholds = []
    while not is_bad.all():
        candidates = [
            c
            for name, values in examples.items()
            for c in _best_thresholds(name, values, is_bad)
        ]
        if not candidates:
            break
        thresholds.append(max(candidates, key=lambda c: c[0])[1])
        covered = thresholds[-1].holds(examples)
        examples, is_bad = _subset(examples, covered), is_bad[covered]
    return tuple(thresholds)


def _best_thresholds(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[tuple[float, float], Threshold]]:
    """Return a signal's best upper and lower bounds, each with its FOIL gain and its margin as a tie-breaker."""
    levels, level_idx = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    all_below = np.cumsum(np.bincount(level_idx))[:-1]
    bad_below = np.cumsum(np.bincount(level_idx, is_bad))[:-1]
    candidates = []
    for above, bad, total in (
        (False, bad_below, all_below),
        (True, is_bad.sum() - bad_below, len(values) - all_below),
    ):
        gains = bad * np.log2(np.maximum(bad, 1) / total / is_bad.mean())
        best = int(gains.argmax())
        lo, hi = levels[best : best + 2]
        if gains[best] > 1e-9 and (lo + hi) / 2 < hi:
            candidates.append(
                (
                    (gains[best], (hi - lo) / values.std()),
                    Threshold(name, above, float((lo + hi) / 2)),
                )
            )
    return candidates


def _prune_rule(
    thresholds: tuple[Threshold, ...], examples: Examples, is_bad: np.ndarray
) -> Rule:
    """Drop trailing thresholds, keeping the shortest prefix with the best score on the holdout examples."""

    def score_rule(rule: Rule) -> int:
        hits = is_bad[rule.covers(examples)]
        return 2 * int(hits.sum()) - len(hits)

    def build_prefix_rule(length: int) -> Rule:
        """Build a rule from a prefix, keeping only the last (tightest) bound for each signal and direction."""
        return Rule(
            tuple(
                {
                    (bound.signal, bound.above): bound for bound in thresholds[:length]
                }.values()
            )
        )

    return max(map(build_prefix_rule, range(1, len(thresholds) + 1)), key=score_rule)
