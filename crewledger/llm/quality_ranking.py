"""Document quality scores learned from pairwise preferences with the Bradley-Terry model.

A document's strength is a weighted sum of its text features, and the probability that it is preferred to another is
the logistic function of their strength difference. Strengths only define a ranking, so the quality cutoff is chosen
afterwards, as a quantile of the strengths over the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    tanh,
)

from crewledger.llm.corpus import bounded_sample
from crewledger.llm.linear_models import fit_logistic_regression
from crewledger.llm.text_statistics import quality_signals, text_statistics
from crewledger.storage.scratch import materialize

# Minimum passing score, assigned to a document whose strength equals the cutoff.
QUALITY_THRESHOLD = 0.7

# Maximum number of labelled rows, and of preference pairs, held in memory during fitting.
MAX_PAIRS = 50_000

# Strengths are clipped and binned so that their histogram stays small regardless of corpus size.
_MAX_STRENGTH = 64.0
_BINS_PER_UNIT = 4096


@dataclass(frozen=True)
class QualityRanker:
    """A fitted ranker. ``cut`` is the minimum passing strength; ``reject_share`` is the corpus fraction below it."""

    weights: tuple[float, ...]
    centre: float
    cut: float = 0.0
    reject_share: float = 0.0

    def strength(self, statistics: Column) -> Column:
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _features(statistics))
        )
        return greatest(
            least(sum(terms, lit(-self.centre)), lit(_MAX_STRENGTH)),
            lit(-_MAX_STRENGTH),
        )

    def score(self, statistics: Column) -> Column:
        """Return a score in [0, 1] that increases with strength and equals ``QUALITY_THRESHOLD`` at the cutoff."""
        log_odds = (
            self.strength(statistics)
            - self.cut
            + math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
        )
        return 1 / (1 + exp(-log_odds))

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` meets the quality threshold. Preserves all columns and does not shuffle."""
        return documents.where(self.score(text_statistics("text")) >= QUALITY_THRESHOLD)


def measure(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and text ``statistics``, materialized because fitting reads them several times."""
    return materialize(
        documents.select("doc_id", text_statistics("text").alias("statistics"))
    )


def preferences_from_labels(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, pairs_per_doc: int = 4
) -> DataFrame:
    """Build pairs of a ``winner`` (label 1) and a ``loser`` (label 0) from a sample of ``known_labels``.

    Each majority-class document appears in up to ``pairs_per_doc`` pairs; the minority class is reused round-robin.
    """
    sample = bounded_sample(labels.select("doc_id", "label"), max_pairs).toArrow()
    good_idx, bad_idx = (
        np.flatnonzero(sample["label"].to_numpy() == label) for label in (1, 0)
    )
    n_pairs = min(
        max_pairs,
        pairs_per_doc * max(len(good_idx), len(bad_idx)),
        len(good_idx) * len(bad_idx),
    )
    winners = np.resize(good_idx, n_pairs)
    losers = np.random.default_rng(0).permutation(np.resize(bad_idx, n_pairs))
    pairs = pa.table(
        {
            "winner": sample["doc_id"].take(winners),
            "loser": sample["doc_id"].take(losers),
        }
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    doc_stats: DataFrame,
    preferences: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 2e-6,
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` preferences and set its cutoff at a quantile of all ``doc_stats`` rows.

    If ``reject_share`` is None, use the quantile that separates the most winners from their losers. Tied strengths
    stay on the same side of the cutoff and pass if the quantile falls within the tie. Null text is treated as empty.
    Pairs with a null or unknown id are ignored, and a duplicated id uses the lexicographically largest of its feature
    vectors. If there are no valid pairs, every document passes.
    """
    winners, losers = _paired_features(doc_stats, preferences, max_pairs)
    if len(winners) == 0:
        return QualityRanker((), 0.0, cut=-1.0)
    weights = fit_logistic_regression(winners - losers, penalty)
    ranker = QualityRanker(
        tuple(weights.tolist()), float((winners + losers).mean(axis=0) @ weights / 2)
    )
    strength_bin = floor(ranker.strength(col("statistics")) * _BINS_PER_UNIT)
    histogram = (
        doc_stats.groupBy(strength_bin.alias("bin")).count().toArrow().sort_by("bin")
    )
    cutoffs, shares, margins = _quantiles(
        histogram["bin"].to_numpy(), histogram["count"].to_numpy()
    )
    if reject_share is None:
        separated = _count_separated_pairs(
            cutoffs, winners @ weights - ranker.centre, losers @ weights - ranker.centre
        )
        cutoff_idx = np.lexsort((-margins, -separated))[0] if separated.any() else 0
    else:
        cutoff_idx = np.searchsorted(shares, reject_share, "right") - 1
    return QualityRanker(
        ranker.weights,
        ranker.centre,
        float(cutoffs[cutoff_idx]),
        float(shares[cutoff_idx]),
    )


def _features(statistics: Column) -> list[Column]:
    """Scale the quality signals to [0, 1] with tanh, so that one extremely good signal cannot mask a bad one."""
    scales = {"log_words": 20.0, "mean_word_length": 20.0}
    return [
        tanh(signal / scales.get(name, 0.5))
        for name, signal in quality_signals(statistics).items()
    ]


def _paired_features(
    doc_stats: DataFrame, preferences: DataFrame, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = bounded_sample(preferences.select("winner", "loser").dropna(), max_pairs)
    doc_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    features = _features(col("statistics"))
    doc_features = (
        doc_stats.join(broadcast(doc_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(array(*features)).alias("features"))
        .toArrow()
    )
    feature_matrix = (
        doc_features["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features))
    )
    row_by_id = {
        doc_id: i for i, doc_id in enumerate(doc_features["doc_id"].to_pylist())
    }
    id_pairs = zip(*pairs.toArrow().to_pydict().values())
    row_pairs = np.array(
        [
            (row_by_id[a], row_by_id[b])
            for a, b in id_pairs
            if a in row_by_id and b in row_by_id
        ],
        int,
    )
    winners, losers = row_pairs.reshape(-1, 2).T
    return feature_matrix[winners], feature_matrix[losers]


def _quantiles(
    bins: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cutoffs between and around non-empty bins, the fraction of rows below each, and their margins."""
    lower = np.append(bins[0] - 1, bins + 1)
    upper = np.append(bins, bins[-1] + 2)
    return (
        (lower + upper) / 2 / _BINS_PER_UNIT,
        np.append(0, np.cumsum(counts)) / counts.sum(),
        upper - lower,
    )


def _count_separated_pairs(
    cutoffs: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    in_order = losers < winners
    return np.searchsorted(np.sort(losers[in_order]), cutoffs) - np.searchsorted(
        np.sort(winners[in_order]), cutoffs
    )
