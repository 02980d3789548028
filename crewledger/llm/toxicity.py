"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of the ``string_kernel`` over their word pairs. The Nyström method
approximates it with a few hundred landmark words, so a sentence's margin is a sum over its words, and each
distinct word is compared with the landmarks only once. Subsequences span spaces where ``split_words`` joins
fragments. A text's score combines its maximum sentence margin with how much of it is toxic, using weights learned
from the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from crewledger.llm.corpus import bounded_sample
from crewledger.llm.labelled_sentences import (
    MAX_SENTENCES,
    LabelledSentences,
    label_sentences,
)
from crewledger.llm.linear_models import (
    logistic,
    fit_logistic_regression,
    fit_linear_svm,
)
from crewledger.llm.ragged import lengths_to_offsets, offsets_to_row_indices
from crewledger.llm.sentences import Sentences
from crewledger.llm.string_kernel import SubsequenceKernel
from crewledger.llm.tasks import (
    WordCache,
    apply_arrow_udf,
    per_worker,
    iter_array_slices,
    sanitize_text,
)
from crewledger.storage.scratch import batch_scratch, materialize

# Minimum score at which a text is classified as toxic.
TOXICITY_THRESHOLD = 0.5

_SENTENCES_PER_BATCH = 1024


@dataclass(frozen=True)
class SentenceSvm:
    """Sentence-level SVM whose margin is ``bias`` plus the word-landmark similarities weighted by ``coefficients``."""

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0
    markers: tuple[str, ...] = ()

    def findings(self, texts: pa.Array) -> np.ndarray:
        """Return the pooling features of each text.

        These are an intercept and the tanh-scaled maximum margin and positive margin sum (total and per sentence).
        """
        sentences = Sentences.of(texts, self.markers)
        words = sentences.words
        text_indices = offsets_to_row_indices(sentences.offsets)
        weights = np.array(per_worker(_word_weights, self)(words.vocabulary), float)
        margins = np.add.reduceat(weights[words.codes], words.offsets[:-1]) + self.bias
        max_margin = np.full(len(texts), -1.0)
        np.maximum.at(max_margin, text_indices, margins)
        positive_sum = np.bincount(text_indices, np.maximum(margins, 0), len(texts))
        density = positive_sum / (np.diff(sentences.offsets) + 1)
        return np.column_stack(
            [
                np.ones(len(texts)),
                np.tanh(max_margin),
                np.tanh(positive_sum / 3),
                np.tanh(density * 5),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Text-level classifier whose ``pooling`` weights map the SVM's margin features to the log odds of toxicity."""

    machine: SentenceSvm = SentenceSvm()
    pooling: tuple[float, ...] = (-3.0, 0.0, 0.0, 0.0)

    def score(self, text: Column | str) -> Column:
        """Score each row independently from 0 to 1. Null or empty text scores as if all sentences were non-toxic."""
        return apply_arrow_udf(self.score_texts, sanitize_text(text), "double")

    def keep_harmless(self, documents: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` scores below ``TOXICITY_THRESHOLD``. Keeps all columns and does not shuffle."""
        return documents.where(self.score("text") < TOXICITY_THRESHOLD)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow array of texts. Equivalent to ``score``, for use inside a task."""
        return pa.array(
            logistic((self.machine.findings(texts) * self.pooling).sum(axis=1))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 8_000,
    max_bytes_per_label: int = 16 * 2**20,
    landmarks: int = 512,
    cost: float = 10.0,
    max_sentences: int = MAX_SENTENCES,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` of the documents in ``known_labels``, where label 1 is toxic.

    A labelled text may contain one or more sentences; see ``labelled_sentences``. For each label, at most
    ``max_per_label`` distinct whole texts are sampled, totalling at most ``max_bytes_per_label``. Null texts are
    treated as empty. Unless both labels have words to train on, the model classifies nothing as toxic.

    All sampled texts are used to select the markers and fit the pooling weights. The SVM trains on at most
    ``max_sentences / 2`` toxic sentences, each augmented with two obfuscated variants, ``max_sentences`` hard negatives
    around the non-toxic words most similar to a marker, and as many random negatives. Increase ``max_sentences``
    together with the per-label limits.
    """
    return fit_sample(
        *_sample(documents, labels, max_per_label, max_bytes_per_label),
        landmarks,
        cost,
        max_sentences,
    )


def fit_sample(
    texts: pa.Array,
    is_toxic: np.ndarray,
    landmarks: int,
    cost: float,
    max_sentences: int = MAX_SENTENCES,
) -> ToxicityModel:
    """Fit the SVM on individual sentences, then fit the pooling weights on whole texts."""
    examples = label_sentences(texts, is_toxic, landmarks, max_sentences)
    if not examples.toxic:
        return ToxicityModel()
    svm = _fit_machine(examples, cost)
    features = np.vstack([svm.findings(batch) for batch in iter_array_slices(texts)])
    pooling = fit_logistic_regression(
        features * np.where(is_toxic, 1, -1)[:, None], penalty=0.1 / len(texts)
    )
    return ToxicityModel(svm, tuple(pooling.tolist()))


def _sample(
    documents: DataFrame, labels: DataFrame, max_per_label: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a sample of training texts and a boolean mask marking the toxic ones."""
    label_samples = [
        bounded_sample(labels.where(col("label") == label), max_per_label)
        for label in (0, 1)
    ]
    with batch_scratch(documents.sparkSession):
        examples = materialize(
            documents.select("doc_id", "text")
            .join(broadcast(label_samples[0].unionByName(label_samples[1])), "doc_id")
            .select("label", sanitize_text("text").alias("text"))
            .distinct()
            .withColumns(
                {"draw": xxhash64("label", "text"), "size": octet_length("text") + 1}
            )
        )
        # Documents may have duplicate IDs, so cap the row count again before summing the sizes.
        sizes = examples.where(col("size") <= max_bytes).select("label", "draw", "size")
        within_limit = (
            bounded_sample(sizes, 2 * max_per_label)
            .withColumn(
                "total", F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
            )
            .where(col("total") <= max_bytes)
        )
        sample = (
            examples.join(broadcast(within_limit), "draw", "left_semi")
            .toArrow()
            .sort_by("draw")
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy() == 1


def _fit_machine(examples: LabelledSentences, cost: float) -> SentenceSvm:
    """Fit a linear SVM on the Nyström features and project its weights back to landmark coefficients."""
    kernel = SubsequenceKernel(examples.landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(examples.landmarks).astype(float))
    above_tolerance = eigenvalues > 1e-4
    projection = (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)

    sentences = [*examples.toxic, *examples.harmless]
    features = np.ones((len(sentences), projection.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
        batch = sentences[start : start + _SENTENCES_PER_BATCH]
        vocabulary = {}
        codes = [
            vocabulary.setdefault(word, len(vocabulary))
            for sentence in batch
            for word in sentence
        ]
        similarities = np.add.reduceat(
            kernel(list(vocabulary))[codes],
            lengths_to_offsets(list(map(len, batch)))[:-1],
        )
        features[start : start + len(batch), :-1] = similarities @ projection
    features[len(examples.toxic) :] *= -1
    weights = fit_linear_svm(features, cost)
    coefficients = tuple((projection @ weights[:-1]).tolist())
    return SentenceSvm(
        tuple(examples.landmarks),
        coefficients,
        float(weights[-1]),
        tuple(examples.markers),
    )


def _word_weights(machine: SentenceSvm) -> WordCache[float]:
    return WordCache(
        partial(
            _compute_word_weights,
            SubsequenceKernel(machine.landmarks),
            np.array(machine.coefficients),
        )
    )


def _compute_word_weights(
    kernel: SubsequenceKernel, coefficients: np.ndarray, words: list[str]
) -> Iterator[float]:
    for similarities in kernel.blocks(words):
        # Unlike a matrix product, this keeps a word's floating-point result independent of the rest of the batch.
        yield from (similarities * coefficients).sum(axis=1).tolist()
