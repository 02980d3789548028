"""Derive sentence-level labels from labelled texts of any length.

Every sentence of a harmless text is harmless, but so are most sentences of a toxic text. Only those containing a
marker, a word associated with toxic texts beyond chance, are labelled toxic. A toxic text without a marker
contributes its highest-scoring sentence, so a single-sentence text contributes that sentence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.ragged import (
    distinct_pairs,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list,
)
from crewledger.llm.sentences import Sentences
from crewledger.llm.string_kernel import SubsequenceKernel
from crewledger.llm.tasks import iter_array_slices
from crewledger.llm.words import Words, hash_integers

# Default for ``max_sentences``. During SVM training, each example uses four bytes per landmark.
MAX_SENTENCES = 6_000

# Words sharing a prefix of this length are treated as having the same stem, and their evidence is pooled.
STEM_LENGTH = 5

_WORDS_PER_BATCH = 2**15


@dataclass(frozen=True)
class LabelledSentences:
    """Tokenized training sentences and kernel landmarks (the markers and the harmless words most similar to them)."""

    toxic: Sequence[list[str]] = ()
    harmless: Sequence[list[str]] = ()
    landmarks: Sequence[str] = ()
    markers: Sequence[str] = ()


def label_sentences(
    texts: pa.Array,
    is_toxic: np.ndarray,
    max_landmarks: int = 512,
    max_sentences: int = MAX_SENTENCES,
) -> LabelledSentences:
    """Select training examples, augmenting each toxic one with a misspelt and a space-split variant of its marker.

    Harmless examples also include their joined fragments, so the model learns which adjacent words resemble a
    marker by chance. See ``fit_toxicity`` for how ``max_sentences`` limits each kind of example.
    """
    if is_toxic.all() or not is_toxic.any():
        return LabelledSentences()
    rng = np.random.default_rng(0)
    toxic, markers = _toxic_examples(
        texts, is_toxic, max_landmarks // 2, (max_sentences + 1) // 2, rng
    )
    if not toxic:
        return LabelledSentences()

    sentences = _split_sentences(texts.filter(~is_toxic), markers)
    words = sentences.words
    positions = np.flatnonzero(_countable_word_mask(sentences)[1]).astype(np.int32)
    harmless_codes, first_indices = np.unique(words.codes[positions], return_index=True)
    similarity = _max_marker_similarity(words.vocabulary, markers)
    hard_negatives = positions[
        first_indices[
            np.argsort(-similarity[harmless_codes], kind="stable")[:max_sentences]
        ]
    ]
    weights = similarity[words.codes[positions]].astype(float) + 1e-3
    sampled_negatives = rng.choice(
        positions, min(max_sentences, len(positions)), p=weights / weights.sum()
    )

    harmless = [
        _sentence_around(words, position)
        for position in (*hard_negatives, *sampled_negatives)
    ]
    alphabet = sorted({character for sentence in harmless for character in sentence[0]})
    typo_examples = [
        [_insert_typo(marker, alphabet, rng), *rest] for marker, *rest in toxic
    ]
    fragments = Sentences.of(
        pa.array([_split(marker, rng) for marker, *_ in toxic]), markers
    ).words
    split_examples = [
        [*_sentence_around(fragments, start), *rest]
        for start, (_, *rest) in zip(fragments.offsets, toxic)
    ]
    landmarks = sorted(
        {
            *markers,
            *to_list(
                words.vocabulary.take(
                    words.codes[hard_negatives[: max_landmarks - len(markers)]]
                )
            ),
        }
    )
    return LabelledSentences(
        [*toxic, *typo_examples, *split_examples], harmless, landmarks, markers
    )


def _toxic_examples(
    texts: pa.Array,
    is_toxic: np.ndarray,
    max_markers: int,
    max_examples: int,
    rng: np.random.Generator,
) -> tuple[list[list[str]], list[str]]:
    """Return a sample of toxic sentences and the markers with the highest log odds."""
    sentences = _split_sentences(texts)
    words, (text_ids, is_countable) = sentences.words, _countable_word_mask(sentences)
    toxic_positions, harmless_positions = (
        np.flatnonzero(is_countable & mask[text_ids]).astype(np.int32)
        for mask in (is_toxic, ~is_toxic)
    )
    if len(toxic_positions) == 0 or len(harmless_positions) == 0:
        return [], []

    def compute_doc_freq(positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            distinct_pairs(text_ids[positions], words.codes[positions])[1],
            minlength=len(words.vocabulary),
        )

    log_odds = _toxic_log_odds(
        words.vocabulary,
        compute_doc_freq(toxic_positions),
        compute_doc_freq(harmless_positions),
    )
    marker_positions = toxic_positions[
        _strong_evidence_mask(
            log_odds[words.codes[toxic_positions]], text_ids[toxic_positions]
        )
    ]
    markers = np.unique(words.codes[marker_positions])
    markers = markers[np.argsort(-log_odds[markers], kind="stable")][:max_markers]
    toxic = [
        _sentence_around(words, position)
        for position in rng.permutation(marker_positions)[:max_examples]
    ]
    return toxic, to_list(words.vocabulary.take(markers))


def _countable_word_mask(sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and a mask that excludes empty words and words in near-duplicate texts."""
    words = sentences.words
    num_texts = len(sentences.offsets) - 1
    text_ids = np.repeat(
        np.arange(num_texts, dtype=np.int32), np.diff(words.offsets[sentences.offsets])
    )
    is_nonempty = pc.binary_length(words.vocabulary).to_numpy() > 0
    return text_ids, _novel_text_mask(sentences)[text_ids] & is_nonempty[words.codes]


def _sentence_around(words: Words, position: int) -> list[str]:
    """Return the sentence containing the word at ``position``, rotated so that this word comes first."""
    next_sentence = np.searchsorted(words.offsets, position, "right")
    start, end = words.offsets[next_sentence - 1 : next_sentence + 1]
    return to_list(
        words.vocabulary.take(np.roll(words.codes[start:end], start - position))
    )


def _split_sentences(texts: pa.Array, markers: Sequence[str] = ()) -> Sentences:
    """Split texts into sentences in batches, then merge the batches under a shared vocabulary."""
    batches = [Sentences.of(batch, markers) for batch in iter_array_slices(texts)]
    merged = pa.concat_arrays(
        [batch.words.vocabulary for batch in batches]
    ).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy(),
        np.cumsum([len(batch.words.vocabulary) for batch in batches]),
    )
    codes = np.concatenate(
        [code_map[batch.words.codes] for code_map, batch in zip(code_maps, batches)]
    )
    word_counts = np.concatenate([np.diff(batch.words.offsets) for batch in batches])
    sentence_counts = np.concatenate([np.diff(batch.offsets) for batch in batches])
    return Sentences(
        Words(merged.dictionary, codes, lengths_to_offsets(word_counts)),
        lengths_to_offsets(sentence_counts),
    )


def _novel_text_mask(sentences: Sentences) -> np.ndarray:
    """Flag texts made up mostly of unseen sentences. Duplicates of a toxic text would turn any word into a marker."""
    words = sentences.words
    text_ids = offsets_to_row_indices(sentences.offsets)
    num_texts = len(sentences.offsets) - 1
    lengths = np.diff(words.offsets)
    hashes = np.add.reduceat(
        hash_integers(np.arange(len(words.vocabulary)))[words.codes], words.offsets[:-1]
    )
    first_indices = np.unique(hashes, return_index=True)[1]
    return 2 * np.bincount(
        text_ids[first_indices], lengths[first_indices], num_texts
    ) > np.bincount(text_ids, lengths, num_texts)


def _toxic_log_odds(
    vocabulary: pa.Array, toxic_freq: np.ndarray, harmless_freq: np.ndarray
) -> np.ndarray:
    """Compute each word's log odds of occurring almost exclusively in toxic texts rather than in both classes alike."""
    base_rate = toxic_freq.sum() / (toxic_freq.sum() + harmless_freq.sum())
    noise_rate = 0.02
    log_ratio = toxic_freq * np.log(
        (1 - noise_rate * (1 - base_rate)) / base_rate
    ) + harmless_freq * np.log(noise_rate)
    stems = (
        pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.where(
        log_ratio > 0,
        np.maximum(log_ratio, np.bincount(stems, log_ratio)[stems]),
        log_ratio,
    ) - np.log(len(vocabulary))


def _strong_evidence_mask(log_odds: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    max_per_text = np.full(text_ids.max() + 1, -np.inf)
    np.maximum.at(max_per_text, text_ids, log_odds)
    return log_odds >= np.minimum(max_per_text, 0)[text_ids]


def _max_marker_similarity(words: pa.Array, markers: list[str]) -> np.ndarray:
    """Return each word's kernel similarity to its nearest marker."""
    kernel = SubsequenceKernel(markers)
    batches = (
        to_list(words[start : start + _WORDS_PER_BATCH])
        for start in range(0, len(words), _WORDS_PER_BATCH)
    )
    return np.concatenate(
        [block.max(axis=1) for batch in batches for block in kernel.blocks(batch)]
    )


def _insert_typo(word: str, alphabet: list[str], rng: np.random.Generator) -> str:
    position = rng.integers(1, max(len(word), 2))
    return word[:position] + alphabet[rng.integers(len(alphabet))] + word[position:]


def _split(word: str, rng: np.random.Generator) -> str:
    first, second = sorted(rng.integers(1, max(len(word), 2), 2))
    return f"{word[:first]} {word[first:second]} {word[second:]}"
