"""Sentence segmentation and word normalization, including reversing obfuscation used to evade word lists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.ragged import (
    distinct_pairs,
    lengths_to_offsets,
    run_offsets,
    to_list,
)
from crewledger.llm.split_words import rejoin_split_words
from crewledger.llm.words import Words

# Longer runs of words without a sentence terminator are split into multiple sentences.
MAX_SENTENCE_WORDS = 16

# Minimum number of consecutive single letters treated as a spelled-out word.
MIN_SPELLED_WORD_LENGTH = 4

_SENTENCE_TERMINATORS = ".!?"


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences. ``words`` holds each sentence's distinct words; ``offsets`` groups sentences by text."""

    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, markers: Sequence[str] = ()) -> Sentences:
        """Split texts into sentences of lowercase alphanumeric words. "B.a.d" and "b a d l y" each yield one word.

        Fragments whose concatenation resembles one of ``markers`` also yield a word, in the sentence where they start.
        """
        raw = Words.of(texts)
        normalized = _strip_non_alphanumeric(raw.vocabulary).dictionary_encode()
        codes = normalized.indices.to_numpy()[raw.codes]
        run_starts, rejoined_words = rejoin_split_words(
            normalized.dictionary, codes, raw.owners, markers
        )
        rejoined = pa.array(
            rejoined_words, normalized.dictionary.type
        ).dictionary_encode()
        vocabulary, codes = _merge_spelled_words(
            normalized.dictionary, codes, raw.owners
        )

        is_end = pc.not_equal(
            pc.ascii_rtrim(raw.vocabulary, _SENTENCE_TERMINATORS), raw.vocabulary
        ).to_numpy(zero_copy_only=False)
        is_start = np.append(True, is_end[raw.codes])
        is_start[raw.offsets] = True
        idx = np.arange(len(codes))
        sentence_ids = lengths_to_offsets(
            (idx - np.maximum.accumulate(idx * is_start[:-1])) % MAX_SENTENCE_WORDS == 0
        )

        codes = np.append(codes, len(vocabulary) + rejoined.indices.to_numpy())
        vocabulary = pa.concat_arrays([vocabulary, rejoined.dictionary])
        sentences, codes = distinct_pairs(
            np.append(sentence_ids[1:], sentence_ids[run_starts + 1]), codes
        )
        return cls(
            Words(vocabulary, codes, run_offsets(sentences)), sentence_ids[raw.offsets]
        )


def _strip_non_alphanumeric(words: pa.Array) -> pa.Array:
    words = pc.utf8_lower(pc.ascii_rtrim(words, f"{_SENTENCE_TERMINATORS},"))
    mask = pc.invert(pc.utf8_is_alnum(words))
    return pc.replace_with_mask(
        words, mask, pc.replace_substring_regex(words.filter(mask), r"[^\pL\pN]+", "")
    )


def _merge_spelled_words(
    vocabulary: pa.Array, codes: np.ndarray, text_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token in each run of single letters with the word that the run spells."""
    is_letter = (pc.utf8_length(vocabulary).to_numpy() == 1)[codes]
    runs = run_offsets(text_idx * 2 + is_letter)
    letter_runs = np.flatnonzero(
        is_letter[runs[:-1]] & (np.diff(runs) >= MIN_SPELLED_WORD_LENGTH)
    )
    merged_words = [
        "".join(to_list(vocabulary.take(codes[runs[run] : runs[run + 1]])))
        for run in letter_runs
    ]
    codes[runs[letter_runs]] = len(vocabulary) + np.arange(len(merged_words))
    return (
        pa.concat_arrays([vocabulary, pa.array(merged_words, vocabulary.type)]),
        codes,
    )
