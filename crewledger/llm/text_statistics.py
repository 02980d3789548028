"""Per-document text statistics and the derived ratios used as features by the quality models."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import log, log1p

from crewledger.llm.ragged import (
    distinct_pairs,
    from_binary,
    offsets_to_row_indices,
    row_sums,
)
from crewledger.llm.tasks import apply_arrow_udf, sanitize_text
from crewledger.llm.words import Words, hash_integers, window_hashes

REPEAT_WINDOW = 5

# Maps each character-count field to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
    "n_other_marks": "\"'()+-/=@[\\]^_`{}~",
}

COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_upper_words",
    "n_stutter_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the ``COUNTS`` fields over the full text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_stutter_words`` counts words
    equal to the previous word. ``n_repeat_words`` counts words within a 5-gram that occurs more than once in the text.
    Lines are split on line feeds and counted only if they contain a word; a duplicate line equals an earlier one.
    """
    return apply_arrow_udf(
        _count, sanitize_text(text), ", ".join(f"{name} bigint" for name in COUNTS)
    )


def quality_signals(statistics: Column) -> dict[str, Column]:
    """Return language-independent quality signals, keyed by name. Values are never null or negative.

    Denominators are smoothed so that one unusual word or repeated line does not make a short text an outlier.
    Vocabulary size is measured on a log scale, since the raw type-token ratio drops in any long text.
    """
    words = statistics["n_words"] + 5
    chars = statistics["word_chars"] + 25
    lines = statistics["n_lines"] + 2
    return {
        "log_words": log1p(statistics["n_words"]),
        "mean_word_length": chars / words,
        "symbols_per_word": statistics["n_symbols"] / words,
        "exclamations_per_word": statistics["n_exclamations"] / words,
        "stops_per_word": statistics["n_stops"] / words,
        "other_marks_per_word": statistics["n_other_marks"] / words,
        "digit_share": statistics["n_digits"] / chars,
        "upper_word_share": statistics["n_upper_words"] / words,
        "vocabulary_deficit": 1 - log(statistics["n_distinct_words"] + 5) / log(words),
        "stutter_share": statistics["n_stutter_words"] / words,
        "repeat_share": statistics["n_repeat_words"] / (words + 10 * REPEAT_WINDOW),
        "duplicate_line_share": statistics["n_dup_lines"] / lines,
    }


def _count(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    lines = Words.of_parts(pc.split_pattern(texts, "\n"))

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return row_sums(
            word_values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )

    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_distinct_words": _count_distinct_words(words),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_stutter_words": np.bincount(
            words.owners[1:][repeats_previous], minlength=len(texts)
        ),
        "n_repeat_words": row_sums(_in_repeated_window(words), words.offsets),
        "n_lines": np.diff(lines.offsets),
        "n_dup_lines": np.diff(lines.offsets) - _count_distinct_words(lines),
        **_character_counts(texts),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
    )


def _count_distinct_words(words: Words) -> np.ndarray:
    return np.bincount(
        distinct_pairs(words.owners, words.codes)[0], minlength=len(words.offsets) - 1
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes = window_hashes(words.codes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owners[: len(hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    window_keys = hash_integers(hashes[starts]) + words.owners[starts].astype(np.uint64)
    order = np.argsort(window_keys)
    duplicates = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(words.codes), bool)
    for step in range(REPEAT_WINDOW):
        covered[repeat_starts + step] = True
    return covered


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    n_classes = len(CHARACTER_CLASSES) + 1
    class_map = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES.values(), start=1):
        class_map[list(chars.encode())] = class_id
    data, offsets = from_binary(texts)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + class_map[data],
        minlength=len(texts) * n_classes,
    )
    return dict(zip(CHARACTER_CLASSES, counts.reshape(-1, n_classes).T[1:]))
