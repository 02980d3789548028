"""Encode text as token IDs with the ``tokenizers`` library.

Throughout this package, a text's token IDs are packed into one binary value of little-endian unsigned 32-bit integers.
Spark transfers it as a single buffer, and a data loader can read it with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from crewledger.llm.ragged import from_binary, to_binary, to_list
from crewledger.llm.tasks import WordCache, apply_arrow_udf, per_worker, sanitize_text
from crewledger.llm.words import Words

ID_TYPE = np.dtype("<u4")

# Per-word and whole-text encoding of this text differ unless the tokenizer encodes words independently.
_PROBE_TEXT = " It's  12 o'clock,\tisn't\x0bit?\r\n\nYes.\x0c- ́a ΟΔΟΣ etc. b, "

_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer's JSON ``definition`` and its end-of-document token ID.

    With ``by_word``, each distinct word is encoded once and cached. This produces the same IDs several times
    faster, but only for a tokenizer that drops whitespace and splits punctuation from letters.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, by_word: bool = False
    ) -> DocumentTokenizer:
        """Load the definition on the driver. It is serialized with the tasks, so executors do not need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        probe = pa.array([_PROBE_TEXT])
        tokenizer = cls(definition, end_id, by_word)
        if by_word and tokenizer.encode(probe) != cls(definition, end_id).encode(probe):
            raise ValueError(
                f"{path} does not treat words apart, so it cannot encode word by word"
            )
        return tokenizer

    def ids(self, text: Column | str) -> Column:
        """Encode the full text without special tokens and append ``end_id``. Null text is treated as empty."""
        return apply_arrow_udf(self.encode, sanitize_text(text), "binary")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts. Equivalent to ``ids``, for use inside a task."""
        tokenizer, word_cache = per_worker(_load_tokenizer, self.definition)
        if self.by_word:
            words = Words.of(_separate_punctuation(texts))
            encoded_vocab = pa.array(word_cache(words.vocabulary), pa.binary())
            ids, word_offsets = from_binary(encoded_vocab.take(words.codes), ID_TYPE)
            offsets = word_offsets[words.offsets]
        else:
            rows = [_packed_ids(tokenizer, text) for text in to_list(texts)]
            ids, offsets = from_binary(pa.array(rows, pa.binary()), ID_TYPE)
        return to_binary(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a comma or period, reducing distinct words by a quarter."""
    content, offsets = from_binary(texts)
    indices = np.flatnonzero((content[1:] == ord(",")) | (content[1:] == ord("."))) + 1
    indices = indices[
        (content[indices - 1] >= ord("a")) & (content[indices - 1] <= ord("z"))
    ]
    return to_binary(
        np.insert(content, indices, ord(" ")),
        offsets + np.searchsorted(indices, offsets),
    ).view(pa.string())


def _load_tokenizer(definition: str) -> tuple[Tokenizer, WordCache[bytes]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return tokenizer, WordCache(partial(_word_ids, tokenizer, ends_word))


def _word_ids(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: list[str]
) -> Iterator[bytes]:
    """Yield the packed token IDs of each word.

    Alphabetic words are batched if end-of-word tokens mark their boundaries. One call per word is twice as slow.
    """
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        alphabetic = [word for word in batch if word.isalpha()]
        ids = np.frombuffer(_packed_ids(tokenizer, " ".join(alphabetic)), ID_TYPE)
        offsets = np.append(0, np.flatnonzero(ends_word[ids]) + 1)
        encoded = (
            dict(zip(alphabetic, to_list(to_binary(ids, offsets))))
            if len(offsets) == len(alphabetic) + 1
            else {}
        )
        yield from (encoded.get(word) or _packed_ids(tokenizer, word) for word in batch)


def _packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    ).tobytes()
