from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from crewledger.llm.corpus import tokenizer_file
from crewledger.llm.jobs import WORD_VOCABULARY, word_tokenizer
from crewledger.llm.token_ids import DocumentTokenizer


@pytest.fixture(scope="session")
def tokenizer() -> DocumentTokenizer:
    return word_tokenizer()


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], bytes]:
    """Return a reference encoder that computes a document's packed token IDs with a single ``tokenizers`` call."""
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    return cache(
        lambda text: np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        ).tobytes()
    )
