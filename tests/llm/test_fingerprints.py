from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from crewledger.llm.fingerprints import (
    MAX_PIECES,
    fingerprint,
    fingerprint_bytes,
    fingerprint_similarity,
    rolling_hashes,
)
from crewledger.llm.words import hash_integers
from tests.llm.support import (
    documents,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def reference_similarity(left: str, right: str) -> float:
    def parse_signatures(fingerprint: str) -> dict[int, str]:
        block_size, fine, coarse, _ = fingerprint.split(":")
        return {int(block_size): fine, 2 * int(block_size): coarse}

    def edit_similarity(sig_a: str, sig_b: str) -> float:
        collapsed_a, collapsed_b = (
            re.sub(r"(.)\1+", r"\1", sig) for sig in (sig_a, sig_b)
        )
        if not any(
            collapsed_a[i : i + 3] in collapsed_b for i in range(len(collapsed_a) - 2)
        ):
            return 0.0
        costs = list(range(len(sig_b) + 1))
        for i, char_a in enumerate(sig_a, start=1):
            prev_costs, costs = costs, [i]
            for j, char_b in enumerate(sig_b):
                costs.append(
                    min(
                        prev_costs[j] + (char_a != char_b),
                        prev_costs[j + 1] + 1,
                        costs[-1] + 1,
                    )
                )
        return 1 - costs[-1] / max(len(sig_a), len(sig_b))

    sigs_a = parse_signatures(left)
    sigs_b = parse_signatures(right)
    return (
        1.0
        if left == right
        else max(
            (
                edit_similarity(sigs_a[size], sigs_b[size])
                for size in sigs_a.keys() & sigs_b
            ),
            default=0.0,
        )
    )


def compute_similarities(
    spark, pairs: list[tuple[str | None, str | None]]
) -> list[float]:
    pairs_df = make_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        n=pa.int64(),
        a=pa.string(),
        b=pa.string(),
    )
    return [
        similarity
        for _, similarity in rows_of(
            pairs_df.select("n", fingerprint_similarity("a", "b"))
        )
    ]


def test_rolling_hash_uses_seven_byte_window():
    content = generate_text(0, 30).encode()
    register = 0
    registers = []
    for byte in content:
        register = register >> 8 | byte << 48
        registers.append(register)
    assert (
        rolling_hashes(content).tolist() == hash_integers(np.array(registers)).tolist()
    )


def test_edge_case_fingerprints_are_bounded_and_depend_only_on_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "fingerprint"
    )
    actual = rows_of(docs_df.select("doc_id", fingerprint("text")))
    assert Counter(actual) == Counter(
        (doc_id, fingerprint_bytes((text or "").encode()))
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        max(len(signature) for _, value in actual for signature in value.split(":"))
        <= MAX_PIECES
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_similarity_matches_edit_distance_reference(spark):
    base = generate_text(1, 700)
    texts = [
        "",
        "x",
        "ab",
        "a" * 900,
        "b" * 900,
        generate_text(2, 700),
        *[base[:size] for size in (900, 1900, 2100, 4000)],
        base,
    ]
    pairs = list(
        product([fingerprint_bytes(text.encode()) for text in texts], repeat=2)
    )
    assert compute_similarities(spark, pairs) == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )
    assert compute_similarities(spark, [(None, pairs[0][0]), (None, None)]) == [
        None,
        None,
    ]


def test_repetitive_text_remains_similar_after_edit(spark):
    texts = [
        " ".join(word for word in generate_text(seed, 12).split() for _ in range(80))
        for seed in range(40)
    ]
    pairs = [
        (text, text[: -len(text) // 4] + generate_text(99, 900)[: len(text) // 4])
        for text in texts
    ]
    assert (
        min(
            compute_similarities(
                spark,
                [
                    tuple(fingerprint_bytes(text.encode()) for text in pair)
                    for pair in pairs
                ],
            )
        )
        > 0.1
    )


@pytest.mark.parametrize("words", [40, 900, 60_000])
def test_similarity_remains_high_regardless_of_edit_position(spark, words):
    text = generate_text(words, words)
    other_text = generate_text(words + 1, words)
    edit_len = len(text) // 10
    variants = [
        other_text[:edit_len] + text,
        text[:edit_len] + text[2 * edit_len :],
        text[:-edit_len] + other_text[:edit_len],
        other_text,
    ]
    base_fingerprint = fingerprint_bytes(text.encode())
    *edited_scores, unrelated_score = compute_similarities(
        spark,
        [
            (base_fingerprint, fingerprint_bytes(variant.encode()))
            for variant in variants
        ],
    )
    assert all(0.7 < score < 1 for score in edited_scores) and unrelated_score < 0.2
