from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from crewledger.llm.jobs import packing_plan
from crewledger.llm.packing import (
    SequenceCapacity,
    OpenSequences,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    sample,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_path


def validate_and_group_sequences(pieces: list[dict]) -> list[list[dict]]:
    """Group pieces by sequence and assert that their offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        assert [piece["offset"] for piece in sequence] == [
            0,
            *accumulate(piece["length"] for piece in sequence),
        ][:-1]
    return list(sequences.values())


def cut(ids: bytes, max_tokens: int) -> list[tuple[int, int, int, bytes]]:
    chunks = [
        ids[start : start + 4 * max_tokens]
        for start in range(0, len(ids), 4 * max_tokens)
    ]
    return [
        (i, i * max_tokens, len(chunk) // 4, chunk) for i, chunk in enumerate(chunks)
    ]


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_places_each_piece_in_best_fit_sequence(measure):
    capacity = SequenceCapacity(
        tokens=100, documents=4, attention=0.3, weights=(1.0, 0.5, 0.7), measure=measure
    )
    limits = np.array([100, 4, 3000])
    rng = random.Random(3)
    sequences, residuals = OpenSequences(capacity), []

    def placement_cost(residual: np.ndarray, demand: np.ndarray) -> float:
        residual = residual / limits * capacity.weights
        demand = demand / limits * capacity.weights
        return (
            np.linalg.norm(residual - demand)
            if measure == "norm"
            else -residual @ demand / np.linalg.norm(residual)
        )

    for length in (rng.randint(1, 70) for _ in range(400)):
        demand = np.array([length, 1, length**2])
        costs = {
            i: placement_cost(residual, demand)
            for i, residual in enumerate(residuals)
            if (residual >= demand).all()
        }
        sequence_id, offset = sequences.place(length)
        if costs:
            assert costs[sequence_id] == pytest.approx(min(costs.values()))
        else:
            assert sequence_id == len(residuals)
            residuals.append(limits.copy())
        assert offset == 100 - residuals[sequence_id][0]
        residuals[sequence_id] -= demand


def test_packs_edge_case_rows_losslessly_within_capacity_limits(
    spark, tokenizer, library_ids
):
    rows = [
        *make_edge_case_rows(),
        *[(100 + i, generate_text(i % 50, i % 50)) for i in range(300)],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "piece", "length", "ids", "_pool", "offset"
    )
    packed_df = pack_documents(
        docs_df,
        tokenizer,
        SequenceCapacity(tokens=512, documents=6, attention=0.1),
        pool_documents=50,
    )
    pieces = collect_records(packed_df)
    actual = Counter(
        tuple(piece[name] for name in ("doc_id", "piece", "start", "length", "ids"))
        for piece in pieces
    )
    assert actual == Counter(
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in cut(library_ids(text), 512)
    )
    for sequence in validate_and_group_sequences(pieces):
        lengths = np.array([piece["length"] for piece in sequence])
        assert (
            lengths.sum() <= 512
            and len(sequence) <= 6
            and (len(sequence) == 1 or lengths @ lengths <= 0.1 * 512**2)
        )
    expected_ids = {
        sequence[0]["sequence_id"]: b"".join(piece["ids"] for piece in sequence)
        for sequence in validate_and_group_sequences(pieces)
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    } == expected_ids


def test_tie_breaking_is_independent_of_partitioning(spark, tokenizer):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id % 3, 20)) for doc_id in range(120)]
    )
    baseline_df, repartitioned_df = (
        pack_documents(df, tokenizer, SequenceCapacity(128), pool_documents=40)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_same_rows(baseline_df, repartitioned_df)


def test_downstream_filter_does_not_change_placement(spark, tokenizer):
    packed_df = pack_documents(
        documents(spark, [(n, generate_text(n, n)) for n in range(60)]),
        tokenizer,
        SequenceCapacity(256),
    )
    short_pieces = [
        piece for piece in collect_records(packed_df) if piece["length"] < 50
    ]
    assert (
        short_pieces and collect_records(packed_df.where("length < 50")) == short_pieces
    )


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


def test_sample_data_packing_is_near_optimal(spark, library_ids):
    pieces = collect_records(packing_plan(spark, get_sample_data_path("sf0.01")))
    actual = {
        tuple(
            piece[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")
        )
        for piece in pieces
    }
    chunks = [
        (row["doc_id"], chunk)
        for row in sample("documents")
        for chunk in cut(library_ids(row["text"]), 4096)
    ]
    assert len(pieces) == len(chunks) and actual == {
        (doc_id, *chunk[:3], crc32(chunk[3])) for doc_id, chunk in chunks
    }
    token_counts = [
        sum(piece["length"] for piece in sequence)
        for sequence in validate_and_group_sequences(pieces)
    ]
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= math.ceil(sum(token_counts) / 4096) + 1
    )
