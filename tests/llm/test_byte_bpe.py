from __future__ import annotations

import random
from base64 import b64decode
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from crewledger.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, RankQueue, merge_bytes
from crewledger.llm.corpus import tokenizer_file
from crewledger.llm.jobs import BYTE_VOCABULARY, byte_bpe_round_trip
from tests.llm.support import documents, make_edge_case_rows, generate_text, sample
from tests.support import rows_of, get_sample_data_path


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_file(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids(codec):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, codec.rank_file.splitlines())
    }
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_encoding.encode_ordinary(text or ""), "<u4"
    ).tobytes()


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


def test_rank_queue_orders_by_rank_then_position():
    queue, popped = RankQueue(70_000), []
    for entry in [(69_999, 0), (256, 9), (255, 4), (256, 2), (0, 7)]:
        queue.push(*entry)
    for entry in queue.drain():
        popped.append(entry)
        if entry == (256, 2):
            queue.push(3, 1)
    assert popped == [(0, 7), (255, 4), (256, 2), (3, 1), (256, 9), (69_999, 0)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1, max_size=40),
)
def test_merge_bytes_matches_reference_for_any_rank_order(tokens, piece):
    ranks = {
        token.encode(): 100 * rank for rank, token in enumerate(["a", "b", *tokens])
    }
    assert merge_bytes(
        piece.encode(), ranks, RankQueue(100 * len(ranks))
    ) == reference_bpe_merge(piece.encode(), ranks)


def test_edge_cases_and_long_pre_tokens_match_tiktoken_and_round_trip(
    spark, codec, expected_ids
):
    rng = random.Random(0)
    random_rows = [
        (50 + n, "".join(rng.choices(" \n\t'sdé1٣\xa0\x1d-🙂", k=60)))
        for n in range(200)
    ]
    rows = [
        *make_edge_case_rows(),
        (40, generate_text(0, 40_000).replace(" ", "").replace(".", "")),
        (41, " " * 5000 + "x"),
        *random_rows,
    ]
    encoded_df = documents(spark, rows).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    actual = rows_of(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert Counter(actual) == Counter(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )


def test_null_ids_and_empty_input_return_empty_and_unknown_ids_raise(spark, codec):
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []
    assert (
        spark.range(1).select(codec.decode(lit(None).cast("binary"))).first()[0] == b""
    )
    with pytest.raises(PythonException, match="out of bounds"):
        spark.range(1).select(codec.decode(lit(b"\xff\xff\x01\x00"))).collect()


def test_sample_data_matches_tiktoken(spark, expected_ids):
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row in sample("documents")
        for ids in [expected_ids(row["text"])]
    ]
    assert rows_of(
        byte_bpe_round_trip(spark, get_sample_data_path("sf0.01"))
    ) == sorted(expected)
