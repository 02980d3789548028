from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from crewledger.llm.corpus import tokenizer_file
from crewledger.llm.jobs import token_file_export
from crewledger.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from crewledger.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from crewledger.llm.token_ids import DocumentTokenizer
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import rows_of, get_sample_data_path

ANY_WIDTH_UINTS = st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(ANY_WIDTH_UINTS, st.integers(1, 150)), max_size=30),
    st.sampled_from([1, 50, 90, 100]),
)
def test_block_encoding_round_trips(runs, percentile):
    values = np.array([value for value, count in runs for _ in range(count)], "<u4")
    assert (
        decode_blocks(*encode_blocks(values, percentile))[: len(values)].tolist()
        == values.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(3 * BLOCK_SIZE, dtype="<u4") % 8
    values[BLOCK_SIZE + 5] = 2**32 - 1
    encoded, offsets = encode_blocks(values)
    header_bytes = 7
    payload_bytes = 48
    exception_bytes = 5
    assert np.diff([*offsets, len(encoded)]).tolist() == [
        header_bytes + payload_bytes + n * exception_bytes for n in (0, 1, 0)
    ]
    assert (
        decode_blocks(encoded, offsets[1:2]).tolist()
        == values[BLOCK_SIZE : 2 * BLOCK_SIZE].tolist()
    )


def test_per_word_tokenization_matches_full_text_tokenization(tokenizer, library_ids):
    rng = random.Random(0)
    fragments = [*" \n\t.,'sdAΣİ1é́\xa0\x1c-🙂", "ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_rejects_per_word_mode():
    path = tokenizer_file("byte_bpe_50k.json")
    ids = (
        DocumentTokenizer.from_file(path, 50256)
        .encode(pa.array(["hello world"]))[0]
        .as_py()
    )
    assert np.frombuffer(ids, "<u4").tolist() == [31373, 995, 50256]
    with pytest.raises(ValueError, match="word by word"):
        DocumentTokenizer.from_file(path, 50256, by_word=True)


def test_writes_edge_case_rows_in_order_across_shards(
    spark, tokenizer, library_ids, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *make_edge_case_rows(),
        *[(500 - i, generate_text(i, i)) for i in range(200)],
    ]
    write_token_files(
        with_conflicting_columns(documents(session, rows), "shard", "ids", "origin"),
        tokenizer,
        output,
    )
    actual = rows_of(
        read_token_files(spark, output), "start", "doc_id", "n_tokens", "ids"
    )
    offsets, doc_ids, lengths, token_ids = zip(*actual)
    assert spark.read.parquet(f"{output}/shards").count() > 1
    assert list(doc_ids) == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert list(offsets) == [0, *accumulate(lengths)][:-1] and [
        4 * n for n in lengths
    ] == list(map(len, token_ids))
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (doc_id, library_ids(text)) for doc_id, text in rows
    )

    stream = b"".join(token_ids)
    for start, end in [
        (0, 1),
        (127, 129),
        (5, 5),
        (offsets[30] - 700, offsets[180] + 3),
        (sum(lengths) - 2, 10**9),
    ]:
        chunks = rows_of(read_token_range(spark, output, start, end))
        assert b"".join(chunk for _, chunk in chunks) == stream[4 * start : 4 * end]


def test_empty_input_writes_empty_stream_that_is_not_overwritten(
    spark, tokenizer, output
):
    write_token_files(documents(spark, []), tokenizer, output)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, [(1, "late")]), tokenizer, output)
    assert read_token_files(spark, output).count() == 0


def test_sample_data_round_trips_through_token_files(spark, library_ids):
    doc_ids, token_ids = zip(
        *sorted(
            (row["doc_id"], library_ids(row["text"])) for row in sample("documents")
        )
    )
    lengths = [len(packed_ids) // 4 for packed_ids in token_ids]
    expected = list(
        zip(doc_ids, [0, *accumulate(lengths)], lengths, map(crc32, token_ids))
    )
    assert rows_of(token_file_export(spark, get_sample_data_path("sf0.01"))) == expected
