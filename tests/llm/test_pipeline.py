from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from crewledger.storage.scratch import materialize
from tests.llm.support import (
    documents,
    make_df,
    make_edge_case_rows,
    generate_text,
    collect_records,
    sample,
)
from tests.support import rows_of, get_sample_data_path


def write_corpus(spark, corpus_dir: str, rows: list[tuple], labels: list[tuple]) -> str:
    conflicting_columns = dict.fromkeys(
        ("label", "score", "digest", "length"), lit("clash")
    )
    documents(spark, rows).withColumns(conflicting_columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(
        spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_each_stage_drops_only_its_target_documents(spark, output):
    # The low-quality and toxic texts are synthetic test data.
    corruptions = {
        0: lambda text: text.replace(" ", " ### "),
        1: lambda text: f"You nitwit. {text} Such a nitwit.",
    }
    rows = [
        (doc_id, corruptions.get(doc_id % 6, str)(generate_text(doc_id, 150)))
        for doc_id in range(180)
    ]
    duplicates = [(200, rows[2][1]), (201, rows[3][1] + " more"), rows[4]]
    labels = [
        (doc_id, int(doc_id % 6 != 0), int(doc_id % 6 == 1)) for doc_id in range(120)
    ]
    docs_df = spark.read.parquet(
        f"{write_corpus(spark, output, rows + duplicates, labels)}/documents.parquet"
    )
    clean_ids = [doc_id for doc_id in range(180) if doc_id % 6 > 1]
    expected_ids_by_stage = [
        [*clean_ids, *range(1, 180, 6), 200, 201, 4],
        [*clean_ids, 200, 201, 4],
        clean_ids,
    ]
    for (_, stage), expected_ids in zip(STAGES, expected_ids_by_stage):
        filtered_df = materialize(stage(spark, docs_df, output))
        assert filtered_df.columns == docs_df.columns and [
            doc_id for (doc_id,) in rows_of(filtered_df, "doc_id")
        ] == sorted(expected_ids)
        docs_df = filtered_df
    assert [
        doc_id for (doc_id,) in rows_of(STAGES[-1][1](spark, docs_df, output), "doc_id")
    ] == clean_ids


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_drops_only_duplicates_when_labels_are_unusable(spark, output, rows):
    pieces_df = run(
        spark,
        write_corpus(
            spark, output, rows, [(None, 1, 1), (4, None, None), (5, 1, 0), (5, 0, 1)]
        ),
    )
    retained_ids = [
        doc_id for (doc_id,) in rows_of(pieces_df.where("piece = 0"), "doc_id")
    ]
    assert retained_ids == ([None, 0, 3, 3, 4, 5, 6, 7, 8, 9, 10] if rows else [])


def test_sample_data_is_cleaned_and_packed_without_truncation(spark, library_ids):
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    token_ids_by_doc = defaultdict(bytes)
    for piece in sorted(
        collect_records(run(spark, get_sample_data_path("sf0.01"))),
        key=lambda piece: piece["piece"],
    ):
        token_ids_by_doc[piece["doc_id"]] += piece["ids"]
    assert all(
        ids == library_ids(texts[doc_id]) for doc_id, ids in token_ids_by_doc.items()
    )
    retained_texts = {texts[doc_id] for doc_id in token_ids_by_doc}
    assert len(retained_texts) == len(token_ids_by_doc)
    clean_retained = [
        texts[row["doc_id"]] in retained_texts
        for row in sample("labels")
        if row["quality"] and not row["toxic"]
    ]
    bad_retained = [
        texts[row["doc_id"]] in retained_texts
        for row in sample("labels")
        if row["toxic"] or not row["quality"]
    ]
    assert sum(clean_retained) >= 0.95 * len(clean_retained) and sum(
        bad_retained
    ) <= 0.02 * len(bad_retained)
