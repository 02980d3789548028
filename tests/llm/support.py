"""Small test corpora. All texts in this module are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, str_to_map

from tests.support import get_sample_data_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's 12:30, isn't it? We'll see.\n\n  Indented\tline \r\nI'M HERE.'s a,b.c",
    "naïve Café ΟΔΟΣ İstanbul é ́x 日本語のテキスト 🙂🙂 ́ ʼn ᾼ",
    "no\xa0break em\x85next\x1c\x1fcontrol\x00nul ​ line",
    "<|endoftext|> a<|startoftext|>b. ### $$$ | <b>",
    "again and again and again and again and again\nsame\nsame\n \n \nsame",
    "a" * 30_000,
    "lorem ipsum dolor sit amet. " * 90_000,
    "x",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts with unique IDs, followed by a null ID, a duplicate ID and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "without an id"),
        (3, "another text for id three"),
        (4, EDGE_CASE_TEXTS[4]),
    ]


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus a dotted-name column and a map column."""
    edge_case_columns = {"a.b": lit(1), "tags": str_to_map(lit("a:b"))}
    return df.withColumns(dict.fromkeys(column_names, lit("clash")) | edge_case_columns)


def sample(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        f"{get_sample_data_path(scale)}/{table_name}.parquet"
    ).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def held_out_accuracy(predictions_df: DataFrame, label_col: str) -> float:
    true_labels = {row["doc_id"]: row[label_col] for row in sample("labels")}
    held_out_rows = [
        row
        for row in collect_records(predictions_df)
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert len(held_out_rows) > 50
    return sum(
        row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows
    ) / len(held_out_rows)
