"""Helpers for reading corpus tables, locating tokenizer files and sampling labelled rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so a missing column raises an error instead of being filled with nulls."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def known_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids, other values and ids with conflicting labels."""
    return (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .where(col("label") == col("greatest"))
        .drop("greatest")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, ordered by a hash of their values.

    Only the low end of the hash range is sorted; otherwise every partition would send ``max_rows`` rows to be merged.
    """
    row_hash = xxhash64(*df.columns)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
