"""Build packed training sequences from raw documents: filter by quality and toxicity, deduplicate, and pack.

Every stage takes a Spark session, the previous stage's output, and the corpus directory, from which the two
classifiers read the ``labels`` table. The filters do not modify the rows they keep. See each operator's docstring for
how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from crewledger.llm.corpus import known_labels, read_table
from crewledger.llm.jobs import word_tokenizer
from crewledger.llm.near_duplicates import drop_near_duplicates
from crewledger.llm.packing import pack_documents
from crewledger.llm.quality_ranking import fit_ranker, measure, preferences_from_labels
from crewledger.llm.toxicity import fit_toxicity
from crewledger.session import build_session
from crewledger.storage.scratch import materialize_with_cleanup, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents above the quality quantile that best agrees with the labels."""
    preferences = preferences_from_labels(
        known_labels(read_table(spark, sf_dir, "labels"), "quality")
    )
    return fit_ranker(measure(docs), preferences).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled subset of ``docs`` and keep the documents predicted non-toxic."""
    return fit_toxicity(
        docs, known_labels(read_table(spark, sf_dir, "labels"), "toxic")
    ).keep_harmless(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids, their CRC-32 and its position in a packed sequence."""
    return pack_documents(docs, word_tokenizer()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source).write.parquet(options.output)
