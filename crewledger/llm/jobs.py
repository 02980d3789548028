"""Jobs that apply the operators to the tables in a corpus folder, returning checksums in place of large payloads.

The folder holds ``documents``, their ``labels``, raw ``pages`` and ``conversations``. Vocabulary files are read from
``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from crewledger.functions.columns import flag
from crewledger.llm.byte_bpe import ByteBpe
from crewledger.llm.chat_windows import chat_windows
from crewledger.llm.corpus import in_fold, known_labels, read_table, tokenizer_file
from crewledger.llm.fingerprints import fingerprint
from crewledger.llm.main_text import fit_main_text
from crewledger.llm.near_duplicates import duplicate_classes
from crewledger.llm.packing import pack_documents
from crewledger.llm.quality_ranking import (
    QUALITY_THRESHOLD,
    fit_ranker,
    measure,
    preferences_from_labels,
)
from crewledger.llm.quality_rules import apply_rules, learn_rules
from crewledger.llm.token_files import read_token_files, write_token_files
from crewledger.llm.token_ids import ID_TYPE, DocumentTokenizer
from crewledger.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from crewledger.storage.scratch import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def word_tokenizer(tokenizer_dir: str | None = None) -> DocumentTokenizer:
    return DocumentTokenizer.from_file(
        tokenizer_file(WORD_VOCABULARY, tokenizer_dir), END_OF_DOCUMENT, by_word=True
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality. A quarter of the labels are ``held_out`` for evaluation."""
    held_out = in_fold(2, 4)
    labels = known_labels(
        read_table(spark, folder, "labels").where(~held_out), "quality"
    )
    stats_df = measure(read_table(spark, folder, "documents"))
    ranker = fit_ranker(stats_df, preferences_from_labels(labels))
    return _predict_held_out(
        stats_df, held_out, ranker.score(col("statistics")), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the labels are ``held_out`` for evaluation."""
    held_out = in_fold(0, 5)
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(
        documents,
        known_labels(read_table(spark, folder, "labels").where(~held_out), "toxic"),
    )
    return _predict_held_out(
        documents, held_out, model.score("text"), TOXICITY_THRESHOLD
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and the rule rejecting it, if any."""
    documents = read_table(spark, folder, "documents")
    rules = learn_rules(
        documents, known_labels(read_table(spark, folder, "labels"), "quality")
    )
    stat_cols = [
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return apply_rules(documents, rules).select(
        "doc_id", *stat_cols, "base_failed", "kept", "rejected_by"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, using each cluster's smallest id as ``class_id``."""
    return duplicate_classes(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a short fuzzy fingerprint of every document for detecting edited copies."""
    return read_table(spark, folder, "documents").select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def conversation_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Format every conversation as 2,048-token windows, with a loss mask selecting the assistant texts."""
    return chat_windows(read_table(spark, folder, "conversations"))


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning the token count and SHA-256 hashes of the ids and decoded bytes."""
    codec = ByteBpe.from_file(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", codec.round_trip("text").alias("trip"))
        .select(
            "doc_id",
            (length("trip.ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
            sha2("trip.ids", 256).alias("ids_sha256"),
            sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def token_file_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read them back and return each document's offset and CRC-32.

    If ``output`` is not set, the files go to a scratch folder that lasts for the lifetime of the application.
    """
    output = output or create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), word_tokenizer(tokenizer_dir), output
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packing_plan(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and the CRC-32 of its ids."""
    documents = read_table(spark, folder, "documents")
    return pack_documents(
        documents, word_tokenizer(tokenizer_dir), carried={"ids_crc32": crc32("ids")}
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = read_table(spark, folder, "pages")
    extracted_df = pages.select(
        "page_id", "url", fit_main_text(pages).main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def _predict_held_out(
    df: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = df.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", flag(col("score") >= threshold))
