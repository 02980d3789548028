"""Audits of payee bank accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from crewledger.functions.iban import clean_iban, iban_digits, iban_validation_status
from crewledger.functions.text import alphanumeric_key
from crewledger.plans.records import (
    get_enabled_accounts,
    join_to_freelancers,
    get_invoicing_bank_links,
)
from crewledger.sources.extract import Source, open_extract


def shared_bank_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return IBANs shared by multiple freelancers across their enabled invoicing accounts."""
    src = open_extract(spark, source)
    accounts = get_enabled_accounts(src).select(
        "bank_information_id", alphanumeric_key("iban").alias("iban_key")
    )
    return (
        join_to_freelancers(
            src, get_invoicing_bank_links(src), accounts, "bank_information_id"
        )
        .where(col("iban_key").isNotNull())
        .groupBy("iban_key")
        .agg(
            count_distinct("freelancer_id").alias("freelancers"),
            count_distinct("bank_information_id").alias("accounts"),
            F.min("freelancer_id").alias("first_freelancer_id"),
        )
        .where(col("freelancers") > 1)
    )


def iban_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each stored IBAN as ``valid``, ``missing``, ``bad_format`` or ``bad_checksum``."""
    return (
        open_extract(spark, source)["bank_details"]
        .select("bank_information_id", clean_iban("iban").alias("iban_clean"))
        .distinct()
        .withColumn("digits", iban_digits("iban_clean"))
        .select(
            "bank_information_id",
            "iban_clean",
            iban_validation_status("iban_clean", "digits").alias("verdict"),
        )
    )
