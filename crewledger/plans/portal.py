"""Per-freelancer flags and supplier mappings derived from the portal logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from crewledger.operators.flags import pivot_flags, pivot_presence_flags
from crewledger.operators.joins import lookup_join
from crewledger.plans.lookups import DOCUMENT_CATEGORIES, get_code_list
from crewledger.sources.extract import Extract, Source, open_extract

# Document categories for the two compliance flags: one is matched by label, the other by code.
INCORPORATION_LABEL = "Incorporation"
BANK_VERIFICATION_CODE = 20

COMPLIANCE_FLAGS = ("has_incorporation_doc", "has_bank_verification_doc")

PRESENCE_COLUMNS = (
    "is_corporate_entity_registered",
    "is_activity_logged",
    "is_invoiced",
    "is_erp_synced",
    "erp_last_created_date",
    "erp_updated_date",
    "is_erp_requested",
    "is_experience_verified",
    "are_compliance_docs_submitted",
    "is_tos_accepted",
    "tos_acceptance_date",
    "has_active_alerts",
)


def is_log_type(log_name: str) -> Column:
    return col("log_name") == log_name


def get_log_rows(extract: Extract, log_name: str) -> DataFrame:
    return extract["portal_log"].where(is_log_type(log_name))


def presence_rules() -> dict[str, Column]:
    """Map each of the nine onboarding and activity flags to the log row predicate that sets it."""
    return {
        "is_corporate_entity_registered": is_log_type("corporate_info"),
        "is_activity_logged": is_log_type("timesheets"),
        "is_invoiced": is_log_type("invoices"),
        "is_erp_synced": is_log_type("erp_supplier"),
        "is_erp_requested": is_log_type("supplier_request"),
        "is_experience_verified": is_log_type("experience"),
        "are_compliance_docs_submitted": is_log_type("documents"),
        "is_tos_accepted": is_log_type("terms") & (col("is_accepted") == 1),
        "has_active_alerts": is_log_type("notifications") & (col("is_deleted") == 0),
    }


def compute_presence_flags(log_df: DataFrame) -> DataFrame:
    """Compute the presence flags and their dates per freelancer from a batch or streaming log."""
    rules = presence_rules()
    date_exprs = {
        "erp_last_created_date": when(rules["is_erp_synced"], col("created_date")),
        "erp_updated_date": when(rules["is_erp_synced"], col("updated_date")),
        "tos_acceptance_date": when(rules["is_tos_accepted"], col("created_date")),
    }
    return pivot_presence_flags(log_df, "freelancer_id", rules, date_exprs).select(
        "freelancer_id", *PRESENCE_COLUMNS
    )


def portal_presence_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of onboarding and activity flags per freelancer in the portal logs, using a single scan."""
    return compute_presence_flags(open_extract(spark, source)["portal_log"])


def supplier_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Return each freelancer's ERP supplier with the latest sync and update timestamps.

    The supplier with the highest ID is selected, which is not necessarily the most recent. The three values
    are aggregated independently and may come from different log rows.
    """
    return (
        get_log_rows(open_extract(spark, source), "erp_supplier")
        .groupBy("freelancer_id")
        .agg(
            F.max("erp_supplier_id").alias("supplier_id"),
            F.max("created_date").alias("erp_created_date"),
            F.max("updated_date").alias("erp_updated_date"),
        )
    )


def get_valid_documents(extract: Extract) -> DataFrame:
    """Return enabled compliance documents with a known category. Rows with a null ``is_disabled`` are excluded."""
    categories_df = (
        get_code_list(extract, DOCUMENT_CATEGORIES)
        .groupBy(col("code").alias("category_code"))
        .agg(bool_or(col("label") == INCORPORATION_LABEL).alias("is_incorporation"))
    )
    enabled_docs_df = get_log_rows(extract, "compliance_docs").where(
        col("is_disabled") == 0
    )
    return lookup_join(enabled_docs_df, categories_df, "category_code", "inner")


def compliance_rules() -> dict[str, Column]:
    """Return the document type predicates for ``get_valid_documents`` rows, in ``COMPLIANCE_FLAGS`` order."""
    return {
        "incorporation": col("is_incorporation"),
        "bank_verification": col("category_code") == BANK_VERIFICATION_CODE,
    }


def compliance_document_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the incorporation and bank verification flags for each freelancer with valid documents."""
    flag_conditions = dict(
        zip(COMPLIANCE_FLAGS, compliance_rules().values(), strict=True)
    )
    return pivot_flags(
        get_valid_documents(open_extract(spark, source)),
        "freelancer_id",
        flag_conditions,
    )
