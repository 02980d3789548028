"""Code lists from the lookups table. A code may be duplicated, and may have several labels or none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewledger.sources.extract import Extract

# Names of the lists in the lookups table.
INVOICE_STATUSES = "t_ord_invoice"
BANK_TYPES = "bank_type"
BANKING_SYSTEMS = "banking_system"
DOCUMENT_CATEGORIES = "document_category"
ADDRESS_TYPES = "address_type"
CITIES = "city"
COUNTRIES = "country"


def get_code_list(src: Extract, list_name: str) -> DataFrame:
    """Return each non-null ``code`` in a list with its ``label``, including duplicates."""
    return (
        src["lookups"]
        .where((col("list_name") == list_name) & col("code").isNotNull())
        .drop("list_name")
    )


def codes(src: Extract, list_name: str, code_col: str, *labels: str) -> DataFrame:
    """Return a list's codes as ``code_col`` for semi and anti joins, optionally filtered by ``labels``."""
    codes_df = get_code_list(src, list_name)
    return (codes_df.where(col("label").isin(*labels)) if labels else codes_df).select(
        col("code").alias(code_col)
    )


def get_code_labels(
    src: Extract, list_name: str, code_col: str, label_col: str
) -> DataFrame:
    """Return one row per code with its minimum label, aliased as ``code_col`` and ``label_col``."""
    return (
        get_code_list(src, list_name)
        .groupBy(col("code").alias(code_col))
        .agg(F.min("label").alias(label_col))
    )


def get_status_lookup(src: Extract) -> DataFrame:
    """Return the ERP invoice status labels without deduplication, so a duplicate code fans out a join."""
    return get_code_list(src, INVOICE_STATUSES).withColumnsRenamed(
        {"code": "erp_status_code", "label": "erp_status_label"}
    )
