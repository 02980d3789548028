"""Grain audits that detect join fan-out and dropped rows in the reporting tables.

The audits multiply row counts instead of materializing the duplicates, so they stay cheap even under heavy fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    when,
)

from crewledger.functions.columns import zero_if_null
from crewledger.operators.joins import lookup_join
from crewledger.plans.invoices import (
    MATCH_KEY,
    hot_portal_keys,
    is_reconcilable,
    get_matchable_erp_rows,
    get_matchable_portal_rows,
    with_mapped_supplier,
)
from crewledger.plans.lookups import INVOICE_STATUSES, codes
from crewledger.plans.scope import (
    DEFAULT_SCOPE,
    Scope,
    get_active_entities,
    get_profiles_in_scope,
)
from crewledger.sources.extract import Source, open_extract


def master_grain_violations(
    spark: SparkSession, source: Source, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return freelancers with more than one master row, and the first source that causes the fan-out.

    ``cause`` is ``profiles`` for multiple active versions, ``hr_workers`` for multiple HR rows, and otherwise
    ``lookup`` for a duplicate business unit, applicant or approver.
    """
    src = open_extract(spark, source)
    unit_counts = _row_counts(get_active_entities(src), "business_unit", "unit_rows")
    applicant_counts = _row_counts(
        src["applicants"], "internal_profile_id", "applicant_rows"
    )
    approver_counts = _row_counts(
        src["hr_workers"], col("freelancer_id").alias("approver_id"), "approver_rows"
    )
    warehouse_counts = (
        lookup_join(
            get_profiles_in_scope(src, scope), unit_counts, "business_unit", "inner"
        )
        .groupBy("freelancer_id")
        .agg(
            count("*").alias("profile_rows"),
            F.sum("unit_rows").alias("warehouse_matches"),
        )
    )
    hr_counts = (
        src["hr_workers"]
        .transform(lookup_join, applicant_counts, "internal_profile_id")
        .transform(
            lookup_join,
            approver_counts,
            "approver_id",
            hot=src.hot_keys("hr_workers", "approver_id"),
        )
        .groupBy("freelancer_id")
        .agg(
            count("*").alias("hr_rows"),
            F.sum(
                _fanout_factor("applicant_rows") * _fanout_factor("approver_rows")
            ).alias("hr_matches"),
        )
    )
    cause = (
        when(col("profile_rows") > 1, "profiles")
        .when(col("hr_rows") > 1, "hr_workers")
        .otherwise("lookup")
    )
    return (
        warehouse_counts.join(hr_counts, "freelancer_id", "left")
        .select(
            "freelancer_id",
            (col("warehouse_matches") * _fanout_factor("hr_matches")).alias(
                "master_rows"
            ),
            "profile_rows",
            zero_if_null("hr_rows").alias("hr_rows"),
            cause.alias("cause"),
        )
        .where(col("master_rows") > 1)
    )


def inflated_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return portal invoices that appear more than once in the reconciliation and inflate its totals.

    ``result_rows`` combines the fan-out from duplicate portal rows, reconcilable ERP rows and duplicate status labels.
    """
    src = open_extract(spark, source)
    label_counts = _row_counts(
        codes(src, INVOICE_STATUSES, "status_code"), "status_code", "label_rows"
    )
    erp_counts = (
        lookup_join(
            get_matchable_erp_rows(src["erp_invoices"]), label_counts, "status_code"
        )
        .groupBy(*MATCH_KEY)
        .agg(
            count_if(is_reconcilable()).alias("erp_rows"),
            F.sum(
                when(is_reconcilable(), _fanout_factor("label_rows")).otherwise(0)
            ).alias("rows_per_copy"),
        )
    )
    portal_counts = (
        src["portal_invoices"]
        .groupBy("portal_invoice_id", "freelancer_id", "erp_invoice_number")
        .agg(count("*").alias("portal_copies"))
    )
    return (
        with_mapped_supplier(src, portal_counts)
        .transform(lookup_join, erp_counts, MATCH_KEY, hot=hot_portal_keys(src))
        .select(
            "portal_invoice_id",
            (col("portal_copies") * _fanout_factor("rows_per_copy")).alias(
                "result_rows"
            ),
            "portal_copies",
            zero_if_null("erp_rows").alias("erp_rows"),
        )
        .where(col("result_rows") > 1)
    )


def vanished_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return portal invoices dropped from the reconciliation because all of their ERP versions are superseded."""
    src = open_extract(spark, source)
    superseded_only = (
        get_matchable_erp_rows(src["erp_invoices"])
        .groupBy(*MATCH_KEY)
        .agg(
            bool_or(is_reconcilable()).alias("is_shown"),
            count("*").alias("erp_rows"),
            max_by("status_code", "history_key").alias("last_status_code"),
        )
        .where(~col("is_shown"))
    )
    return (
        lookup_join(
            get_matchable_portal_rows(src),
            superseded_only,
            MATCH_KEY,
            "inner",
            hot_portal_keys(src),
        )
        .select(
            "portal_invoice_id",
            "freelancer_id",
            "erp_invoice_number",
            "mapped_supplier_id",
            "erp_rows",
            "last_status_code",
        )
        .distinct()
    )


def _row_counts(df: DataFrame, key: Column | str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(count_col))


def _fanout_factor(count_col: str) -> Column:
    """Return a row's left join fan-out: its match count, or 1 if the count is null (no match)."""
    return coalesce(count_col, lit(1))
