"""Referential integrity and version history checks for the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from crewledger.functions.columns import sum_if
from crewledger.operators.ordered import preceding_max
from crewledger.plans import lookups
from crewledger.plans.invoices import VERSION_ORDER
from crewledger.plans.scope import build_profile_timelines
from crewledger.sources.extract import Extract, Source, open_extract
from crewledger.sources.schemas import ID, TEXT

# Foreign keys that the jobs join on, as referencing column -> referenced column.
FOREIGN_KEYS = {
    "worker_profiles.business_unit": "business_units.business_unit_code",
    "hr_workers.approver_id": "hr_workers.freelancer_id",
    "internal_records.freelancer_id": "hr_workers.freelancer_id",
    "hr_workers.internal_profile_id": "applicants.internal_profile_id",
    "record_links.internal_record_id": "internal_records.internal_record_id",
    "record_links.bank_information_id": "bank_details.bank_information_id",
    "record_links.address_id": "addresses.address_id",
    "portal_log.freelancer_id": "worker_profiles.freelancer_id",
    "portal_invoices.freelancer_id": "worker_profiles.freelancer_id",
    "erp_invoices.supplier_id": "portal_log.erp_supplier_id",
}

# Maps each code list used by the jobs to the column that holds its codes.
CODED_COLUMNS = {
    lookups.INVOICE_STATUSES: "erp_invoices.status_code",
    lookups.BANK_TYPES: "record_links.bank_type_code",
    lookups.ADDRESS_TYPES: "record_links.address_type_code",
    lookups.BANKING_SYSTEMS: "bank_details.system_code",
    lookups.DOCUMENT_CATEGORIES: "portal_log.category_code",
    lookups.CITIES: "addresses.city_code",
    lookups.COUNTRIES: "addresses.country_code",
}


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphan rows and distinct orphan values for each entry in ``FOREIGN_KEYS``.

    Both sides of every foreign key are unioned and aggregated by value, which avoids join skew from hot keys.
    """
    src = open_extract(spark, source)
    key_value_dfs = [
        _select_key_values(src, fk_index, column, is_target)
        for fk_index, columns in enumerate(FOREIGN_KEYS.items())
        for column, is_target in zip(columns, (False, True), strict=True)
    ]
    all_fk_indexes = spark.range(len(FOREIGN_KEYS), numPartitions=1).select(
        col("id").cast("int").alias("link")
    )
    return (
        reduce(DataFrame.union, key_value_dfs)
        .groupBy("id", "text", "link")
        .agg(
            count_if(~col("is_target")).alias("rows"),
            (~bool_or("is_target")).alias("is_orphan"),
        )
        .unionByName(
            all_fk_indexes.withColumn("rows", lit(0)), allowMissingColumns=True
        )
        .groupBy("link")
        .agg(
            lit(list(FOREIGN_KEYS))[col("link")].alias("link_name"),
            F.sum("rows").alias("filled_rows"),
            sum_if(col("is_orphan"), "rows").alias("orphan_rows"),
            count_if("is_orphan").alias("orphan_values"),
        )
        .drop("link")
    )


def _select_key_values(
    src: Extract, fk_index: int, qualified_column: str, is_target: bool
) -> DataFrame:
    """Select a column's non-null values into ``id`` or ``text``, depending on its data type."""
    values = _non_null_values(src, qualified_column)
    is_text = values.schema["value"].dataType == TEXT
    return values.select(
        lit(fk_index).alias("link"),
        (lit(None).cast(ID) if is_text else col("value")).alias("id"),
        (col("value") if is_text else lit(None).cast(TEXT)).alias("text"),
        lit(is_target).alias("is_target"),
    )


def _non_null_values(src: Extract, qualified_column: str) -> DataFrame:
    table, column = qualified_column.split(".")
    return src[table].where(col(column).isNotNull()).select(col(column).alias("value"))


def code_list_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Return codes in use that do not resolve to exactly one labelled lookup entry, with their source row counts.

    An ``unlisted`` code drops its rows from an inner join, and an ``unlabelled`` code yields a null label. Codes that
    are ``ambiguous`` (multiple labels) or ``repeated`` (duplicate entries) cause join fan-out.
    """
    src = open_extract(spark, source)
    join_keys = ["list_name", "code"]
    code_usage_dfs = [
        _non_null_values(src, column).select(
            lit(list_name).alias("list_name"), col("value").alias("code")
        )
        for list_name, column in CODED_COLUMNS.items()
    ]
    lookup_counts = (
        src["lookups"]
        .groupBy(*join_keys)
        .agg(count("*").alias("listings"), count_distinct("label").alias("labels"))
    )
    defect = (
        when(col("listings").isNull(), "unlisted")
        .when(col("labels") == 0, "unlabelled")
        .when(col("labels") > 1, "ambiguous")
        .when(col("listings") > 1, "repeated")
    )
    return (
        reduce(DataFrame.union, code_usage_dfs)
        .groupBy(*join_keys)
        .agg(count("*").alias("source_rows"))
        .join(lookup_counts, join_keys, "left")
        .select(*join_keys, "source_rows", defect.alias("defect"))
        .where(col("defect").isNotNull())
    )


def erp_history_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Return ERP invoices with no active version, multiple active versions, or one that is not the latest version."""
    is_active = col("active").eqNullSafe(1)
    problem = (
        when(col("active_rows") == 0, "none_active")
        .when(col("active_rows") > 1, "several_active")
        .when(~col("latest.is_active"), "stale_active")
    )
    return (
        open_extract(spark, source)["erp_invoices"]
        .where(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            count("*").alias("versions"),
            count_if(is_active).alias("active_rows"),
            F.max(struct(*VERSION_ORDER, is_active.alias("is_active"))).alias("latest"),
        )
        .select(
            "invoice_id",
            problem.alias("problem"),
            "versions",
            "active_rows",
            col("latest.history_key").alias("latest_history_key"),
        )
        .where(col("problem").isNotNull())
    )


def profile_version_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Return people whose profile history has gaps, overlaps, invalid time ranges or multiple active versions.

    Each valid version is compared with the maximum end time of all earlier valid versions, not just the previous one.
    """
    start = col("active_start_time")
    end = col("active_end_time")
    is_valid = start.isNotNull() & (end.isNull() | (end >= start))
    return (
        build_profile_timelines(
            open_extract(spark, source), "active_end_time", "is_active"
        )
        .scan(
            reach=preceding_max(when(is_valid, end)),
            is_open=preceding_max(when(is_valid, end.isNull())),
        )
        .rows()
        .groupBy("freelancer_id")
        .agg(
            count("*").alias("versions"),
            count_if(col("is_active") == 1).alias("active_rows"),
            count_if(~is_valid).alias("invalid_rows"),
            count_if(is_valid & ~col("is_open") & (start > col("reach"))).alias(
                "gap_rows"
            ),
            count_if(is_valid & (col("is_open") | (start < col("reach")))).alias(
                "overlap_rows"
            ),
        )
        .where(
            (col("active_rows") > 1)
            | (greatest("invalid_rows", "gap_rows", "overlap_rows") > 0)
        )
    )
