"""Declared schemas of the source tables.

Timestamps have no time zone and flags are 0, 1 or null. Unless noted otherwise, all columns are nullable
and keys may have duplicates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
CODE = FLAG = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS: dict[str, StructType] = {
    # One row per worker profile version. system_key is unique, non-null and increases in load order.
    "worker_profiles": _build_schema(
        system_key=ID,
        freelancer_id=ID,
        internal_profile_id=ID,
        primary_email=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        approver_id=ID,
        profile_created_date=TIME,
        active_start_time=TIME,
        active_end_time=TIME,
        is_active=FLAG,
        business_unit=TEXT,
        worker_type=TEXT,
        engagement_status=TEXT,
        agreement_type=TEXT,
        employed_by=TEXT,
    ),
    "business_units": _build_schema(
        business_unit_code=TEXT,
        country_code=TEXT,
        country_name=TEXT,
        region=TEXT,
        is_active_entity=FLAG,
    ),
    "hr_workers": _build_schema(
        freelancer_id=ID,
        internal_profile_id=ID,
        approver_id=ID,
        email=TEXT,
        first_name=TEXT,
        last_name=TEXT,
    ),
    "applicants": _build_schema(
        internal_profile_id=ID, first_name=TEXT, last_name=TEXT, personal_email=TEXT
    ),
    # HR records. internal_record_id is non-null, and rows that share it are exact duplicates.
    "internal_records": _build_schema(internal_record_id=ID, freelancer_id=ID),
    # Each row links an HR record to either a bank account or an address.
    "record_links": _build_schema(
        internal_record_id=ID,
        bank_information_id=ID,
        bank_type_code=CODE,
        address_id=ID,
        address_type_code=CODE,
    ),
    # bank_information_id is non-null, and rows that share it are exact duplicates. Higher IDs are newer.
    "bank_details": _build_schema(
        bank_information_id=ID,
        bank_name=TEXT,
        bic=TEXT,
        iban=TEXT,
        is_disabled=FLAG,
        system_code=CODE,
    ),
    # address_id is non-null, and rows that share it are exact duplicates. Higher IDs are newer.
    "addresses": _build_schema(
        address_id=ID,
        street_line=TEXT,
        zip_code=TEXT,
        city_code=CODE,
        country_code=CODE,
    ),
    # Union of all code lists. Codes are scoped to their list_name.
    "lookups": _build_schema(list_name=TEXT, code=CODE, label=TEXT),
    # Union of all portal logs. log_id and log_name are non-null, and rows that share a log_id are exact duplicates.
    "portal_log": _build_schema(
        log_id=ID,
        log_name=TEXT,
        freelancer_id=ID,
        created_date=TIME,
        updated_date=TIME,
        erp_supplier_id=ID,
        is_accepted=FLAG,
        is_deleted=FLAG,
        category_code=CODE,
        is_disabled=FLAG,
    ),
    # portal_invoice_id is non-null, and rows that share it are exact duplicates.
    "portal_invoices": _build_schema(
        portal_invoice_id=ID,
        erp_invoice_number=TEXT,
        erp_technical_invoice_id=ID,
        freelancer_id=ID,
        status_code=CODE,
        invoice_date=TIME,
        created_date=TIME,
        is_draft=FLAG,
    ),
    # One row per ERP invoice version. history_key is unique, non-null and increases in load order.
    "erp_invoices": _build_schema(
        history_key=ID,
        invoice_id=ID,
        invoice_code=TEXT,
        supplier_invoice_number=TEXT,
        supplier_id=ID,
        status_code=CODE,
        rejection_reason=TEXT,
        total_amount_excl_tax=MONEY,
        total_amount_incl_tax=MONEY,
        currency_id=TEXT,
        received_date=TIME,
        due_date=TIME,
        payment_date=TIME,
        valid_from=TIME,
        active=FLAG,
    ),
    # Amounts claimed on portal invoices. portal_invoice_id is non-null, and rows that share it are exact duplicates.
    "portal_claims": _build_schema(
        portal_invoice_id=ID, currency_id=TEXT, claimed_net=MONEY, claimed_gross=MONEY
    ),
    # rate_key is unique and non-null. A higher key supersedes earlier rates for the same currency and day.
    "exchange_rates": _build_schema(
        rate_key=ID, currency_id=TEXT, rate_date=TIME, units_per_euro=DecimalType(19, 6)
    ),
}

# The twelve inputs to the reporting tables. The other two are only used by jobs that compare or convert amounts.
CORE_TABLES = tuple(
    name for name in SCHEMAS if name not in ("portal_claims", "exchange_rates")
)

# For tables built as a union of parts: the columns required in every part, and the discriminator column.
PART_KEYS = {
    "portal_log": ("log_id", "log_name", "freelancer_id"),
    "lookups": ("list_name", "code", "label"),
    "record_links": ("internal_record_id",),
}
PART_TAGS = {"portal_log": "log_name", "lookups": "list_name"}
