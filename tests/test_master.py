"""Test master table and profile feature rules on hand-written rows. All personal data is synthetic."""

from __future__ import annotations

from datetime import datetime

from crewledger import Extract, Scope
from crewledger.audits.grain import master_grain_violations
from crewledger.audits.people import billing_address_fallbacks, scope_exclusion_reasons
from crewledger.plans.master import build_feature_rows, build_master_rows
from crewledger.plans.portal import compliance_document_flags, portal_presence_flags
from crewledger.plans.records import latest_bank_account, latest_billing_address
from crewledger.plans.scope import latest_valid_agreement, master_scope
from tests.rows import BUSINESS_UNITS, make_code_lists, make_profiles
from tests.support import with_sequential_ids, rows_of


def test_each_scope_rule_excludes_invalid_and_null_values(spark, source):
    exclusion_cases = [
        ({"employed_by": "INTERNAL_SELF_EMP"}, "employer"),
        ({"employed_by": None}, "employer"),
        ({"worker_type": "consultant"}, "worker_type"),
        ({"worker_type": None}, "worker_type"),
        ({"engagement_status": "Active "}, "engagement"),
        ({"engagement_status": None}, "engagement"),
        ({"business_unit": "EU_UK"}, "entity"),
        ({"business_unit": None}, "entity"),
        ({"business_unit": "NA_CA"}, "hub"),
        ({"agreement_type": "Salaried"}, "agreement"),
        ({"agreement_type": None}, "agreement"),
    ]
    rows = make_profiles(
        *[overrides for overrides, _ in exclusion_cases],
        {},
        {"is_active": 0},
        {"is_active": None},
    )
    source_dir = source(worker_profiles=rows, business_units=BUSINESS_UNITS)

    assert rows_of(master_scope(spark, source_dir), "system_key") == [
        (len(exclusion_cases) + 1,)
    ]
    reasons = rows_of(
        scope_exclusion_reasons(spark, source_dir), "system_key", "reason"
    )
    assert reasons == [
        (key, reason) for key, (_, reason) in enumerate(exclusion_cases, start=1)
    ]
    assert rows_of(
        master_scope(spark, source_dir, Scope(business_units=("NA_CA",))),
        "business_unit",
    ) == [("NA_CA",)]


def test_undefined_agreement_falls_back_to_latest_dated_agreement(spark, source):
    def make_inactive_version(freelancer_id, agreement, end_time):
        return {
            "freelancer_id": freelancer_id,
            "agreement_type": agreement,
            "active_end_time": end_time,
            "is_active": 0,
        }

    rows = make_profiles(
        *[
            {"freelancer_id": freelancer_id, "agreement_type": "Undefined"}
            for freelancer_id in (1, 2, 3, None)
        ],
        make_inactive_version(1, "Freelance", "2023-01-01"),
        make_inactive_version(1, "Salaried", None),
        make_inactive_version(2, "Freelance", "2023-01-01"),
        make_inactive_version(2, "Salaried", "2023-01-01"),
        make_inactive_version(None, "Freelance", None),
    )
    source_dir = source(worker_profiles=rows, business_units=BUSINESS_UNITS)

    latest_rows = rows_of(
        latest_valid_agreement(spark, source_dir), "freelancer_id", "agreement_type"
    )
    assert latest_rows == [(None, "Freelance"), (1, "Freelance"), (2, "Salaried")]
    in_scope_rows = rows_of(
        master_scope(spark, source_dir),
        "freelancer_id",
        "agreement_type",
        "via_fallback",
    )
    assert in_scope_rows == [(1, "Undefined", 1)]


def test_approver_name_comes_from_hr_and_requires_first_and_last_name(spark, source):
    source_dir = source(
        worker_profiles=make_profiles(
            {"approver_id": 8}, {"freelancer_id": 2}, {"freelancer_id": 3}
        ),
        business_units=BUSINESS_UNITS,
        hr_workers=[
            {"freelancer_id": 1, "approver_id": 9},
            {"freelancer_id": 2, "approver_id": 8},
            {"freelancer_id": 8, "email": "eight@example.com", "last_name": "Eight"},
            {
                "freelancer_id": 9,
                "email": "nine@example.com",
                "last_name": "Nine",
                "first_name": "Nina",
            },
        ],
    )
    master_df = build_master_rows(Extract(spark, source_dir))
    assert rows_of(
        master_df,
        "freelancer_id",
        "approver_id",
        "approver_email",
        "approver_name",
        "is_invoiced",
    ) == [
        (1, 8, "nine@example.com", "Nine Nina", 0),
        (2, None, "eight@example.com", None, 0),
        (3, None, None, None, 0),
    ]


def test_duplicate_source_rows_fan_out_in_master_but_not_in_features(spark, source):
    source_dir = source(
        worker_profiles=make_profiles({}),
        business_units=BUSINESS_UNITS * 2,
        hr_workers=[{"freelancer_id": 1, "internal_profile_id": 5}] * 2,
        applicants=[{"internal_profile_id": 5}] * 3,
    )
    assert build_master_rows(Extract(spark, source_dir)).count() == 12
    assert rows_of(master_grain_violations(spark, source_dir)) == [
        (1, 12, 1, 2, "hr_workers")
    ]
    assert rows_of(build_feature_rows(Extract(spark, source_dir))) == [
        (1, *[None] * 8, 0, 0)
    ]


def test_presence_flags_treat_null_conditions_as_false(spark, source):
    log = with_sequential_ids(
        "log_id",
        {
            "freelancer_id": 1,
            "log_name": "terms",
            "is_accepted": 1,
            "created_date": "2024-01-01",
        },
        {
            "freelancer_id": 1,
            "log_name": "terms",
            "is_accepted": 0,
            "created_date": "2025-01-01",
        },
        {"freelancer_id": 1, "log_name": "notifications", "is_deleted": None},
        {
            "freelancer_id": 2,
            "log_name": "terms",
            "is_accepted": None,
            "created_date": "2025-01-01",
        },
        {"freelancer_id": 2, "log_name": "notifications", "is_deleted": 0},
        {"freelancer_id": None, "log_name": "terms", "is_accepted": 1},
    )
    flags_df = portal_presence_flags(spark, source(portal_log=log))
    assert rows_of(
        flags_df,
        "freelancer_id",
        "is_tos_accepted",
        "tos_acceptance_date",
        "has_active_alerts",
    ) == [
        (1, 1, datetime(2024, 1, 1), 0),
        (2, 0, None, 1),
    ]


def test_document_flags_require_listed_category_and_explicitly_enabled_document(
    spark, source
):
    documents = [(1, 5, 0), (1, 20, None), (2, 20, 0), (2, 5, 1), (3, 6, 0), (4, 99, 0)]
    log = [
        {
            "log_name": "compliance_docs",
            "freelancer_id": freelancer_id,
            "category_code": category,
            "is_disabled": disabled,
        }
        for freelancer_id, category, disabled in documents
    ]
    categories = make_code_lists(
        document_category=[(5, "Incorporation"), (6, "incorporation"), (20, None)]
    )
    source_dir = source(
        portal_log=with_sequential_ids("log_id", *log), lookups=categories
    )
    assert rows_of(compliance_document_flags(spark, source_dir)) == [
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 0),
    ]


def test_selects_latest_valid_account_and_treats_null_disabled_flag_as_enabled(
    spark, source
):
    accounts = [
        {"system_code": 1, "is_disabled": 0},
        {"system_code": 1},
        {"system_code": 1, "is_disabled": 1},
    ]
    freelancer_by_record = {10: 1, 11: 1, 12: 2}
    links = [(10, 1, 1), (11, 2, 1), (10, 3, 1), (10, 4, 1), (10, 5, 2), (12, 1, 1)]
    source_dir = source(
        hr_workers=[{"freelancer_id": 1}],
        internal_records=[
            {"internal_record_id": record_id, "freelancer_id": freelancer_id}
            for record_id, freelancer_id in freelancer_by_record.items()
        ],
        bank_details=with_sequential_ids(
            "bank_information_id", *accounts, {"system_code": 9}, {"system_code": 1}
        ),
        record_links=[
            {
                "internal_record_id": record_id,
                "bank_information_id": account_id,
                "bank_type_code": type_code,
            }
            for record_id, account_id, type_code in links
        ],
        lookups=make_code_lists(
            bank_type=[(1, "Invoices"), (2, "Expenses")],
            banking_system=[(1, "wire"), (1, "Wire"), (1, None)],
        ),
    )
    latest_df = latest_bank_account(spark, source_dir)
    assert rows_of(
        latest_df, "freelancer_id", "bank_information_id", "banking_system"
    ) == [(1, 2, "Wire")]


def test_incomplete_address_falls_back_to_older_address(spark, source):
    source_dir = source(
        hr_workers=[{"freelancer_id": 1}],
        internal_records=[{"internal_record_id": 10, "freelancer_id": 1}],
        addresses=with_sequential_ids(
            "address_id",
            {"zip_code": "007", "city_code": 1, "country_code": 1},
            {"country_code": 1},
        ),
        record_links=[
            {"internal_record_id": 10, "address_id": address_id, "address_type_code": 1}
            for address_id in (1, 2)
        ],
        lookups=make_code_lists(
            address_type=[(1, "Invoicing")],
            city=[(1, "Aville")],
            country=[(1, "Xland")],
        ),
    )
    assert rows_of(latest_billing_address(spark, source_dir)) == [
        (1, 1, None, "007", "Aville", "Xland")
    ]
    assert rows_of(billing_address_fallbacks(spark, source_dir)) == [(1, 2, "city", 1)]
