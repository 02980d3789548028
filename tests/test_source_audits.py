"""Tests for source integrity and change audits, using hand-written rows. All people and accounts are fictional."""

from __future__ import annotations

from datetime import datetime

from crewledger.audits import changes, integrity
from crewledger.audits.banking import shared_bank_accounts
from crewledger.audits.collation import collation_audit
from crewledger.audits.people import payment_readiness, profile_as_of_invoice
from crewledger.audits.selection import invoice_amount_outliers
from crewledger.jobs.publish import profile_features
from tests.rows import (
    HR_RECORD_CODES,
    BUSINESS_UNITS,
    make_erp_row_with_amounts,
    make_erp_row,
    make_code_lists,
    entered,
    make_invoice_tables,
    make_log_row,
    make_hr_record_tables,
    make_profiles,
    make_supplier_sync_row,
)
from tests.support import rows_of


def make_profile_period(person_id, start, end, **overrides):
    validity = {
        "active_start_time": start and f"2025-{start}-01",
        "active_end_time": end and f"2025-{end}-01",
    }
    return {"freelancer_id": person_id, "is_active": 0} | validity | overrides


def test_revisions_compare_with_chronologically_previous_version(spark, source):
    erp_rows = [
        make_erp_row_with_amounts(1, 12, 10, valid_from="2025-03-01"),
        make_erp_row_with_amounts(
            1, 12, 10, valid_from="2025-03-01", due_date="2025-04-01"
        ),
        make_erp_row_with_amounts(1, 12, 10, valid_from="2025-02-01", status_code=5),
        make_erp_row_with_amounts(1, 12, None, valid_from=None),
        make_erp_row_with_amounts(None, 1),
        make_erp_row_with_amounts(None, 2),
    ]
    assert rows_of(
        changes.erp_amount_revisions(spark, source(**make_invoice_tables([], erp_rows)))
    ) == [
        (2, 1, datetime(2025, 3, 1), 10, 10, 12, 12, None, datetime(2025, 4, 1)),
        (3, 1, datetime(2025, 2, 1), None, 10, 12, 12, None, None),
    ]


def test_change_log_has_one_row_per_changed_tracked_field(spark, source):
    updated = make_profile_period(
        1, "02", None, approver_id=7, business_unit="eu_fr", first_name="Untracked"
    )
    source_dir = source(
        worker_profiles=make_profiles(
            updated,
            make_profile_period(1, None, None),
            updated,
            make_profile_period(None, "01", None),
        )
    )
    assert rows_of(changes.profile_change_log(spark, source_dir)) == [
        (1, "approver_id", 1, datetime(2025, 2, 1), None, "7"),
        (1, "business_unit", 1, datetime(2025, 2, 1), "EU_FR", "eu_fr"),
    ]


def test_hr_diff_ignores_case_and_padding_but_distinguishes_empty_from_null(
    spark, source
):
    hr_row = {
        "freelancer_id": 1,
        "first_name": " ANA",
        "last_name": "",
        "approver_id": 8,
    }
    warehouse_rows = make_profiles(
        {"first_name": "Ana", "approver_id": 7}, {"is_active": 0}, {"freelancer_id": 2}
    )
    result_df = changes.hr_warehouse_differences(
        spark, source(worker_profiles=warehouse_rows, hr_workers=[hr_row, hr_row])
    )
    columns = ("system_key", "field_name", "warehouse_value", "hr_value")
    assert rows_of(result_df, *columns) == [
        (1, "approver_id", "7", "8"),
        (1, "last_name", None, ""),
    ]


def test_orphan_counts_include_duplicates_and_cover_all_ten_foreign_keys(spark, source):
    workers = [
        {"freelancer_id": 1, "approver_id": approver_id}
        for approver_id in (1, 9, 9, 8, None)
    ]
    source_dir = source(
        hr_workers=workers,
        worker_profiles=make_profiles({}, {"business_unit": "eu_fr"}),
        business_units=BUSINESS_UNITS * 2,
    )
    result_rows = rows_of(integrity.orphan_references(spark, source_dir))
    assert len(result_rows) == 10
    assert [row for row in result_rows if row[1:] != (0, 0, 0)] == [
        ("hr_workers.approver_id", 4, 3, 2),
        ("worker_profiles.business_unit", 2, 1, 1),
    ]


def test_only_codes_in_use_are_reported_as_defects(spark, source):
    labels = [
        (1, "Fine"),
        (2, None),
        (3, "One"),
        (3, "Other"),
        (4, "Twice"),
        (4, "Twice"),
        (5, None),
    ]
    erp_rows = [
        make_erp_row("A", code, status_code=code) for code in (1, 2, 3, 4, 9, 9, None)
    ]
    result_df = integrity.code_list_defects(
        spark,
        source(
            **make_invoice_tables([], erp_rows),
            lookups=make_code_lists(t_ord_invoice=labels),
        ),
    )
    assert rows_of(result_df, "code", "defect") == [
        (2, "unlabelled"),
        (3, "ambiguous"),
        (4, "repeated"),
        (9, "unlisted"),
    ]


def test_history_requires_latest_version_to_be_the_only_active_one(spark, source):
    active_flags = {1: (0, None), 2: (1, 1), 3: (1, 0), 4: (0, 1), None: (1, 1)}
    erp_rows = [
        make_erp_row("A", invoice_id, active)
        for invoice_id, flags in active_flags.items()
        for active in flags
    ]
    result_df = integrity.erp_history_integrity(
        spark,
        source(
            **make_invoice_tables(
                [], [*erp_rows, make_erp_row("A", 4, 0, valid_from=None)]
            )
        ),
    )
    assert rows_of(result_df) == [
        (1, "none_active", 2, 0, 2),
        (2, "several_active", 2, 2, 4),
        (3, "stale_active", 2, 1, 6),
    ]


def test_gaps_and_overlaps_use_max_preceding_end_time(spark, source):
    versions = make_profiles(
        *[
            make_profile_period(1, "01", "02"),
            make_profile_period(1, "02", "02"),
            make_profile_period(1, "02", None, is_active=1),
        ],
        *[
            make_profile_period(2, "01", "06"),
            make_profile_period(2, "02", "03"),
            make_profile_period(2, "04", "05"),
            make_profile_period(2, "07", None),
            make_profile_period(2, "09", "10"),
        ],
        *[
            make_profile_period(3, None, None, is_active=1),
            make_profile_period(3, "05", "04", is_active=1),
        ],
    )
    result_df = integrity.profile_version_integrity(
        spark, source(worker_profiles=versions)
    )
    assert rows_of(result_df) == [(2, 5, 0, 0, 1, 3), (3, 2, 2, 2, 0, 0)]


def test_version_validity_is_start_inclusive_and_end_exclusive(spark, source):
    versions = make_profiles(
        make_profile_period(1, "01", "06"),
        make_profile_period(1, "02", "03", engagement_status="active"),
        make_profile_period(1, None, None),
    )
    portal_rows = [
        entered("A", invoice_date=day)
        for day in ("2025-02-01", "2025-03-01", "2025-06-01", None)
    ]
    result_df = profile_as_of_invoice(
        spark, source(**make_invoice_tables(portal_rows, []), worker_profiles=versions)
    )
    assert rows_of(result_df, "portal_invoice_id", "system_key", "finding") == [
        (1, 2, "not_engaged"),
        (2, 1, "engaged"),
        (3, None, "no_version"),
        (4, None, "no_version"),
    ]


def test_outlier_exceeds_three_times_median_of_at_least_five_invoices(spark, source):
    large_group = [
        make_erp_row_with_amounts(key, None, net)
        for key, net in enumerate([1, 5, 9, 11, 30, 40, 0, -50])
    ]
    small_group = [
        make_erp_row_with_amounts(10 + key, None, net, supplier_id=60)
        for key, net in enumerate([1, 1, 1, 99])
    ]
    result_df = invoice_amount_outliers(
        spark, source(**make_invoice_tables([], large_group + small_group))
    )
    assert rows_of(result_df) == [(5, 50, "EUR", 40, 6, 10.0, 4.0)]


def test_account_is_shared_through_any_enabled_invoicing_link(spark, source):
    accounts = [
        *[
            (2, {"iban": "xa 01"}),
            (2, {"iban": "XA01"}),
            (3, {"iban": "XA-01", "is_disabled": 0}),
            (3, {"iban": "XA02"}),
        ],
        *[
            (1, {"iban": "XA01", "is_disabled": 1}),
            (4, {"iban": "XA02", "bank_type_code": 2}),
        ],
        *[(5, {"iban": "-"}), (6, {"iban": " "})],
    ]
    assert rows_of(
        shared_bank_accounts(
            spark, source(**make_hr_record_tables(accounts), lookups=HR_RECORD_CODES)
        )
    ) == [("XA01", 2, 3, 2)]


def test_profile_features_and_missing_payment_requirements(spark, source):
    documents = [
        make_log_row("compliance_docs", 1, category_code=code, is_disabled=0)
        for code in (5, 20)
    ]
    incomplete_rows = [
        make_log_row("terms", 2, is_accepted=0),
        make_supplier_sync_row(None, freelancer_id=2),
        make_log_row("compliance_docs", 2, category_code=5),
    ]
    log_rows = [
        make_supplier_sync_row(50),
        make_log_row("terms", 1, is_accepted=1),
        *documents,
        *incomplete_rows,
    ]
    source_dir = source(
        **make_hr_record_tables(
            [(1, {"iban": "OLD"}), (1, {"iban": "NEW"}), (2, {"iban": " "})],
            [(1, {"street_line": "1 Long Street"})],
        ),
        **make_invoice_tables(
            [entered("A", freelancer_id=2), entered("B", freelancer_id=2, is_draft=1)],
            [],
            log_rows,
        ),
        worker_profiles=make_profiles(
            {},
            {"freelancer_id": 2},
            {"freelancer_id": 2},
            {"freelancer_id": 3, "is_active": 0},
        ),
        business_units=BUSINESS_UNITS,
        lookups=HR_RECORD_CODES,
    )
    assert rows_of(profile_features(spark, source_dir)) == [
        (1, None, None, "NEW", "Wire", "1 Long Street", None, "Aville", "Xland", 1, 1),
        *[(2, None, None, " ", "Wire", None, None, None, None, 0, 0)] * 2,
    ]
    all_requirements = "terms,supplier,iban,address,incorporation,bank_verification"
    assert rows_of(payment_readiness(spark, source_dir)) == [
        (2, all_requirements, 6, 1)
    ]


def test_ignoring_case_and_trailing_spaces_gains_and_loses_records(spark, source):
    versions = make_profiles(
        {},
        {
            "freelancer_id": None,
            "worker_type": "consultant",
            "business_unit": "eu_fr ",
            "engagement_status": "ACTIVE",
        },
        {"employed_by": "Internal_Self_Emp"},
        {"worker_type": " Consultant"},
        {"business_unit": "EU_PL"},
        {"freelancer_id": 2, "agreement_type": "Undefined"},
        make_profile_period(2, "01", "02"),
        make_profile_period(2, "02", "03", agreement_type="undefined"),
    )
    hr_tables = make_hr_record_tables(
        [
            (1, {}),
            (1, {"bank_type_code": 2}),
            (1, {"bank_type_code": 3}),
            (1, {"bank_type_code": 2, "is_disabled": 1}),
        ],
        [(1, {"address_type_code": 2}), (1, {"address_type_code": 2, "city_code": 9})],
    )
    hr_tables["record_links"].append(
        hr_tables["record_links"][0] | {"bank_type_code": 2}
    )
    log_rows = [
        make_log_row("compliance_docs", 1, category_code=code, is_disabled=disabled)
        for code, disabled in [(5, 0), (6, 0), (6, None)]
    ]
    units = [*BUSINESS_UNITS, {"business_unit_code": "Eu_Pl", "is_active_entity": 1}]
    source_dir = source(
        **hr_tables,
        **make_invoice_tables([], [], log_rows),
        worker_profiles=versions,
        business_units=units,
        lookups=HR_RECORD_CODES,
    )
    assert rows_of(collation_audit(spark, source_dir)) == [
        ("account", 2, 1, "gained"),
        ("address", 1, 1, "gained"),
        ("document", 2, 1, "gained"),
        ("profile", 2, None, "gained"),
        ("profile", 3, 1, "lost"),
        ("profile", 5, 1, "gained"),
        ("profile", 6, 2, "gained"),
    ]
