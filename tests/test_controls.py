"""Tests for internal controls and trend reports, using hand-written rows. All people and emails are fictitious."""

from __future__ import annotations

import re
from datetime import date

import pytest

from crewledger import Extract
from crewledger.audits import controls
from crewledger.audits.people import dormant_freelancers, invoiced_flag_mismatches
from crewledger.reports.activity import freelancer_retention
from crewledger.reports.payables import open_payables_trend
from tests.rows import (
    BUSINESS_UNITS,
    make_erp_row,
    make_code_lists,
    entered,
    make_invoice_tables,
    make_log_row,
    make_profiles,
    make_supplier_sync_row,
)
from tests.support import with_sequential_ids, rows_of, get_sample_data_path


def test_flags_self_approval_and_email_shared_with_approver(spark, source):
    approvers = {1: 1, 2: 4, 3: 4, 4: None}
    emails = {2: "Boss@example.com", 3: "", 4: " boss@example.com"}
    source_dir = source(
        hr_workers=[
            {"freelancer_id": i, "internal_profile_id": i, "approver_id": approver_id}
            for i, approver_id in approvers.items()
        ],
        applicants=[
            {"internal_profile_id": i, "personal_email": email}
            for i, email in emails.items()
        ],
        portal_invoices=with_sequential_ids(
            "portal_invoice_id", entered("A"), entered("B") | {"is_draft": 1}
        ),
    )
    conflicts_df = controls.approver_conflicts_of_interest(spark, source_dir)
    assert rows_of(conflicts_df) == [(1, 1, "self_approval", 1), (2, 4, "mailbox", 0)]


def test_flags_missing_unknown_and_inactive_approvers(spark, source):
    active_profiles = [
        {"freelancer_id": i, "approver_id": approver_id}
        for i, approver_id in {1: None, 2: 99, 3: 5, 4: 1}.items()
    ]
    inactive_profiles = [
        {"freelancer_id": 5, "is_active": 0},
        {"freelancer_id": 5, "engagement_status": "Terminated"},
    ]
    gaps_df = controls.approver_coverage_gaps(
        spark,
        source(
            worker_profiles=make_profiles(*active_profiles, *inactive_profiles),
            business_units=BUSINESS_UNITS,
        ),
    )
    assert rows_of(gaps_df, "freelancer_id", "finding") == [
        (1, "no_approver"),
        (2, "unknown_approver"),
        (3, "approver_not_engaged"),
    ]


def test_clearance_accepts_checks_on_payment_date_but_not_undated_checks(spark, source):
    log_rows = [
        make_supplier_sync_row(50),
        make_log_row("terms", 1, "2025-02-01 18:00", is_accepted=1),
        make_log_row(
            "compliance_docs", 1, "2025-02-02", category_code=5, is_disabled=0
        ),
        make_log_row("compliance_docs", 1, None, category_code=20, is_disabled=0),
    ]
    source_dir = source(
        **make_invoice_tables(
            [entered("A"), entered("B")],
            [make_erp_row("A", 1, payment_date="2025-02-01"), make_erp_row("B", 2)],
            log_rows,
        ),
        lookups=make_code_lists(
            document_category=[(5, "Incorporation"), (20, "Bank letter")]
        ),
    )
    early_payments_df = controls.payments_before_clearance(spark, source_dir)
    assert rows_of(early_payments_df, "invoice_id", "missing_items") == [
        (1, "incorporation,bank_verification")
    ]


def test_detects_invoice_number_gaps_per_series(spark, source):
    numbers = ["2024-009", " 2024-12 ", "2024-013", "2025-001", "7", "9", "draft", None]
    source_dir = source(
        portal_invoices=with_sequential_ids("portal_invoice_id", *map(entered, numbers))
    )
    assert rows_of(controls.invoice_number_gaps(spark, source_dir)) == [
        (1, "#", 8, 8, 1),
        (1, "2024-#", 10, 11, 2),
    ]


@pytest.mark.parametrize(
    ("numbers", "gaps"),
    [
        (["AG-1", " ag-2", "AG-3", "Ag-6"], [("ag-#", 4, 5)]),
        (["1/2022", "2/2022", "5/2022", "1/2024"], [("#/2022", 3, 4)]),
        (["F7-1899", "F7-1900", "F7-1902"], [("f7-#", 1901, 1901)]),
        (["No 1 (é)", "no 3 (É)"], [("no # (é)", 2, 2)]),
        (
            ["7" * 28 + "10", "7" * 28 + "12"],
            [("7" * 12 + "#", int("7" * 16 + "11"), int("7" * 16 + "11"))],
        ),
    ],
    ids=["case", "year_last", "counter_like_a_year", "suffix", "thirty_digits"],
)
def test_parses_sequence_number_across_invoice_formats(spark, source, numbers, gaps):
    source_dir = source(
        portal_invoices=with_sequential_ids("portal_invoice_id", *map(entered, numbers))
    )
    assert (
        rows_of(
            controls.invoice_number_gaps(spark, source_dir),
            "series",
            "first_missing",
            "last_missing",
        )
        == gaps
    )


def test_gap_detection_is_case_insensitive_on_sample_data(spark):
    source_dir = get_sample_data_path("sf0.1")
    existing_numbers = set()
    for freelancer_id, number in rows_of(
        Extract(spark, source_dir)["portal_invoices"],
        "freelancer_id",
        "erp_invoice_number",
    ):
        if match := re.fullmatch(r"(.*?)(\d+)", (number or "").strip().lower()):
            existing_numbers.add((freelancer_id, f"{match[1]}#", int(match[2])))
    gaps = rows_of(controls.invoice_number_gaps(spark, source_dir))
    missing_numbers = {
        (freelancer_id, series, n)
        for freelancer_id, series, first, last, _ in gaps
        for n in range(first, last + 1)
    }
    assert missing_numbers and not missing_numbers & existing_numbers


def test_only_timesheets_and_submitted_invoices_count_as_activity(spark, source):
    created_dates = {
        1: None,
        2: "2025-01-01",
        3: "2025-12-01",
        4: "2025-01-01",
        5: None,
    }
    log_rows = [
        make_log_row("timesheets", 1, "2025-10-02"),
        make_log_row("terms", 2, "2025-12-31"),
        make_log_row("timesheets", 4, "2025-10-03"),
    ]
    source_dir = source(
        worker_profiles=make_profiles(
            *[
                {"freelancer_id": i, "profile_created_date": day}
                for i, day in created_dates.items()
            ]
        ),
        business_units=BUSINESS_UNITS,
        **make_invoice_tables(
            [entered("A", "2025-12-31") | {"is_draft": 1}], [], log_rows
        ),
    )
    assert rows_of(
        dormant_freelancers(spark, source_dir), "freelancer_id", "idle_days"
    ) == [(1, 91), (2, 365), (5, None)]


def test_invoiced_flag_is_checked_in_both_directions(spark, source):
    portal_rows = [
        entered("A"),
        entered("B") | {"freelancer_id": 2, "is_draft": 1},
        entered("C") | {"freelancer_id": 3},
    ]
    source_dir = source(
        **make_invoice_tables(
            portal_rows,
            [],
            [
                make_log_row("invoices", 2),
                make_log_row("invoices", 3),
                make_log_row("invoices", None),
            ],
        )
    )
    assert rows_of(invoiced_flag_mismatches(spark, source_dir)) == [
        (1, 0, 1, "invoice_without_flag"),
        (2, 1, 0, "flag_without_invoice"),
    ]


def test_payables_trend_uses_erp_state_as_of_each_month_end(spark, source):
    invoice = make_erp_row("A", 1, due_date="2025-11-30")
    versions = [
        invoice | {"valid_from": "2025-09-15", "total_amount_incl_tax": 100},
        invoice | {"valid_from": "2025-11-01", "total_amount_incl_tax": 80},
        invoice
        | {
            "valid_from": "2025-12-31",
            "total_amount_incl_tax": 80,
            "payment_date": "2025-11-20",
        },
    ]
    assert rows_of(
        open_payables_trend(spark, source(**make_invoice_tables([], versions)))
    ) == [
        ("EUR", date(2025, 9, 1), 1, 100, 0),
        ("EUR", date(2025, 10, 1), 1, 100, 0),
        ("EUR", date(2025, 11, 1), 1, 80, 80),
    ]


def test_returning_freelancer_is_counted_in_original_cohort(spark, source):
    timesheets = [
        (1, "2024-12-01"),
        (1, "2024-12-31"),
        (2, "2024-12-15"),
        (2, "2025-02-01"),
        (3, None),
    ]
    log_rows = with_sequential_ids(
        "log_id",
        *[
            make_log_row("timesheets", freelancer_id, day)
            for freelancer_id, day in timesheets
        ],
    )
    retention_df = freelancer_retention(spark, source(portal_log=log_rows))
    assert rows_of(retention_df) == [
        (date(2024, 12, 1), 0, 2, 1.0),
        (date(2024, 12, 1), 2, 1, 0.5),
    ]
