"""Tests for the payment, status and workforce reports, using hand-written rows."""

from __future__ import annotations

from datetime import date, timedelta

from crewledger.reports import activity, payables, statuses, workforce
from tests.rows import (
    PAID,
    REJECTED,
    STATUSES,
    BUSINESS_UNITS,
    make_erp_row_with_amounts,
    make_erp_row,
    entered,
    make_invoice_tables,
    make_log_row,
    make_profiles,
    make_supplier_sync_row,
)
from tests.support import rows_of

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


def test_aging_buckets_include_upper_bound(spark, source):
    open_rows = [
        make_erp_row_with_amounts(
            days, days, due_date=date(2026, 1, 1) - timedelta(days)
        )
        for days in (0, 1, 30, 31, 60, 61, 90, 91)
    ]
    closed_rows = [
        make_erp_row_with_amounts(100, 5, status_code=PAID),
        make_erp_row_with_amounts(101, 5, payment_date="2025-01-01"),
    ]
    incomplete_row = make_erp_row_with_amounts(
        102, None, currency_id=None, supplier_id=None, status_code=99
    )
    result_df = payables.open_invoice_aging(
        spark,
        source(
            **make_invoice_tables([], [*open_rows, *closed_rows, incomplete_row]),
            lookups=STATUSES,
        ),
    )
    assert rows_of(result_df) == [
        (None, "no_due_date", 1, 0, 0),
        ("EUR", "1_30", 2, 1, 31),
        ("EUR", "31_60", 2, 1, 91),
        ("EUR", "61_90", 2, 1, 151),
        ("EUR", "not_due", 1, 1, 0),
        ("EUR", "over_90", 1, 1, 91),
    ]


def test_payment_later_on_due_date_is_on_time(spark, source):
    erp_rows = [
        make_erp_row_with_amounts(
            1,
            1,
            received_date="2025-01-01",
            due_date="2025-01-10",
            payment_date="2025-01-10 23:00",
        ),
        make_erp_row_with_amounts(
            2,
            1,
            received_date="2025-01-13",
            due_date="2025-01-10",
            payment_date="2025-01-11",
        ),
        make_erp_row_with_amounts(3, 1, payment_date="2025-01-31"),
        make_erp_row_with_amounts(4, 1, payment_date="2025-02-01"),
        make_erp_row_with_amounts(5, 1),
    ]
    assert rows_of(
        payables.payment_punctuality(spark, source(**make_invoice_tables([], erp_rows)))
    ) == [
        ("EUR", JANUARY, 3, 1, 0.5, 3.5, 3.5),
        ("EUR", FEBRUARY, 1, 0, None, None, None),
    ]


def test_spend_attributes_each_invoice_once_to_first_submitter(spark, source):
    portal_rows = [
        entered("N1"),
        entered("N1", freelancer_id=2),
        entered("N2", freelancer_id=2),
    ]
    erp_rows = [
        make_erp_row_with_amounts(1, 12, 10),
        make_erp_row_with_amounts(2, None, 5),
        make_erp_row_with_amounts(3, 99, 99),
    ]
    tables = make_invoice_tables(
        portal_rows,
        erp_rows,
        [make_supplier_sync_row(50), make_supplier_sync_row(50, freelancer_id=2)],
    )
    result_df = payables.spend_rollup(
        spark,
        source(
            **tables,
            worker_profiles=make_profiles({}),
            business_units=BUSINESS_UNITS * 2,
        ),
    )
    assert rows_of(result_df) == [
        ("EUR", None, "region", None, None, 1, 1, 5, 0),
        ("EUR", None, "region", "Europe", None, 1, 1, 10, 12),
        ("EUR", None, "total", None, None, 2, 2, 15, 12),
        ("EUR", None, "unit", None, None, 1, 1, 5, 0),
        ("EUR", None, "unit", "Europe", "EU_FR", 1, 1, 10, 12),
    ]


def test_monthly_balance_is_cumulative_and_can_be_negative(spark, source):
    erp_rows = [
        make_erp_row_with_amounts(
            1, 10, received_date="2025-03-05", payment_date="2025-01-05"
        ),
        make_erp_row_with_amounts(2, 7, received_date="2025-03-31"),
        make_erp_row_with_amounts(
            3, 99, received_date="2025-03-01", status_code=REJECTED
        ),
        make_erp_row_with_amounts(4, 99, payment_date="2025-04-01"),
    ]
    result_df = payables.supplier_monthly_balance(
        spark, source(**make_invoice_tables([], erp_rows), lookups=STATUSES)
    )
    assert rows_of(result_df) == [
        (50, "EUR", JANUARY, 0, 10, -10),
        (50, "EUR", MARCH, 17, 0, 7),
    ]


def test_crosswalk_counts_each_invoice_once_per_status_pair(spark, source):
    portal_rows = [
        entered("A", status_code=2),
        entered("B"),
        entered("C", status_code=2),
    ]
    erp_rows = [
        make_erp_row("A", 1, status_code=PAID),
        make_erp_row("A", 2, status_code=PAID),
        make_erp_row("A", None, 0),
        make_erp_row("B", 3, status_code=99),
    ]
    result_df = statuses.status_crosswalk(
        spark,
        source(**make_invoice_tables(portal_rows, erp_rows), lookups=STATUSES * 2),
    )
    assert rows_of(result_df) == [
        (None, 99, None, 1, 1.0),
        (2, None, None, 1, 0.5),
        (2, PAID, "Paid", 1, 0.5),
    ]


def test_rejection_reasons_are_truncated_at_colon_and_ties_share_rank(spark, source):
    reasons = [
        "Late: see: note",
        " late ",
        "No PO",
        "no po:",
        "no  po",
        ": only a note",
        None,
    ]
    erp_rows = [
        make_erp_row_with_amounts(i, 1, rejection_reason=reason, supplier_id=i or None)
        for i, reason in enumerate(reasons)
    ]
    assert rows_of(
        statuses.rejection_reason_summary(
            spark, source(**make_invoice_tables([], erp_rows))
        )
    ) == [
        (None, "late", 2, 1, 0.4, 1),
        (None, "no  po", 1, 1, 0.2, 3),
        (None, "no po", 2, 2, 0.4, 1),
    ]


def test_status_duration_is_measured_from_first_consecutive_version(spark, source):
    status_history = [
        (1, "00:00"),
        (1, "01:00"),
        (None, "01:10"),
        (2, "01:30"),
        (1, "01:30"),
        (2, "02:00"),
    ]
    erp_rows = [
        make_erp_row("A", 1, status_code=status, valid_from=f"2025-03-30 {time}")
        for status, time in status_history
    ]
    result_df = statuses.erp_status_transitions(
        spark,
        source(
            **make_invoice_tables(
                [], [*erp_rows, make_erp_row("A", 1, status_code=9, valid_from=None)]
            )
        ),
    )
    assert rows_of(result_df) == [(1, 2, 2, 1, 1.0, 1.5), (2, 1, 1, 1, 0.0, 0.0)]


def test_each_activity_or_invoice_month_gets_first_applicable_finding(spark, source):
    log_rows = [
        make_supplier_sync_row(50),
        *[make_log_row("timesheets", 1, day) for day in (JANUARY, MARCH, APRIL, None)],
    ]
    invoice_dates = [
        ("A", FEBRUARY),
        ("A", MARCH),
        ("B", MARCH),
        ("A", APRIL),
        ("A", None),
    ]
    portal_rows = [
        entered("A", invoice_date=JANUARY, is_draft=1),
        *[entered(number, invoice_date=day) for number, day in invoice_dates],
    ]
    tables = make_invoice_tables(
        portal_rows,
        [make_erp_row("A", 1), make_erp_row("A", 2), make_erp_row("B", 3, active=0)],
        log_rows,
    )
    result_df = activity.activity_invoice_months(
        spark, source(**tables | {"portal_log": tables["portal_log"] * 2})
    )
    assert rows_of(result_df) == [
        (1, JANUARY, 1, 0, 0, "not_invoiced"),
        (1, FEBRUARY, 0, 1, 1, "no_activity"),
        (1, MARCH, 1, 2, 1, "missing_in_erp"),
        (1, APRIL, 1, 1, 1, "ok"),
    ]


def test_streak_ends_at_billed_or_inactive_month_and_can_span_years(spark, source):
    months = [
        "2024-12",
        "2024-12",
        "2025-01",
        "2025-02",
        "2025-03",
        "2025-05",
        "2025-06",
    ]
    portal_rows = [
        entered("A", invoice_date=FEBRUARY),
        entered("B", invoice_date=JANUARY, is_draft=1),
    ]
    source_dir = source(
        **make_invoice_tables(
            portal_rows,
            [],
            [make_log_row("timesheets", 1, f"{month}-15") for month in months],
        )
    )
    assert rows_of(activity.unbilled_activity_streaks(spark, source_dir)) == [
        (1, date(2024, 12, 1), JANUARY, 2, 3),
        (1, date(2025, 5, 1), date(2025, 6, 1), 2, 2),
    ]


def test_funnel_step_requires_all_previous_steps(spark, source):
    steps = [
        "terms",
        "documents",
        "supplier_request",
        "erp_supplier",
        "timesheets",
        "invoices",
    ]
    steps_by_person = {1: steps, 2: [*steps[:2], *steps[3:]], 3: steps[:1]}
    log_rows = [
        make_log_row(step, person, is_accepted=int(person < 3))
        for person, logged_steps in steps_by_person.items()
        for step in logged_steps
    ]
    profiles = make_profiles(
        *[{"freelancer_id": person} for person in (1, 1, 2, 3, None)]
    )
    result_df = workforce.onboarding_funnel(
        spark,
        source(
            **make_invoice_tables([], [], log_rows),
            worker_profiles=profiles,
            business_units=BUSINESS_UNITS,
        ),
    )
    assert rows_of(result_df) == [("EU_FR", 3, 2, 2, 1, 1, 1, 1, 1)]


def test_sync_latency_ignores_syncs_before_first_request(spark, source):
    requests = [
        (1, "2025-01-10"),
        (1, "2025-03-01"),
        (2, "2025-01-20"),
        (3, "2025-02-05"),
        (4, None),
    ]
    syncs = [
        (1, "2025-01-09"),
        (1, "2025-01-11 12:00"),
        (2, "2025-01-20"),
        (3, "2025-02-04"),
    ]
    log_rows = [
        *[make_log_row("supplier_request", *row) for row in requests],
        *[make_log_row("erp_supplier", *row) for row in syncs],
    ]
    result_df = workforce.supplier_sync_latency(
        spark, source(**make_invoice_tables([], [], log_rows))
    )
    assert rows_of(result_df) == [
        (JANUARY, 2, 2, 0, 0.75, 1.5),
        (FEBRUARY, 1, 0, 1, None, None),
    ]


def test_headcount_is_measured_at_start_of_month(spark, source):
    periods = [
        (1, JANUARY, MARCH),
        (1, FEBRUARY, "2025-02-20"),
        (2, "2025-01-01 00:01", "2025-03-01 00:01"),
        (3, None, None),
    ]
    profiles = make_profiles(
        *[
            dict(zip(("freelancer_id", "active_start_time", "active_end_time"), period))
            for period in periods
        ]
    )
    assert rows_of(
        workforce.monthly_headcount(spark, source(worker_profiles=profiles))
    ) == [
        (JANUARY, "EU_FR", 1, 1, 0),
        (FEBRUARY, "EU_FR", 2, 1, 0),
        (MARCH, "EU_FR", 1, 0, 1),
        (APRIL, "EU_FR", 0, 0, 1),
    ]
