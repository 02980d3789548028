"""Test invoice matching audits on hand-written rows. Freelancer 1 maps to supplier 50 unless a test overrides it."""

from __future__ import annotations

from datetime import date, datetime

from crewledger.audits import duplicates, matching, suppliers
from tests.rows import (
    make_erp_row_with_amounts,
    make_erp_row,
    entered,
    make_invoice_tables,
    make_supplier_sync_row,
)
from tests.support import rows_of


def test_mismatch_counts_other_suppliers_with_same_active_invoice_number(spark, source):
    portal = [
        entered("A"),
        entered("B", is_draft=1),
        entered("C"),
        entered("A", freelancer_id=2),
        entered(None),
    ]
    erp = [
        *[
            make_erp_row("A", invoice_id, supplier_id=supplier_id)
            for invoice_id, supplier_id in enumerate([50, 70, 60, 60, None])
        ],
        make_erp_row("B", 10, supplier_id=40),
        make_erp_row("B", 11, active=0),
        make_erp_row("C", 12),
        make_erp_row("C", 13, active=None, supplier_id=60),
        make_erp_row("c", 14, supplier_id=60),
        make_erp_row(None, 15, supplier_id=60),
    ]
    tables = make_invoice_tables(portal, erp)
    result_df = suppliers.supplier_mismatch(
        spark, source(**tables | {"portal_invoices": tables["portal_invoices"] * 2})
    )
    assert rows_of(result_df) == [(1, 1, "A", 50, 2, 60, 1), (2, 1, "B", 50, 1, 40, 0)]


def test_flags_stale_or_shared_supplier_mappings(spark, source):
    syncs = [
        (1, 60, None),
        (1, 50, "2025-01-01"),
        (2, 70, "2025-01-01"),
        (2, 71, "2025-01-01"),
        (2, None, "2025-06-01"),
    ]
    shared_syncs = [(3, 80, None), (4, 80, None), (4, 80, None), (None, 71, None)]
    log = [
        make_supplier_sync_row(supplier_id, sync_date, freelancer_id=freelancer_id)
        for freelancer_id, supplier_id, sync_date in syncs + shared_syncs
    ]
    result_df = suppliers.supplier_mapping_conflicts(
        spark, source(**make_invoice_tables([], [], log))
    )
    assert rows_of(result_df) == [
        (1, 60, 50, 2, 1),
        (3, 80, 80, 1, 2),
        (4, 80, 80, 1, 2),
    ]


def test_supplier_mapping_is_effective_from_sync_timestamp(spark, source):
    log = [
        make_supplier_sync_row(49, "2025-02-01"),
        make_supplier_sync_row(50, "2025-02-01"),
        make_supplier_sync_row(60, "2025-06-01"),
        make_supplier_sync_row(55, None),
    ]
    portal = [
        entered("A", created_date)
        for created_date in ("2025-01-31 23:59:59", "2025-02-01", "2025-06-01", None)
    ]
    result_df = suppliers.supplier_as_of_invoice(
        spark, source(**make_invoice_tables(portal, [make_erp_row("A", 1)], log))
    )
    assert rows_of(result_df) == [
        (1, 60, None, 0, 0),
        (2, 60, 50, 0, 1),
        (3, 60, 60, 0, 0),
        (4, 60, None, 0, 0),
    ]


def test_assigns_first_applicable_outcome_and_aggregates_scorecard(spark, source):
    cases = {
        "matched": entered("A", is_draft=1),
        "inactive_only": entered("B", is_draft=1),
        "draft": entered(None, is_draft=1),
        "no_number": entered("  ", freelancer_id=2),
        "no_supplier": entered("A", None, freelancer_id=2),
        "other_supplier": entered("C", None),
        "not_in_erp": entered("a", "2025-02-28 23:59"),
    }
    erp = [
        make_erp_row("A", None, active=0),
        make_erp_row("B", 2, active=None),
        make_erp_row("C", 3, active=0, supplier_id=None),
    ]
    source_dir = source(**make_invoice_tables(cases.values(), erp))
    outcomes_df = matching.invoice_match_outcomes(spark, source_dir)
    assert rows_of(outcomes_df, "portal_invoice_id", "outcome") == list(
        enumerate(cases, start=1)
    )
    assert rows_of(
        matching.reconciliation_scorecard(spark, source_dir).drop("freelancers")
    ) == [
        (None, "no_supplier", 1, 0.5),
        (None, "other_supplier", 1, 0.5),
        *[
            (date(2025, 1, 1), outcome, 1, 0.25)
            for outcome in ("draft", "inactive_only", "matched", "no_number")
        ],
        (date(2025, 2, 1), "not_in_erp", 1, 1.0),
    ]


def test_draft_portal_invoice_counts_as_match_for_current_erp_row(spark, source):
    erp = [
        make_erp_row("A", 1),
        make_erp_row("A", 2),
        make_erp_row("B", 2),
        make_erp_row(None, 3, supplier_id=60),
        make_erp_row("C", 4, active=0),
    ]
    source_dir = source(
        **make_invoice_tables(
            [entered("A", is_draft=1), entered(None)],
            erp,
            [
                make_supplier_sync_row(50),
                make_supplier_sync_row(60, freelancer_id=None),
            ],
        )
    )
    result_df = matching.erp_invoices_without_portal(spark, source_dir)
    assert rows_of(
        result_df, "invoice_id", "supplier_invoice_number", "supplier_is_mapped"
    ) == [(2, "B", 1), (3, None, 0)]


def test_technical_id_crosscheck_compares_number_and_supplier_and_treats_null_as_mismatch(
    spark, source
):
    erp_references = [
        ("A", 1),
        ("a", 1),
        ("B", 2),
        (None, 3),
        ("D", 4),
        ("A", 9),
        ("A", None),
    ]
    erp = [
        make_erp_row("A", 1),
        make_erp_row("B", 2, supplier_id=60),
        make_erp_row(None, 3, supplier_id=None),
        make_erp_row("D", 4, active=0),
    ]
    source_dir = source(
        **make_invoice_tables(
            [
                entered(number, erp_technical_invoice_id=invoice_id)
                for number, invoice_id in erp_references
            ],
            erp,
        )
    )
    verdicts = [
        "agrees",
        "number_differs",
        "supplier_differs",
        "both_differ",
        "no_active_row",
        "unknown_id",
    ]
    result_df = matching.technical_id_crosscheck(spark, source_dir)
    assert rows_of(result_df, "portal_invoice_id", "verdict") == list(
        enumerate(verdicts, start=1)
    )


def test_suggests_closest_unmatched_invoice_number_from_same_supplier(spark, source):
    portal = [
        entered("ab-12"),
        entered("AB13"),
        entered("XY7"),
        entered("XY7", is_draft=1),
        entered("--"),
        entered("Q55"),
    ]
    numbers = ["AB1", "AB/12", "AB13", "X7", "XYZ7", "1", "Q"]
    erp = [
        *[
            make_erp_row(number, invoice_id)
            for invoice_id, number in enumerate(numbers, start=1)
        ],
        make_erp_row("Q5", 8, supplier_id=60),
    ]
    result_df = matching.near_number_matches(
        spark, source(**make_invoice_tables(portal, erp))
    )
    assert rows_of(result_df) == [
        (1, 2, "ab-12", "AB/12", 0, 2),
        (3, 4, "XY7", "X7", 1, 2),
    ]


def test_timeline_counts_calendar_days_and_does_not_flag_early_payment(spark, source):
    portal = [
        entered("A", "2025-01-02 00:01", invoice_date="2025-01-01 23:59"),
        entered("B", "2025-01-05"),
    ]
    valid_dates = {
        "received_date": "2025-01-02",
        "payment_date": "2025-01-10",
        "due_date": "2025-01-31",
    }
    erp = [
        make_erp_row("A", 1, **valid_dates),
        make_erp_row("B", None, 0, received_date="2025-01-04"),
        make_erp_row("B", 3, 0),
    ]
    result_df = matching.invoice_timeline_audit(
        spark, source(**make_invoice_tables(portal, erp))
    )
    assert rows_of(result_df) == [
        (1, 1, 1, 1, 0, 8, -21, 0),
        (2, 2, 1, None, -1, None, None, 1),
    ]


def test_duplicate_invoice_references_earliest_dated_original(spark, source):
    portal = [
        entered("A", None),
        entered(" a", "2025-01-03"),
        entered("A ", "2025-01-01"),
        entered("A", "2025-01-01"),
    ]
    non_duplicates = [
        entered("A", is_draft=1),
        entered("A", freelancer_id=2),
        entered(" "),
        entered(""),
    ]
    tables = make_invoice_tables(portal + non_duplicates, [])
    result_df = duplicates.duplicate_portal_invoices(
        spark, source(portal_invoices=tables["portal_invoices"] * 2)
    )
    assert rows_of(result_df) == [
        (1, 3, 1, "a", None),
        (2, 3, 1, "a", 2),
        (4, 3, 1, "a", 0),
    ]


def test_duplicate_payments_require_paid_invoices_with_same_number_and_positive_amount(
    spark, source
):
    def make_payment(invoice_id, number, gross_amount, payment_date="2025-02-01"):
        return make_erp_row_with_amounts(
            invoice_id,
            gross_amount,
            supplier_invoice_number=number,
            payment_date=payment_date,
        )

    duplicate_payments = [
        make_payment(1, "a-1", 10),
        make_payment(2, "A1", 10),
        make_payment(2, "A1", 10),
        make_payment(3, "A/1", 10, "2025-03-01"),
    ]
    non_duplicates = [
        make_payment(4, "A1", 10, None),
        make_payment(5, "A1", 11),
        make_payment(6, "-", 10),
        make_payment(7, "-", 10),
        make_payment(8, "C", -1),
        make_payment(9, "C", -1),
    ]
    result_df = duplicates.duplicate_erp_payments(
        spark, source(**make_invoice_tables([], duplicate_payments + non_duplicates))
    )
    assert rows_of(result_df) == [(50, "A1", "EUR", 10, 3, 1, datetime(2025, 3, 1), 20)]
