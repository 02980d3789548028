"""Tests for tax checks, credit note matching and freelancer statements, using hand-written rows."""

from __future__ import annotations

from crewledger.audits.amounts import credit_note_offsets, tax_rate_deviations
from crewledger.reports.payables import freelancer_statement
from tests.rows import (
    CANCELLED,
    PAID,
    REJECTED,
    STATUSES,
    make_erp_row_with_amounts,
    entered,
    make_invoice_tables,
)
from tests.support import rows_of


def test_reports_invalid_tax_with_or_without_baseline_rate(spark, source):
    erp_rows = [
        *[make_erp_row_with_amounts(invoice_id, 121, 100) for invoice_id in (1, 2, 3)],
        make_erp_row_with_amounts(4, -121, -100),
        make_erp_row_with_amounts(5, 110, 100),
        make_erp_row_with_amounts(6, "99.99", 100, supplier_id=51),
        make_erp_row_with_amounts(7, -90, -100, supplier_id=None),
        make_erp_row_with_amounts(8, 5, 0),
        make_erp_row_with_amounts(9, 110, 100, supplier_id=52),
        make_erp_row_with_amounts(10, None, 100),
    ]
    deviations_df = tax_rate_deviations(
        spark, source(**make_invoice_tables([], erp_rows))
    )
    assert rows_of(
        deviations_df, "invoice_id", "tax_percent", "usual_percent", "finding"
    ) == [
        (5, 10, 21, "unusual_rate"),
        (6, 0, None, "gross_below_net"),
        (7, -10, None, "gross_below_net"),
        (8, None, 21, "tax_without_net"),
    ]


def test_credit_note_offsets_latest_prior_invoice_with_same_amount(spark, source):
    erp_rows = [
        make_erp_row_with_amounts(1, -100, received_date="2024-12-01"),
        make_erp_row_with_amounts(2, 100, received_date="2025-01-01", status_code=PAID),
        make_erp_row_with_amounts(
            3, 100, received_date="2025-02-01", payment_date="2025-02-20"
        ),
        make_erp_row_with_amounts(4, 100, received_date="2025-03-01"),
        make_erp_row_with_amounts(
            5, 100, received_date="2025-03-02", status_code=REJECTED
        ),
        make_erp_row_with_amounts(
            6, -100, received_date="2025-03-03", status_code=CANCELLED
        ),
        make_erp_row_with_amounts(7, -100, received_date="2025-03-04"),
        make_erp_row_with_amounts(
            8, -100, received_date="2025-03-05", payment_date="2025-03-09"
        ),
        make_erp_row_with_amounts(9, -100, received_date="2025-04-01"),
        make_erp_row_with_amounts(10, 100, received_date="2025-04-01"),
        make_erp_row_with_amounts(11, -100, received_date="2025-04-02"),
        make_erp_row_with_amounts(12, -100, received_date="2025-04-03"),
        make_erp_row_with_amounts(13, 100, received_date="2025-05-01"),
        make_erp_row_with_amounts(14, -100, valid_from=None),
    ]
    offsets_df = credit_note_offsets(
        spark, source(**make_invoice_tables([], erp_rows), lookups=STATUSES)
    )
    assert rows_of(offsets_df, "credit_note_id", "cancelled_invoice_id", "finding") == [
        (1, None, "no_invoice"),
        (6, None, "void"),
        (7, 4, "offset"),
        (8, 3, "offset"),
        (9, 10, "offset"),
        (11, 2, "refund_due"),
        (12, None, "no_invoice"),
        (14, None, "no_invoice"),
    ]


def test_statement_counts_paid_status_without_payment_date_as_paid(spark, source):
    erp_rows = [
        make_erp_row_with_amounts(
            1, 1, payment_date="2025-02-01", status_code=REJECTED
        ),
        make_erp_row_with_amounts(2, 20, status_code=PAID),
        make_erp_row_with_amounts(3, 300, status_code=CANCELLED),
        make_erp_row_with_amounts(4, 4000),
        make_erp_row_with_amounts(5, 50_000),
    ]
    source_dir = source(
        **make_invoice_tables(
            [entered(f"N{number}") for number in (1, 2, 3, 4, 4)], erp_rows
        ),
        lookups=STATUSES,
    )
    columns = (
        "invoices",
        "open_invoices",
        "amount_paid",
        "amount_open",
        "amount_closed_unpaid",
    )
    assert rows_of(freelancer_statement(spark, source_dir), *columns) == [
        (4, 1, 21, 4000, 300)
    ]
