"""Tests for claims, clearing, valuation, payment runs and the star schema on hand-written rows. Accounts are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from crewledger import Store
from crewledger.jobs import claims, clearing, payment_run, star_schema, valuation
from tests.messy import IBANS
from tests.rows import (
    APPROVED,
    HR_RECORD_CODES,
    PAID,
    REJECTED,
    STATUSES,
    BUSINESS_UNITS,
    make_erp_row_with_amounts,
    make_erp_row,
    entered,
    make_invoice_tables,
    make_log_row,
    make_hr_record_tables,
    make_profiles,
    make_supplier_sync_row,
)
from tests.support import with_sequential_ids, rows_of


def make_claim(invoice_id, gross, net=None, currency="EUR"):
    return {
        "portal_invoice_id": invoice_id,
        "currency_id": currency,
        "claimed_net": net,
        "claimed_gross": gross,
    }


def test_claim_gets_first_applicable_verdict_with_one_cent_tolerance(
    spark, source, output
):
    claim_rows = [
        make_claim(1, "12.01", "9.99", " eur "),
        make_claim(2, "12.0101", 10),
        make_claim(3, 15, 13),
        make_claim(4, 12, 10, "USD"),
        make_claim(5, 12, None, "USD"),
        make_claim(7, 12, 10),
    ]
    erp_rows = [
        make_erp_row_with_amounts(2, 99, 99, supplier_invoice_number="N1"),
        make_erp_row_with_amounts(1, 12, 10),
    ]
    source_dir = source(
        **make_invoice_tables(
            [*[entered("N1")] * 6, entered("n1"), entered("N1", is_draft=1)], erp_rows
        ),
        portal_claims=claim_rows * 2,
    )
    for _ in range(2):
        result_df = claims.claimed_amount_reconciliation(spark, source_dir, output)
    assert rows_of(
        result_df, "portal_invoice_id", "invoice_id", "verdict", "gross_difference"
    ) == [
        (1, 1, "agrees", Decimal("0.01")),
        (2, 1, "gross_differs", Decimal("0.0101")),
        (3, 1, "net_differs", 3),
        (4, 1, "currency_differs", None),
        (5, 1, "incomplete", None),
        (6, 1, "no_claim", None),
        (7, None, "not_booked", None),
    ]
    summary = rows_of(Store(spark, output).read(claims.CLAIM_SUMMARY))
    assert len(summary) == 7 and ("EUR", "net_differs", 1, 3) in summary


def test_clearing_applies_rules_in_order_and_skips_ambiguous_amounts(
    spark, source, output
):
    portal_rows = [
        *[entered("A", erp_technical_invoice_id=3)] * 3,
        entered("X", erp_technical_invoice_id=3),
        *[entered(None, "2025-01-01 23:00")] * 3,
        entered(None, "2025-01-05"),
    ]
    erp_rows = [
        *[make_erp_row("A", 2), make_erp_row("A", 1), make_erp_row("B", 3)],
        make_erp_row_with_amounts(4, 10, received_date="2025-01-15 23:59"),
        make_erp_row_with_amounts(5, 20, received_date="2025-01-16"),
        make_erp_row_with_amounts(6, 30, received_date="2025-01-06"),
    ]
    source_dir = source(
        **make_invoice_tables(portal_rows, erp_rows),
        portal_claims=[
            make_claim(5, 10),
            make_claim(6, 20),
            make_claim(7, 30),
            make_claim(8, 30),
        ],
    )
    assert rows_of(clearing.one_to_one_invoice_clearing(spark, source_dir, output)) == [
        (None, 5, "erp_only"),
        (None, 6, "erp_only"),
        (1, 1, "number"),
        (2, 2, "number"),
        (3, 3, "technical_id"),
        (4, None, "portal_only"),
        (5, 4, "amount"),
        *[(invoice_id, None, "portal_only") for invoice_id in (6, 7, 8)],
    ]
    expected_counts = {
        "pairs": {"number": 2, "technical_id": 1, "amount": 1},
        "open_items": 6,
    }
    assert Store(spark, output).notes[clearing.CLEARED] == expected_counts


def test_valuation_uses_latest_positive_exchange_rate_regardless_of_age(
    spark, source, output
):
    quotes = [
        ("2025-01-01", 9),
        ("2025-01-01", 2),
        ("2025-02-01", 0),
        ("2025-03-01 12:00", 4),
        ("2026-01-02", 5),
    ]
    rates = [
        {"currency_id": "USD", "rate_date": day, "units_per_euro": units}
        for day, units in quotes
    ]
    erp_rows = [
        make_erp_row_with_amounts(
            1,
            100,
            currency_id="USD",
            received_date="2025-01-01",
            payment_date="2025-03-01 11:59",
        ),
        make_erp_row_with_amounts(
            2, -100, currency_id="USD", received_date="2025-01-31"
        ),
        make_erp_row_with_amounts(
            3,
            100,
            currency_id="USD",
            received_date="2024-12-31",
            payment_date="2030-01-01",
        ),
        make_erp_row_with_amounts(
            4, 100, currency_id="USD", received_date="2025-01-09", status_code=PAID
        ),
        make_erp_row_with_amounts(5, 100, status_code=PAID),
        make_erp_row_with_amounts(6, 100, status_code=REJECTED),
    ]
    source_dir = source(
        **make_invoice_tables([], erp_rows),
        exchange_rates=with_sequential_ids("rate_key", *rates),
        lookups=STATUSES,
    )
    result_df = valuation.euro_spend_valuation(spark, source_dir, output)
    assert rows_of(
        result_df,
        "invoice_id",
        "is_paid",
        "booked_eur",
        "valued_eur",
        "exchange_loss_eur",
    ) == [
        (1, 1, 50, 50, 0),
        (2, 0, -50, -25, 25),
        (3, 1, None, 20, None),
        (4, 1, 50, None, None),
        (5, 1, 100, 100, 0),
    ]
    store = Store(spark, output)
    assert store.notes[valuation.VALUED] == {"row_count": 5, "not_valued": 2}
    assert (date(2025, 1, 1), 1, 2, 1, 100, 50, 0) in rows_of(
        store.read(valuation.MONTHLY_TOTALS)
    )


def test_payment_is_held_on_first_failed_check_or_released_with_its_invoices(
    spark, source, output
):
    ready_ids = (1, 2)
    valid_iban = IBANS[1]
    invalid_iban = IBANS[3]
    log_rows = [
        *[
            make_supplier_sync_row(10 * min(person, 5), freelancer_id=person)
            for person in range(1, 7)
        ],
        *[make_log_row("terms", person, is_accepted=1) for person in ready_ids],
        *[
            make_log_row("compliance_docs", person, category_code=code, is_disabled=0)
            for person in ready_ids
            for code in (5, 20)
        ],
    ]
    payables = [
        (10, "EUR", 7),
        (10, "EUR", -2),
        (10, "USD", 0),
        (10, "CHF", None),
        (10, None, 1),
    ]
    payables += [(supplier_id, "EUR", 1) for supplier_id in (20, 30, 40, 50, None)]
    erp_rows = [
        make_erp_row_with_amounts(
            invoice_id,
            row[2],
            supplier_id=row[0],
            currency_id=row[1],
            status_code=APPROVED,
        )
        for invoice_id, row in enumerate(payables)
    ]
    source_dir = source(
        **make_invoice_tables(
            [],
            [
                *erp_rows,
                erp_rows[0] | {"invoice_id": 90, "payment_date": "2025-01-01"},
                make_erp_row_with_amounts(91, 1, supplier_id=10),
            ],
            log_rows,
        ),
        **make_hr_record_tables(
            [(1, {"iban": valid_iban}), (2, {"iban": invalid_iban})],
            [(person, {"street_line": "1 Lane"}) for person in ready_ids],
        ),
        worker_profiles=make_profiles(
            *[{"freelancer_id": person} for person in (1, 1, 2, 3, 5)]
        ),
        business_units=BUSINESS_UNITS,
        lookups=STATUSES + HR_RECORD_CODES,
    )
    result_df = payment_run.payment_run_screening(spark, source_dir, output)
    assert rows_of(
        result_df,
        "supplier_id",
        "currency_id",
        "amount_gross",
        "freelancer_id",
        "iban",
        "decision",
    ) == [
        (None, "EUR", 1, None, None, "no_payee"),
        (10, None, 1, 1, valid_iban, "incomplete"),
        (10, "CHF", 0, 1, valid_iban, "incomplete"),
        (10, "EUR", 5, 1, valid_iban, "release"),
        (10, "USD", 0, 1, valid_iban, "nothing_owed"),
        (20, "EUR", 1, 2, invalid_iban, "bad_iban"),
        (30, "EUR", 1, 3, None, "not_ready"),
        (40, "EUR", 1, 4, None, "out_of_scope"),
        (50, "EUR", 1, None, None, "several_payees"),
    ]
    store = Store(spark, output)
    assert rows_of(store.read(payment_run.RELEASED_INVOICES), "invoice_id") == [
        (0,),
        (1,),
    ]
    assert store.notes[payment_run.RELEASED] == {
        "released": 1,
        "invoices": 2,
        "held": 8,
    }


def test_star_schema_keeps_all_invoices_without_double_counting_amounts(
    spark, source, output
):
    portal_rows = [
        entered("N1", invoice_date="2025-01-30 10:00"),
        entered("N1", invoice_date="2025-02-02"),
        entered("N2"),
        {},
    ]
    erp_rows = [
        make_erp_row_with_amounts(1, 9),
        make_erp_row_with_amounts(1, 10, status_code=PAID),
        make_erp_row_with_amounts(2, 5, active=0),
    ]
    profiles = make_profiles({}, {}, {"freelancer_id": None})
    source_dir = source(
        **make_invoice_tables(portal_rows, erp_rows),
        worker_profiles=profiles,
        business_units=BUSINESS_UNITS * 2,
        lookups=STATUSES * 2,
    )
    assert rows_of(star_schema.reporting_star_schema(spark, source_dir, output)) == [
        (1, 2, "EUR", 10, 1, "EU_FR", "Paid", date(2025, 1, 30), date(2025, 1, 1)),
        (2, 2, "EUR", None, 1, "EU_FR", "Paid", date(2025, 2, 2), date(2025, 2, 1)),
        (3, None, None, None, 1, "EU_FR", "Unknown", None, None),
        (4, None, None, None, None, "Unknown", "Unknown", None, None),
    ]
    store = Store(spark, output)
    calendar_df = store.read("dim_calendar")
    assert calendar_df.count() == 4 + 1
    for invalid_df, member_count in (
        (calendar_df.union(calendar_df), 2),
        (calendar_df.where("invoice_day IS NOT NULL"), 0),
    ):
        store.replace("dim_calendar", invalid_df)
        with pytest.raises(
            star_schema.ModelIntegrityError,
            match=f"dim_calendar has {member_count} members",
        ):
            star_schema.check_model(store)
