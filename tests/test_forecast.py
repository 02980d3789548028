"""Compare the cash outflow forecast with actual payments."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from crewledger.models.forecast import cash_outflow_forecast
from tests.rows import PAID, STATUSES
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    with_sequential_ids,
    rows_of,
    get_sample_data_path,
)


def date_in_month(month_offset, day_of_month):
    """Return a datetime on the given day, ``month_offset`` months after January 2024."""
    return datetime(2024 + month_offset // 12, month_offset % 12 + 1, day_of_month)


def make_steady_state_tables(num_months):
    """Build tables for one freelancer whose monthly invoice of 100 is booked the next month and paid a month later."""
    log = [
        {
            "log_name": "erp_supplier",
            "freelancer_id": 1,
            "erp_supplier_id": 50,
            "created_date": date_in_month(0, 1),
        }
    ]
    portal = [{"freelancer_id": None}]
    erp = [
        {"invoice_id": -1, "valid_from": date_in_month(0, 1)},
        {"currency_id": "EUR"},
    ]
    for month in range(num_months):
        log.append(
            {
                "log_name": "timesheets",
                "freelancer_id": 1,
                "created_date": date_in_month(month, 20),
            }
        )
        dates = {
            "invoice_date": date_in_month(month, 28),
            "created_date": date_in_month(month + 1, 1),
        }
        portal.append({"freelancer_id": 1, "erp_invoice_number": str(month), **dates})
        invoice = {
            "invoice_id": month,
            "supplier_id": 50,
            "supplier_invoice_number": str(month),
            "currency_id": "EUR",
            "total_amount_incl_tax": 100,
            "received_date": date_in_month(month + 1, 2),
        }
        paid_at = date_in_month(month + 2, 2)
        erp += [
            invoice | {"valid_from": date_in_month(month + 1, 2)},
            invoice | {"valid_from": paid_at, "payment_date": paid_at},
        ]
    return {
        "portal_log": with_sequential_ids("log_id", *log) * 2,
        "portal_invoices": with_sequential_ids("portal_invoice_id", *portal) * 2,
        "erp_invoices": with_sequential_ids("history_key", *erp),
    }


def test_steady_state_forecast_is_exact_and_ignores_future_data(spark, source):
    forecast_df = cash_outflow_forecast(
        spark, source(**make_steady_state_tables(12)), "2025-01-01"
    )
    assert rows_of(forecast_df) == [
        ("EUR", date(2025, 1, 1), 100, 0, 0, 100),
        ("EUR", date(2025, 2, 1), 0, 100, 0, 100),
        ("EUR", date(2025, 3, 1), 0, 0, 100, 100),
    ]
    assert_same_rows(
        cash_outflow_forecast(
            spark, source(**make_steady_state_tables(20)), "2025-01-01"
        ),
        forecast_df,
    )


def compute_forecast_totals(spark, source, tables):
    """Return Q1 2025 forecast totals per currency for open invoices, unbilled work and future work."""
    forecast_df = cash_outflow_forecast(
        spark, source(**tables, lookups=STATUSES), "2025-01-01"
    )
    totals = rows_of(
        forecast_df.groupBy("currency_id").sum(
            "from_open_invoices", "from_unbilled_work", "from_future_work"
        )
    )
    return {
        currency: [round(float(amount), 1) for amount in amounts]
        for currency, *amounts in totals
    }


def test_excludes_unmapped_suppliers_and_keeps_null_currency(spark, source):
    tables = make_steady_state_tables(12)
    mapped_rows = [row | {"currency_id": None} for row in tables["erp_invoices"]]
    unmapped_rows = [
        row | {"supplier_id": 99, "invoice_id": 100 + row["invoice_id"]}
        for row in tables["erp_invoices"][2:]
    ]
    erp = [
        row | {"history_key": key}
        for key, row in enumerate(mapped_rows + unmapped_rows)
    ]
    assert compute_forecast_totals(spark, source, tables | {"erp_invoices": erp}) == {
        None: [100, 100, 100]
    }


def test_paid_status_without_payment_date_counts_as_payment(spark, source):
    tables = make_steady_state_tables(12)
    undated_payment = {"payment_date": None, "status_code": PAID}
    erp = [
        row | undated_payment if "payment_date" in row else row
        for row in tables["erp_invoices"]
    ]
    assert compute_forecast_totals(spark, source, tables | {"erp_invoices": erp}) == {
        "EUR": [100, 100, 100]
    }


def test_new_freelancer_unbilled_month_uses_overall_average(spark, source):
    tables = make_steady_state_tables(12)
    tables["portal_log"].append(
        {
            "log_id": 99,
            "log_name": "timesheets",
            "freelancer_id": 2,
            "created_date": date_in_month(11, 5),
        }
    )
    assert compute_forecast_totals(spark, source, tables) == {"EUR": [100, 200, 100]}


def test_aged_unbilled_work_is_weighted_by_historical_booking_rate(spark, source):
    """Work from month -30 was booked after 30 months, in its 25th month in the oldest age bucket.

    Work from month -32 is still unbilled after 38 months in that bucket. Neither was booked immediately,
    so the booking probability for last month's work is 11/13.
    """
    tables = make_steady_state_tables(12)
    for log_id, month in ((98, -32), (99, -30)):
        tables["portal_log"].append(
            tables["portal_log"][1]
            | {"log_id": log_id, "created_date": date_in_month(month, 5)}
        )
    late_invoice = {
        "portal_invoice_id": 99,
        "erp_invoice_number": "late",
        "invoice_date": date_in_month(-30, 9),
    }
    tables["portal_invoices"].append(tables["portal_invoices"][1] | late_invoice)
    dates = {
        "received_date": date_in_month(0, 2),
        "valid_from": date_in_month(1, 2),
        "payment_date": date_in_month(1, 2),
    }
    booking = {
        "history_key": 99,
        "invoice_id": 99,
        "supplier_invoice_number": "late",
        **dates,
    }
    tables["erp_invoices"].append(tables["erp_invoices"][2] | booking)
    assert compute_forecast_totals(spark, source, tables) == {
        "EUR": [100, round(100 * 11 / 13 + 100 / (25 + 38), 1), 100]
    }


def test_quarterly_backtest_is_within_twenty_percent_for_high_volume_currencies(spark):
    source_dir = get_sample_data_path("sf0.1")
    quarter = date(2025, 7, 1)
    forecast_df = cash_outflow_forecast(spark, source_dir, quarter)
    predicted = dict(
        rows_of(forecast_df.groupBy("currency_id").sum("expected_payments"))
    )
    payments = rows_of(run_reference_sql("quarterly_payments", source_dir))
    actuals = {
        currency: amount
        for currency, start, invoice_count, amount in payments
        if start == quarter and invoice_count >= 200
    }

    assert len(actuals) >= 3
    for currency, amount in actuals.items():
        assert float(predicted[currency]) == pytest.approx(float(amount), rel=0.2)


def test_messy_data_yields_one_complete_row_per_currency_and_month(at_scale, messy):
    rows = rows_of(cash_outflow_forecast(at_scale, messy))
    assert rows and len({row[:2] for row in rows}) == len(rows)
    assert all(None not in row[1:] and sum(row[2:5]) == row[5] for row in rows)
