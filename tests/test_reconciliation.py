"""Tests for portal-to-ERP invoice matching on hand-written rows, and for incremental reconciliation refreshes."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from crewledger import Extract, Store
from crewledger.audits.amounts import credit_note_offsets, tax_rate_deviations
from crewledger.audits.grain import inflated_invoices, vanished_invoices
from crewledger.jobs.incremental import reconciliation_incremental_refresh
from crewledger.jobs.publish import RECONCILIATION
from crewledger.plans.portal import supplier_mapping
from crewledger.plans.reconciliation import (
    invoice_reconciliation_as_of,
    invoice_reconciliation_collated,
    build_reconciliation_rows,
)
from tests.rows import (
    EARLY,
    LATE,
    make_erp_row,
    make_code_lists,
    entered,
    make_invoice_tables,
    make_supplier_sync_row,
)
from tests.support import (
    assert_matches_reference_sql,
    interrupted,
    with_sequential_ids,
    rows_of,
)


def test_mapping_takes_max_supplier_id_and_dates_independently(spark, source):
    syncs = [
        make_supplier_sync_row(60, "2024-01-01", updated_date="2025-06-01"),
        make_supplier_sync_row(50, "2025-01-01"),
        make_supplier_sync_row(None, None),
    ]
    mapping_df = supplier_mapping(
        spark, source(portal_log=with_sequential_ids("log_id", *syncs))
    )
    assert rows_of(mapping_df) == [(1, 60, datetime(2025, 1, 1), datetime(2025, 6, 1))]


def test_keeps_active_and_unmatched_invoices_and_drops_superseded(spark, source):
    erp_rows = [
        make_erp_row("active", 1, active=0),
        make_erp_row("active", 1),
        make_erp_row("twice active", 2),
        make_erp_row("twice active", 2),
        make_erp_row("superseded", 3, active=0),
        make_erp_row("unflagged", 4, active=None),
        make_erp_row("without id", None, active=0),
        make_erp_row("other supplier", 5, supplier_id=51),
        make_erp_row(None, 6),
    ]
    invoice_numbers = dict.fromkeys(row["supplier_invoice_number"] for row in erp_rows)
    source_dir = source(**make_invoice_tables(map(entered, invoice_numbers), erp_rows))

    assert rows_of(
        build_reconciliation_rows(Extract(spark, source_dir)),
        "erp_invoice_number",
        "is_erp_record_active",
    ) == [
        (None, None),
        ("active", 1),
        ("other supplier", None),
        ("twice active", 1),
        ("twice active", 1),
        ("without id", 0),
    ]
    assert rows_of(vanished_invoices(spark, source_dir), "erp_invoice_number") == [
        ("superseded",),
        ("unflagged",),
    ]


def test_status_lookup_uses_only_invoice_codes_and_fans_out_on_duplicates(
    spark, source
):
    source_dir = source(
        **make_invoice_tables(
            [entered("A"), entered("B")],
            [make_erp_row("A", 1, status_code=8), make_erp_row("B", 2, status_code=9)],
        ),
        lookups=make_code_lists(
            t_ord_invoice=[(8, "On hold"), (8, "Blocked")], t_ord_order=[(9, "Ordered")]
        ),
    )
    rows = rows_of(
        build_reconciliation_rows(Extract(spark, source_dir)),
        "erp_invoice_number",
        "erp_status_label",
    )
    assert rows == [("A", "Blocked"), ("A", "On hold"), ("B", None)]


def test_collated_match_ignores_case_and_trailing_spaces_only(spark, source):
    portal_rows = map(entered, ["é-1  ", " É-1", "E-1", "É1", "É-1\t", ""])
    result_df = invoice_reconciliation_collated(
        spark,
        source(
            **make_invoice_tables(
                portal_rows, [make_erp_row("É-1", 1), make_erp_row("  ", 2)]
            )
        ),
    )
    assert rows_of(
        result_df.where("is_erp_record_active = 1"), "erp_invoice_number"
    ) == [("",), ("é-1  ",)]
    assert result_df.count() == 6


def test_as_of_reconciliation_uses_rows_before_close_regardless_of_active_flag(
    spark, source
):
    erp_rows = [
        make_erp_row("A", 1, active=0, status_code=1),
        make_erp_row("A", 1, status_code=5, valid_from="2025-03-01"),
    ]
    source_dir = source(
        **make_invoice_tables(
            [entered("A"), entered("B", "2025-03-01")],
            erp_rows,
            [make_supplier_sync_row(50), make_supplier_sync_row(60, "2025-03-01")],
        )
    )
    result_df = invoice_reconciliation_as_of(spark, source_dir, close="2025-03-01")
    assert rows_of(
        result_df, "portal_invoice_id", "mapped_supplier_id", "erp_status_code"
    ) == [(1, 50, 1)]


def test_grain_audits_account_for_all_duplicated_and_dropped_rows(spark, messy):
    src = Extract(spark, messy)
    output_counts = Counter(
        rows_of(build_reconciliation_rows(src), "portal_invoice_id")
    )
    source_keys = set(rows_of(src["portal_invoices"], "portal_invoice_id"))

    assert (
        set(rows_of(vanished_invoices(spark, src), "portal_invoice_id"))
        == source_keys - output_counts.keys()
    )
    duplicates = rows_of(
        inflated_invoices(spark, src), "portal_invoice_id", "result_rows"
    )
    assert duplicates == sorted(
        (*key, count) for key, count in output_counts.items() if count > 1
    )


def test_credit_notes_offset_invoices_one_to_one(spark, source):
    amounts = [
        ("100", EARLY),
        ("100", None),
        ("-100", None),
        ("-100", None),
        ("-100", None),
        ("-7", None),
    ]
    erp_rows = [
        make_erp_row("A", i, total_amount_incl_tax=amount, payment_date=paid_at)
        for i, (amount, paid_at) in enumerate(amounts)
    ]
    offsets_df = credit_note_offsets(spark, source(**make_invoice_tables([], erp_rows)))
    assert rows_of(offsets_df, "credit_note_id", "cancelled_invoice_id", "finding") == [
        (2, 1, "offset"),
        (3, 0, "refund_due"),
        (4, None, "no_invoice"),
        (5, None, "no_invoice"),
    ]


def test_tax_is_compared_with_the_suppliers_most_frequent_rate(spark, source):
    amounts = [
        ("100", "120"),
        ("33.33", "40"),
        ("-50", "-60"),
        ("100", "80"),
        ("0", "5"),
        ("100", None),
    ]
    erp_rows = [
        make_erp_row("A", i, total_amount_excl_tax=net, total_amount_incl_tax=gross)
        for i, (net, gross) in enumerate(amounts)
    ]
    deviations_df = tax_rate_deviations(
        spark, source(**make_invoice_tables([], erp_rows))
    )
    assert rows_of(deviations_df, "amount_gross", "tax_percent", "usual_percent") == [
        (5, None, 20),
        (80, -20, 20),
    ]


def test_refresh_inserts_updates_and_deletes(spark, source, output):
    portal_rows = [
        entered("same"),
        entered("booked late"),
        entered("superseded late"),
        entered("new", LATE),
    ]
    erp_rows = [
        make_erp_row("booked late", 1, valid_from=LATE),
        make_erp_row("superseded late", 2, active=0, valid_from=LATE),
    ]
    source_dir = source(**make_invoice_tables(portal_rows, erp_rows))

    changes_df = reconciliation_incremental_refresh(spark, source_dir, output)
    assert rows_of(changes_df) == [
        (2, "update", 1, 1),
        (3, "delete", 1, 0),
        (4, "insert", 0, 1),
    ]
    assert_matches_reference_sql(
        Store(spark, output).read(RECONCILIATION), "invoice_reconciliation", source_dir
    )


def test_refresh_recovers_from_interruption_matches_full_run_and_is_idempotent(
    spark, messy, output
):
    with interrupted("commit", lambda store: store.version == 1):
        reconciliation_incremental_refresh(spark, messy, output)
    assert (
        Store(spark, output)
        .read(RECONCILIATION)
        .where("portal_created_date >= '2025-07-01'")
        .isEmpty()
    )

    changes_df = reconciliation_incremental_refresh(spark, messy, output)
    assert_matches_reference_sql(
        changes_df, "reconciliation_incremental_refresh", messy
    )
    assert reconciliation_incremental_refresh(spark, messy, output).isEmpty()
    assert_matches_reference_sql(
        Store(spark, output).read(RECONCILIATION), "invoice_reconciliation", messy
    )
