"""Test ingestion of the ERP CSV export. All records are synthetic, and some are intentionally malformed."""

from __future__ import annotations

from itertools import product

import pytest

from crewledger import Store
from crewledger.jobs.landing import LANDED, QUARANTINE, load_erp_export
from crewledger.sources.delimited import read_delimited
from crewledger.sources.schemas import SCHEMAS
from tests.messy import generate_messy_tables
from tests.support import make_arrow_table, assert_same_rows, rows_of

COLUMNS = SCHEMAS["erp_invoices"].names


def make_csv_record(**values):
    fields = [values.get(column) for column in COLUMNS]
    return ",".join(
        "" if value is None else '"' + str(value).replace('"', '""') + '"'
        for value in fields
    )


def write_csv_export(path, *records, header=",".join(COLUMNS), line_end="\n"):
    path.write_bytes(line_end.join([header, *records, ""]).encode())


def test_values_round_trip_and_overlapping_exports_are_deduplicated(
    spark, tmp_path, output
):
    rows = generate_messy_tables(seed=3)["erp_invoices"]
    records = [make_csv_record(**row) for row in rows]
    write_csv_export(tmp_path / "first.csv", *records[:300])
    write_csv_export(tmp_path / "second.csv", *records[200:500])
    load_erp_export(spark, str(tmp_path), output)
    write_csv_export(tmp_path / "third.csv", *records[400:])
    load_erp_export(spark, str(tmp_path), output)

    store = Store(spark, output)
    assert_same_rows(store.read(LANDED), make_arrow_table("erp_invoices", rows))
    assert store.read(QUARANTINE).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_special_character_combinations_round_trip(spark, tmp_path, line_end):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('\0\r\n"\\ ,a\ufeff', repeat=length)
    ]
    records = [
        make_csv_record(history_key=key, rejection_reason=text)
        for key, text in enumerate(texts)
    ]
    write_csv_export(tmp_path / "special.csv", *records, line_end=line_end)
    loaded_df = read_delimited(
        spark, str(tmp_path), SCHEMAS["erp_invoices"], line_end=line_end
    )
    assert rows_of(loaded_df, "history_key", "rejection_reason", "problems") == [
        (*row, None) for row in enumerate(texts)
    ]


def test_malformed_records_are_quarantined_once_with_raw_text_until_corrected(
    spark, tmp_path, output
):
    write_csv_export(
        tmp_path / "faulty.csv",
        make_csv_record(history_key=1, total_amount_excl_tax="n/a"),
        make_csv_record(
            history_key=2, total_amount_excl_tax="1.00005", due_date="2025-02-30"
        ),
        make_csv_record(history_key=3, valid_from="2025-01-01 10:00:00+02:00"),
        make_csv_record(history_key=4) + ",surplus",
        make_csv_record(invoice_id=5),
    )
    load_erp_export(spark, str(tmp_path), output)
    write_csv_export(
        tmp_path / "corrected.csv",
        make_csv_record(history_key=1, total_amount_excl_tax="7"),
    )
    report_df = load_erp_export(spark, str(tmp_path), output)

    assert rows_of(
        report_df.where("load_status = 'loaded'"),
        "history_key",
        "total_amount_excl_tax",
    ) == [(1, 7)]
    assert rows_of(report_df.where("load_status = 'quarantined'"), "history_key") == [
        (None,),
        (2,),
        (3,),
        (4,),
    ]
    quarantine_df = Store(spark, output).read(QUARANTINE)
    assert rows_of(
        quarantine_df.select(
            "history_key", "problems", "original.total_amount_excl_tax"
        )
    ) == [
        (None, "history_key", None),
        (1, "total_amount_excl_tax", "n/a"),
        (2, "total_amount_excl_tax,due_date", "1.00005"),
        (3, "valid_from", None),
        (4, "field_count", None),
    ]


def test_conflicting_records_with_same_key_are_quarantined(spark, tmp_path, output):
    write_csv_export(
        tmp_path / "first.csv", make_csv_record(history_key=1, invoice_id=10)
    )
    load_erp_export(spark, str(tmp_path), output)
    key_invoice_pairs = [(1, 11), (2, 20), (2, 21), (3, 30), (3, 30)]
    write_csv_export(
        tmp_path / "second.csv",
        *[
            make_csv_record(history_key=key, invoice_id=invoice_id)
            for key, invoice_id in key_invoice_pairs
        ],
    )
    for _ in range(2):
        report_rows = rows_of(
            load_erp_export(spark, str(tmp_path), output),
            "history_key",
            "load_status",
            "invoice_id",
        )
        assert report_rows == [
            (1, "loaded", 10),
            (2, "quarantined", None),
            (3, "loaded", 30),
        ]
        quarantine_df = (
            Store(spark, output)
            .read(QUARANTINE)
            .select("problems", "original.invoice_id")
        )
        assert rows_of(quarantine_df) == [
            ("conflicting_record", invoice_id) for invoice_id in ("11", "20", "21")
        ]


def test_header_mismatch_fails_without_committing(spark, tmp_path, output):
    write_csv_export(
        tmp_path / "reordered.csv",
        make_csv_record(history_key=1),
        header=",".join(reversed(COLUMNS)),
    )
    with pytest.raises(Exception, match="header"):
        load_erp_export(spark, str(tmp_path), output)
    assert Store(spark, output).version == 0
