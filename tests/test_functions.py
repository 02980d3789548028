"""Compare column expressions with plain Python results. All account numbers are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from random import Random
from string import ascii_uppercase, digits

import pytest
from pyspark.sql.functions import lit

from crewledger.audits.banking import iban_validation
from crewledger.functions import dates, text
from tests.support import with_sequential_ids, rows_of


def evaluate_column(spark, column):
    return spark.sql("SELECT 1").select(column).first()[0]


@pytest.mark.parametrize(
    ("normal_form", "given", "expected"),
    [
        (text.folded, "  ΝΙΚΟΣ İL\t", "νικοσ il\t"),
        (text.collation_key, " É-1  ", " é-1"),
        (text.alphanumeric_key, "inv/ß-é 0٣7", "INV07"),
        (text.alphanumeric_key, "--", None),
        (text.spelling_key, "Žofie d'Été-2", "zofiedete2"),
        (text.spelling_key, "O'Brien 2", "obrien2"),
        (text.spelling_key, "請求 ", "請求"),
        (text.is_blank, "  ", True),
        (text.is_blank, "\n", False),
        (text.is_blank, None, True),
    ],
)
def test_text_normalization(spark, normal_form, given, expected):
    assert evaluate_column(spark, normal_form(lit(given).cast("string"))) == expected


def test_calendar_days_and_elapsed_time_ignore_daylight_saving(spark):
    start = dates.timestamp_literal("2025-03-29 23:59:59.999999")
    end = dates.timestamp_literal("2025-03-30 04:00:00")
    assert evaluate_column(spark, dates.days_between(start, end)) == 1
    assert evaluate_column(spark, dates.seconds_between(start, end)) == Decimal(
        "14400.000001"
    )
    assert evaluate_column(
        spark, dates.month_from_number(dates.month_number(end) + 10)
    ) == date(2026, 1, 1)


def test_validates_iban_check_digits_for_all_lengths(spark, source):
    rng, cases = Random(0), [
        (None, "missing"),
        ("  ", "missing"),
        ("XA58", "bad_format"),
    ]
    for length in range(10, 32):
        account = "".join(rng.choices(ascii_uppercase + digits, k=length))
        checksum = (
            98 - int("".join(str(int(char, 36)) for char in f"{account}XZ00")) % 97
        )
        correct_verdict, corrupted_verdict = (
            ("valid", "bad_checksum")
            if 11 <= length <= 30
            else ("bad_format", "bad_format")
        )
        cases += [
            (f"xz{checksum:02d} {account}", correct_verdict),
            (f"XZ{checksum + 1:02d}{account}", corrupted_verdict),
        ]
        cases += [(f"XZ{checksum:02d}{account}\n", "bad_format")]
    source_dir = source(
        bank_details=with_sequential_ids(
            "bank_information_id", *[{"iban": iban} for iban, _ in cases]
        )
    )
    verdicts = rows_of(
        iban_validation(spark, source_dir), "bank_information_id", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == [verdict for _, verdict in cases]
