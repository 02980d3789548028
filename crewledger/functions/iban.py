"""Format and checksum validation for international bank account numbers (IBAN, ISO 13616)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    replace,
    substr,
    substring,
    translate,
    when,
)

from crewledger.functions.text import is_blank

# Country code, check digits and an account number of 11 to 30 characters.
IBAN_PATTERN = r"\A[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\z"

# The longest IBAN expands to fewer than 68 digits, which are split into four chunks that each fit in a long.
_CHUNKS, _CHUNK_DIGITS = 4, 17


def clean_iban(iban: Column | str) -> Column:
    """Remove spaces and uppercase ASCII letters. Invalid characters are kept so that they fail format validation."""
    return translate(iban, ascii_lowercase + " ", ascii_uppercase)


def iban_digits(normalized_iban: Column | str) -> Column:
    """Build the zero-padded checksum input: move the first four characters to the end and map A-Z to 10-35."""
    digits = concat(substr(normalized_iban, lit(5)), substring(normalized_iban, 1, 4))
    for value, letter in enumerate(ascii_uppercase, start=10):
        digits = replace(digits, lit(letter), lit(str(value)))
    return lpad(digits, _CHUNKS * _CHUNK_DIGITS, "0")


def has_valid_check_digits(digits: Column | str) -> Column:
    """Check that the output of ``iban_digits`` modulo 97 equals 1."""
    remainder = lit(0)
    for chunk_index in range(_CHUNKS):
        value = substring(
            digits, chunk_index * _CHUNK_DIGITS + 1, _CHUNK_DIGITS
        ).try_cast("long")
        remainder = (remainder * pow(10, _CHUNK_DIGITS, 97) + value) % 97
    return remainder == 1


def iban_validation_status(normalized_col: str, digits_col: str) -> Column:
    """Classify an IBAN as ``valid``, ``missing``, ``bad_format`` or ``bad_checksum``.

    The arguments name the columns produced by ``clean_iban`` and ``iban_digits``.
    """
    return (
        when(is_blank(normalized_col), "missing")
        .when(~col(normalized_col).rlike(IBAN_PATTERN), "bad_format")
        .when(~has_valid_check_digits(digits_col), "bad_checksum")
        .otherwise("valid")
    )
