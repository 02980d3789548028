"""String normalization for comparing manually entered text."""

from __future__ import annotations

from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    translate,
    trim,
    upper,
    when,
)

# Java matches this character class several times faster than the equivalent ``[^A-Za-z0-9]``.
_NOT_ASCII_ALPHANUMERIC = r"\P{Alnum}+"

# Maps accented lowercase Latin letters to the base letter of their Unicode decomposition.
_UNACCENTED_LETTERS = {
    letter: normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and normalize("NFD", letter)[0].isascii()
}


def lower_case(text: Column | str) -> Column:
    """Lowercase each character independently of its context, as SQL databases do.

    Spark's ``lower`` alone turns a word-final Greek Σ into ς rather than σ, and a Turkish İ into two characters.
    """
    return lower(replace(replace(text, lit("Σ"), lit("σ")), lit("İ"), lit("i")))


def folded(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower_case(trim(text))


def collation_key(text: Column | str) -> Column:
    """Trim trailing spaces and convert to lowercase to emulate a case-insensitive SQL collation."""
    return lower_case(rtrim(text))


def alphanumeric_key(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, in uppercase. Return null if none remain."""
    return null_if_empty(upper(regexp_replace(text, _NOT_ASCII_ALPHANUMERIC, "")))


def spelling_key(text: Column | str) -> Column:
    """Keep only Unicode letters and digits, in lowercase and without Latin accents. Return null if none remain."""
    unaccented = translate(
        lower_case(text),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    unicode_key = regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")
    # The Unicode path is slow and most text is plain ASCII, so use a fast path for it.
    ascii_key = regexp_replace(lower(text), _NOT_ASCII_ALPHANUMERIC, "")
    return null_if_empty(
        when(octet_length(text) == length(text), ascii_key).otherwise(unicode_key)
    )


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def full_name(last_name: Column | str, first_name: Column | str) -> Column:
    """Concatenate last name and first name with a space. Return null if either is null."""
    return concat(last_name, lit(" "), first_name)
