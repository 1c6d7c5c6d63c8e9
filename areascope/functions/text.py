"""Helpers for regex validation, name normalization and ordinal formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only numeric formats accepted in input data: no exponent, plus sign, unit or decimal comma.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"\A-?[0-9]{1,18}\z"
POSTAL_CODE = r"\A[0-9]{1,18}\z"


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return `text` if it matches `pattern`, otherwise null."""
    return F.when(text.rlike(pattern), text)


def to_postal_code(text: Column) -> Column:
    """Parse a postal code of up to 18 digits as a bigint, or return null if invalid. Leading zeros are lost."""
    return null_unless_matches(text, POSTAL_CODE).try_cast("bigint")


def words(text: Column) -> Column:
    """Split text on spaces and drop empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def normalize_case(text: Column) -> Column:
    """Trim and lowercase text. Internal spacing, accents and Unicode form are not normalized."""
    return F.lower(F.trim(text))


def normalize_name(text: Column) -> Column:
    """Collapse repeated spaces and apply `normalize_case`."""
    return normalize_case(F.regexp_replace(text, " {2,}", " "))


def escape_replacement(text: Column) -> Column:
    """Escape text for use as a literal replacement in `regexp_replace`."""
    return F.regexp_replace(text, r"[\\$]", r"\\$0")


def ordinal(number: int) -> str:
    """Format a number as an English ordinal, e.g. 1st, 2nd, 3rd, 4th, 11th, 21st."""
    if 11 <= number % 100 <= 13:
        return f"{number}th"
    return str(number) + {1: "st", 2: "nd", 3: "rd"}.get(number % 10, "th")
