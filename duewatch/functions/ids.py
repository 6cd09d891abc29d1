"""Validation and normalization of user-entered UUIDs and tax numbers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.text import strip

_UUID_GROUPS = [f"([0-9a-fA-F]{{{digits}}})" for digits in (8, 4, 4, 4, 12)]
_UNHYPHENATED_UUID_PATTERN = r"\A" + "".join(_UUID_GROUPS) + r"\z"
_HYPHENATED_UUID_PATTERN = r"\A" + "-".join(_UUID_GROUPS) + r"\z"


def is_uuid(text: Column) -> Column:
    """Check whether the string is a UUID in hyphenated 8-4-4-4-12 format."""
    return text.rlike(_HYPHENATED_UUID_PATTERN)


def normalize_uuid(text: Column) -> Column:
    """Format a string containing exactly 32 hex digits as a UUID; otherwise just trim it.

    Case is preserved, and null becomes the empty string.
    """
    digits = F.regexp_replace(text, "[^0-9a-fA-F]+", "")
    return F.coalesce(
        F.when(F.length(digits) == 32, _hyphenate(digits)), strip(text), F.lit("")
    )


def cast_uuid(text: Column) -> Column:
    """Convert to the lowercase, hyphenated value a UUID column would store; null if invalid."""
    hyphenated = _hyphenate(text)
    return F.when(is_uuid(hyphenated), _ascii_lower(hyphenated))


def normalize_id_for_matching(text: Column) -> Column:
    """Remove hyphens and lowercase ASCII letters so that differently formatted ids match."""
    return _ascii_lower(F.replace(text, F.lit("-")))


def tax_number(document: Column | str) -> Column:
    """Extract a tax document's digits; null for placeholders (no digits or one repeated digit)."""
    digits = F.regexp_replace(document, "[^0-9]+", "")
    return F.when(F.replace(digits, F.left(digits, F.lit(1))) != "", digits)


def _hyphenate(text: Column) -> Column:
    return F.regexp_replace(text, _UNHYPHENATED_UUID_PATTERN, "$1-$2-$3-$4-$5")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
