"""Text expressions. "Whitespace" always means Unicode whitespace, including non-breaking spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear when the text contains long runs of inner whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"

_INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
_INTEGER_OR_WHOLE_FLOAT_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)(?:\.0)?\s*+\z"
_DECIMAL_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++(?:\.[0-9]++)?)\s*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. ``trim`` would only remove ASCII spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return text.rlike(r"(?U)\S")


def clean_code(code: Column) -> Column:
    """Strip a code for comparison. It is otherwise unchanged, so "01" does not equal "1".

    Nearly every code is a single character, so single-byte values are returned as is, skipping the regex.
    """
    return F.when(F.octet_length(code) == 1, code).otherwise(strip(code))


def is_flag_set(code: Column) -> Column:
    """Return whether a yes/no code is "1" (yes). Any other value, including null, is false."""
    return clean_code(code).eqNullSafe("1")


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(
        text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast(data_type)
    )


def parse_int(text: Column, allow_point_zero: bool = False) -> Column:
    """Parse the stripped text as a 32-bit integer, or return null. ``allow_point_zero`` accepts "6.0" as 6."""
    pattern = _INTEGER_OR_WHOLE_FLOAT_PATTERN if allow_point_zero else _INTEGER_PATTERN
    is_single_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return F.when(is_single_digit, text.try_cast("int")).otherwise(
        _parse_number(text, pattern, "int")
    )


def parse_decimal(text: Column) -> Column:
    """Parse the stripped text as a plain decimal, or return null. "1e3" and "NaN" are rejected."""
    return _parse_number(text, _DECIMAL_PATTERN, "double")


def tokens(text: Column) -> Column:
    """Split the text into uppercase alphanumeric tokens, in order."""
    return F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
