"""Column expressions shared by the operators."""

from tillroll.functions.text import (
    anchored_timestamp,
    is_missing,
    is_present_text,
    parse_decimal_text,
    parse_integral_text,
    parse_timestamp_text,
    strip_white_space,
)

__all__ = [
    "anchored_timestamp",
    "is_missing",
    "is_present_text",
    "parse_decimal_text",
    "parse_integral_text",
    "parse_timestamp_text",
    "strip_white_space",
]
