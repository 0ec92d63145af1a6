"""String casting with stricter validation than Spark's built-in casts.

A plain cast accepts ``NaN``, ``1d`` or ``2020-1``, which would mask the malformed rows that validation
is meant to detect.
"""

from __future__ import annotations

from reelyard.functions.sql import literal

# Accepted string format for each supported type, excluding leading and trailing spaces.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
}


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or contains only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def is_close(a: str, b: str) -> str:
    """Check whether two doubles are equal within a relative tolerance of 1e-9, or are both null."""
    return (
        f"({a} <=> {b} OR (abs({a} - {b}) <= 1e-9 * least(abs({a}), abs({b}))) IS TRUE)"
    )


def is_finite(number: str) -> str:
    """Check that the number is neither infinite nor NaN. Null input returns null."""
    return f"(abs({number}) < double('inf'))"


def convert(text: str, sql_type: str) -> str:
    """Cast validated text to ``sql_type``. Blank input returns null."""
    return f"try_cast({text} AS {sql_type})"


def is_in_range(value: str, sql_type: str) -> str:
    """Check that a cast of well-formed text did not overflow or hit an invalid date such as 30 February."""
    return is_finite(value) if sql_type == "double" else f"({value} IS NOT NULL)"


def is_valid(text: str, sql_type: str) -> str:
    """Check whether the text is blank, or matches the type's format and is in range. Never returns null."""
    in_range = is_in_range(convert(text, sql_type), sql_type)
    pattern = literal(rf"\A *{TYPE_PATTERNS[sql_type]} *\z")
    return f"({is_blank(text)} OR ({text} RLIKE {pattern} AND {in_range}))"


def number_or_default(text: str, default: float) -> str:
    """Cast the text to a double, falling back to ``default`` if it is null, non-numeric or NaN."""
    return f"coalesce(nanvl(try_cast({text} AS double), NULL), {literal(default)})"
