"""Regex helpers for scraped text, which often contains non-breaking spaces and stray carriage returns."""

from __future__ import annotations

import re

from reelyard.functions.sql import literal

_ESCAPE = re.compile(r"\\.")


def regex(pattern: str, ignore_case: bool = False) -> str:
    r"""Render a regex pattern as a SQL literal.

    ``\s`` matches any Unicode whitespace, ``\d`` matches only 0-9, and line feed is the only line terminator.
    """
    unicode_pattern = _ESCAPE.sub(
        lambda match: r"\p{IsWhite_Space}" if match[0] == r"\s" else match[0], pattern
    )
    return literal(("(?di)" if ignore_case else "(?d)") + unicode_pattern)


def contains_pattern(text: str, pattern: str) -> str:
    """Check whether the text contains a case-insensitive match for the pattern."""
    return f"({text} RLIKE {regex(pattern, ignore_case=True)})"


def extract_match(
    text: str, pattern: str, group: int = 0, ignore_case: bool = False
) -> str:
    """Extract the first match or one of its capture groups. Return an empty string if there is no match."""
    return f"regexp_extract({text}, {regex(pattern, ignore_case)}, {group})"


def extract_match_or_null(text: str, pattern: str, group: int = 0) -> str:
    """Like ``extract_match``, but return null instead of an empty string."""
    return f"nullif({extract_match(text, pattern, group)}, '')"


def count_occurrences(text: str, character: str) -> str:
    """Count the occurrences of a single character in the text."""
    return f"(length({text}) - length(replace({text}, {literal(character)})))"


def shape(text: str) -> str:
    """Build a format mask by replacing each run of digits, letters or whitespace with ``9``, ``a`` or a space."""
    for pattern, replacement in ((r"\d+", "9"), ("[A-Za-z]+", "a"), (r"\s+", " ")):
        text = f"regexp_replace({text}, {regex(pattern)}, {literal(replacement)})"
    return text
