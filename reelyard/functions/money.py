"""Parse dollar amounts from free text."""

from __future__ import annotations

from reelyard.functions.sql import bind, literal
from reelyard.functions.text import extract_match, regex

# Supported amount formats. The strict patterns match standard notation. The loose patterns, used by the parser,
# also allow a space after the dollar sign, a missing "i" ("millon") and dots as thousands separators.
STRICT_WORD_AMOUNT = r"\$\d+\.?\d*\s*[mb]illion"
STRICT_NUMERIC_AMOUNT = r"\$\d{1,3}(?:,\d{3})+"
LOOSE_WORD_AMOUNT = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
LOOSE_NUMERIC_AMOUNT = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"

# Patterns to strip before parsing: the lower bound of a range, and a citation marker.
RANGE_START = r"\$.*[-–—](?![a-z])"
CITATION = r"\[\d+\]\s*"


def upper_bound(text: str) -> str:
    """The text with each range cut down to its upper end: ``$10–12 million`` gives ``$12 million``."""
    dollar_sign = literal(r"\$")
    return f"regexp_replace({text}, {regex(RANGE_START)}, {dollar_sign})"


def without_citations(text: str) -> str:
    """Remove citation markers such as ``[3]``."""
    return f"regexp_replace({text}, {regex(CITATION)}, '')"


def dollars(text: str) -> str:
    """Parse the first dollar amount as a double. Return null if it is missing or has multiple decimal points."""
    number = "try_cast(regexp_replace(amount, '[^0-9.]', '') AS double)"
    multiplier = "CASE WHEN amount RLIKE '[mM]' THEN 1e6 WHEN amount RLIKE '[bB]' THEN 1e9 ELSE 1e0 END"
    amount_match = extract_match(
        text, f"{LOOSE_WORD_AMOUNT}|{LOOSE_NUMERIC_AMOUNT}", ignore_case=True
    )
    return bind(
        "amount", amount_match, f"if(amount = '', NULL, {number} * {multiplier})"
    )
