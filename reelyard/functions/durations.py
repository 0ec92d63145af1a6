"""Parse running times from free text."""

from __future__ import annotations

from reelyard.functions.sql import bind
from reelyard.functions.text import extract_match

# Supported formats: hours with optional minutes (groups 1 and 2), or minutes only (group 3).
HOURS_OR_MINUTES = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# Formats counted during profiling: an exact match such as "102 minutes", and a prefix match such as "102 m".
STRICT_MINUTES = r"^\d*\s*minutes$"
LOOSE_MINUTES = r"^\d*\s*m"


def minutes(text: str) -> str:
    """Parse the first duration in the text as minutes. Return 0 if there is no match, or null for null input."""
    # Prepend a zero so that an empty capture group casts to 0.
    hours, minutes_part, minutes_only = (
        f"double('0' || {extract_match('written', HOURS_OR_MINUTES, group)})"
        for group in (1, 2, 3)
    )
    return bind("written", text, f"60 * {hours} + {minutes_part} + {minutes_only}")
