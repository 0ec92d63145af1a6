"""Parse dates from free text and convert epoch seconds, independently of the session time zone."""

from __future__ import annotations

from reelyard.functions.sql import bind, literals
from reelyard.functions.text import extract_match

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH = f"(?:{'|'.join(MONTHS)})"

# Supported date formats, most precise first: "July 14, 1996", "1996-07-14", "July 1996" and "1996".
DATE_FORMATS = (
    _MONTH + r"\s[123]\d,\s\d{4}",
    r"\d{4}.[01]\d.[123]\d",
    _MONTH + r"\s\d{4}",
    r"\d{4}",
)

SECONDS_PER_DAY = 86_400
# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def first_date(text: str) -> str:
    """Parse the first date in the text, or return null if it is missing or invalid.

    A missing month or day defaults to 1. The formats only match two-digit days from 10 onwards, so
    ``July 4, 1996`` is parsed as the year alone.
    """
    month = f"array_position(array({literals(name[:3] for name in MONTHS)}), substr(found, 1, 3))"
    day = "if(found LIKE '%,%', substr(found, -8, 2), '1')"
    iso_date = f"""CASE
        WHEN found RLIKE '^[A-Z]' THEN concat_ws('-', substr(found, -4), string({month}), {day})
        WHEN length(found) > 4 THEN concat_ws('-', substr(found, 1, 4), substr(found, 6, 2), substr(found, 9))
        WHEN found != '' THEN found END"""
    parsed_date = bind(
        "found",
        extract_match(text, "|".join(DATE_FORMATS)),
        f"try_cast({iso_date} AS date)",
    )
    return bind("parsed", parsed_date, "if(parsed >= DATE'0001-01-01', parsed, NULL)")


def is_valid_epoch_seconds(seconds: str) -> str:
    """Check whether epoch seconds fall within years 1 to 9999."""
    return f"({seconds} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND})"


def utc_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC, or null outside years 1 to 9999."""
    timestamp = (
        f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + cast({seconds} AS INTERVAL SECOND)"
    )
    return f"if({is_valid_epoch_seconds(seconds)}, {timestamp}, NULL)"


def utc_day(seconds: str) -> str:
    """Convert epoch seconds to the number of days since 1970-01-01 UTC."""
    return f"floor({seconds} / {SECONDS_PER_DAY})"


def utc_month(seconds: str) -> str:
    """Convert epoch seconds to the first day of their UTC month, or null outside years 1 to 9999."""
    return f"if({is_valid_epoch_seconds(seconds)}, trunc(date_from_unix_date(int({utc_day(seconds)})), 'month'), NULL)"
