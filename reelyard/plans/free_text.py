"""Format profiling and parsing for the free-text money, date and duration fields.

Every function takes the raw fields of the deduplicated films, as returned by ``infobox.extract_film_fields``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from reelyard.functions import durations, money, text, values
from reelyard.functions.sql import literal, aliased_columns
from reelyard.operators import normalize
from reelyard.operators.filters import filter_not_null, find_non_strings, find_unmatched
from reelyard.operators.profile import count_matches, stack_rows
from reelyard.plans.infobox import FREE_TEXT_FIELDS
from reelyard.workspace import checkpoint

MONEY_FORMATS = {
    "narrow_words": money.STRICT_WORD_AMOUNT,
    "narrow_groups": money.STRICT_NUMERIC_AMOUNT,
    "wide_words": money.LOOSE_WORD_AMOUNT,
    "wide_groups": money.LOOSE_NUMERIC_AMOUNT,
}
MINUTES_FORMATS = {"strict": durations.STRICT_MINUTES, "loose": durations.LOOSE_MINUTES}


def box_office(raw_films: DataFrame) -> DataFrame:
    """Return each film's box office as raw text, in dollars, and in dollars using the upper bound of any range."""
    return (
        _select_field_text(raw_films, "box_office")
        .transform(normalize.normalize_money, "value_text", "box_office")
        .transform(normalize.collapse_ranges, "value_text", "box_office_upper")
        .transform(normalize.normalize_money, "box_office_upper")
    )


def parse_budgets(raw_films: DataFrame) -> DataFrame:
    """Return each film's budget as raw text, with ranges collapsed, and in dollars before and after stripping citations."""
    return (
        _select_field_text(raw_films, "budget")
        .transform(normalize.collapse_ranges, "value_text", "collapsed_text")
        .transform(normalize.normalize_money, "collapsed_text", "budget")
        .transform(normalize.strip_citations, "collapsed_text", "budget_uncited")
        .transform(normalize.normalize_money, "budget_uncited")
    )


def release_dates(raw_films: DataFrame) -> DataFrame:
    """Return each film's release date as raw text and as a parsed date."""
    return normalize.normalize_dates(
        _select_field_text(raw_films, "release_date"), "value_text", "release_date"
    )


def running_times(raw_films: DataFrame) -> DataFrame:
    """Return each film's running time as raw text and in minutes. Non-text values are treated as unparseable."""
    text_columns = aliased_columns(
        value_text=values.as_text("running_time"),
        running_time=values.as_text_or_empty("running_time"),
    )
    return normalize.normalize_durations(
        raw_films.select("row_id", *text_columns), "running_time"
    )


def running_time_parts(raw_films: DataFrame) -> DataFrame:
    """Extract the hour and minute components of each running time, defaulting missing components to 0."""
    part_columns = ["hours", "minutes_past_the_hour", "minutes_alone"]
    texts = filter_not_null(_select_field_text(raw_films, "running_time"), "value_text")
    extracted = normalize.extract_pattern(
        texts, "value_text", durations.HOURS_OR_MINUTES, part_columns
    )
    return normalize.coerce_numeric(extracted, part_columns)


def find_non_string_values(raw_films: DataFrame) -> DataFrame:
    """Return the values that must be flattened before parsing, with their ``kind``."""
    non_strings = find_non_strings(
        _unpivot_fields(raw_films, FREE_TEXT_FIELDS), "value"
    )
    return non_strings.select(
        "row_id",
        "attribute",
        *aliased_columns(kind=values.kind("value"), strings=values.as_strings("value")),
    )


def profile_text_patterns(raw_films: DataFrame) -> DataFrame:
    """Count films by field and text pattern, such as ``$9.9 a``, with an example of each."""
    grouped = _unpivot_texts(raw_films, FREE_TEXT_FIELDS).groupBy(
        "attribute", *aliased_columns(shape=text.shape("value"))
    )
    return grouped.agg(*aliased_columns(film_count="count(*)", example="min(value)"))


def flag_money_formats(raw_films: DataFrame) -> DataFrame:
    """Flag which known money formats each box office and budget value contains."""
    return normalize.flag_formats(
        _unpivot_texts(raw_films, ["box_office", "budget"]), "value", MONEY_FORMATS
    ).drop("value")


def count_minutes_formats(raw_films: DataFrame) -> DataFrame:
    """Count the running times that match the strict and loose minutes patterns."""
    return count_matches(
        _select_field_text(raw_films, "running_time"), "value_text", MINUTES_FORMATS
    )


def find_unmatched_texts(raw_films: DataFrame) -> DataFrame:
    """Return the values that fail a format check, to show where the patterns could be extended."""
    checks = {
        "box_office": (
            "box_office",
            [money.STRICT_WORD_AMOUNT, money.STRICT_NUMERIC_AMOUNT],
        ),
        "budget": ("budget", [money.LOOSE_WORD_AMOUNT, money.LOOSE_NUMERIC_AMOUNT]),
        "running_time_strict": ("running_time", [durations.STRICT_MINUTES]),
        "running_time_loose": ("running_time", [durations.LOOSE_MINUTES]),
    }
    fields = ["box_office", "budget", "running_time"]
    texts = normalize.flatten_lists(raw_films.select("row_id", *fields), fields)
    texts = checkpoint(normalize.collapse_ranges(texts, "budget"))
    failures = []
    for name, (field, patterns) in checks.items():
        unmatched = find_unmatched(texts, field, patterns)
        failures.append(
            unmatched.selectExpr(
                f"{literal(name)} AS check_name", "row_id", f"{field} AS checked_text"
            )
        )
    return reduce(DataFrame.unionByName, failures)


def _select_field_text(raw_films: DataFrame, field: str) -> DataFrame:
    return raw_films.select(
        "row_id", *aliased_columns(value_text=values.as_text(field))
    )


def _unpivot_fields(raw_films: DataFrame, fields: Iterable[str]) -> DataFrame:
    return stack_rows(
        raw_films,
        "attribute",
        {FREE_TEXT_FIELDS[field]: {"value": field} for field in fields},
        ["row_id"],
    )


def _unpivot_texts(raw_films: DataFrame, fields: Iterable[str]) -> DataFrame:
    fields = list(fields)
    return filter_not_null(
        _unpivot_fields(normalize.flatten_lists(raw_films, fields), fields), "value"
    )
