"""Jobs that profile and parse the free-text money, date and duration fields of the deduplicated scraped films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans import free_text, infobox
from reelyard.sources.tables import Tables


def non_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list, number and object values, which must be flattened before parsing."""
    return free_text.find_non_string_values(_load_film_fields(spark, data_dir))


def value_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's text patterns, such as ``$9.9 a``, to determine which formats the parsers must support."""
    return free_text.profile_text_patterns(_load_film_fields(spark, data_dir))


def money_format_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which strict and lenient money formats each budget and box-office string contains."""
    return free_text.flag_money_formats(_load_film_fields(spark, data_dir))


def running_time_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the running times that match the strict and lenient minutes formats."""
    return free_text.count_minutes_formats(_load_film_fields(spark, data_dir))


def unmatched_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the money and duration strings that match no known format."""
    return free_text.find_unmatched_texts(_load_film_fields(spark, data_dir))


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse box-office strings to dollars, both with and without resolving ranges to their upper bound."""
    return free_text.box_office(_load_film_fields(spark, data_dir))


def parse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse budget strings to dollars, both with and without citation markers. Ranges use their upper bound."""
    return free_text.parse_budgets(_load_film_fields(spark, data_dir))


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release-date strings to dates, supporting formats from a full date to a year only."""
    return free_text.release_dates(_load_film_fields(spark, data_dir))


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse running-time strings, written in hours or minutes, to total minutes."""
    return free_text.running_times(_load_film_fields(spark, data_dir))


def running_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours and minutes extracted from each running-time string, for debugging the parser."""
    return free_text.running_time_parts(_load_film_fields(spark, data_dir))


def _load_film_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return infobox.extract_film_fields(Tables(spark, data_dir).records())
