"""Data profiling jobs that span multiple sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans import profiling
from reelyard.sources.tables import Tables
from reelyard.workspace import new_temp_path


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in each column of the catalogue and the ratings log."""
    return profiling.profile_source_nulls(Tables(spark, data_dir))


def profile_all_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and compare all three sources, write the results as report tables, and list the tables written."""
    return profiling.write_reports(
        Tables(spark, data_dir), output_dir or new_temp_path(spark, "reports")
    )
