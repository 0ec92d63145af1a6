"""Jobs that profile and clean the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.ordering import last_rows
from reelyard.plans import catalogue
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.tables import Tables
from reelyard.workspace import checkpoint


def last_metadata_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` catalogue rows, to check that the export was read completely."""
    return last_rows(Tables(spark, data_dir).metadata(), n, "row_id")


def flag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw ``adult`` and ``video`` flag values by frequency, to identify corrupt values."""
    return catalogue.flag_counts(Tables(spark, data_dir).metadata())


def corrupt_adult_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose adult flag is neither ``True`` nor ``False``, indicating a split row or shifted columns."""
    return catalogue.find_corrupt_flags(Tables(spark, data_dir).metadata())


def repair_torn_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with split rows merged, restoring their title, release date and revenue."""
    return catalogue.repair_split_rows(Tables(spark, data_dir).metadata())


def validate_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every value that would fail a strict load, so all can be fixed at once. Their rows are quarantined."""
    rejected = checkpoint(catalogue.rejected_rows(Tables(spark, data_dir).metadata()))
    Quarantine.under(spark, output_dir).put(catalogue.REJECTED_ROWS, rejected)
    return catalogue.explode_validation_errors(rejected)


def clean_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return non-adult catalogue rows with validated types. Invalid rows are quarantined, or fail a ``strict`` run."""
    return catalogue.clean_metadata(
        Tables(spark, data_dir).metadata(), strict, Quarantine.under(spark, output_dir)
    )


def approx_metadata_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the non-missing budget, revenue, runtime and popularity values, for setting thresholds."""
    return catalogue.estimate_quantiles(
        catalogue.clean_metadata(Tables(spark, data_dir).metadata())
    )
