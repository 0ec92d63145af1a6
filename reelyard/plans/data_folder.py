"""Ingest raw files into a data folder that every job can read. No cleaning is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions import values
from reelyard.functions.sql import literal
from reelyard.operators.columns import with_columns
from reelyard.operators.ordering import rank_rows
from reelyard.operators.profile import stack_rows
from reelyard.plans import deliveries, ratings
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.tables import METADATA_COLUMNS, Tables
from reelyard.workspace import checkpoint, run_concurrently


def import_sources(sources: deliveries.SourceLocations, tables: Tables) -> None:
    """Write the three source tables and the language lookup table, which must not already exist.

    Unreadable input is written to the folder's quarantine.
    """
    spark = tables.spark
    quarantine = Quarantine.under(tables.spark, tables.folder)

    def import_infoboxes() -> None:
        records = deliveries.infobox_records(spark, sources.infoboxes, quarantine)
        serialized = with_columns(
            with_columns(records, record=values.nest("attrs")),
            attrs_json=values.for_display("record"),
        )
        _assign_row_ids(serialized, "attrs_json").write.parquet(
            tables.path("infobox_records")
        )

    def import_metadata() -> None:
        rows = deliveries.metadata_rows(spark, sources.metadata, quarantine)
        _assign_row_ids(rows, *METADATA_COLUMNS).write.parquet(
            tables.path("movie_metadata")
        )

    def import_ratings() -> None:
        rows = deliveries.rating_rows(spark, sources.ratings, quarantine)
        rows.select(*ratings.COLUMNS).write.parquet(tables.path("movie_ratings"))

    run_concurrently(spark, import_infoboxes, import_metadata, import_ratings)
    _iso_languages(spark).write.parquet(tables.path("language_names"))


def _assign_row_ids(df: DataFrame, *columns: str) -> DataFrame:
    parsed = checkpoint(df.select(*deliveries.SOURCE_ORDER, *columns))
    return rank_rows(parsed, [], deliveries.SOURCE_ORDER, "row_id").select(
        "row_id", *columns
    )


def _iso_languages(spark: SparkSession) -> DataFrame:
    """Return the two-letter ISO 639 codes and their English names from ``java.util.Locale``."""
    locale = spark._jvm.java.util.Locale
    names = {
        code: locale.forLanguageTag(code).getDisplayLanguage(locale.ENGLISH)
        for code in locale.getISOLanguages()
    }
    rows = {code: {"language_name": literal(name)} for code, name in names.items()}
    return stack_rows(spark.range(1, numPartitions=1), "language_code", rows)
