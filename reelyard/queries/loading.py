"""Jobs that ingest source files and append to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions import values
from reelyard.functions.sql import aliased_columns
from reelyard.operators.records import explode_attributes
from reelyard.plans import deliveries, ratings, warehouse
from reelyard.plans.infobox import MoneyRules
from reelyard.queries._inputs import Inputs
from reelyard.sinks.append import Target
from reelyard.sinks.folder import FolderTarget
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.parquet import Arrivals
from reelyard.sources.tables import Tables
from reelyard.streaming.loads import BulkLoad, bulk_load
from reelyard.workspace import checkpoint, new_temp_path


def read_infobox_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the infobox JSON files into one row per record and attribute. Unreadable files are quarantined."""
    location = Tables(spark, data_dir).delivered("infobox_files")
    entries = explode_attributes(
        deliveries.infobox_records(spark, location, Quarantine.under(spark, output_dir))
    )
    return entries.select(
        "file_id",
        "record_no",
        "attribute",
        *aliased_columns(kind=values.kind("value"), strings=values.as_strings("value")),
    )


def read_metadata_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the catalogue exports as string columns. Records with too many fields are quarantined."""
    location = Tables(spark, data_dir).delivered("metadata_files")
    df = deliveries.metadata_rows(spark, location, Quarantine.under(spark, output_dir))
    return df.drop("file_name", "arrival", "exported_at")


def read_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the rating files into typed rows. Malformed lines are quarantined with a reference to their file."""
    location = Tables(spark, data_dir).delivered("rating_files")
    df = deliveries.rating_rows(spark, location, Quarantine.under(spark, output_dir))
    return df.drop("file_name", "arrival", "exported_at")


def append_movies(
    spark: SparkSession, data_dir: str, target: Target | None = None, runs: int = 2
) -> DataFrame:
    """Append the reconciled films to ``movies`` ``runs`` times and return the table. Rows are not deduplicated."""
    target = target or FolderTarget(spark, new_temp_path(spark, "warehouse"))
    movies = checkpoint(Inputs(spark, data_dir).movies_table())
    for _ in range(runs):
        warehouse.load_movies(movies, target)
    return target.read("movies", movies.schema)


def bulk_load_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Append the raw ratings log in resumable batches, and return per-film control totals for the target table."""
    output_path = output_dir or new_temp_path(spark, "warehouse")
    target = target or FolderTarget(spark, output_path)
    source = Tables(spark, data_dir).ratings(Arrivals(spark))
    bulk_load(
        source,
        BulkLoad(spark, target, "ratings", f"{output_path}/_checkpoints/bulk_load"),
    )
    return ratings.control_totals(target.read("ratings", source.schema))


def files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Target | None = None,
    strict: bool = False,
    rules: MoneyRules = MoneyRules(),
) -> DataFrame:
    """Run the end-to-end ETL on the source files, and return audit totals for ``movies`` and ``ratings``."""
    output_path = output_dir or new_temp_path(spark, "warehouse")
    target = target or FolderTarget(spark, output_path)
    locations = map(
        Tables(spark, data_dir).delivered,
        ("infobox_files", "metadata_files", "rating_files"),
    )
    sources = deliveries.SourceLocations(*locations)
    quarantine = Quarantine.under(spark, output_path)
    return warehouse.run_etl(
        Arrivals(spark), sources, target, quarantine, strict=strict, rules=rules
    )
