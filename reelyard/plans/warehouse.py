"""End-to-end ETL: read the three sources' raw files and append to the ``movies`` and ``ratings`` tables."""

from __future__ import annotations

from dataclasses import replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelyard.plans import deliveries
from reelyard.plans.catalogue import clean_metadata
from reelyard.plans.deliveries import SourceLocations
from reelyard.plans.infobox import MoneyRules, clean_films
from reelyard.plans.movies import build_movies
from reelyard.sinks.append import (
    BATCH_ROWS,
    LoadReport,
    ProgressCallback,
    Target,
    append_table,
    audit_load,
    log_progress,
)
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.parquet import Arrivals
from reelyard.sources.tables import RATINGS_SCHEMA
from reelyard.streaming.loads import RATING_FILES, BulkLoad, bulk_load_csv
from reelyard.workspace import run_concurrently


def load_movies(movies: DataFrame, target: Target, **options: Any) -> LoadReport:
    """Append to ``movies`` and report the rows with a ``kaggle_id``. Options are passed to ``append_table``."""
    return append_table(movies, target, "movies", key="kaggle_id", **options)


def run_etl(
    arrivals: Arrivals,
    sources: SourceLocations,
    target: Target,
    quarantine: Quarantine,
    *,
    strict: bool = False,
    rules: MoneyRules = MoneyRules(),
    load_id: str | None = None,
    batch_rows: int = BATCH_ROWS,
    on_progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Read, clean, reconcile and load the sources, and return one row of counts and control totals per table.

    Each source is parsed once, and all fatal validation checks run before any rows are loaded. A catalogue row
    that cannot be cast fails a ``strict`` run and is quarantined otherwise. Ratings are loaded in micro-batches
    defined by ``arrivals``. Reusing a ``load_id`` resumes that load; any other run appends all rows
    again.
    """
    spark, load_id = arrivals.spark, load_id or uuid4().hex

    def read_films() -> DataFrame:
        records = deliveries.infobox_records(spark, sources.infoboxes, quarantine)
        return clean_films(deliveries.with_source_row_id(records), rules)

    def read_catalogue() -> DataFrame:
        return clean_metadata(
            deliveries.metadata_rows(spark, sources.metadata, quarantine),
            strict,
            quarantine,
        )

    def write_movies() -> DataFrame:
        report = load_movies(
            movies,
            target,
            load_id=load_id,
            batch_rows=batch_rows,
            on_progress=on_progress,
        )
        return audit_load(target, movies.schema, report, "kaggle_id", "budget")

    def write_ratings() -> DataFrame:
        load = BulkLoad(
            spark,
            target,
            "ratings",
            f"{target.staging_folder}/lots/{load_id}",
            batch_rows,
            on_progress,
        )
        bulk_load_csv(
            arrivals, sources.ratings, replace(RATING_FILES, log=None), load, quarantine
        ).awaitTermination()
        schema = StructType.fromDDL(RATINGS_SCHEMA)
        report = load.report()
        if not report.batches:
            append_table(spark.createDataFrame([], schema), target, "ratings")
        return audit_load(target, schema, report, "movie_id", "rating")

    sources.require_present(spark)
    movies = build_movies(*run_concurrently(spark, read_films, read_catalogue))
    movies_audit, ratings_audit = run_concurrently(spark, write_movies, write_ratings)
    return movies_audit.unionByName(ratings_audit).withColumnRenamed(
        "distinct_keys", "film_ids"
    )
