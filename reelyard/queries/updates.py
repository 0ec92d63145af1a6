"""Incremental updates of stored tables from newly delivered files.

Each job bootstraps its table from the source tables unless it already exists in ``output_dir``, then merges
the delivered files that have not been ingested yet. Jobs are idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.sql import aliased_columns
from reelyard.plans import deliveries, infobox
from reelyard.plans.catalogue import clean_metadata
from reelyard.plans.film_store import FilmStore
from reelyard.plans.rating_store import RatingCounts, CurrentRatings
from reelyard.queries._inputs import Inputs
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.sinks.ledger import find_new_files
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.deliveries import FILE_VERSION
from reelyard.workspace import new_temp_path, run_concurrently


def merge_new_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new films from later scrapes and return the stored films with their lineage columns."""
    context = _UpdateContext(spark, data_dir, output_dir)
    store = FilmStore(spark, context.folder)
    store.start_films(context.inputs.records())
    store.add_films(*context.scraped(store.films))
    return store.films.read().select(
        "imdb_id",
        "row_id",
        "file_id",
        "record_no",
        *aliased_columns(url=infobox.URL, title=infobox.TITLE),
    )


def upsert_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new metadata exports by film id and return the stored catalogue with each film's merge outcome."""
    context = _UpdateContext(spark, data_dir, output_dir)
    store = FilmStore(spark, context.folder)
    store.start_catalogue(context.inputs.catalogue())
    store.upsert_catalogue(*context.exported(store.catalogue))
    return store.catalogue.read().select(
        "id",
        "imdb_id",
        "title",
        "budget",
        "revenue",
        "popularity",
        "vote_count",
        "release_date",
        "file_id",
        "outcome",
    )


def refresh_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new infobox and metadata files to the stored movies table and return the films that changed."""
    context = _UpdateContext(spark, data_dir, output_dir)
    store = FilmStore(spark, context.folder)
    infobox_batch, metadata_batch, _ = run_concurrently(
        spark,
        lambda: context.scraped(store.films),
        lambda: context.exported(store.catalogue),
        lambda: store.start(context.inputs.records(), context.inputs.catalogue()),
    )
    run_concurrently(
        spark,
        lambda: store.add_films(*infobox_batch),
        lambda: store.upsert_catalogue(*metadata_batch),
    )
    return store.refresh_movies()


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered rating files and return the latest stored rating per user and film."""
    context = _UpdateContext(spark, data_dir, output_dir)
    current_ratings = CurrentRatings(spark, f"{context.folder}/standing_ratings")
    current_ratings.start(context.inputs.ratings())
    current_ratings.merge(*context.rated(current_ratings.table))
    return current_ratings.read()


def refresh_rating_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new rating files, deduplicated by file name, and return the stored counts with their increments."""
    context = _UpdateContext(spark, data_dir, output_dir)
    counts = RatingCounts(spark, f"{context.folder}/rating_counts")
    counts.start(context.inputs.ratings())
    return counts.add(*context.rated(counts.table, identity=["file_name"]))


class _UpdateContext:
    """The inputs and the output folder of one run.

    Each source method returns the rows of the files a table has not ingested yet, plus the commit metadata
    that records those files in its ledger. Rejected records are quarantined as a side effect.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self.inputs = Inputs(spark, data_dir)
        self.folder = output_dir or new_temp_path(spark, "store")
        self._spark = spark
        self._quarantine = Quarantine.under(spark, self.folder)

    def scraped(self, table: KeyedTable) -> tuple[DataFrame, dict[str, str]]:
        files, notes = find_new_files(table, self.inputs.delivered("infobox_files"))
        return deliveries.infobox_records(self._spark, files, self._quarantine), notes

    def exported(self, table: KeyedTable) -> tuple[DataFrame, dict[str, str]]:
        files, notes = find_new_files(table, self.inputs.delivered("metadata_files"))
        raw_df = deliveries.metadata_rows(self._spark, files, self._quarantine)
        return clean_metadata(raw_df, quarantine=self._quarantine), notes

    def rated(
        self, table: KeyedTable, identity: Sequence[str] = FILE_VERSION
    ) -> tuple[DataFrame, dict[str, str]]:
        files, notes = find_new_files(
            table, self.inputs.delivered("rating_files"), identity
        )
        return deliveries.rating_rows(self._spark, files, self._quarantine), notes
