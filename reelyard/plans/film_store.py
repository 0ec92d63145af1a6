"""Maintain the films, catalogue and movies tables incrementally, without a full reload.

Each step is a single atomic commit and is idempotent, so an interrupted run can be recovered by rerunning
the same steps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.casts import is_close
from reelyard.functions.sql import sql_call, literal, aliased_columns
from reelyard.operators.columns import with_columns
from reelyard.operators.dedup import dedup_keep_first
from reelyard.operators.filters import filter_not_null
from reelyard.operators.joins import skew_aware_join
from reelyard.plans import infobox, movies
from reelyard.plans.catalogue import COLUMNS as CATALOGUE_COLUMNS
from reelyard.plans.deliveries import SOURCE_ORDER
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.workspace import run_concurrently, materialize_to_parquet

EXPORT_ORDER = ("exported_at", *SOURCE_ORDER)

_NULL_FILE_METADATA = {
    "file_id": "bigint(NULL)",
    "arrival": "bigint(NULL)",
    "file_name": "string(NULL)",
    "record_no": "int(NULL)",
}


class FilmStore:
    """Three keyed tables in a folder: the first record of each film, the catalogue, and the movies derived from both."""

    def __init__(self, spark: SparkSession, folder: str):
        self.films = KeyedTable(spark, f"{folder}/films", ["imdb_id"])
        self.catalogue = KeyedTable(spark, f"{folder}/catalogue", ["id"])
        self.movies = KeyedTable(spark, f"{folder}/movies", ["kaggle_id"])

    def start(self, records: DataFrame, catalogue: DataFrame) -> None:
        """Create any missing tables from scraped records and a cleaned catalogue."""
        run_concurrently(
            records.sparkSession,
            lambda: self.start_films(records),
            lambda: self.start_catalogue(catalogue),
        )
        self.movies.create(
            _build_movies(self.films.read(), self.catalogue.read()),
            notes=self._source_versions(),
        )

    def start_films(self, records: DataFrame) -> None:
        """Create the films table from the first scraped record per film, unless the table already exists."""
        with_ids = with_columns(
            infobox.filter_film_records(records),
            imdb_id=infobox.IMDB_ID,
            **_NULL_FILE_METADATA,
        )
        self.films.create(infobox.deduplicate_films(with_ids))

    def add_films(
        self, incoming: DataFrame, notes: Mapping[str, str] | None = None
    ) -> None:
        """Insert the first incoming record for each new film. Existing films are never updated."""
        with_ids = with_columns(
            infobox.filter_film_records(incoming),
            imdb_id=infobox.IMDB_ID,
            row_id="bigint(NULL)",
        )
        deduplicated = dedup_keep_first(with_ids, ["imdb_id"], SOURCE_ORDER)
        self.films.merge(
            self.films.with_stored(deduplicated).filter("stored IS NULL"), notes=notes
        )

    def start_catalogue(self, catalogue: DataFrame) -> None:
        """Create the catalogue table from the first cleaned row per ``id``, unless the table already exists."""
        deduplicated = dedup_keep_first(
            filter_not_null(catalogue, "id"), ["id"], ["row_id"]
        )
        lineage_columns = aliased_columns(
            exported_at="cast(NULL AS timestamp_ntz)",
            **_NULL_FILE_METADATA,
            outcome="'kept'",
        )
        self.catalogue.create(deduplicated.select(*CATALOGUE_COLUMNS, *lineage_columns))

    def upsert_catalogue(
        self, incoming: DataFrame, notes: Mapping[str, str] | None = None
    ) -> None:
        """Upsert each film's most recently exported cleaned row, unless the stored row is at least as recent.

        ``outcome`` is ``updated`` for films from the initial load and ``inserted`` for films added since.
        """
        latest = dedup_keep_first(
            filter_not_null(incoming, "id"),
            ["id"],
            [F.desc(name) for name in EXPORT_ORDER],
        )
        incoming_order = sql_call("struct", EXPORT_ORDER)
        stored_order = sql_call("struct", (f"stored.{name}" for name in EXPORT_ORDER))
        upserts = self.catalogue.with_stored(latest).filter(
            f"stored.file_id IS NULL OR {incoming_order} > {stored_order}"
        )
        outcome = "if(stored.outcome IN ('kept', 'updated'), 'updated', 'inserted')"
        self.catalogue.merge(with_columns(upserts, outcome=outcome), notes=notes)

    def refresh_movies(self) -> DataFrame:
        """Rebuild the movies whose film or catalogue row changed since the last refresh, and report the changes.

        The report has one row per changed ``kaggle_id``, with its ``outcome``, ``changed_columns`` and ``title``.
        """
        processed_versions = self.movies.notes
        current_versions = self._source_versions()
        affected = self._touched_catalogue(
            processed_versions["films"], processed_versions["catalogue"]
        )
        rebuilt = _build_movies(self.films.look_up(affected), affected)
        rebuilt_structs = rebuilt.selectExpr("kaggle_id", "struct(*) AS fresh")
        candidates = skew_aware_join(
            affected.selectExpr("id AS kaggle_id"),
            rebuilt_structs,
            ["kaggle_id"],
            "left",
        )
        classified = materialize_to_parquet(
            _classify_changes(self.movies.with_stored(candidates), dict(rebuilt.dtypes))
        )
        changes = classified.filter(
            "outcome != 'updated' OR cardinality(changed_columns) > 0"
        )

        value_columns = (
            f"fresh.{name}" for name in movies.COLUMNS if name != "kaggle_id"
        )
        self.movies.merge(
            changes.select("kaggle_id", "outcome", *value_columns),
            "outcome = 'deleted'",
            notes=current_versions,
        )
        return changes.select("kaggle_id", "outcome", "changed_columns", "title")

    def _touched_catalogue(
        self, films_version: int, catalogue_version: int
    ) -> DataFrame:
        """Return catalogue rows changed after ``catalogue_version`` or matching a film added after ``films_version``."""
        changed = self.catalogue.read(since=catalogue_version)
        new_films = self.films.read(since=films_version).select("imdb_id")
        newly_matched = skew_aware_join(
            self.catalogue.read(until=catalogue_version),
            new_films,
            ["imdb_id"],
            "left_semi",
        )
        return materialize_to_parquet(changed.unionByName(newly_matched))

    def _source_versions(self) -> dict[str, int]:
        return {"films": self.films.version, "catalogue": self.catalogue.version}


def _build_movies(stored_films: DataFrame, catalogue: DataFrame) -> DataFrame:
    return movies.build_movies(
        infobox.parse_raw_fields(
            infobox.extract_raw_fields(stored_films.select("attrs"))
        ),
        catalogue,
    )


def _classify_changes(candidates: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Classify each (``fresh``, ``stored``) pair as an insert, update or delete. Either struct may be null."""
    diff_exprs = (
        f"if({_column_equality_sql(name, sql_type)}, NULL, {literal(name)})"
        for name, sql_type in types.items()
    )
    return with_columns(
        candidates.filter("fresh IS NOT NULL OR stored IS NOT NULL"),
        outcome="CASE WHEN stored IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'deleted' ELSE 'updated' END",
        changed_columns=f"if(fresh IS NULL OR stored IS NULL, array(), array_compact({sql_call('array', diff_exprs)}))",
        title="if(fresh IS NULL, stored.title, fresh.title)",
    ).drop("stored")


def _column_equality_sql(column: str, sql_type: str) -> str:
    new, old = f"fresh.{column}", f"stored.{column}"
    return is_close(new, old) if sql_type == "double" else f"{new} <=> {old}"
