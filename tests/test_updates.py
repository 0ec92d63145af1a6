"""Tests that incremental merges match a full rebuild, regardless of reruns or file arrival order."""

import math

import pytest

from reelyard.filesystem import FileSystem
from reelyard.plans import deliveries
from reelyard.plans.film_store import FilmStore
from reelyard.queries import updates
from tests import brute_force
from tests.support import (
    SCHEMAS,
    Stop,
    assert_same_rows,
    collect_rows,
    run_reference_query,
    read_table_rows,
    write_files_with_same_mtime,
    write_files,
    write_tables,
)

COMPARED_COLUMNS = (
    "id",
    "imdb_id",
    "title",
    "budget",
    "revenue",
    "popularity",
    "vote_count",
    "release_date",
)


class FullRebuild:
    """Expected catalogue and movies before and after ingesting the delivered files, computed without stored state."""

    def __init__(self, folder, tmp_dir):
        records = [
            text for _, text in sorted(read_table_rows(folder, "infobox_records"))
        ]
        initial_metadata = [
            (None, row[1:]) for row in sorted(read_table_rows(folder, "movie_metadata"))
        ]
        newest_first = sorted(brute_force.read_catalogue_records(folder), reverse=True)
        export_rows = [(file_id, fields) for _, file_id, _, fields in newest_first]
        all_records = [*records, *brute_force.read_scraped_json(folder)]
        self.old_catalogue, self.old_movies = self._state(
            tmp_dir / "old", records, initial_metadata
        )
        self.catalogue, self.movies = self._state(
            tmp_dir / "new", all_records, export_rows + initial_metadata
        )

    @staticmethod
    def _state(tmp_dir, records, metadata_rows):
        indexed_rows = [
            (row_id, *fields) for row_id, (_, fields) in enumerate(metadata_rows)
        ]
        clean_rows = run_reference_query(
            write_tables(tmp_dir / "all", movie_metadata=indexed_rows), "clean_metadata"
        )
        lowest_priority_first = sorted(
            (row for row in clean_rows if row["id"] is not None),
            key=lambda row: -row["row_id"],
        )
        catalogue = {
            row["id"]: {**row, "file_id": metadata_rows[row["row_id"]][0]}
            for row in lowest_priority_first
        }
        deduped_rows = [indexed_rows[row["row_id"]] for row in catalogue.values()]
        final_dir = write_tables(
            tmp_dir / "final",
            infobox_records=enumerate(records),
            movie_metadata=deduped_rows,
        )
        return catalogue, {
            row["kaggle_id"]: row
            for row in run_reference_query(final_dir, "build_movies")
        }

    def catalogue_report(self):
        for kaggle_id, row in self.catalogue.items():
            outcome = (
                "kept"
                if row["file_id"] is None
                else "updated" if kaggle_id in self.old_catalogue else "inserted"
            )
            yield *(row[name] for name in COMPARED_COLUMNS), row["file_id"], outcome

    def movie_changes(self):
        def values_match(a, b):
            return a == b or (
                isinstance(a, float) and isinstance(b, float) and math.isclose(a, b)
            )

        for kaggle_id in self.old_movies.keys() | self.movies.keys():
            old, new = self.old_movies.get(kaggle_id), self.movies.get(kaggle_id)
            if not (old and new):
                yield kaggle_id, "inserted" if new else "deleted", [], (new or old)[
                    "title"
                ]
            elif changed_columns := [
                name for name in new if not values_match(old[name], new[name])
            ]:
                yield kaggle_id, "updated", changed_columns, new["title"]


def copy_with_filtered_files(folder, output_dir, filter_files):
    """Copy a data folder, applying ``filter_files`` to the rows of each ``*_files`` table."""
    tables = {name: read_table_rows(folder, name) for name in SCHEMAS}
    tables.update(
        {
            name: filter_files(rows)
            for name, rows in tables.items()
            if name.endswith("_files")
        }
    )
    return write_tables(output_dir, **tables)


def inject_commit_failure(monkeypatch, table, version):
    original_create_json = FileSystem.create_json

    def create_json_or_fail(fs, path, content):
        if path.endswith(f"/{table}/commits/{version:012d}.json"):
            raise Stop
        original_create_json(fs, path, content)

    monkeypatch.setattr(FileSystem, "create_json", create_json_or_fail)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_incremental_refresh_matches_full_rebuild(request, spark, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    store_dir = str(tmp_path / "store")
    rebuild = FullRebuild(folder, tmp_path)
    assert_same_rows(
        collect_rows(updates.refresh_movies(spark, folder, store_dir)),
        rebuild.movie_changes(),
    )
    assert_same_rows(
        collect_rows(FilmStore(spark, store_dir).movies.read()),
        [row.values() for row in rebuild.movies.values()],
    )
    assert_same_rows(
        collect_rows(updates.upsert_metadata(spark, folder)), rebuild.catalogue_report()
    )


def test_refresh_recovers_from_failed_commit_and_is_idempotent(
    spark, messy_dir, tmp_path, monkeypatch
):
    rebuild = FullRebuild(messy_dir, tmp_path)
    store_dir = str(tmp_path / "store")
    assert {change[1] for change in rebuild.movie_changes()} == {
        "inserted",
        "updated",
        "deleted",
    }
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_commit_failure(patch, "movies", 2)
        updates.refresh_movies(spark, messy_dir, store_dir)
    after_failure_df = FilmStore(spark, store_dir).movies.read()
    assert_same_rows(
        collect_rows(after_failure_df),
        [row.values() for row in rebuild.old_movies.values()],
    )
    assert_same_rows(
        collect_rows(updates.refresh_movies(spark, messy_dir, store_dir)),
        rebuild.movie_changes(),
    )
    assert updates.refresh_movies(spark, messy_dir, store_dir).isEmpty()


def test_late_arriving_export_does_not_overwrite_newer_rows(spark, messy_dir, tmp_path):
    def sort_by_export_time(files):
        return sorted(files, key=lambda file: (file[2], file[0]))

    store_dir = str(tmp_path / "store")
    newer_dir = copy_with_filtered_files(
        messy_dir, tmp_path / "newer", lambda files: sort_by_export_time(files)[3:]
    )
    older_dir = copy_with_filtered_files(
        messy_dir, tmp_path / "older", lambda files: sort_by_export_time(files)[:4]
    )
    updates.upsert_metadata(spark, newer_dir, store_dir)
    result = updates.upsert_metadata(spark, older_dir, store_dir)
    assert_same_rows(
        collect_rows(result), FullRebuild(messy_dir, tmp_path).catalogue_report()
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (updates.merge_new_films, "films"),
        (updates.upsert_latest_ratings, "standing_ratings"),
        (updates.refresh_rating_counts, "rating_counts"),
    ],
)
def test_incremental_loads_match_reference_after_failure_and_rerun(
    spark, messy_dir, tmp_path, monkeypatch, job, table
):
    store_dir = str(tmp_path / "store")
    job(
        spark,
        copy_with_filtered_files(
            messy_dir,
            tmp_path / "first",
            lambda files: sorted(files)[: len(files) // 2],
        ),
        store_dir,
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_commit_failure(patch, table, 3)
        job(spark, messy_dir, store_dir)
    job(spark, messy_dir, store_dir)
    expected = [
        {**row, "added": 0} if "added" in row else row
        for row in run_reference_query(messy_dir, job.__name__)
    ]
    assert_same_rows(
        collect_rows(job(spark, messy_dir, store_dir)),
        [row.values() for row in expected],
    )


@pytest.mark.parametrize(
    "job, source, in_folder",
    [
        (updates.merge_new_films, "infobox_files", True),
        (updates.upsert_metadata, "metadata_files", False),
        (updates.refresh_rating_counts, "rating_files", True),
    ],
)
def test_rerun_skips_processed_files_and_leaves_quarantine_unchanged(
    spark, messy_dir, tmp_path, monkeypatch, job, source, in_folder
):
    data_dir = copy_with_filtered_files(messy_dir, tmp_path / "data", list)
    store_dir = tmp_path / "store"
    parsed_counts = []
    if in_folder:
        write_files(tmp_path / "data" / source, read_table_rows(messy_dir, source))
    monkeypatch.setattr(
        deliveries, "checkpoint", lambda df: parsed_counts.append(df.count()) or df
    )

    def run_and_count_quarantined():
        job(spark, data_dir, str(store_dir))
        return {
            table.name: spark.read.parquet(str(table)).count()
            for table in (store_dir / "quarantine").iterdir()
        }

    first_run_counts = run_and_count_quarantined()
    assert (
        all(first_run_counts.values())
        and run_and_count_quarantined() == first_run_counts
    )
    assert parsed_counts[0] > 0 and parsed_counts[1:] == [0]


def test_initially_empty_file_is_ingested_once_populated(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    results = []
    for text in ("", "userId,movieId,rating,timestamp\n1,7,4.0,0"):
        write_files_with_same_mtime(
            tmp_path / "data" / "rating_files", {"upload.csv": text}
        )
        results.append(
            collect_rows(
                updates.refresh_rating_counts(spark, data_dir, str(tmp_path / "store"))
            )
        )
    assert results == [[], [(7, 4.0, 1, 1)]]
