"""End-to-end tests for the file-to-warehouse ETL, its quarantine tables and the CLI."""

import json
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from reelyard import cli
from reelyard.errors import LoadError, ValidationError
from reelyard.plans import ratings
from reelyard.plans.deliveries import SourceLocations
from reelyard.plans.infobox import FIELDS
from reelyard.plans.warehouse import run_etl
from reelyard.queries import (
    index,
    learning,
    loading,
    matching,
    metadata,
    overview,
    rating_log,
    scrape,
)
from reelyard.sinks.folder import FolderTarget
from reelyard.sinks.jdbc import JdbcTarget
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.parquet import Arrivals
from tests import brute_force
from tests.support import (
    Stop,
    assert_same_rows,
    collect_rows,
    run_reference_query,
    read_table_rows,
    write_files_with_same_mtime,
    write_files,
    write_tables,
)


def expected_load(data_dir, tmp_dir):
    """Return the expected movies and ratings, using reference SQL over the delivered files as parsed in Python."""
    unpacked_dir = write_tables(
        tmp_dir,
        infobox_records=enumerate(brute_force.read_scraped_json(data_dir)),
        movie_metadata=[
            (row_id, *row[3])
            for row_id, row in enumerate(brute_force.read_catalogue_records(data_dir))
        ],
    )
    return run_reference_query(unpacked_dir, "build_movies"), run_reference_query(
        data_dir, "read_rating_files"
    )


def expected_report(movie_rows, rating_rows):
    kaggle_ids = [
        row["kaggle_id"] for row in movie_rows if row["kaggle_id"] is not None
    ]
    rated_movie_ids = {row["movie_id"] for row in rating_rows} - {None}
    return [
        (
            "movies",
            len(movie_rows),
            len(kaggle_ids),
            len(set(kaggle_ids)),
            float(sum(row["budget"] or 0 for row in movie_rows)),
        ),
        (
            "ratings",
            len(rating_rows),
            len(rating_rows),
            len(rated_movie_ids),
            float(sum(row["rating"] or 0 for row in rating_rows)),
        ),
    ]


def unpack_raw_files(data_dir, output_dir):
    """Extract the raw files from a data folder's archive tables and return the CLI options that point to them."""
    sources = {
        "--infoboxes": "infobox_files",
        "--metadata": "metadata_files",
        "--ratings": "rating_files",
    }
    return [
        f"{option}={write_files(output_dir / name, read_table_rows(data_dir, name))}"
        for option, name in sources.items()
    ]


@pytest.fixture
def load_command(sample_dir, tmp_path):
    return [
        "load",
        *unpack_raw_files(sample_dir, tmp_path),
        f"--target={tmp_path}/warehouse",
        f"--work-dir={tmp_path}/work",
    ]


@pytest.fixture(autouse=True)
def command_line_uses_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_load_report_matches_source_files(request, spark, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    report = loading.files_to_warehouse(spark, folder)
    assert_same_rows(
        collect_rows(report), expected_report(*expected_load(folder, tmp_path))
    )


def test_load_supports_jdbc_target(spark, sample_dir, tmp_path):
    jdbc_target = JdbcTarget(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", f"{tmp_path}/staging"
    )
    report = loading.files_to_warehouse(
        spark, sample_dir, f"{tmp_path}/work", jdbc_target
    )
    assert_same_rows(
        collect_rows(report), expected_report(*expected_load(sample_dir, tmp_path))
    )


def test_cli_load_is_idempotent_per_load_id(spark, sample_dir, tmp_path, load_command):
    for _ in range(2):
        assert (
            cli.main([*load_command, "--load-id", "first", "--batch-rows", "2000"]) == 0
        )
    movie_rows, rating_rows = expected_load(sample_dir, tmp_path / "unpacked")
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/warehouse/movies")),
        [row.values() for row in movie_rows],
    )
    stored_df = spark.read.parquet(f"{tmp_path}/warehouse/ratings")
    assert_same_rows(
        collect_rows(stored_df),
        [[row[name] for name in ratings.COLUMNS] for row in rating_rows],
    )
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                stored_df.groupBy("_metadata.file_name").count()
            )
        )
        <= 2000
    )
    for table in ("infobox_files", "metadata_records", "metadata_rows", "rating_lines"):
        quarantined_df = spark.read.parquet(f"{tmp_path}/work/quarantine/{table}")
        assert quarantined_df.count() == quarantined_df.distinct().count() > 0


def test_failed_load_resumes_with_committed_batches_and_running_count(
    spark, messy_dir, tmp_path
):
    sources = SourceLocations(
        *(option.partition("=")[2] for option in unpack_raw_files(messy_dir, tmp_path))
    )
    target = FolderTarget(spark, f"{tmp_path}/warehouse")
    quarantine = Quarantine(f"{tmp_path}/rejects")
    counts = []

    def record_progress_and_fail_once(report):
        if report.table == "ratings":
            counts.append(report.stored_rows)
            if len(counts) == 3:
                raise Stop

    def run_load():
        return run_etl(
            Arrivals(spark, lot_files=1),
            sources,
            target,
            quarantine,
            load_id="night",
            on_progress=record_progress_and_fail_once,
        )

    with pytest.raises(StreamingQueryException):
        run_load()
    movie_rows, rating_rows = expected_load(messy_dir, tmp_path / "unpacked")
    assert (
        spark.read.parquet(f"{tmp_path}/warehouse/ratings").count()
        == counts[-1]
        < len(rating_rows)
    )
    assert_same_rows(collect_rows(run_load()), expected_report(movie_rows, rating_rows))
    assert counts == sorted(counts) and counts[-1] == len(rating_rows)


def test_cli_load_accepts_single_files_and_money_rule_flags(spark, tmp_path):
    infobox_record = {
        **dict.fromkeys(FIELDS.values(), "tt0000001"),
        "Budget": "$4[1] million",
        "Box office": "$10–12 million",
    }
    file_contents = {
        "infoboxes": json.dumps([infobox_record]),
        "metadata": "header\nFalse,,0,,1,tt0000001,,,,,,,,0",
        "ratings": "userId,movieId,rating,timestamp\n1,1,4.0,0",
    }
    write_files_with_same_mtime(tmp_path, file_contents)
    command = [
        "load",
        *(
            f"--{name}={tmp_path}/{name}"
            for name in [*file_contents, "target", "work-dir"]
        ),
    ]
    assert (
        cli.main([*command, "--box-office-ranges"])
        == cli.main([*command, "--budget-citations"])
        == 0
    )
    stored_df = spark.read.parquet(f"{tmp_path}/target/movies").select(
        "budget", "revenue"
    )
    assert_same_rows(collect_rows(stored_df), [(None, 12e6), (4e6, None)])
    assert spark.read.parquet(f"{tmp_path}/target/ratings").count() == 2


@pytest.mark.parametrize(
    "job, result",
    [
        (rating_log.audit_ratings, "audited_ratings"),
        (scrape.prune_sparse_attributes, "dense_films"),
        (overview.profile_all_sources, "null_profile"),
        (learning.predict_low_budget_hits, "hit_model"),
        (matching.money_rule_impact, "movies"),
        (matching.movies_to_link_tables, "list_entries"),
    ],
)
def test_job_rejects_existing_output_before_reading_input(spark, tmp_path, job, result):
    (tmp_path / result).mkdir()
    with pytest.raises(LoadError, match="another output folder"):
        job(spark, f"{tmp_path}/no data", str(tmp_path))


def test_jobs_run_on_imported_raw_files(spark, messy_dir, tmp_path):
    data_dir = tmp_path / "data"
    assert (
        cli.main(["import", *unpack_raw_files(messy_dir, data_dir), str(data_dir)]) == 0
    )
    imported = [
        json.loads(text)
        for _, text in sorted(read_table_rows(data_dir, "infobox_records"))
    ]
    assert imported == [
        json.loads(text) for text in brute_force.read_scraped_json(messy_dir)
    ]
    assert ("ar", "Arabic") in read_table_rows(data_dir, "language_names")

    movie_rows, rating_rows = expected_load(messy_dir, tmp_path / "unpacked")
    assert_same_rows(
        collect_rows(matching.build_movies(spark, str(data_dir))),
        [row.values() for row in movie_rows],
    )
    assert (
        len(read_table_rows(data_dir, "movie_ratings"))
        == loading.read_rating_files(spark, str(data_dir)).count()
        == len(rating_rows)
    )


def test_strict_load_fails_before_writing_to_warehouse(tmp_path, load_command, capsys):
    assert cli.main([*load_command, "--strict"]) == 1
    assert "column '" in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()


def test_cli_ingests_each_rating_file_once(spark, sample_dir, tmp_path):
    ratings_dir = write_files(
        tmp_path / "arrivals", read_table_rows(sample_dir, "rating_files")
    )
    command = [
        "load-ratings",
        "--ratings",
        ratings_dir,
        "--target",
        f"{tmp_path}/w",
        "--work-dir",
        f"{tmp_path}/s",
    ]
    for _ in range(2):
        assert cli.main(command) == 0
    assert spark.read.parquet(f"{tmp_path}/w/ratings").count() == len(
        run_reference_query(sample_dir, "read_rating_files")
    )


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        index.get_jobs()
    )
    assert (
        cli.main(["run", "first_records", sample_dir, "--save", f"{tmp_path}/preview"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 5
    assert (
        cli.main(["run", "first_records", sample_dir, "--output-dir", str(tmp_path)])
        == 1
    )
    assert cli.main(["run", "first_records", f"{tmp_path}/nowhere"]) == 1
    assert cli.main(["run", "first_records", sample_dir, "--budget-citations"]) == 1
    options = ["--null-counts", "--box-office-ranges", "--save", f"{tmp_path}/unfilled"]
    assert cli.main(["run", "movies_with_ratings", sample_dir, *options]) == 0
    assert (
        not spark.read.parquet(f"{tmp_path}/unfilled")
        .filter("`rating_0.5` IS NULL")
        .isEmpty()
    )


@pytest.mark.parametrize("job", [metadata.clean_metadata, metadata.validate_metadata])
def test_invalid_metadata_rows_are_quarantined_with_all_columns(
    spark, messy_dir, tmp_path, job
):
    job(spark, messy_dir, str(tmp_path))
    invalid_row_ids = {
        violation["row_id"]
        for violation in run_reference_query(messy_dir, "validate_metadata")
    }
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/metadata_rows").drop(
        "problems"
    )
    expected = [
        row
        for row in read_table_rows(messy_dir, "movie_metadata")
        if row[0] in invalid_row_ids
    ]
    assert_same_rows(collect_rows(quarantined_df), expected)


def test_strict_cleaning_validates_only_non_adult_rows(spark, messy_dir, tmp_path):
    with pytest.raises(ValidationError):
        metadata.clean_metadata(spark, messy_dir, strict=True)
    invalid_row_ids = {
        violation["row_id"]
        for violation in run_reference_query(messy_dir, "validate_metadata")
    }
    valid_rows = [
        row
        for row in read_table_rows(messy_dir, "movie_metadata")
        if row[0] not in invalid_row_ids
    ]
    valid_dir = write_tables(tmp_path, movie_metadata=valid_rows)
    assert metadata.clean_metadata(spark, valid_dir, strict=True).count() == len(
        run_reference_query(messy_dir, "clean_metadata")
    )


def test_audit_writes_each_rating_to_one_verdict_partition(spark, messy_dir, tmp_path):
    rating_log.audit_ratings(spark, messy_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/audited_ratings").select(
        *ratings.COLUMNS, "copies"
    )
    expanded_rows = [
        row for *row, copies in collect_rows(stored_df) for _ in range(copies)
    ]
    assert_same_rows(expanded_rows, read_table_rows(messy_dir, "movie_ratings"))
    valid_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/audited_ratings/verdict=valid")
    )
    assert len(set(valid_rows)) == len(valid_rows) and all(
        None not in row and row[4] == 1 for row in valid_rows
    )


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_profile_all_sources_output_matches_individual_jobs(
    request, spark, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    row_counts = dict(
        collect_rows(overview.profile_all_sources(spark, folder, str(tmp_path)))
    )
    assert row_counts.keys() == {path.name for path in tmp_path.iterdir()}
    for name, row_count in row_counts.items():
        expected = run_reference_query(folder, name)
        assert row_count == len(expected)
        assert_same_rows(
            collect_rows(spark.read.parquet(f"{tmp_path}/{name}")),
            [row.values() for row in expected],
        )
