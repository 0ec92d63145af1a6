"""Tests for append and merge sinks: data round-trips, and failures never lose or duplicate rows."""

import datetime as dt
from uuid import uuid4

import pytest

from reelyard.errors import LoadError
from reelyard.filesystem import FileSystem
from reelyard.sinks.append import append_table, audit_load
from reelyard.sinks.folder import FolderTarget
from reelyard.sinks.jdbc import JdbcTarget
from reelyard.sinks.keyed_table import KeyedTable
from tests.support import (
    Stop,
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_rows,
    settings,
)


@pytest.fixture
def database(spark, tmp_path):
    """Return a JDBC target backed by an in-memory database in the test JVM, so no server is needed."""
    return JdbcTarget(
        spark,
        f"jdbc:derby:memory:{uuid4().hex};create=true",
        str(tmp_path),
        connections=2,
    )


@pytest.fixture(params=["folder", "database"])
def target(request, spark, tmp_path):
    return (
        FolderTarget(spark, str(tmp_path))
        if request.param == "folder"
        else request.getfixturevalue("database")
    )


def test_values_round_trip_and_second_load_appends(spark, target):
    rows = [
        (1, 'say "é"\n🎬', ["b", "a", "b"], dt.date(1999, 12, 31), 0.1),
        (2**40, "", [], None, 2.0),
        (None, None, None, None, None),
    ]
    df = create_df(
        spark,
        "id long, title string, names array<string>, day date, amount double",
        rows,
    )
    for _ in range(2):
        report = append_table(df, target, "movies", key="id")
    stored_df = target.read("movies", df.schema)
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(collect_rows(stored_df), rows * 2)
    assert collect_rows(audit_load(target, df.schema, report, "id", "amount")) == [
        ("movies", 6, 2, 2, 4.2)
    ]


def test_empty_load_creates_table(spark, target):
    append_table(spark.range(0), target, "numbers")
    assert target.read("numbers", spark.range(0).schema).count() == 0


@pytest.mark.parametrize("stop_after", [1, 3, 5])
def test_interrupted_load_resumes_from_point_of_failure(spark, target, stop_after):
    df = spark.range(45, numPartitions=1).selectExpr("id % 4 AS repeated")

    def inject_failure(report):
        if report.batches == stop_after:
            raise Stop

    with pytest.raises(Stop):
        append_table(
            df,
            target,
            "numbers",
            load_id="night",
            batch_rows=10,
            on_progress=inject_failure,
        )
    assert target.read("numbers", df.schema).count() >= min(10 * stop_after, 45)

    for _ in range(2):
        reports = []
        append_table(
            df.repartition(3),
            target,
            "numbers",
            load_id="night",
            batch_rows=7,
            on_progress=reports.append,
        )
        assert [report.stored_rows for report in reports] == [10, 20, 30, 40, 45]
    assert_same_rows(collect_rows(target.read("numbers", df.schema)), collect_rows(df))


def test_resume_fails_when_staged_batches_are_missing(spark, target, tmp_path):
    def inject_failure(_):
        raise Stop

    df = spark.range(40, numPartitions=1)
    options = {"load_id": "night", "batch_rows": 1}
    with pytest.raises(Stop):
        append_table(df, target, "numbers", on_progress=inject_failure, **options)
    for staged_file in list(tmp_path.glob("**/night/*/*.parquet")):
        staged_file.unlink()
    with pytest.raises(LoadError, match="neither stored nor staged"):
        append_table(df, target, "numbers", **options)


def test_jdbc_target_partitions_reads_and_pushes_down_aggregates(spark, database):
    df = spark.range(-5, 5)
    report = append_table(df, database, "numbers")
    assert (
        database.read("numbers", df.schema)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 2
    )
    assert "Aggregate" not in get_final_plan(
        audit_load(database, df.schema, report, "id", "id")
    )


def test_interrupted_load_resumes_after_target_directory_is_renamed(spark, tmp_path):
    def inject_failure(_):
        raise Stop

    df = spark.range(30, numPartitions=1)
    options = {"load_id": "night", "batch_rows": 10}
    with pytest.raises(Stop):
        append_table(
            df,
            FolderTarget(spark, f"{tmp_path}/old"),
            "numbers",
            on_progress=inject_failure,
            **options,
        )
    target = FolderTarget(spark, str((tmp_path / "old").rename(tmp_path / "new")))
    append_table(df, target, "numbers", **options)
    assert target.read("numbers", df.schema).count() == 30


@pytest.mark.parametrize("faults, loaded", [(1, 5), (3, 0)])
def test_task_retries_do_not_duplicate_rows_in_jdbc_table(
    spark, database, monkeypatch, faults, loaded
):
    original_write = database._write
    remaining_faults = [faults]

    def write_twice(batch_df, table, **options):
        original_write(batch_df, table, **options)
        if remaining_faults[0] and not batch_df.isEmpty():
            remaining_faults[0] -= 1
            original_write(batch_df, table, **options)

    monkeypatch.setattr(database, "_write", write_twice)
    df = spark.range(5, numPartitions=1)
    if loaded:
        append_table(df, database, "numbers")
    else:
        with pytest.raises(LoadError):
            append_table(df, database, "numbers")
    assert database.read("numbers", df.schema).count() == loaded


def test_keyed_table_inserts_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.create(
        create_df(
            spark, "k int, v string", [(1, "a"), (2, "b"), (None, "c"), (0, "d")]
        ),
        notes={"from": "start"},
    )
    table.create(create_df(spark, "k int, v string", [(9, "ignored")]))
    changes_df = create_df(
        spark,
        "k int, v string, gone boolean",
        [(None, "C", None), (2, None, True), (3, "e", False)],
    )
    table.merge(changes_df, delete_where="gone")
    assert_same_rows(
        collect_rows(table.read()), [(0, "d"), (1, "a"), (None, "C"), (3, "e")]
    )

    table.merge(create_df(spark, "v string, k int", [("B", 2), ("E", 3)]))
    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    assert (reopened.version, reopened.notes) == (3, {"from": "start"})
    assert_same_rows(collect_rows(reopened.read(since=2)), [(2, "B"), (3, "E")])
    assert_same_rows(
        collect_rows(reopened.read(until=2)), [(0, "d"), (1, "a"), (None, "C")]
    )
    lookup_df = reopened.with_stored(create_df(spark, "k int", [(None,), (7,)]))
    assert_same_rows(
        collect_rows(lookup_df.select("k", "stored.v")), [(None, "C"), (7, None)]
    )


def test_merge_that_fails_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.create(create_df(spark, "k int, v int", [(1, 1)]))

    def inject_failure(*_):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(FileSystem, "move", inject_failure)
        table.merge(create_df(spark, "k int, v int", [(1, 2), (2, 2)]))
    table.merge(create_df(spark, "k int, v int", [(3, 3)]))
    assert_same_rows(collect_rows(table.read()), [(1, 1), (3, 3)])


def test_compaction_preserves_rows_and_deletes_only_current_writers_directories(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        KeyedTable(spark, str(tmp_path), ["k"]).create(
            create_df(spark, "k int, v int", [(-1, -1)])
        )
    [previous_writer_dir] = (tmp_path / "data").iterdir()
    table = KeyedTable(spark, str(tmp_path), ["k"], compact_after=2)
    for step in range(6):
        previous_version = table.version
        table.merge(
            create_df(spark, "k int, v int", [(step % 3, step)]), delete_where="v = 4"
        )
    assert_same_rows(collect_rows(table.read()), [(-1, -1), (0, 3), (2, 5)])
    assert collect_rows(table.read(since=previous_version)) == [(2, 5)]
    assert (
        previous_writer_dir.exists() and len(list((tmp_path / "data").iterdir())) == 5
    )

    unused_dirs = KeyedTable(spark, str(tmp_path), ["k"]).unused_folders()
    assert len(unused_dirs) == 4 and str(previous_writer_dir) in unused_dirs
    assert not any(
        directory in file
        for directory in unused_dirs
        for file in table.read().inputFiles()
    )


def test_small_merge_reads_one_bucket_and_does_not_rewrite_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], compact_after=2)
    table.create(spark.range(1000).selectExpr("id AS k", "0 AS v"))
    base_files = set(table.read().inputFiles())
    lookup_df = table.with_stored(create_df(spark, "k int", [(7,)]))
    assert collect_rows(lookup_df.select("stored.v")) == [(0,)] and (
        len(base_files),
        len(base_files & set(lookup_df.inputFiles())),
    ) == (8, 1)

    for value in (1, 2, 3):
        table.merge(
            create_df(spark, "k long, v int", [(7, value)]), delete_where="v = 3"
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 9
    )
    assert_same_rows(
        collect_rows(table.read()), [(key, 0) for key in range(1000) if key != 7]
    )
