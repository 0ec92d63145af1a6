"""Streams give the batch result whatever the batches, and wherever they are stopped."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelyard.filesystem import FileSystem
from reelyard.plans import ratings
from reelyard.queries import streams
from reelyard.sinks.folder import FolderTarget
from reelyard.sources.parquet import Arrivals
from reelyard.sources.tables import RATINGS_LAYOUT, Tables
from reelyard.streaming.loads import BulkLoad, bulk_load
from reelyard.streaming.summaries import StreamingFilmScores
from tests.support import (
    SCHEMAS,
    Stop,
    create_arrow_table,
    assert_same_rows,
    collect_rows,
    run_reference_query,
    read_table_rows,
    write_files_with_same_mtime,
    write_files,
)


def one_file_at_a_time(spark):
    return Arrivals(spark, lot_files=1)


def add_part_file(folder, name, part, rows):
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    draft = folder / "draft"
    pq.write_table(create_arrow_table(name, rows), draft)
    draft.rename(folder / f"{name}.parquet" / f"{part}.parquet")


@pytest.fixture
def in_parts(messy_dir, tmp_path):
    """The messy tables, each dealt out over three files."""
    for name in SCHEMAS:
        for part in range(3):
            add_part_file(
                tmp_path / "data", name, part, read_table_rows(messy_dir, name)[part::3]
            )
    return str(tmp_path / "data")


@pytest.mark.parametrize(
    "job, stop_in",
    [
        (streams.stream_rating_counts, "/table/commits/"),
        (streams.stream_monthly_popularity, "/table/commits/"),
        (streams.stream_dedup_films, "/table/commits/"),
        (streams.stream_latest_ratings, "/standing_ratings/commits/"),
        (streams.stream_latest_ratings, "/film_scores/commits/"),
        (streams.stream_load_rating_files, "/out/ratings/"),
        (streams.stream_load_rating_files, "/out/rating_loads/"),
    ],
)
def test_a_stream_stopped_after_a_write_replays_it_harmlessly(
    spark, messy_dir, in_parts, tmp_path, monkeypatch, job, stop_in
):
    move, writes = FileSystem.move, []

    def move_then_stop(files, source, destination):
        move(files, source, destination)
        if stop_in in destination:
            writes.append(destination)
            if len(writes) == 2:
                raise Stop

    monkeypatch.setattr(streams, "Arrivals", one_file_at_a_time)
    monkeypatch.setattr(FileSystem, "move", move_then_stop)
    with pytest.raises(StreamingQueryException):
        job(spark, in_parts, f"{tmp_path}/out")
    result = job(spark, in_parts, f"{tmp_path}/out")
    assert_same_rows(
        collect_rows(result),
        [row.values() for row in run_reference_query(messy_dir, job.__name__)],
    )

    if job is streams.stream_load_rating_files:
        lines = run_reference_query(messy_dir, "rating_lines")
        expected = [
            [line[name] for name in ratings.COLUMNS]
            for line in lines
            if line["well_formed"]
        ]
        assert_same_rows(
            collect_rows(spark.read.parquet(f"{tmp_path}/out/ratings")), expected
        )
        quarantined = spark.read.parquet(
            f"{tmp_path}/out/quarantine/rating_lines"
        ).selectExpr("sum(copies)")
        assert collect_rows(quarantined) == [(len(lines) - len(expected),)]


def test_scores_are_current_after_each_batch(spark, tmp_path):
    arrivals = [
        ([(1, 7, 5.0, 100), (2, 7, 3.0, 100)], (7, 2, 1, 4.0)),
        ([(1, 7, 1.0, 200)], (7, 2, 0, 2.0)),
        ([(1, 7, 4.5, 150), (2, 7, 3.0, 100)], (7, 2, 0, 2.0)),
        ([(2, 7, 4.0, 100)], (7, 2, 1, 2.5)),
    ]
    add_part_file(tmp_path, "movie_ratings", "none", [])
    live = StreamingFilmScores(spark, f"{tmp_path}/out")
    stream = live.follow(
        Tables(spark, str(tmp_path)).ratings(Arrivals(spark)), every="100 milliseconds"
    )
    try:
        for part, (rows, expected) in enumerate(arrivals):
            add_part_file(tmp_path, "movie_ratings", part, rows)
            stream.processAllAvailable()
            assert collect_rows(live.read()) == [expected]
    finally:
        stream.stop()


def test_a_file_that_arrives_late_with_an_old_modification_time_is_loaded(
    spark, tmp_path
):
    for seconds in (1_700_000_000, 1_000_000_000):
        write_files(
            tmp_path / "rating_files",
            [(seconds, "ratings.csv", None, f"{RATINGS_LAYOUT.header}\n1,2,4.0,3")],
        )
        log = streams.stream_load_rating_files(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_rows(log.select("loaded_rows")) == [(1,), (1,)]


def test_every_file_is_logged_once_whatever_its_name_time_and_size(spark, tmp_path):
    line = "\n1,2,4.0,3"
    texts = {
        "a/r.csv": RATINGS_LAYOUT.header + line,
        "b/r.csv": RATINGS_LAYOUT.header + line * 2,
        "c/r.csv": "",
    }
    for arriving in (texts, {"blank.csv": "\n", "empty.csv": ""}):
        write_files_with_same_mtime(tmp_path / "rating_files", arriving)
        log = collect_rows(
            streams.stream_load_rating_files(spark, str(tmp_path), f"{tmp_path}/out")
        )
    assert len({entry[0] for entry in log}) == 5
    assert_same_rows(
        [entry[1:] for entry in log], [(1, 0, 4.0), (2, 0, 8.0), *[(0, 0, 0.0)] * 3]
    )


def test_a_bulk_load_resumes_in_the_middle_of_a_lot(
    spark, messy_dir, in_parts, tmp_path
):
    target = FolderTarget(spark, f"{tmp_path}/out", movers=1)
    seen = []
    source = Tables(spark, in_parts).ratings(one_file_at_a_time(spark))

    def stop(report):
        seen.append(report.stored_rows)
        if report.batches == 4:
            raise Stop

    with pytest.raises(StreamingQueryException):
        bulk_load(
            source,
            BulkLoad(spark, target, "ratings", f"{tmp_path}/checkpoint", 500, stop),
        )
    assert all(0 < after - before <= 500 for before, after in zip([0, *seen], seen))
    assert target.read("ratings", source.schema).count() == seen[-1]

    report = bulk_load(
        source, BulkLoad(spark, target, "ratings", f"{tmp_path}/checkpoint", 333)
    )
    assert report.stored_rows == len(read_table_rows(messy_dir, "movie_ratings"))
    assert_same_rows(
        collect_rows(target.read("ratings", source.schema)),
        read_table_rows(messy_dir, "movie_ratings"),
    )
