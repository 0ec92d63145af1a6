"""Tests for reading source files from archives and directories. The malformed files are synthetic test data."""

import random

import pytest

from reelyard.plans import deliveries
from reelyard.queries import loading
from reelyard.sinks.quarantine import Quarantine
from reelyard.sources.csv_text import read_csv_text
from reelyard.sources.csv_typed import read_csv_typed
from reelyard.sources.json_records import parse_records, read_json_records
from reelyard.sources.tables import RATINGS_LAYOUT
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    run_reference_query,
    read_table_rows,
    write_files_with_same_mtime,
    write_files,
)

READERS = {
    "infobox_files": (deliveries.infobox_records, "infobox_files"),
    "metadata_files": (deliveries.metadata_rows, "metadata_records"),
    "rating_files": (deliveries.rating_rows, "rating_lines"),
}
RECORD_SPLITTING_CASES = {
    "infobox_files": [
        r'[{"a": "}{\\", "b}": "\"},{"}, {"c": {"d": [{}, {"e": "]"}]}} ,{ }]',
        '[{"a": 1} {"b": 2}]',
        "[{},]",
        '\ufeff[{"a": 1}]',
        '\ufeff[{"a": 1}',
        '[{"a": 1}],null] junk',
    ],
    "metadata_files": [
        'h\n5" Nails,x\n"a\n\n,b""\n",c"d\n\n"""\n"""\n",",","\n"\n"\nlast',
        'h\n"a\nb",1\n2,"never closed\n\n3,"",x\n4\r',
        *(
            "h\n"
            + "".join(
                random.Random(seed).choices(['"', '"', ",", "\n", "\r\n", "a"], k=40)
            )
            for seed in range(20)
        ),
    ],
}


def read_with_rejects(spark, archive, location, quarantine_dir):
    reader, rejects_table = READERS[archive]
    return reader(spark, location, Quarantine(str(quarantine_dir))), spark.read.parquet(
        str(quarantine_dir / rejects_table)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_metadata_reader_matches_python_csv_module(request, spark, folder):
    folder = request.getfixturevalue(folder)
    expected = [
        (file_id, record_no, *fields)
        for _, file_id, record_no, fields in brute_force.read_catalogue_records(folder)
    ]
    assert_same_rows(collect_rows(loading.read_metadata_files(spark, folder)), expected)


@pytest.mark.parametrize("archive", READERS)
def test_directory_read_matches_archive_read(spark, messy_dir, tmp_path, archive):
    files = read_table_rows(messy_dir, archive)
    locations = {
        "folder": write_files(tmp_path / "files", files),
        "archive": f"{messy_dir}/{archive}.parquet",
    }
    results = {}
    for name, location in locations.items():
        dfs = read_with_rejects(spark, archive, location, tmp_path / name)
        file_exprs = (
            ["arrival div 1000", "split_part(file_name, '/', 2)"]
            if name == "folder"
            else ["file_id", "file_name"]
        )
        content_expr = (
            "to_json(struct(* EXCEPT (file_id, file_name, arrival, exported_at)))"
        )
        results[name] = [
            collect_rows(
                df.selectExpr(*file_exprs, content_expr).filter("arrival IS NOT NULL")
            )
            for df in dfs
        ]
    nonempty_file_ids = {file[0] for file in files if file[3]}
    for directory_rows, archive_rows in zip(results["folder"], results["archive"]):
        assert directory_rows
        assert_same_rows(
            directory_rows, [row for row in archive_rows if row[0] in nonempty_file_ids]
        )


@pytest.mark.parametrize("large_file_bytes", [0, 1000])
def test_files_with_same_name_and_mtime_get_distinct_ids(
    spark, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(
        "reelyard.sources.deliveries.LARGE_FILE_BYTES", large_file_bytes
    )
    file_names = ["d1/part", "d2/part", "a b+é%20"]
    contents = {
        "infobox_files": '[{"a": 1}]',
        "metadata_files": "h\n1",
        "rating_files": f"{RATINGS_LAYOUT.header}\n,,,",
    }
    for archive, text in contents.items():
        input_dir = write_files_with_same_mtime(
            tmp_path / f"raw {archive}",
            {**dict.fromkeys(file_names, text), "d1/empty": ""},
        )
        valid_df, rejected_df = read_with_rejects(spark, archive, input_dir, tmp_path)
        assert sorted(
            dict(collect_rows(valid_df.select("file_id", "file_name"))).values()
        ) == sorted(file_names)
        assert collect_rows(rejected_df.select("file_name")) == (
            [("d1/empty",)] if archive == "infobox_files" else []
        )


@pytest.mark.parametrize("archive", ["infobox_files", "metadata_files"])
def test_split_read_of_large_files_matches_whole_file_read(
    spark, messy_dir, tmp_path, monkeypatch, archive
):
    edge_case_files = [
        (1000 + i, "tricky", None, text)
        for i, text in enumerate(RECORD_SPLITTING_CASES[archive])
    ]
    input_dir = write_files(
        tmp_path / "files", read_table_rows(messy_dir, archive) + edge_case_files
    )

    def collect_results(name):
        dfs = read_with_rejects(spark, archive, input_dir, tmp_path / name)
        return [collect_rows(df.selectExpr("to_json(struct(*))")) for df in dfs]

    whole_file_results = collect_results("whole")
    monkeypatch.setattr("reelyard.sources.deliveries.LARGE_FILE_BYTES", 0)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        for actual, expected in zip(collect_results("pieces"), whole_file_results):
            assert_same_rows(actual, expected)


def test_valid_record_can_exceed_large_file_threshold(spark, tmp_path):
    overview = "a, b\n" * 3_500_000
    (tmp_path / "long.json").write_text(
        '[{"a": "%s"}, {}]' % overview.replace("\n", "\\n")
    )
    (tmp_path / "long.csv").write_text(
        'overview\n"%s"\nshort' % overview.replace("\n", ".", 3_499_000)
    )
    json_df = read_json_records(spark, f"{tmp_path}/long.json").rows.selectExpr(
        "record_no", "length(attrs.a) - 1"
    )
    csv_df = read_csv_text(spark, f"{tmp_path}/long.csv", ["overview"]).rows
    assert sorted(collect_rows(json_df)) == [(1, len(overview)), (2, None)]
    assert sorted(collect_rows(csv_df.selectExpr("record_no", "length(overview)"))) == [
        (1, len(overview)),
        (2, 5),
    ]


def test_oversized_record_is_rejected_in_parts_that_can_be_reassembled(
    spark, tmp_path, monkeypatch
):
    oversized_json = '{"films": [' + ", ".join(['{"é": 1}'] * 100) + "]}"
    oversized_csv = '"' + "line\n\n" * 100 + '"'
    write_files_with_same_mtime(
        tmp_path,
        {"wrapped.json": oversized_json, "stray.csv": f"id\n1\n{oversized_csv}\n3"},
    )
    monkeypatch.setattr("reelyard.sources.deliveries.LARGE_FILE_BYTES", 0)
    monkeypatch.setattr("reelyard.sources.large_files.MAX_RECORD_BYTES", 50)
    monkeypatch.setattr("reelyard.sources.large_files.PART_BYTES", 30)
    json_result = read_json_records(spark, f"{tmp_path}/wrapped.json")
    csv_result = read_csv_text(spark, f"{tmp_path}/stray.csv", ["id"])
    assert json_result.rows.isEmpty() and sorted(
        collect_rows(csv_result.rows.select("record_no", "id"))
    ) == [(1, "1"), (3, "3")]
    for rejected_df, column, text in [
        (json_result.rejected, "file_text", oversized_json),
        (csv_result.rejected, "record", oversized_csv),
    ]:
        parts = [
            part for _, part in sorted(collect_rows(rejected_df.select("part", column)))
        ]
        assert "".join(parts) == text and max(map(len, parts)) <= 50


def test_json_object_with_trailing_text_yields_no_attributes(spark):
    malformed_rows = [
        ('{"a": 1},null] junk',),
        ('{"a": 1}, "b": null} junk',),
        ('{"a": 1}} junk',),
        ('{"a": 1}, "": {}',),
    ]
    assert (
        collect_rows(
            parse_records(
                create_df(spark, "json string", malformed_rows), "json"
            ).selectExpr("size(attrs)")
        )
        == [(0,)] * 4
    )


def test_malformed_infobox_files_are_quarantined_in_full_exactly_once(
    spark, messy_dir, tmp_path
):
    for _ in range(2):
        loading.read_infobox_files(spark, messy_dir, str(tmp_path))
    parsed_file_ids = {
        record["file_id"]
        for record in run_reference_query(messy_dir, "delivered_records")
    }
    files_without_records = [
        file
        for file in read_table_rows(messy_dir, "infobox_files")
        if file[0] not in parsed_file_ids
    ]
    expected = [
        file for file in files_without_records if "".join(file[3].split()) != "[]"
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/infobox_files")
    assert_same_rows(collect_rows(quarantined_df.drop("arrival", "part")), expected)


def test_every_rating_line_is_either_read_or_quarantined(spark, messy_dir, tmp_path):
    valid_count = loading.read_rating_files(spark, messy_dir, str(tmp_path)).count()
    [(quarantined_count,)] = collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/rating_lines").selectExpr(
            "sum(copies)"
        )
    )
    assert valid_count + quarantined_count == len(
        run_reference_query(messy_dir, "rating_lines")
    )


def test_large_rating_file_is_split_across_partitions(spark, tmp_path):
    expected = [(user_id, 7, 4.5, None) for user_id in range(5000)]
    lines = [RATINGS_LAYOUT.header, *(f"{user_id},7,4.5," for user_id in range(5000))]
    (tmp_path / "ratings.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        valid_df, rejected_df = read_csv_typed(
            spark, str(tmp_path / "ratings.csv"), RATINGS_LAYOUT
        )
        assert valid_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_same_rows(collect_rows(valid_df.select(*RATINGS_LAYOUT.types)), expected)
        assert rejected_df.isEmpty()


def test_csv_with_extra_columns_is_read_by_header_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'title,homepage,id\n"Up, ""Away""",x,1\n5" Nails,,2\nToo,long,3,\n'
    )
    valid_df, rejected_df = read_csv_text(spark, str(tmp_path), ["id", "title"])
    assert collect_rows(valid_df.select("record_no", "id", "title")) == [
        (1, "1", 'Up, "Away"'),
        (2, "2", '5" Nails'),
    ]
    assert collect_rows(rejected_df.select("record_no", "record")) == [
        (3, "Too,long,3,")
    ]


def test_long_csv_field_is_not_truncated(spark, tmp_path):
    overview = 'a "b",\r\n' * 200_000
    (tmp_path / "export.csv").write_text(
        'id,overview\n1,"' + overview.replace('"', '""') + '"', newline=""
    )
    assert collect_rows(
        read_csv_text(spark, str(tmp_path), ["id", "overview"]).rows.select("overview")
    ) == [(overview,)]
