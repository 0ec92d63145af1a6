"""Tests for semi-structured records: filtering records and pivoting, nesting, merging and pruning attributes."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.errors import MissingColumnError, TooManyColumnsError
from reelyard.functions import values
from reelyard.operators import records as ops
from reelyard.plans import infobox
from reelyard.queries import rating_log, scrape
from reelyard.sources.json_records import parse_records
from tests.support import (
    assert_same_rows,
    create_df,
    create_records_df,
    collect_rows,
    run_reference_query,
)

JSON_TYPE_NAMES = {
    str: "string",
    list: "list",
    dict: "object",
    bool: "boolean",
    int: "number",
    type(None): "null",
}
TEXTS = st.lists(st.sampled_from([*' :,"\\[]{}7é🎬\n', "null", ': "']), max_size=5).map(
    "".join
)
VALUES = st.recursive(
    st.one_of(TEXTS, st.sampled_from([None, True, False, -7])),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(TEXTS, children, max_size=2),
    max_leaves=5,
)


def collect_record_dicts(records_df):
    json_df = records_df.orderBy("row_id").selectExpr(
        values.for_display(values.nest("attrs"))
    )
    return [json.loads(text) for (text,) in collect_rows(json_df)]


def film(number, **changes):
    return {
        **dict.fromkeys(infobox.FIELDS.values(), "x"),
        "imdb_link": f"tt{number:07d}",
        **changes,
    }


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(TEXTS, VALUES, max_size=5), min_size=25, max_size=25),
    st.sampled_from([None, 0, 2]),
)
def test_parsing_preserves_values_including_json_like_strings(spark, records, indent):
    json_strings = (
        json.dumps(record, indent=indent, ensure_ascii=indent == 2)
        for record in records
    )
    parsed_df = parse_records(
        create_df(spark, "row_id long, json string", enumerate(json_strings)), "json"
    )
    assert collect_record_dicts(parsed_df) == records

    def extract_strings(value):
        if isinstance(value, list):
            return [item for item in value if isinstance(item, str)]
        return [value] if isinstance(value, str) else None

    attributes_df = ops.explode_attributes(parsed_df).selectExpr(
        "attribute", values.kind("value"), values.as_strings("value")
    )
    expected = [
        (name, JSON_TYPE_NAMES[type(value)], extract_strings(value))
        for record in records
        for name, value in record.items()
    ]
    assert_same_rows(collect_rows(attributes_df), expected)


def test_film_filter_checks_key_presence_not_value(spark):
    records_df = create_records_df(
        spark,
        {"Director": None, "imdb_link": None},
        {"Directed by": "A", "imdb_link": "x", "No. of episodes": None},
        {"director": "A", "imdb_link": "x"},
        {"crew": {"Director": "A"}, "imdb_link": "x"},
        {"Director": "A"},
    )
    assert collect_rows(infobox.filter_film_records(records_df).select("row_id")) == [
        (0,)
    ]


def test_merge_synonyms_follows_precedence_even_for_nulls(spark):
    records_df = create_records_df(
        spark,
        {"Screenplay by": "A", "Story by": "B", "Other": 1},
        {"Released": "A", "Release Date": "B", "Release date": "C"},
        {"Director": "A", "Directed by": None},
        {},
    )
    merged_df = ops.merge_synonyms(records_df, infobox.SYNONYMS)
    assert collect_record_dicts(merged_df) == [
        {"Writer(s)": "B", "Other": 1},
        {"Release date": "A"},
        {"Director": None},
        {},
    ]


def test_nest_attributes_omits_empty_map(spark):
    records_df = create_records_df(
        spark, {"French": ["Le"], "Hangul": None, "Greek": "x"}, {"Greek": "x"}
    )
    nested_df = ops.nest_attributes(records_df, infobox.ALTERNATE_TITLES, "alt_titles")
    assert collect_record_dicts(nested_df) == [
        {"Greek": "x", "alt_titles": {"French": ["Le"], "Hangul": None}},
        {"Greek": "x"},
    ]


def test_records_to_table_resolves_column_name_collisions(spark, tmp_path):
    records_df = create_records_df(
        spark, {"Budget": "a", "budget": ["b"], "row_id": 7, "No. 1": None}, {"": True}
    )
    ops.records_to_table(records_df, cell=values.for_display).write.parquet(
        str(tmp_path / "wide")
    )
    wide_df = spark.read.parquet(str(tmp_path / "wide")).orderBy("row_id")
    assert wide_df.columns == [
        "row_id",
        "_2",
        "Budget",
        "No. 1",
        "budget_2",
        "row_id_2",
    ]
    assert collect_rows(wide_df) == [
        (0, None, "a", None, '["b"]', "7"),
        (1, "true", None, None, None, None),
    ]


def test_records_to_table_raises_when_max_columns_exceeded(spark):
    with pytest.raises(TooManyColumnsError):
        ops.records_to_table(
            create_records_df(spark, {"a": 1, "b": 2, "c": 3}), max_columns=2
        )


def test_widen_raw_records_preserves_all_values(spark, messy_dir):
    entries = run_reference_query(messy_dir, "attributes")
    names = sorted({entry["attribute"] for entry in entries})
    wide_rows = collect_rows(scrape.widen_raw_records(spark, messy_dir))
    actual = {
        (row_id, name): cell
        for row_id, *row in wide_rows
        for name, cell in zip(names, row, strict=True)
    }
    expected = {
        (e["row_id"], e["attribute"]): json.loads(e["value"])
        for e in entries
        if e["kind"] != "null"
    }
    assert {key for key, cell in actual.items() if cell is not None} == expected.keys()
    for key, value in expected.items():
        assert (
            actual[key] if isinstance(value, str) else json.loads(actual[key])
        ) == value


def test_dense_table_contains_retained_attributes(spark, sample_dir, tmp_path):
    retained_attributes = [
        row
        for row in run_reference_query(sample_dir, "prune_sparse_attributes")
        if row["kept"]
    ]
    scrape.prune_sparse_attributes(spark, sample_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/dense_films")
    assert_same_rows(
        collect_rows(stored_df),
        collect_rows(scrape.dense_film_table(spark, sample_dir)),
    )
    table = stored_df.drop("row_id").toArrow()
    null_counts = {name: table[name].null_count for name in table.column_names}
    assert null_counts == {
        row["attribute"]: row["null_count"] for row in retained_attributes
    }


def test_attribute_is_kept_at_80_percent_null_and_dropped_at_90_percent(spark):
    films = [
        film(0, twice=[], once=1),
        film(1, twice="", once=None),
        *map(film, range(2, 10)),
        film(0, once=2),
    ]
    columns = infobox.build_film_table(create_records_df(spark, *films)).columns
    assert "twice" in columns and "once" not in columns


def test_clean_films_raises_on_sparse_required_attribute(spark):
    films = [film(0), *(film(number, Budget=None) for number in range(1, 10))]
    with pytest.raises(MissingColumnError, match="'Budget'"):
        infobox.clean_films(create_records_df(spark, *films))


def test_case_variant_does_not_shadow_required_attribute(spark):
    records_df = create_records_df(
        spark, film(1, BUDGET="$9 million", Budget="$2 million", IMDB_ID="x")
    )
    assert collect_rows(
        infobox.clean_films(records_df).select("imdb_id", "budget")
    ) == [("tt0000001", 2e6)]


def test_clean_films_optionally_includes_alternate_titles(spark):
    records_df = create_records_df(
        spark, film(1, French="Là-haut", Hangul=["a", "b"]), film(2)
    )
    titles_by_id = dict(
        collect_rows(
            infobox.clean_films(records_df, alt_titles=True).select(
                "imdb_id", "alt_titles"
            )
        )
    )
    assert titles_by_id == {
        "tt0000001": [("French", ["Là-haut"]), ("Hangul", ["a", "b"])],
        "tt0000002": [],
    }


def test_pivot_jobs_accept_explicit_pivot_values(spark, sample_dir):
    assert scrape.widen_raw_records(spark, sample_dir, ["Budget"]).columns == [
        "row_id",
        "Budget",
    ]
    assert rating_log.observed_rating_counts(spark, sample_dir, [4.25]).columns == [
        "movie_id",
        "rating_4.25",
    ]
