"""Tests for money, date and duration parsing and for casts. The malformed inputs are synthetic."""

import datetime as dt

import pytest

from reelyard.errors import ValidationError
from reelyard.functions import durations
from reelyard.functions.sql import literal
from reelyard.operators import normalize, validation
from reelyard.plans import infobox
from tests.support import create_df, create_records_df, collect_rows


def apply_operators(spark, texts, *operators):
    df = create_df(spark, "text string, value string", [(text, text) for text in texts])
    for operator in operators:
        df = operator(df, "value")
    return dict(collect_rows(df))


def test_normalize_money(spark):
    cases = {
        "$2.5 million": 2.5e6,
        "$ 1.5 Billion": 1.5e9,
        "US$4 millon": 4e6,
        "$ 7 million": 7e6,
        "$1,234,567": 1234567,
        "$10 million–$12 million": 1e7,
        "$1.234": 1.234,
        "$1,234,567 million": 1234,
        **dict.fromkeys(
            ["$10–12 million", "$4[1] million", "$1,234 million", "$1.234.567"]
        ),
        **dict.fromkeys(["$500", "£3 million", "", None]),
    }
    assert apply_operators(spark, cases, normalize.normalize_money) == cases


def test_money_range_collapses_to_upper_bound(spark):
    cases = {
        "$10–12 million": 12e6,
        "$10 million—$12 million": 12e6,
        "$5 million (re-release)": 5e6,
        "$5 million\n(1998-99)": 5e6,
        "$5 million (1998-99)": None,
    }
    assert (
        apply_operators(
            spark, cases, normalize.collapse_ranges, normalize.normalize_money
        )
        == cases
    )


def test_strip_citations_removes_markers_and_following_whitespace(spark):
    cases = {"$4[1]  million[23]": "$4million", "[a] $4 [] ": "[a] $4 [] "}
    assert apply_operators(spark, cases, normalize.strip_citations) == cases


def test_normalize_dates(spark):
    cases = {
        **dict.fromkeys(
            ["July 14, 1996", "1996-07-14", "1996/07/14"], dt.date(1996, 7, 14)
        ),
        "July 14, 1996 ( 1997-02-20 )": dt.date(1996, 7, 14),
        **dict.fromkeys(["July 1996", "14 July 1996"], dt.date(1996, 7, 1)),
        **dict.fromkeys(
            ["1996", "July 4, 1996", "1996-07-04", "july 14, 1996"], dt.date(1996, 1, 1)
        ),
        **dict.fromkeys(
            ["TBA", "February 30, 1996 or 1997", "1996-19-14", "0000", None]
        ),
    }
    assert apply_operators(spark, cases, normalize.normalize_dates) == cases


def test_normalize_durations(spark):
    cases = {
        "102 minutes": 102,
        "102 min 120 min": 102,
        "1 hour 45 minutes": 105,
        "1h 45m": 105,
        "2 hrs": 120,
        "90–100 minutes": 100,
        "1 hour, 30 minutes": 60,
        "1.5 hours": 300,
        "95 Minutes": 0,
        "unknown": 0,
        None: None,
    }
    assert apply_operators(spark, cases, normalize.normalize_durations) == cases


def test_money_rules_enable_range_and_citation_handling(spark):
    raw_df = infobox.extract_raw_fields(
        create_records_df(
            spark, {"Box office": "$10–12 million", "Budget": "$4[1] million"}
        )
    )
    assert collect_rows(
        infobox.parse_raw_fields(raw_df).select("box_office", "budget")
    ) == [(None, None)]
    parsed_df = infobox.parse_raw_fields(
        raw_df, infobox.MoneyRules(box_office_ranges=True, budget_citations=True)
    )
    assert collect_rows(parsed_df.select("box_office", "budget")) == [(12e6, 4e6)]


def test_regex_groups_are_extracted_and_coerced_to_numeric(spark):
    group_names = ["hours", "rest", "alone"]
    df = create_df(spark, "text string", [("1h 45m",), ("90 m",), ("?",)])
    extracted_df = normalize.extract_pattern(
        df, "text", durations.HOURS_OR_MINUTES, group_names
    ).drop("text")
    assert collect_rows(extracted_df) == [
        ("1", "45", None),
        (None, None, "90"),
        (None, None, None),
    ]
    assert collect_rows(normalize.coerce_numeric(extracted_df, group_names)) == [
        (1, 45, 0),
        (0, 0, 90),
        (0, 0, 0),
    ]


def test_text_to_bool_requires_exact_match(spark):
    cases = {"True": True, "true": False, "True ": False, "False": False, None: False}
    assert apply_operators(spark, cases, normalize.text_to_bool) == cases


@pytest.mark.parametrize(
    "sql_type, bad",
    [
        ("bigint", "1.5"),
        ("bigint", str(2**63)),
        ("double", "NaN"),
        ("double", "1e999"),
        ("date", "2011-02-30"),
    ],
)
def test_strict_cast_raises_even_if_column_is_not_selected(spark, sql_type, bad):
    df = create_df(spark, "id long, amount string", [(1, None), (2, bad)])
    with pytest.raises(ValidationError, match="'amount' is malformed"):
        validation.cast_strict(df, {"amount": sql_type}).select("id").count()


def test_strict_cast_rejects_blanks_in_not_null_columns(spark):
    df = create_df(spark, "budget string", [(" 7 ",), ("  ",)])
    assert collect_rows(validation.cast_strict(df, {"budget": "bigint"})) == [
        (7,),
        (None,),
    ]
    with pytest.raises(ValidationError, match="'budget' is missing"):
        validation.cast_strict(df, {"budget": "bigint"}, not_null=["budget"])


def test_strict_date_parsing_preserves_nulls(spark):
    cases = {"2016-02-29": dt.date(2016, 2, 29), None: None}
    assert apply_operators(spark, cases, validation.parse_date_strict) == cases


def test_values_round_trip_through_sql_literals(spark):
    values = (
        "it's",
        "back\\slash\\",
        "${java:home}",
        "a\nb",
        "100%_",
        "é🎬",
        -3,
        2**40,
        0.1,
        True,
        dt.date(1, 1, 1),
    )
    columns = (f"{literal(value)} AS c{i}" for i, value in enumerate(values))
    assert collect_rows(spark.range(1).selectExpr(*columns)) == [values]
