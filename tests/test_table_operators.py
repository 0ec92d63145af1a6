"""Tests for the generic DataFrame operators, focusing on nulls, duplicates and special characters in column names."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelyard.errors import MissingColumnError
from reelyard.operators import (
    aggregates,
    columns,
    dedup,
    distribution,
    filters,
    joins,
    ordering,
    profile,
)
from tests import support
from tests.support import assert_same_rows, create_df, collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
keys = st.sampled_from([None, 1, 2, 3])
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_filters_handle_nulls(spark):
    df = create_df(
        spark,
        "id int, `a.b` string, c string",
        [(0, "x", "x"), (1, "y", "x"), (2, "", None), (3, None, None)],
    )

    def collect_ids(filtered_df):
        return sorted(row[0] for row in collect_rows(filtered_df))

    assert collect_ids(filters.filter_not_null(df, "a.b")) == [0, 1, 2]
    assert collect_ids(filters.filter_below(df, "a.b", "y")) == [0, 2]
    assert collect_ids(filters.find_out_of_domain(df, "a.b", ["x", "y"])) == [2, 3]
    assert collect_ids(filters.find_mismatches(df, "a.b", "c")) == [1, 2, 3]
    assert collect_ids(filters.find_blank(df, "a.b")) == [2, 3]
    assert collect_ids(filters.find_unmatched(df, "a.b", ["X"])) == [1, 2]
    assert collect_rows(filters.keep_flag_value(df, "a.b", "y")) == [(1, "x")]


def test_finding_and_dropping_date_conflicts_are_complementary(spark):
    after = dt.date(2005, 1, 1)
    before = dt.date(1955, 1, 1)
    old = dt.date(1950, 1, 1)
    rows = [
        (dt.date(2006, 1, 1), old),
        (after, old),
        (dt.date(2006, 1, 1), before),
        (None, old),
        (old, after),
    ]
    df = create_df(spark, "a date, b date", rows)
    assert (
        collect_rows(filters.find_date_conflicts(df, "a", after, "b", before))
        == rows[:1]
    )
    assert (
        collect_rows(
            filters.drop_where(df, filters.date_conflict("a", after, "b", before))
        )
        == rows[1:]
    )


def test_fill_zero_from_replaces_only_zeros(spark):
    df = create_df(
        spark, "a long, b double", [(0, 7.0), (5, 7.0), (None, 7.0), (0, None)]
    )
    assert collect_rows(columns.fill_zero_from(df, {"a": "b"})) == [
        (7,),
        (5,),
        (None,),
        (None,),
    ]


def test_column_names_are_literal_and_must_exist(spark):
    df = columns.prefix_columns(
        create_df(spark, "id int, `0.5` long", [(1, None)]), "rating_", exclude=["id"]
    )
    assert collect_rows(
        columns.select_columns(
            columns.fill_nulls(df, 0, ["rating_0.5"]), ["rating_0.5", "id"]
        )
    ) == [(0, 1)]
    assert columns.rename_columns(
        df, {"id": "rating_0.5", "rating_0.5": "id"}
    ).columns == ["rating_0.5", "id"]
    with pytest.raises(MissingColumnError, match="'ID'"):
        columns.drop_columns(df, ["ID"])


def test_sparse_column_threshold_is_inclusive(spark):
    df = create_df(
        spark, "`eight.nulls` int, nine int", [(1, 1), (1, None), *[(None, None)] * 8]
    )
    assert columns.prune_sparse_columns(df).columns == ["eight.nulls"]


def test_join_matches_null_keys_and_fans_out_on_duplicates(spark):
    left = create_df(spark, "k string, v int", [("x", 1), (None, 2), ("", 3)])
    right = create_df(
        spark, "k string, v int", [("x", 4), ("x", 5), (None, 6), ("y", 7)]
    )
    joined = joins.join_with_suffixes(left, right, "k", ("_l", "_r"))
    assert joined.columns == ["k", "v_l", "v_r"]
    assert_same_rows(collect_rows(joined), [("x", 1, 4), ("x", 1, 5), (None, 2, 6)])


def test_left_enrich_keeps_all_rows_and_does_not_match_null_keys(spark):
    left = create_df(spark, "a long", [(0,), (1,), (None,)])
    right = create_df(spark, "b long, v int", [(0, 7), (None, 8)])
    assert_same_rows(
        collect_rows(joins.left_enrich(left, right, "a", "b")),
        [(0, 7), (1, None), (None, None)],
    )


def test_constant_columns_count_null_as_a_value(spark):
    rows = [(None, 1, ["a"], []), (None, None, ["a"], [""])]
    df = create_df(
        spark, "none int, some int, list array<string>, lists array<string>", rows
    )
    nested_df = df.selectExpr(
        "*", "map('k', some) AS maps", "parse_json('1') AS variant"
    )
    assert dict(collect_rows(profile.constant_columns(nested_df))) == {
        "none": True,
        "some": False,
        "list": True,
        "lists": False,
        "maps": False,
        "variant": True,
    }


@few_examples
@given(st.lists(keys, min_size=1, max_size=30), st.integers(1, 5))
def test_dedup_keeps_first_row_regardless_of_partitioning(
    spark, row_keys, num_partitions
):
    df = create_df(spark, "place int, k int", enumerate(row_keys)).repartition(
        num_partitions
    )
    expected = [(row_keys.index(key), key) for key in set(row_keys)]
    deduped_df = dedup.dedup_keep_first(df, ["k"], ["place"])
    assert_same_rows(
        collect_rows(dedup.dedup_keep_first(deduped_df, ["k"], ["place"])), expected
    )
    expected_counts = [
        (key, position, row_keys.count(key)) for position, key in expected
    ]
    assert_same_rows(
        collect_rows(dedup.dedup_with_counts(df, ["k"], "place")), expected_counts
    )


@few_examples
@given(st.lists(st.tuples(keys, keys, keys), min_size=1, max_size=30))
def test_pivot_counts_sum_to_number_of_rows_without_nulls(spark, rows):
    counts_df = aggregates.group_count(
        create_df(spark, "film int, stars int, viewer int", rows),
        ["film", "stars"],
        "viewer",
    )
    pivot_df = aggregates.pivot_counts(counts_df, "film", "stars", "count")
    assert pivot_df.columns[1:] == sorted(
        {str(stars) for film, stars, _ in rows if film and stars}
    )
    assert sum(cell or 0 for row in collect_rows(pivot_df) for cell in row[1:]) == sum(
        None not in row for row in rows
    )


def test_ranks_are_consecutive_across_range_partitions(spark):
    rows = [
        (group, value)
        for group, size in (("hot", 600), (None, 30), ("rare", 1))
        for value in range(size)
    ]
    with support.settings(spark, NO_COALESCE_CONF):
        ranked = collect_rows(
            ordering.rank_rows(
                create_df(spark, "g string, v int", rows), ["g"], [F.desc("v")], "place"
            )
        )
    group_sizes = Counter(group for group, _ in rows)
    assert_same_rows(
        ranked, [(group, value, group_sizes[group] - value) for group, value in rows]
    )


def test_quantiles_are_exact_across_range_partitions(spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 9) for _ in range(500)],
        "tied": rng.choices([1.0, 2.5], k=40),
        None: [4.0],
    }
    df = create_df(
        spark,
        "g string, v double",
        [(g, v) for g, values in groups.items() for v in [*values, None]],
    )
    probabilities = {"least": 0, "third": 1 / 3, "median": 0.5, "greatest": 1}
    with support.settings(spark, NO_COALESCE_CONF):
        actual = collect_rows(
            distribution.exact_quantiles(df, ["g"], "v", probabilities)
        )
    expected = [
        (g, *np.quantile(values, list(probabilities.values())).tolist())
        for g, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_single_value_falls_in_middle_bin_and_has_null_stddev(spark):
    df = create_df(spark, "v double", [(3.0,), (None,), (float("nan"),)])
    bins = sorted(collect_rows(distribution.histogram(df, "v")))
    assert (bins[0][1], bins[-1][2]) == (2.5, 3.5)
    assert [row[3] for row in bins] == [0, 0, 0, 0, 0, 1, 0, 0, 0, 0]
    assert collect_rows(distribution.describe_numeric(df, "v")) == [
        (1, 3, None, 3, 3, 3, 3, 3)
    ]


def test_sampling_is_independent_of_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SAMPLE_BUCKETS", 21)
    rows = [(i % 70 or None, i % 3) for i in range(400)]
    sample = collect_rows(
        ordering.sample_rows(create_df(spark, "a int, b int", rows), 50, seed=1)
    )
    assert len(sample) == 50 and not Counter(sample) - Counter(rows)
    shuffled_df = create_df(spark, "a int, b int", rows[::-1]).repartition(5)
    assert_same_rows(
        collect_rows(ordering.sample_rows(shuffled_df, 50, seed=1)), sample
    )
    assert Counter(
        collect_rows(ordering.sample_rows(shuffled_df, 50, seed=2))
    ) != Counter(sample)
    assert_same_rows(collect_rows(ordering.sample_rows(shuffled_df, 401, seed=1)), rows)


def test_duplicate_rows_are_sampled_independently(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SAMPLE_BUCKETS", 31)
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS v")
    assert 70 <= collect_rows(ordering.sample_rows(df, 300, seed=5)).count((-1,)) <= 130
