"""Tests for sketch error bounds and the invariants of jobs without a fixed expected result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from reelyard.operators.sketches import heavy_hitters
from reelyard.plans.ratings import estimate_film_audience
from reelyard.queries import metadata, rating_log, scrape
from reelyard.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    run_reference_query,
    read_table_rows,
)


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs):
    assert all(
        abs(estimate - exact) <= max(0.2 * exact, 5) and (exact or not estimate)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def test_approx_film_audience_is_within_error_bounds(spark, folder):
    _, exact = run_duckdb_query(
        folder,
        """SELECT movie_id, count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (rating IN (4, 4.5, 5))
        FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id ORDER BY movie_id""",
    )
    estimated = sorted(collect_rows(rating_log.approx_film_audience(spark, folder)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for col_idx in (2, 3):
        assert_close_counts(
            [
                (estimated_row[col_idx], exact_row[col_idx])
                for estimated_row, exact_row in zip(estimated, exact)
            ]
        )


def test_audience_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    ratings_df = Tables(spark, large_dir).ratings()
    duplicated_df = ratings_df.unionByName(ratings_df.filter("rating > 3")).repartition(
        5, "epoch_seconds"
    )
    assert_same_rows(
        *(
            collect_rows(estimate_film_audience(df).drop("row_count"))
            for df in (duplicated_df, ratings_df.coalesce(1))
        )
    )


def test_approx_attribute_cardinality_is_within_error_bounds(spark, folder):
    values_by_attribute = defaultdict(list)
    for entry in run_reference_query(folder, "attributes"):
        values_by_attribute[entry["attribute"]] += (
            [] if entry["value_text"] is None else [entry["value_text"]]
        )
    estimated = collect_rows(scrape.approx_attribute_cardinality(spark, folder))
    assert_same_rows(
        [row[:2] for row in estimated],
        [(name, len(values)) for name, values in values_by_attribute.items()],
    )
    assert_close_counts(
        [
            (distinct_count, len(set(values_by_attribute[name])))
            for name, _, distinct_count in estimated
        ]
    )


def test_approx_metadata_quantiles_are_within_rank_tolerance(spark, folder):
    metadata_rows = run_reference_query(folder, "clean_metadata")
    estimates = collect_rows(metadata.approx_metadata_quantiles(spark, folder))
    assert len({row[:2] for row in estimates}) == len(estimates) == 20
    for field, percentile, count, estimate in estimates:
        values = sorted(row[field] for row in metadata_rows if (row[field] or 0) > 0)
        assert count == len(values) and (
            estimate in values if values else estimate is None
        )
        if values:
            target_rank = count * percentile / 100
            tolerance = 0.001 * count + 1
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= target_rank
                <= bisect_right(values, estimate) + tolerance
            )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    reported_items = {row[0] for row in actual}
    assert {
        item for item, count in exact_counts.items() if count >= 0.002 * total
    } <= reported_items
    for item, estimate, total_rows in actual:
        assert (
            exact_counts[item] >= 0.001 * total >= abs(estimate - exact_counts[item])
            and total_rows == total
        )


def test_approx_most_rated_films_finds_heavy_hitters(spark, folder):
    _, counts = run_duckdb_query(
        folder,
        "SELECT movie_id, count(*) FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY ALL",
    )
    assert_heavy_hitters(
        collect_rows(rating_log.approx_most_rated_films(spark, folder)), dict(counts)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(500_000, numPartitions=7).selectExpr(
        "if(id % 500 < 40, id % 500, id + 500) AS item"
    )
    assert_heavy_hitters(
        collect_rows(heavy_hitters(df, "item", 0.002)),
        Counter(item for (item,) in collect_rows(df)),
    )


def test_sample_ratings_returns_subset_of_source_rows(spark, messy_dir, empty_dir):
    sample_counts = Counter(
        map(repr, collect_rows(rating_log.sample_ratings(spark, messy_dir)))
    )
    assert sample_counts.total() == 5 and sample_counts <= Counter(
        map(repr, read_table_rows(messy_dir, "movie_ratings"))
    )
    assert rating_log.sample_ratings(spark, empty_dir).isEmpty()


def test_pivot_has_column_for_each_observed_rating(spark, messy_dir):
    pivot_df = rating_log.observed_rating_counts(spark, messy_dir)
    unpivoted_rows = [
        (movie_id, float(name.removeprefix("rating_")), count)
        for movie_id, *counts in collect_rows(pivot_df)
        for name, count in zip(pivot_df.columns[1:], counts)
        if count is not None
    ]
    assert_same_rows(
        unpivoted_rows,
        [row.values() for row in run_reference_query(messy_dir, "rating_value_counts")],
    )
