"""Test that models beat their baselines on held-out data, avoid data leakage and handle edge cases."""

import datetime as dt
import json
import math
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import islice

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from reelyard.functions.regression import ridge_fit
from reelyard.functions.sql import aliased_columns
from reelyard.models import hits, reception
from reelyard.plans.ratings import rating_counts
from reelyard.queries import learning, matching
from reelyard.sources.tables import Tables
from tests import brute_force
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    run_reference_query,
    read_table_rows,
    write_tables,
)

CUTOFF = dt.date(2015, 1, 1)


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def copy_with_ratings(source_dir, target_dir, ratings):
    return write_tables(
        target_dir,
        **{
            **{name: read_table_rows(source_dir, name) for name in SCHEMAS},
            "movie_ratings": ratings,
        },
    )


def split_ratings(folder):
    """Return training ratings by user and movie, and the held-out latest (movie, rating) per user with 5+ ratings."""
    histories = defaultdict(list)
    for (user, movie), (timestamp, rating) in brute_force.standing_ratings(
        read_table_rows(folder, "movie_ratings")
    ).items():
        histories[user].append((timestamp, movie, rating))
    held_out = {
        user: max(history)[1:]
        for user, history in histories.items()
        if len(history) >= 5
    }
    training = {
        user: {
            movie: rating
            for _, movie, rating in history
            if (movie, rating) != held_out.get(user)
        }
        for user, history in histories.items()
    }
    return training, held_out


def test_hit_prediction(spark, folder, large_dir, tmp_path):
    predictions = collect_rows(
        learning.predict_low_budget_hits(spark, folder, str(tmp_path))
    )
    films = [
        f
        for f in run_reference_query(folder, "film_popularity")
        if f["release_date"] and 0 < (f["budget"] or 0) <= 1e7
    ]
    labels = [
        (
            f["kaggle_id"],
            "train" if f["release_date"] < CUTOFF else "test",
            f["high_count"] >= 10,
        )
        for f in films
    ]
    assert_same_rows([row[:3] for row in predictions], labels)
    assert all(0 <= row[3] <= 1 for row in predictions)
    if folder == large_dir:
        positive_scores, negative_scores = (
            np.array([row[3] for row in predictions if row[1:3] == ("test", label)])
            for label in (True, False)
        )
        auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert auc >= 0.7
        metrics = json.loads((tmp_path / "hit_model_quality.json").read_text())
        assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_hit_model_ignores_test_set_ratings(spark, sample_dir, tmp_path):
    before = collect_rows(
        learning.predict_low_budget_hits(spark, sample_dir, f"{tmp_path}/models")
    )
    test_ids = {kaggle_id for kaggle_id, split, _, _ in before if split == "test"}
    non_test_ratings = [
        row
        for row in read_table_rows(sample_dir, "movie_ratings")
        if row[1] not in test_ids
    ]
    filtered_dir = copy_with_ratings(sample_dir, tmp_path, non_test_ratings)
    after = dict(
        collect_rows(
            learning.predict_low_budget_hits(spark, filtered_dir).select(
                "kaggle_id", "hit_probability"
            )
        )
    )
    assert after == pytest.approx({row[0]: row[3] for row in before}, rel=1e-9)

    saved_model = PipelineModel.load(f"{tmp_path}/models/hit_model")
    rescored_df = hits.score(
        saved_model, matching.build_movies(spark, sample_dir)
    ).select("kaggle_id", "hit_probability")
    assert {(row[0], row[3]) for row in before} <= set(collect_rows(rescored_df))


def test_hit_model_handles_single_class(spark, sample_dir, tmp_path):
    predictions = collect_rows(
        learning.predict_low_budget_hits(
            spark, copy_with_ratings(sample_dir, tmp_path, [])
        )
    )
    assert predictions and all(
        not is_hit and 0 <= probability < 0.5
        for _, _, is_hit, probability in predictions
    )


def test_revenue_estimates(spark, folder, large_dir):
    estimates = collect_rows(learning.predict_missing_revenue(spark, folder))

    def assign_split(film):
        if (film["revenue"] or 0) <= 0:
            return "unknown"
        return (
            "test"
            if film["release_date"] and film["release_date"] >= CUTOFF
            else "train"
        )

    expected = [
        (film["kaggle_id"], assign_split(film), film["revenue"])
        for film in run_reference_query(folder, "film_popularity")
    ]
    assert_same_rows([row[:3] for row in estimates], expected)
    assert all(0 < row[3] < math.inf for row in estimates)
    if folder == large_dir:
        train_median = statistics.median(
            row[2] for row in estimates if row[1] == "train"
        )
        y_true, y_pred = np.log([row[2:] for row in estimates if row[1] == "test"]).T
        assert (
            np.abs(y_true - y_pred).mean()
            <= 0.6 * np.abs(y_true - math.log(train_median)).mean()
        )


def test_rating_predictions(spark, folder, large_dir):
    training, held_out = split_ratings(folder)
    predictions = collect_rows(learning.predict_user_ratings(spark, folder))
    assert_same_rows(
        [row[:3] for row in predictions],
        [(user, *movie_rating) for user, movie_rating in held_out.items()],
    )
    assert all(0.5 <= row[3] <= 5 for row in predictions)
    if folder == large_dir:
        train_mean = statistics.fmean(
            rating for ratings in training.values() for rating in ratings.values()
        )
        y_true, y_pred = np.array([row[2:] for row in predictions]).T
        assert np.linalg.norm(y_true - y_pred) <= 0.785 * np.linalg.norm(
            y_true - train_mean
        )


@pytest.mark.parametrize(
    "job", [learning.predict_user_ratings, learning.recommend_films]
)
def test_held_out_ratings_do_not_leak_into_training(spark, messy_dir, tmp_path, job):
    _, held_out = split_ratings(messy_dir)
    flipped_ratings = [
        (user, movie, 0.5 if rating > 3 else 5.0, 2**63 - 1)
        for user, (movie, rating) in held_out.items()
    ]
    modified_dir = copy_with_ratings(
        messy_dir,
        tmp_path,
        read_table_rows(messy_dir, "movie_ratings") + flipped_ratings,
    )
    assert_same_rows(
        *(
            collect_rows(job(spark, folder).drop("rating"))
            for folder in (messy_dir, modified_dir)
        )
    )


def test_recommendations(spark, folder, large_dir):
    training, held_out = split_ratings(folder)
    popularity = Counter(movie for ratings in training.values() for movie in ratings)
    recommendations = defaultdict(list)
    for user, *entry in sorted(collect_rows(learning.recommend_films(spark, folder))):
        recommendations[user].append(entry)

    assert recommendations.keys() <= held_out.keys()
    for user in held_out:
        ranks, movies, scores = (
            zip(*recommendations[user]) if recommendations[user] else ((), (), ())
        )
        assert ranks == tuple(
            range(1, min(10, len(popularity) - len(training[user])) + 1)
        )
        assert len(set(movies)) == len(movies) and all(
            m in popularity and m not in training[user] for m in movies
        )
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )

    if folder == large_dir:
        popularity_ranking = sorted(
            popularity, key=lambda movie: (-popularity[movie], movie)
        )
        held_out_likes = {
            user: movie for user, (movie, rating) in held_out.items() if rating >= 4
        }
        baseline_hits = sum(
            movie
            in islice(
                (
                    candidate
                    for candidate in popularity_ranking
                    if candidate not in training[user]
                ),
                10,
            )
            for user, movie in held_out_likes.items()
        )
        assert (
            sum(
                movie in [entry[1] for entry in recommendations[user]]
                for user, movie in held_out_likes.items()
            )
            >= 2 * baseline_hits
        )


@pytest.mark.parametrize("longest_history", [0, 10_500])
def test_recommendations_are_top_scoring_unseen_films(
    spark, messy_dir, tmp_path, longest_history
):
    heavy_user_ratings = [
        (777, 20 + i, 1.0 + i % 5, 1_140_000_000 + 9000 * i)
        for i in range(longest_history)
    ]
    folder = copy_with_ratings(
        messy_dir,
        tmp_path,
        read_table_rows(messy_dir, "movie_ratings") + heavy_user_ratings,
    )
    training, held_out = split_ratings(folder)
    latest_ratings = brute_force.standing_ratings(
        read_table_rows(folder, "movie_ratings")
    )
    periods = {
        pair: int(Fraction(timestamp, 180 * 86_400))
        for pair, (timestamp, _) in latest_ratings.items()
    }
    likes = [
        (periods[user, movie], movie)
        for user, ratings in training.items()
        for movie in ratings
        if ratings[movie] >= 4
    ]
    like_counts = Counter(movie for _, movie in likes)
    window_counts = Counter(
        (period - lag, movie) for period, movie in likes for lag in (0, 1)
    )
    window_totals = Counter(period - lag for period, _ in likes for lag in (0, 1))
    latest_periods = {
        user: max(periods[user, movie] for movie in training[user]) for user in held_out
    }

    def compute_score(user, movie):
        period = latest_periods[user]
        return window_counts[period, movie] / (
            window_totals[period] + 100
        ) + 0.1 * like_counts[movie] / (len(likes) + 100)

    expected = []
    films = set().union(*training.values())
    for user in held_out:
        scores = sorted(
            (compute_score(user, movie) for movie in films - training[user].keys()),
            reverse=True,
        )
        expected += [
            (user, rank, score) for rank, score in enumerate(scores[:10], start=1)
        ]
    assert_same_rows(
        collect_rows(learning.recommend_films(spark, folder).drop("movie_id")), expected
    )


def test_ridge_fit_solves_normal_equations(spark):
    x = np.random.default_rng(0).normal(size=(40, 3))
    y = np.arange(40.0)
    df = create_df(
        spark,
        "a double, b double, c double, y double",
        np.column_stack([x, y]).tolist(),
    )
    [(weights,)] = collect_rows(
        df.agg(
            *aliased_columns(**ridge_fit(["a", "b", "c"], "y", 2, "weights"))
        ).select("weights")
    )
    assert weights == pytest.approx(np.linalg.solve(x.T @ x + 2 * np.eye(3), x.T @ y))


def test_reception_clusters(spark, folder, large_dir):
    pivot_rows = (row.values() for row in run_reference_query(folder, "rating_counts"))
    histograms = {
        movie: np.array([count or 0 for count in counts])
        for movie, *counts in pivot_rows
    }
    distributions = {
        movie: counts / counts.sum()
        for movie, counts in histograms.items()
        if counts.sum() >= 20
    }
    assignments = collect_rows(learning.cluster_films_by_reception(spark, folder))
    assert_same_rows(
        [row[:2] for row in assignments],
        [(movie, int(histograms[movie].sum())) for movie in distributions],
    )

    points_by_cluster = defaultdict(list)
    for movie, _, cluster, _ in assignments:
        points_by_cluster[cluster].append(distributions[movie])
    centroids = {
        cluster: np.mean(points, axis=0)
        for cluster, points in points_by_cluster.items()
    }
    assert centroids.keys() <= set(range(8))
    for movie, _, cluster, distance in assignments:
        assert distance == pytest.approx(
            ((distributions[movie] - centroids[cluster]) ** 2).sum()
        )
    if folder == large_dir:
        assert (
            sum(row[3] for row in assignments)
            <= 0.6
            * len(distributions)
            * np.var(list(distributions.values()), axis=0).sum()
        )


def test_clustering_is_independent_of_row_order(spark, sample_dir):
    ratings_df = Tables(spark, sample_dir).ratings()
    expected = collect_rows(reception.cluster_by_reception(rating_counts(ratings_df)))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(
            collect_rows(
                reception.cluster_by_reception(rating_counts(ratings_df.repartition(5)))
            ),
            expected,
        )
