"""Test that rating models stay within per-rating I/O budgets and that data layout does not affect results."""

import json
import random
from collections import defaultdict

import pytest

from reelyard.models import recommend, tastes
from reelyard.operators import propagation
from reelyard.operators.propagation import PropagationStep
from reelyard.sources.tables import RATINGS_SCHEMA
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows, settings

NUM_RATINGS = 200_000


@pytest.fixture
def bytes_per_rating(spark, tmp_path):
    """Return a function that measures a job's total shuffle, spill and output bytes per rating on synthetic data."""
    ratings_df = spark.range(NUM_RATINGS, numPartitions=4).selectExpr(
        "id div 25 AS user_id",
        "pmod(xxhash64(id, 1), 2000) AS movie_id",
        "(1 + pmod(xxhash64(id, 2), 10)) / 2 AS rating",
        "1000000000 + 300 * id AS epoch_seconds",
    )
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(tmp_path.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )

    def measure(job):
        listener.start()
        context.addSparkListener(listener)
        try:
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
                job(ratings_df).write.format("noop").mode("append").save()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        assert task_metrics
        shuffle_bytes = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        )
        disk_bytes = sum(
            task["Disk Bytes Spilled"] + task["Output Metrics"]["Bytes Written"]
            for task in task_metrics
        )
        return (shuffle_bytes + disk_bytes) / NUM_RATINGS

    return measure


def test_prediction_does_not_shuffle_per_user_aggregates(bytes_per_rating):
    assert (
        bytes_per_rating(lambda df: tastes.predict_held_out(tastes.hold_out_latest(df)))
        < 150
    )


def test_debiasing_does_not_shuffle_per_user_aggregates(bytes_per_rating):
    assert bytes_per_rating(tastes.debiased_scores) < 70


def test_recommend_does_not_shuffle_candidates_for_most_users(bytes_per_rating):
    assert (
        bytes_per_rating(lambda df: recommend.recommend(tastes.hold_out_latest(df)))
        < 70
    )


def test_recommendations_are_independent_of_candidate_list_size(spark, monkeypatch):
    rng = random.Random(0)
    ratings = [
        (
            user,
            movie,
            rng.choice([2.0, 3.0, 4.5]),
            (user % 9 + rng.randrange(2)) * recommend.SEASON_SECONDS,
        )
        for user in range(1, 61)
        for movie in rng.sample(range(60), user)
    ]
    split_df = tastes.hold_out_latest(create_df(spark, RATINGS_SCHEMA, ratings))
    results = []
    for size_factor in (1, 20):
        monkeypatch.setattr(recommend, "HEAD_LISTS", size_factor)
        results.append(collect_rows(recommend.recommend(split_df, per_viewer=3)))
    assert {row[0] for row in results[0]} == set(range(5, 61))
    assert_same_rows(*results)


def test_hold_out_latest_handles_skewed_user(spark):
    ratings = [(1, movie % 150, 1.0 + movie % 4, movie // 2) for movie in range(200)]
    ratings += [
        (user, movie, 3.5, 7) for user in range(2, 8) for movie in range(user)
    ] + [(None, 1, 2.0, 3)] * 90
    latest_ratings = brute_force.standing_ratings(ratings)
    histories = defaultdict(list)
    for (user, movie), (timestamp, _) in latest_ratings.items():
        histories[user].append((timestamp, movie))
    expected = [
        (
            user,
            movie,
            latest_ratings[user, movie][1],
            timestamp,
            len(history),
            len(history) >= 5 and (timestamp, movie) == max(history),
        )
        for user, history in histories.items()
        for timestamp, movie in history
    ]
    assert_same_rows(
        collect_rows(tastes.hold_out_latest(create_df(spark, RATINGS_SCHEMA, ratings))),
        expected,
    )


@pytest.mark.parametrize("first, second", [("fan", "film"), ("film", "fan")])
@pytest.mark.parametrize(
    "min_edges, max_nodes", [(20_000, 3_000_000), (5, 3_000_000), (5, 15)]
)
def test_propagation_is_independent_of_partitioning(
    spark, monkeypatch, first, second, min_edges, max_nodes
):
    monkeypatch.setattr(propagation, "MIN_EDGES_PER_TASK", min_edges)
    monkeypatch.setattr(propagation, "MAX_NODES_PER_TASK", max_nodes)
    rng = random.Random(0)
    pairs = {(user, rng.randrange(90)) for user in range(120) for _ in range(2)} | {
        (-1, movie) for movie in range(90)
    }
    edges = [
        {"fan": user, "film": movie, "weight": rng.randint(1, 5)}
        for user, movie in sorted(pairs)
    ]

    expected = {first: None, second: defaultdict(lambda: 1)}
    for side, other_side in [(first, second), (second, first)] * 2:
        expected[side] = defaultdict(int)
        for edge in edges:
            expected[side][edge[side]] += (
                edge["weight"] * expected[other_side][edge[other_side]]
            )

    remaining_steps = [
        PropagationStep(side, {"value": "sum(weight * value)"})
        for side in (second, first, second)
    ]
    df = create_df(
        spark, "fan int, film int, weight int", [edge.values() for edge in edges]
    )
    result_dfs = propagation.propagate_with_history(
        df, [PropagationStep(first, {"value": "sum(weight)"}), *remaining_steps], last=2
    )
    for nodes_df, side in zip(result_dfs, (first, second), strict=True):
        assert_same_rows(collect_rows(nodes_df), expected[side].items())
