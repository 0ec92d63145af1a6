"""Check that pairwise comparison jobs keep shuffle volume low and give the same results regardless of partitioning."""

import json
import random
from collections import defaultdict
from uuid import uuid4

import pytest

from reelyard.operators import fuzzy, neighbours
from reelyard.operators.fuzzy import edit_distance_join
from reelyard.operators.neighbours import nearest_neighbours
from reelyard.plans import attributes
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    create_records_df,
    collect_rows,
    settings,
)


@pytest.fixture
def shuffled_bytes(spark, tmp_path):
    """Return a function that runs a job with auto-broadcast disabled and returns its total shuffle bytes written."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def measure_shuffle_bytes(job):
        log_name = uuid4().hex
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            log_name,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                job().write.format("noop").mode("append").save()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / log_name).read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        assert task_metrics
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )

    return measure_shuffle_bytes


@pytest.mark.parametrize("films, bytes_per_pair", [(10_000, 6), (100, 2)])
def test_film_pairs_are_not_shuffled_individually(
    spark, shuffled_bytes, films, bytes_per_pair
):
    num_fans, likes_per_fan = 500, 60
    likes_df = spark.range(num_fans * likes_per_fan).selectExpr(
        f"id div {likes_per_fan} AS fan", f"pmod(xxhash64(id), {films}) AS film"
    )
    num_pairs = num_fans * likes_per_fan * (likes_per_fan - 1) / 2
    assert (
        shuffled_bytes(lambda: nearest_neighbours(likes_df, "film", "fan", 10, 3))
        < bytes_per_pair * num_pairs
    )


@pytest.mark.parametrize(
    "sql_type, films, fans",
    [
        ("bigint", [-(2**63), 2**63 - 1, *range(0, 40 * 2**32, 2**32)], 60),
        ("string", ["", " ", "é", "Z"], 400),
        ("bigint", [1], 0),
    ],
)
def test_nearest_neighbours_preserves_ids_and_ignores_nulls_and_duplicates(
    spark, monkeypatch, sql_type, films, fans
):
    monkeypatch.setattr(neighbours, "PAIRS_PER_TASK", 40)
    rng = random.Random(fans)
    likes = [
        (film, fan)
        for fan in range(fans)
        for film in [films[0], *rng.choices(films, k=rng.randrange(12))]
    ]
    fans_by_film = defaultdict(set)
    for film, fan in likes:
        fans_by_film[film].add(fan)
    expected = []
    for film, film_fans in fans_by_film.items():
        candidates = [
            (
                -len(film_fans & other_fans) / len(film_fans | other_fans),
                other,
                len(film_fans & other_fans),
            )
            for other, other_fans in fans_by_film.items()
        ]
        top_k = sorted(
            candidate
            for candidate in candidates
            if candidate[1] != film and candidate[2] >= 2
        )[:3]
        expected += [
            (film, other, overlap, -score, rank)
            for rank, (score, other, overlap) in enumerate(top_k, start=1)
        ]
    likes_df = create_df(
        spark,
        f"film {sql_type}, fan int",
        [*likes, (None, 0), (films[0], None), (None, None), *likes[:50]],
    )
    assert_same_rows(
        collect_rows(nearest_neighbours(likes_df, "film", "fan", 3, 2, tile_items=4)),
        expected,
    )


def make_film_record(**extra_attrs):
    """Build a synthetic film record."""
    return {"Director": None, "imdb_link": None, **extra_attrs}


def test_values_of_attribute_present_in_all_records_are_not_shuffled(
    spark, shuffled_bytes
):
    rng = random.Random(1)
    records = [
        make_film_record(
            url=rng.randbytes(250).hex(), **{"Music" if i % 3 else "Score": "x"}
        )
        for i in range(1000)
    ]
    records_df = create_records_df(spark, *records)
    assert shuffled_bytes(lambda: attributes.suggest_synonyms(records_df)) < 100 * len(
        records
    )


def test_similar_attribute_name_sets_have_low_shuffle_volume(spark, shuffled_bytes):
    rng = random.Random(2)
    names = [rng.randbytes(rng.randint(3, 12)).hex() for _ in range(20)]
    records = [
        make_film_record(**{name: None for name in names if rng.random() < 0.8})
        for _ in range(10_000)
    ]
    records_df = create_records_df(spark, *records)
    assert shuffled_bytes(lambda: attributes.suggest_synonyms(records_df)) < 75 * len(
        records
    )


@pytest.mark.parametrize("skipped", [1, attributes.MAX_SKIPPED_NAMES])
def test_skipping_values_preserves_synonym_suggestions(spark, monkeypatch, skipped):
    monkeypatch.setattr(attributes, "MAX_SKIPPED_NAMES", skipped)
    special_char_name = 'é "\\,\n🎬'
    records = [
        *[make_film_record(title="a", Cast=["a", " b ", None, ""])] * 3,
        make_film_record(title="b", Cast=None),
        make_film_record(title="a", **{special_char_name: ["b", "a", "c"]}),
        make_film_record(title=None, **{"": "a"}),
        make_film_record(title="c", Tied="c"),
        {},
    ]
    expected = [(special_char_name, 1, 3, "Cast", 2, 0), ("", 1, 1, "Cast", 1, 0)]
    assert_same_rows(
        collect_rows(attributes.suggest_synonyms(create_records_df(spark, *records))),
        expected,
    )


def generate_titles_df(spark, start, end, side):
    return spark.range(start, end).selectExpr(
        f"id AS id_{side}", "id % 20 AS year", f"md5(string(id)) AS {side}"
    )


def test_titles_are_not_shuffled_once_per_blocking_key(spark, shuffled_bytes):
    left_df = generate_titles_df(spark, 0, 1000, "a")
    right_df = generate_titles_df(spark, 990, 5000, "b")
    assert (
        shuffled_bytes(
            lambda: edit_distance_join(left_df, right_df, ["year"], "a", "b", 2)
        )
        < 400 * 5000
    )


def test_unmatched_rows_are_shuffled_in_full_only_once(spark, shuffled_bytes):
    left_df = generate_titles_df(spark, 0, 10, "a")
    right_df = generate_titles_df(spark, 0, 5000, "b").selectExpr(
        "*", "sha2(b, 512) AS overview"
    )
    assert (
        shuffled_bytes(
            lambda: edit_distance_join(left_df, right_df, ["year"], "a", "b", 2)
        )
        < 400 * 5000
    )


@pytest.mark.parametrize("keys_per_task", [300, 1_000_000])
def test_edit_distance_join_matches_brute_force_with_coarse_and_fine_blocking(
    spark, monkeypatch, keys_per_task
):
    monkeypatch.setattr(fuzzy, "KEYS_PER_TASK", keys_per_task)
    rng = random.Random(3)

    def apply_random_edits(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *"aé🎬 "]) + text[pos + rng.randrange(2) :]
            )
        return text

    def generate_rows():
        titles = rng.choices(
            ["", "up", "heat", "the long way home"], [1, 1, 1, 5], k=120
        )
        rows = [
            (
                row_id,
                rng.choice([1999, 1999, 1999, 2000, None]),
                apply_random_edits(title),
            )
            for row_id, title in enumerate(titles)
        ]
        return [*rows, *rows[:10], (None, 1999, "heat"), (-1, 1999, None)]

    left_rows = generate_rows()
    right_rows = generate_rows()
    expected = [
        (i, j, distance)
        for i, year, a in left_rows
        for j, other_year, b in right_rows
        if None not in (year, a, b)
        and year == other_year
        and (distance := brute_force.edit_distance(a, b)) <= 2
    ]
    dfs = create_df(spark, "i int, year int, a string", left_rows), create_df(
        spark, "j int, year int, b string", right_rows
    )
    assert_same_rows(
        collect_rows(
            edit_distance_join(*dfs, ["year"], "a", "b", 2).select("i", "j", "distance")
        ),
        expected,
    )
