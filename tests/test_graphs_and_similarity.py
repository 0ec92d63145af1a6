"""Compare iterative graph operators and similarity joins with brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelyard.operators import propagation, set_similarity, tiles
from reelyard.operators.components import connected_components
from reelyard.operators.fuzzy import edit_distance_join
from reelyard.operators.neighbours import nearest_neighbours
from reelyard.plans.credits import ROLES
from reelyard.queries import audience, learning, matching
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_reference_query,
    read_table_rows,
)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, max(star)) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    degenerate_edges = [(5000, None), (None, None), (6000, 6000), *edges[:5]]
    components_df = connected_components(
        create_df(spark, "a int, b int", edges + degenerate_edges), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(collect_rows(components_df), expected)


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    alphabet = "abcé🎬 "

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    def generate_rows():
        rows = [
            (
                row_id,
                rng.choice([1, 1, 1, 2, None]),
                apply_random_edits(rng.choice(base_strings)),
            )
            for row_id in range(150)
        ]
        return [*rows, (-1, 1, None)]

    base_strings = [
        "".join(rng.choices(alphabet, k=length)) for length in (*range(14), 23, 41)
    ]
    left, right = generate_rows(), generate_rows()
    distances = [
        (i, j, brute_force.edit_distance(a, b))
        for i, left_year, a in left
        for j, right_year, b in right
        if None not in (left_year, a, b) and left_year == right_year
    ]
    input_dfs = create_df(spark, "i int, year int, a string", left), create_df(
        spark, "j int, year int, b string", right
    )
    pairs_df = edit_distance_join(*input_dfs, ["year"], "a", "b", max_distance).select(
        "i", "j", "distance"
    )
    assert_same_rows(
        collect_rows(pairs_df), [pair for pair in distances if pair[2] <= max_distance]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_rematch_by_title_finds_all_fuzzy_matches_in_same_year(request, spark, folder):
    folder = request.getfixturevalue(folder)
    metadata_rows = run_reference_query(folder, "clean_metadata")
    known_imdb_ids = {row["imdb_id"] for row in metadata_rows} - {None}
    release_dates = {
        row["row_id"]: row["release_date"]
        for row in run_reference_query(folder, "page_dates")
    }

    def normalize_title(row):
        return (row["title"] or "").strip(" ").lower()

    expected = [
        (page["row_id"], row["row_id"], row["id"], distance)
        for page in run_reference_query(folder, "pages")
        if page["has_director"]
        and not page["is_series"]
        and page["imdb_id"] not in known_imdb_ids
        if normalize_title(page) and release_dates.get(page["row_id"])
        for row in metadata_rows
        if normalize_title(row)
        and row["release_date"]
        and row["release_date"].year == release_dates[page["row_id"]].year
        if (
            distance := brute_force.edit_distance(
                normalize_title(page), normalize_title(row)
            )
        )
        <= 2
    ]
    assert_same_rows(collect_rows(matching.rematch_by_title(spark, folder)), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_find_similar_sets_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(set_similarity, "SETS_PER_SALT", 7)
    rng = random.Random(2)
    sets = [
        {int(rng.expovariate(0.12)) for _ in range(rng.randint(1, 9))}
        for _ in range(150)
    ]
    sets += [{0, 1, 2}] * 5 + [set(range(100, 200)), set(range(110, 215))]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) / len(a | b) >= threshold
    ]
    df = create_df(
        spark,
        "id int, elements array<int>",
        [(i, rng.sample(sorted(s), len(s))) for i, s in enumerate(sets)],
    )
    assert_same_rows(
        collect_rows(set_similarity.find_similar_sets(df, "id", "elements", threshold)),
        expected,
    )


def test_pairs_of_identical_sets_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 20)
    df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, array(-1L, -2L), array(id)) AS elements"
    )
    pairs = collect_rows(
        set_similarity.find_similar_sets(df, "id", "elements", 0.5).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    assert sorted(pair[:2] for pair in pairs) == list(combinations(range(0, 900, 3), 2))
    assert max(Counter(pair[-1] for pair in pairs).values()) < len(pairs) / 4


@pytest.mark.parametrize(
    "giants, share, mask_bits, min_shared",
    [
        (0, 0, 8, 3),
        (1, 0.8, 8, 3),
        (2, 0.8, 8, 3),
        (5, 0.8, 8, 3),
        (11, 0.8, 8, 3),
        (4, 1, 8, 3),
        (3, 0.5, 8, 1),
        (150, 0.4, 1024, 3),
        (150, 0.4, 128, 30),
    ],
)
def test_nearest_neighbours_are_exact_with_high_degree_members(
    spark, giants, share, mask_bits, min_shared
):
    rng = random.Random(giants)
    edges = [
        (int(rng.expovariate(0.04)), member)
        for member in range(60)
        for _ in range(rng.randint(1, 25))
    ]
    edges += [
        (item, -hub - 1)
        for hub in range(giants)
        for item in range(120)
        if rng.random() < share
    ]
    members_by_item = defaultdict(set)
    for item, member in edges:
        members_by_item[item].add(member)
    expected = []
    for item, members in members_by_item.items():
        candidates = [
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in members_by_item.items()
        ]
        top_k = sorted(
            candidate
            for candidate in candidates
            if candidate[1] != item and candidate[2] >= min_shared
        )[:4]
        expected += [
            (item, other, overlap, -score, rank)
            for rank, (score, other, overlap) in enumerate(top_k, start=1)
        ]
    df = create_df(spark, "film int, fan int", [*edges, (None, 1), (1, None)])
    neighbours_df = nearest_neighbours(
        df,
        "film",
        "fan",
        4,
        min_shared,
        tile_items=6,
        giant_items=40,
        mask_bits=mask_bits,
    )
    assert_same_rows(collect_rows(neighbours_df), expected)


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def salted_folder(request, monkeypatch):
    """Return a data folder, with the task size set low enough to force salting of high-degree nodes."""
    monkeypatch.setattr(
        propagation,
        "MIN_EDGES_PER_TASK",
        100 if request.param == "messy_dir" else 20_000,
    )
    return request.getfixturevalue(request.param)


def test_credit_network_rank_matches_reference_pagerank(spark, salted_folder):
    films = run_reference_query(salted_folder, "clean_infobox_films")
    raw_credits = (
        {name.strip(" ") for role in ROLES for name in film[role] or []}
        for film in films
    )
    film_credits = [
        [name for name in names if name and not name.startswith("(")]
        for names in raw_credits
    ]
    film_counts = Counter(name for names in film_credits for name in names)
    scores = dict.fromkeys(film_counts, 1.0)
    for _ in range(20):
        contributions = defaultdict(float)
        for names in film_credits:
            film_score = sum(scores[name] / film_counts[name] for name in names)
            for name in names:
                contributions[name] += film_score / len(names)
        scores = {name: 0.15 + 0.85 * contributions[name] for name in scores}
    expected = [(name, film_counts[name], score) for name, score in scores.items()]
    assert_same_rows(
        collect_rows(audience.credit_network_rank(spark, salted_folder)), expected
    )


def test_debiased_scores_match_brute_force(spark, salted_folder):
    latest_ratings = brute_force.standing_ratings(
        read_table_rows(salted_folder, "movie_ratings")
    )
    global_mean = sum(rating for _, rating in latest_ratings.values()) / max(
        len(latest_ratings), 1
    )
    ratings_by_movie = defaultdict(dict)
    ratings_by_user = defaultdict(dict)
    for (user, movie), (_, rating) in latest_ratings.items():
        ratings_by_movie[movie][user] = ratings_by_user[user][movie] = rating

    def compute_regularized_biases(groups, other_biases):
        return {
            key: sum(
                rating - global_mean - other_biases[other]
                for other, rating in ratings.items()
            )
            / (len(ratings) + 5)
            for key, ratings in groups.items()
        }

    user_biases = dict.fromkeys(ratings_by_user, 0.0)
    for _ in range(10):
        movie_biases = compute_regularized_biases(ratings_by_movie, user_biases)
        user_biases = compute_regularized_biases(ratings_by_user, movie_biases)
    expected = [
        (
            movie,
            len(ratings),
            sum(ratings.values()) / len(ratings),
            global_mean + movie_biases[movie],
        )
        for movie, ratings in ratings_by_movie.items()
    ]
    assert_same_rows(
        collect_rows(learning.debiased_film_scores(spark, salted_folder)), expected
    )
