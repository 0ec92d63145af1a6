"""Tests that compare job output with hand-computed results on a small synthetic film dataset."""

import ast
import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from reelyard.plans import comparison, link_tables
from reelyard.plans.infobox import FIELDS
from reelyard.queries import index, matching, metadata
from reelyard.sources.tables import METADATA_COLUMNS
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_reference_query,
    write_tables,
)

SECONDS_PER_DAY = 86_400
START_OF_2000 = 10_957 * SECONDS_PER_DAY
START_OF_2010 = 14_610 * SECONDS_PER_DAY
DRAMA = "{'id': 1, 'name': 'Drama'}"
WAR = "{'id': 2, 'name': 'War'}"


def make_infobox_record(
    movie_id, release_date, runtime, budget, box_office, cast, companies=()
):
    fields = {
        "Release date": release_date,
        "Running time": runtime,
        "Budget": budget,
        "Box office": box_office,
    }
    credits = {
        "Director": cast[:1],
        "Starring": cast,
        "Production company(s)": list(companies),
    }
    return {
        **dict.fromkeys(FIELDS.values(), []),
        "imdb_link": f"tt000000{movie_id}",
        **fields,
        **credits,
    }


def listing(row_id, **fields):
    return row_id, *map({"adult": "False", **fields}.get, METADATA_COLUMNS)


def make_catalogue_row(
    row_id, movie_id, release_date, runtime, budget, revenue, **extra_fields
):
    base_fields = {
        "id": str(movie_id),
        "imdb_id": f"tt000000{movie_id}",
        "runtime": runtime,
        "budget": budget,
    }
    return listing(
        row_id,
        title=f"F{movie_id}",
        release_date=release_date,
        revenue=revenue,
        **base_fields,
        **extra_fields,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the example dataset and return its path.

    Films 1 to 3 match across sources, and 2 has two metadata rows. Film 4 is a false match with
    conflicting release dates, 5 has only an infobox, and 6 has only metadata.
    """
    infoboxes = [
        make_infobox_record(
            1,
            "2000",
            "100 min",
            "$1 million",
            "$4 million",
            ["Ann", "Bo"],
            ["Acme ", "Oak's"],
        ),
        make_infobox_record(
            2, "2000", "110 min", "$2[1] million", "$10–12 million", ["Cy"], ["Acme"]
        ),
        make_infobox_record(
            3,
            "2010",
            "2 hours",
            "$5 million",
            "$20 million (1998-99)",
            ["Bo", "Ann", "Cy", "Di"],
        ),
        make_infobox_record(4, "2020", "140 min", "none", "none", ["Ann"]),
        make_infobox_record(5, "2020", "90 min", "none", "none", []),
    ]
    companies = """[{'name': 'Acme', 'id': 7}, {'name': "Oak's", 'id': 8}]"""
    metadata_rows = [
        make_catalogue_row(
            1,
            1,
            "2000-01-01",
            "100",
            "0",
            "2000000",
            genres=f"[{DRAMA}]",
            production_companies=companies,
        ),
        make_catalogue_row(
            2,
            2,
            "2000-01-01",
            "0",
            "0",
            "0",
            genres=f"[{DRAMA}, {WAR}]",
            production_companies=companies,
        ),
        make_catalogue_row(3, 2, "2000-01-01", "100", "4000000", None),
        make_catalogue_row(
            4,
            3,
            "2010-01-01",
            "160",
            "10000000",
            "40000000",
            genres=f"[{DRAMA}]",
            production_companies=companies,
        ),
        make_catalogue_row(5, 4, "1950-01-01", "80", "0", "0"),
        make_catalogue_row(6, 6, "2000-01-01", "80", "0", "0"),
    ]
    ratings = [
        (1, 1, 5.0, START_OF_2000 - 1),
        (2, 1, 4.0, START_OF_2000),
        (3, 1, 4.0, START_OF_2000 + 30 * SECONDS_PER_DAY),
        (4, 1, 5.0, START_OF_2010),
        (None, 1, 5.0, 0),
        (1, 2, 1.0, START_OF_2010 - 1),
        (1, 2, 4.25, 0),
        (1, 3, 4.5, None),
        (1, 4, 3.0, 0),
        (1, 6, 3.0, 0),
        (1, 9, 3.0, 0),
        (None, 9, None, None),
    ]
    later_scrape_json = json.dumps(
        [{"imdb_link": "tt0000007", "Directed by": "Ann "}, {"Writer": "Ann"}]
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        infobox_records=enumerate(map(json.dumps, infoboxes)),
        movie_metadata=metadata_rows,
        movie_ratings=ratings,
        infobox_files=[(1, "later.json", dt.datetime(2025, 1, 1), later_scrape_json)],
    )


RATING_COUNT_COLUMNS = (
    "kaggle_id, `rating_1.0`, `rating_4.0`, `rating_4.5`, `rating_5.0`"
)
WORKED_EXAMPLES = {
    "movies_with_ratings": (
        f"SELECT {RATING_COUNT_COLUMNS}, runtime, budget, revenue FROM {{result}}",
        [
            (1, 0, 2, 0, 2, 100.0, 1e6, 2e6),
            (2, 1, 0, 0, 0, 110.0, None, None),
            (2, 1, 0, 0, 0, 100.0, 4e6, None),
            (3, 0, 0, 1, 0, 160.0, 1e7, 4e7),
        ],
    ),
    "film_popularity": (
        "SELECT kaggle_id, budget, rating_count, high_count, mean_rating FROM {result}",
        [(1, 1e6, 4, 4, 4.5), (2, None, 1, 0, 1.0), (3, 1e7, 1, 1, 4.5)],
    ),
    "low_budget_hits": (
        None,
        [(2000, 1, 1, "F1", 1e6, 4, 4.5), (2010, 1, 3, "F3", 1e7, 1, 4.5)],
    ),
    "budget_band_returns": (
        None,
        [
            ("up_to_1m", 1, 4, 4, 1.0, 1, 2.0),
            ("unknown", 1, 1, 0, 0.0, 0, None),
            ("up_to_10m", 1, 1, 1, 1.0, 1, 4.0),
        ],
    ),
    "genre_year_popularity": (
        None,
        [
            ("Drama", 2000, 2, 5, 4, 3.8),
            ("Drama", 2010, 1, 1, 1, 4.5),
            ("Drama", None, 3, 6, 5, 23.5 / 6),
            ("War", 2000, 1, 1, 0, 1.0),
            ("War", None, 1, 1, 0, 1.0),
        ],
    ),
    "early_rating_momentum": (
        "SELECT * EXCEPT (release_date) FROM {result}",
        [(1, 1, 1, 2, 2, 3), (2, 0, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0)],
    ),
    "credit_track_records": (
        "SELECT * FROM {result} WHERE person IN ('Ann', 'Cy')",
        [
            ("director", "Ann", 1, 4, 4, 4.5, 1),
            ("starring", "Ann", 2, 5, 5, 4.5, 1),
            ("director", "Cy", 1, 1, 0, 1.0, 2),
            ("starring", "Cy", 2, 2, 1, 2.75, 3),
        ],
    ),
    "team_record_at_release": (
        "SELECT * EXCEPT (release_date) FROM {result}",
        [(1, 2, 0, 0, 0, 0, None), (2, 1, 0, 0, 0, 0, None), (3, 4, 3, 2, 4, 3, 3.5)],
    ),
    "source_agreement": (
        None,
        [
            ("runtime", 1, 1, 3, 3**0.5 / 2, 50 / 3, 1.0),
            ("budget", 2, 1, 1, None, 5e6, 0.5),
            ("revenue", 1, 0, 2, 1.0, (2e6 + 2e7) / 2, (2 + 0.5) / 2),
        ],
    ),
    "orphan_ratings": (
        None,
        [(4, 1, "date_conflict"), (6, 1, "no_infobox"), (9, 2, "no_metadata")],
    ),
    "join_key_audit": (
        "SELECT * FROM {result} WHERE imdb_id NOT IN ('tt0000001', 'tt0000003')",
        [
            ("tt0000002", 1, 2, 2, "fan_out"),
            ("tt0000004", 1, 1, 1, "matched"),
            ("tt0000005", 1, 0, 0, "infobox_only"),
            ("tt0000006", 0, 1, 0, "metadata_only"),
        ],
    ),
    "attribute_drift": (
        "SELECT * FROM {result} WHERE attribute IN ('imdb_link', 'Director', 'Directed by', 'Writer')",
        [
            ("imdb_link", 5, 1, 1.0, 1.0, "shared"),
            ("Director", 5, 0, 1.0, 0.0, "vanished"),
            ("Directed by", 0, 1, 0.0, 1.0, "appeared"),
        ],
    ),
    "suggest_synonym_attributes": (None, [("Directed by", 1, 1, "Director", 1, 0)]),
    "source_density_grids": (
        "SELECT * FROM {result} WHERE comparison IN ('runtime', 'revenue_below_billion')",
        [
            ("runtime", 0, 6, 1),
            ("runtime", 2, 0, 1),
            ("runtime", 2, 6, 1),
            ("runtime", 5, 9, 1),
            ("runtime", 9, 5, 1),
            ("revenue_below_billion", 0, 0, 1),
            ("revenue_below_billion", 9, 9, 1),
        ],
    ),
    "release_date_density": (None, [(0, 8, 3), (5, 9, 1), (9, 0, 1)]),
    "money_rule_impact": (
        None,
        [
            (2, "budget", 2, "F2", "$2[1] million", None, 2e6, "gained"),
            (2, "revenue", 2, "F2", "$10–12 million", None, 12e6, "gained"),
        ],
    ),
    "compare_production_companies": (
        "SELECT row_id_kaggle, wiki_count, kaggle_count, shared_count, agreement FROM {result}",
        [
            (1, 2, 2, 2, "same"),
            (2, 1, 2, 1, "overlap"),
            (3, 1, 0, 0, "infobox_only"),
            (4, 0, 2, 0, "metadata_only"),
        ],
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_job_matches_hand_computed_result(spark, folder, name):
    query, expected = WORKED_EXAMPLES[name]
    result = index.get_jobs()[name](spark, folder)
    assert_same_rows(
        collect_rows(spark.sql(query, result=result) if query else result), expected
    )


def test_missing_rating_counts_stay_null_when_fill_is_disabled(spark, folder):
    unfilled_df = (
        matching.movies_with_ratings(spark, folder, fill=False)
        .selectExpr(*RATING_COUNT_COLUMNS.split(", "))
        .distinct()
    )
    assert_same_rows(
        collect_rows(unfilled_df),
        [(1, None, 2, None, 2), (2, 1, None, None, None), (3, None, None, 1, None)],
    )


def test_movies_table_is_written_with_new_money_rules(spark, folder, tmp_path):
    matching.money_rule_impact(spark, folder, str(tmp_path))
    stored_df = (
        spark.read.parquet(f"{tmp_path}/movies")
        .filter("kaggle_id = 2")
        .select("budget", "revenue")
    )
    assert_same_rows(collect_rows(stored_df), [(2e6, 12e6), (4e6, None)])


def test_split_record_is_repaired_only_when_continuation_is_next_row(spark, tmp_path):
    continuation = {
        "adult": " end",
        "belongs_to_collection": "1.5",
        "id": "2000-01-01",
        "popularity": "Up",
    }
    rows = [
        listing(1),
        listing(3, overview="Start"),
        listing(8, **continuation),
        listing(9, **continuation),
        listing(10),
    ]
    rows += [
        listing(11, adult=None),
        listing(12, **continuation),
        listing(20, title=""),
        listing(21, **continuation),
    ]
    merged_row = listing(
        3,
        overview="Start\n end",
        popularity="1.5",
        release_date="2000-01-01",
        title="Up",
    )
    expected = [
        (*merged_row, 8),
        *((*row, None) for row in rows if row[0] not in (3, 8)),
    ]
    repaired_df = metadata.repair_torn_metadata(
        spark, write_tables(tmp_path, movie_metadata=rows)
    )
    assert_same_rows(collect_rows(repaired_df), expected)


def test_irregular_list_values_are_parsed_or_quarantined(spark, tmp_path):
    raw_values = [
        """ [ {'name' : "a', 'id': 9}",'id':5} , {}, {'code': 'X\\', 'id': None}, {'id': 5, 'name': 'Z'} ] """,
        "{'id': '5', 'name': None}",
        "[]",
        None,
        "",
        "[{'id': 1},]",
        "[{'id': -1}]",
        "{'id': 1} {'id': 2}",
    ]
    movies_df = create_df(spark, "kaggle_id long, genres string", enumerate(raw_values))
    movies_df = movies_df.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in link_tables.LIST_COLUMNS[1:])
    )
    links_df = link_tables.write_link_tables(movies_df, str(tmp_path)).drop("list_name")
    assert_same_rows(
        collect_rows(links_df),
        [(0, "5", 1, "Z", 2), (0, "X\\", 3, None, 1), (1, "5", 1, "Z", 2)],
    )
    quarantined_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/list_cells")
    )
    assert_same_rows(
        quarantined_rows,
        [(kaggle_id, "genres", raw_values[kaggle_id]) for kaggle_id in range(4, 8)],
    )


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_list_parsing_matches_python_literal_eval(request, spark, data):
    data = request.getfixturevalue(data)
    positions = {}
    names = defaultdict(set)
    for movie in run_reference_query(data, "rated_films"):
        for column in link_tables.LIST_COLUMNS:
            parsed = ast.literal_eval(movie[column] or "[]")
            for position, entry in enumerate(
                [parsed] if isinstance(parsed, dict) else parsed, start=1
            ):
                key = column, str(entry.get("id", entry.get("code")))
                positions.setdefault((movie["kaggle_id"], key), position)
                names[key].add(entry["name"])
    movie_counts = Counter(key for _, key in positions)
    expected = [
        (kaggle_id, *key, position, min(names[key]), movie_counts[key])
        for (kaggle_id, key), position in positions.items()
    ]
    assert_same_rows(
        collect_rows(matching.movies_to_link_tables(spark, data)), expected
    )


def test_spot_checks_are_sampled_from_matched_rows(spark, messy_dir, empty_dir):
    sample_df = matching.spot_check_matches(spark, messy_dir)
    matches = run_reference_query(messy_dir, "match_sources")
    candidates = [
        (len(matches), *(match[name] for name in sample_df.columns[2:]))
        for match in matches
    ]
    assert [row[0] for row in collect_rows(sample_df) if row[1:] in candidates] == [
        "title",
        "runtime",
        "revenue",
    ]
    assert matching.spot_check_matches(spark, empty_dir).isEmpty()


def test_spot_checks_depend_on_seed_not_partitioning(spark, folder):
    matched_df = matching.match_sources(spark, folder).checkpoint()
    samples = [
        collect_rows(comparison.sample_spot_checks(matched_df, seed))
        for seed in range(10)
    ]
    assert {row[2] for sample in samples for row in sample} == {1, 2, 3, 4, 5}
    assert (
        collect_rows(comparison.sample_spot_checks(matched_df.repartition(3), 0))
        == samples[0]
    )
