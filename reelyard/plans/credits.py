"""Cast and crew analytics: per-person statistics, PageRank and team similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelyard.functions.sql import sql_call, aliased_columns
from reelyard.operators.columns import with_columns, with_column_once
from reelyard.operators.profile import stack_rows
from reelyard.operators.propagation import PropagationStep, propagate
from reelyard.operators.set_similarity import find_similar_sets
from reelyard.plans.popularity import GROUP_MEAN, GROUP_TOTALS

ROLES = (
    "director",
    "writers",
    "producers",
    "starring",
    "composers",
    "cinematography",
    "editors",
)
DAMPING = 0.85


def distinct_people_sql(*roles: str) -> str:
    """The different people in some credit columns, without blanks and notes such as ``(uncredited)``."""
    all_names = sql_call("concat", (f"nvl({role}, array())" for role in roles))
    trimmed = f"transform({all_names}, name -> trim(name))"
    return f"array_distinct(filter({trimmed}, name -> name != '' AND NOT startswith(name, '(')))"


def aggregate_person_stats(films: DataFrame) -> DataFrame:
    """Aggregate ratings and find the top film per person and role. ``films`` must include the popularity columns."""
    rating_columns = ["kaggle_id", "rating_count", "high_count", "rating_sum"]
    by_role = stack_rows(
        films,
        "credit_role",
        {role: {"names": role} for role in ROLES},
        keep=rating_columns,
    )
    person_credits = with_columns(
        by_role, person=f"explode({distinct_people_sql('names')})"
    )
    top_film_expr = "min_by(kaggle_id, struct(-high_count, kaggle_id))"
    return person_credits.groupBy("credit_role", "person").agg(
        *aliased_columns(
            **GROUP_TOTALS, mean_rating=GROUP_MEAN, top_kaggle_id=top_film_expr
        )
    )


def compute_pagerank(films: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute a PageRank ``score`` per person, with a mean of 1.

    Each person's score is split evenly across their films, and each film's across its team. Using the bipartite
    person-film graph avoids person-to-person edges, which grow quadratically with team size.
    """
    edges = films.select(
        "row_id", *aliased_columns(person=f"explode({distinct_people_sql(*ROLES)})")
    )
    score = f"(1 - {DAMPING} + {DAMPING} * sum(value))"
    to_team = PropagationStep("row_id", {"value": "avg(value)"})
    to_films = PropagationStep("person", {"value": f"{score} / count(*)"})
    steps = [
        PropagationStep("person", {"value": "1 / count(*)"}),
        *[to_team, to_films] * (iterations - 1),
        to_team,
    ]
    return propagate(
        edges,
        [*steps, PropagationStep("person", {"film_count": "count(*)", "score": score})],
    )


def find_similar_teams(
    films: DataFrame, threshold: float = 0.5, min_people: int = 3
) -> DataFrame:
    """Return pairs of films whose teams have a Jaccard similarity of at least ``threshold``."""
    teams = with_column_once(films, "team", distinct_people_sql(*ROLES)).filter(
        f"cardinality(team) >= {min_people}"
    )
    return find_similar_sets(teams, "row_id", "team", threshold).toDF(
        "row_id_a", "row_id_b", "shared_people", "similarity"
    )
