"""Point-in-time rating history of each film's team as of its release date, with no leakage of later data.

An earlier film counts once regardless of how many people it shares, so per-person totals cannot simply be summed.
Instead, each film does an as-of lookup against disjoint *bundles* of earlier films. Most bundles are single films,
found by joining on a shared person. That join would be quadratic for hot keys (the people with the most credits),
so films with the same set of hot people form one bundle, identified by a bitmask and looked up once per film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.dates import utc_day
from reelyard.functions.sql import literal, literals, aliased_columns
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import assign_range_partitions, running_aggregates
from reelyard.operators.tiles import expand_matches
from reelyard.plans.credits import ROLES, distinct_people_sql
from reelyard.plans.ratings import IS_COUNTED, IS_HIGH
from reelyard.workspace import materialize_to_parquet

# Number of people treated as hot keys. Affects only how the work is distributed, not the result.
HOT_PEOPLE_LIMIT = 8

_BUNDLE_KEY = ["bundle_mask", "bundle_film"]
_TOTALS = ("films", "ratings", "high", "stars")


def team_history_at_release(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each dated film's team counts, and totals for the team's earlier films and ratings before its release."""
    dated_movies = movies.filter("release_date IS NOT NULL")
    teams = materialize_to_parquet(
        dated_movies.select(
            "kaggle_id",
            *aliased_columns(
                day="unix_date(release_date)", team=distinct_people_sql(*ROLES)
            ),
        )
    )
    credits = teams.selectExpr("kaggle_id", "day", "explode(team) AS person")
    person_stats = materialize_to_parquet(
        credits.groupBy("person").agg(
            *aliased_columns(n="count(*)", debut="min(day)", last="max(day)")
        )
    )
    hot_people = [
        row.person
        for row in person_stats.orderBy(F.desc("n"), "person")
        .limit(HOT_PEOPLE_LIMIT)
        .collect()
    ]
    bit_exprs = (
        f"if(array_contains(team, {literal(person)}), {1 << bit_index}, 0)"
        for bit_index, person in enumerate(hot_people)
    )
    films = with_columns(teams, mask=" + ".join(bit_exprs) or "0")

    non_hot_people = person_stats.filter("last > debut").filter(
        ~F.col("person").isin(hot_people)
    )
    lookups = _overlaps_via_hot_people(films).unionByName(
        _overlaps_via_people(non_hot_people, films), allowMissingColumns=True
    )
    prior_totals = _lookup_totals_as_of(lookups, _build_daily_events(films, ratings))
    experienced_counts = (
        skew_aware_join(credits, person_stats, ["person"])
        .filter("debut < day")
        .groupBy("kaggle_id")
        .count()
    )
    return (
        films.join(experienced_counts, "kaggle_id", "left")
        .join(prior_totals, "kaggle_id", "left")
        .select(
            "kaggle_id",
            *aliased_columns(
                release_date="date_from_unix_date(day)",
                team_size="cardinality(team)",
                experienced_count="int(nvl(count, 0))",
                earlier_films="nvl(films, 0)",
                known_ratings="nvl(ratings, 0)",
                known_high="nvl(high, 0)",
                known_mean="stars / ratings",
            ),
        )
    )


def _overlaps_via_hot_people(films: DataFrame) -> DataFrame:
    masks = [0, *(mask for (mask,) in films.select("mask").distinct().collect())]
    overlapping_masks = (
        f"explode(filter(array({literals(masks)}), other -> other & mask != 0))"
    )
    return films.select(
        "kaggle_id", "day", *aliased_columns(bundle_mask=overlapping_masks)
    )


def _overlaps_via_people(people: DataFrame, films: DataFrame) -> DataFrame:
    """Pair each film with the earlier films that share at least one of ``people`` but no hot people."""
    later_credits = films.selectExpr(
        "kaggle_id", "day", "mask", "explode(team) AS person"
    )
    earlier_credits = later_credits.toDF(
        "bundle_film", "earlier_day", "earlier_mask", "colleague"
    )
    join_keys = people.selectExpr("person", "person AS colleague")
    pairs = expand_matches(
        join_keys, later_credits, ["person"], earlier_credits, ["colleague"]
    )
    non_hot_pairs = pairs.filter("earlier_day < day AND mask & earlier_mask = 0")
    return non_hot_pairs.select("kaggle_id", "day", "bundle_film").distinct()


def _build_daily_events(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the daily increments for each bundle. Pre-release ratings are assigned to the film's release date."""
    timestamped_ratings = ratings.filter(f"{IS_COUNTED} AND epoch_seconds IS NOT NULL")
    daily_totals = timestamped_ratings.groupBy(
        *aliased_columns(kaggle_id="movie_id", rated=utc_day("epoch_seconds"))
    ).agg(
        *aliased_columns(
            ratings="count(*)", high=f"count_if({IS_HIGH})", stars="sum(rating)"
        )
    )
    rating_events = with_columns(
        skew_aware_join(daily_totals, films, ["kaggle_id"]), day="greatest(day, rated)"
    )
    events = rating_events.unionByName(
        with_columns(films, films="1L"), allowMissingColumns=True
    )
    bundle_keys_expr = (
        "stack(2, mask, NULL, NULL, kaggle_id) AS (bundle_mask, bundle_film)"
    )
    return events.selectExpr("day", *_TOTALS, bundle_keys_expr).filter(
        "bundle_mask IS DISTINCT FROM 0"
    )


def _lookup_totals_as_of(lookups: DataFrame, events: DataFrame) -> DataFrame:
    # Sort lookups before same-day events so their running totals include only strictly earlier days.
    sort_order = ["day", F.asc_nulls_last("kaggle_id")]
    timeline = assign_range_partitions(
        lookups.unionByName(events, allowMissingColumns=True), _BUNDLE_KEY, sort_order
    )
    running_totals = running_aggregates(
        timeline, _BUNDLE_KEY, sort_order, {name: name for name in _TOTALS}
    )
    sums = aliased_columns(**{name: f"sum({name})" for name in _TOTALS})
    return (
        running_totals.filter("kaggle_id IS NOT NULL").groupBy("kaggle_id").agg(*sums)
    )
