"""Recommend unrated films by blending popularity during a viewer's active period with all-time popularity.

Viewers are grouped by the season (180-day period) of their latest training rating. A film's score for a season is
its share of the high ratings in that season and the next, plus its weighted share of all high ratings. Each season
has one ranking, and a viewer is recommended its top films that they have not rated. No ratings are sampled out, and
the cost is linear: there is no viewer-film or film-film cross join.

Nearly all viewers can be served from a season's top films, without shuffling their full rating history. Viewers who
have rated too many of the top films fall back to the full rankings. Both paths produce the same recommendations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.sql import aliased_columns
from reelyard.models.tastes import HAS_MIN_RATINGS
from reelyard.operators.columns import with_columns
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import rank_rows, top_per_group
from reelyard.plans.ratings import IS_HIGH
from reelyard.workspace import materialize_to_parquet

SEASON_SECONDS = 180 * 86_400
ALL_TIME_WEIGHT = 0.1
# Pseudo-count added to each ranking's total of high ratings, to shrink the scores of low-activity seasons.
SHRINKAGE = 100
# Top films kept per season, as a multiple of ``per_viewer``. Affects only the execution path, not the results.
HEAD_LISTS = 5

_SEASON = f"epoch_seconds div {SEASON_SECONDS}"


def recommend(split_ratings: DataFrame, per_viewer: int = 10) -> DataFrame:
    """Return the top unrated films for each viewer with a held-out rating, using only the training ratings.

    ``split_ratings`` is the output of ``tastes.hold_out_latest``.
    """
    training = split_ratings.filter("NOT held_out")
    histories = training.filter(HAS_MIN_RATINGS)
    rankings = _build_rankings(training)
    viewers = materialize_to_parquet(
        histories.groupBy("user_id").agg(*aliased_columns(season=f"max({_SEASON})"))
    )
    top_films = _top_films_by_season(
        viewers.select("season").distinct(), rankings, HEAD_LISTS * per_viewer
    )
    candidates = materialize_to_parquet(
        _recommend_from_top_films(viewers, histories, top_films, per_viewer)
    )

    is_complete = f"cardinality(picks) = {per_viewer}"
    complete = candidates.filter(is_complete).selectExpr(
        "user_id", "posexplode(picks) AS (ahead, pick)"
    )
    recommendations = complete.selectExpr(
        "user_id", "ahead + 1 AS list_rank", "pick.movie_id", "pick.score"
    )
    fallback_viewers = materialize_to_parquet(
        candidates.filter(f"NOT {is_complete}").select("user_id", "season")
    )
    fallback_histories = skew_aware_join(
        histories, fallback_viewers, ["user_id"], "left_semi"
    )
    return recommendations.unionByName(
        _recommend_from_full_rankings(
            fallback_viewers, fallback_histories, rankings, per_viewer
        )
    )


def _top_films_by_season(
    seasons: DataFrame, rankings: DataFrame, length: int
) -> DataFrame:
    """Return the top ``length`` films for each season, with their ``score`` and rank (``place``)."""
    # A film missing from a season's ranking has only its all-time score, so the top rows of both rankings suffice.
    top_ranked = rankings.filter(f"place <= {length}").drop("place")
    all_time = seasons.crossJoin(
        F.broadcast(top_ranked.filter("season IS NULL").drop("season"))
    )
    candidates = skew_aware_join(
        top_ranked, seasons, ["season"], "left_semi"
    ).unionByName(all_time)
    scored = candidates.groupBy("season", "movie_id").agg(
        *aliased_columns(score="max(score)")
    )
    return materialize_to_parquet(
        top_per_group(
            scored, ["season"], [F.desc("score"), "movie_id"], length, "place"
        )
    )


def _recommend_from_top_films(
    viewers: DataFrame, histories: DataFrame, top_films: DataFrame, per_viewer: int
) -> DataFrame:
    """Return each viewer's ``picks``: up to ``per_viewer`` of their season's top films that they have not rated."""
    top_film_ids = materialize_to_parquet(top_films.select("movie_id").distinct())
    top_film_ratings = skew_aware_join(
        histories, top_film_ids, ["movie_id"], "left_semi"
    )
    seen = top_film_ratings.groupBy("user_id").agg(
        *aliased_columns(seen="collect_list(movie_id)")
    )
    ranked_lists = top_films.groupBy("season").agg(
        *aliased_columns(
            head="sort_array(collect_list(struct(place, movie_id, score)))"
        )
    )
    candidates = skew_aware_join(
        viewers.join(seen, "user_id", "left"), ranked_lists, ["season"]
    )
    unseen_expr = (
        "filter(head, film -> seen IS NULL OR NOT array_contains(seen, film.movie_id))"
    )
    return candidates.select(
        "user_id",
        "season",
        *aliased_columns(picks=f"slice({unseen_expr}, 1, {per_viewer})"),
    )


def _recommend_from_full_rankings(
    viewers: DataFrame, histories: DataFrame, rankings: DataFrame, per_viewer: int
) -> DataFrame:
    """Return recommendations for the given viewers from the full seasonal and all-time rankings."""
    candidates = _select_candidates(
        with_columns(viewers, season="explode(array(season, NULL))"),
        histories,
        rankings,
        per_viewer,
    )
    candidates = candidates.unionByName(
        histories.selectExpr("user_id", "movie_id", "true AS seen"),
        allowMissingColumns=True,
    )
    scored = candidates.groupBy("user_id", "movie_id").agg(
        *aliased_columns(score="max(score)", unseen="count(seen) = 0")
    )
    recommendations = top_per_group(
        scored.filter("unseen"),
        ["user_id"],
        [F.desc("score"), "movie_id"],
        per_viewer,
        "list_rank",
    )
    return recommendations.select("user_id", "list_rank", "movie_id", "score")


def _build_rankings(training: DataFrame) -> DataFrame:
    """Score and rank the films with high ratings in each ``season``. The null season ranks all films over all time."""
    seasons_expr = (
        f"explode(if({IS_HIGH}, array(NULL, {_SEASON}, {_SEASON} - 1), array(NULL)))"
    )
    film_counts = (
        with_columns(training, season=seasons_expr)
        .groupBy("season", "movie_id")
        .agg(*aliased_columns(fans=f"count_if({IS_HIGH})"))
    )
    totals = film_counts.groupBy("season").agg(
        *aliased_columns(likes=f"sum(fans) + {SHRINKAGE}")
    )
    shares = materialize_to_parquet(
        with_columns(
            skew_aware_join(film_counts, totals, ["season"]), share="fans / likes"
        )
    )
    all_time = shares.filter("season IS NULL").selectExpr(
        "movie_id", f"{ALL_TIME_WEIGHT} * share AS appeal"
    )
    scored = with_columns(
        skew_aware_join(shares, all_time, ["movie_id"]),
        score="if(season IS NULL, 0, share) + appeal",
    )
    scored = scored.select("season", "movie_id", "score")
    return materialize_to_parquet(
        rank_rows(scored, ["season"], [F.desc("score"), "movie_id"], "place")
    )


def _select_candidates(
    viewers: DataFrame, histories: DataFrame, rankings: DataFrame, per_viewer: int
) -> DataFrame:
    """Return a superset of the top ``per_viewer`` unrated films for each viewer and ranking.

    Each of those films is at most ``per_viewer`` ranks below the top of the ranking or a film the viewer has rated.
    """
    seen = skew_aware_join(
        skew_aware_join(histories, viewers, ["user_id"]),
        rankings,
        ["season", "movie_id"],
    )
    top_seen_ranks = seen.filter(f"place < rated + {per_viewer}").select(
        "user_id", "season", "place"
    )
    start_ranks = with_columns(viewers, place="0L").unionByName(top_seen_ranks)
    candidate_ranks = with_columns(
        start_ranks, place=f"explode(sequence(place + 1, place + {per_viewer}))"
    )

    # Salt the join: every viewer looks up the top ranks, so those hot keys get more salt buckets than lower ranks.
    num_partitions = int(rankings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts_expr = (
        f"least({num_partitions}, {num_partitions * per_viewer} div place + 1)"
    )
    candidate_ranks = with_columns(
        candidate_ranks, copy=f"pmod(hash(user_id), {num_salts_expr})"
    )
    salted_rankings = with_columns(
        rankings, copy=f"explode(sequence(0, {num_salts_expr} - 1))"
    )
    return skew_aware_join(
        candidate_ranks, salted_rankings, ["season", "place", "copy"]
    ).select("user_id", "movie_id", "score")
